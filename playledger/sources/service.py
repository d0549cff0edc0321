"""Catalog service lookups from Spark tasks, with batch size and concurrency limits."""

import json
import math
import re
import time
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger import feeds
from playledger.operators.dimensions import get_earliest_entries
from playledger.operators.flatten import FETCH_ORDER, explode_entries, flatten, parse
from playledger.operators.keys import (
    distinct_keys,
    first_per_key,
    approx_key_filter,
    union_by_name,
)
from playledger.operators.sequences import with_preceding_sum
from playledger.runtime import run_in_parallel, materialize, new_scratch_path
from playledger.sources.inputs import Inputs

# Takes an endpoint kind and a list of ids, and returns the JSON response body. It runs on
# executors and may be called twice with the same ids, so it must be picklable and read-only.
Service = Callable[[str, list[str]], str]


@dataclass(frozen=True)
class Endpoint:
    """A lookup endpoint, with its response feed, key column and maximum ids per call."""

    kind: str
    feed: feeds.Feed
    key: str
    limit: int


TRACK_ENDPOINT = Endpoint("track", feeds.TRACK_FEED, "track_id", 50)
FEATURE_ENDPOINT = Endpoint("features", feeds.FEATURE_FEED, "track_id", 100)
ARTIST_ENDPOINT = Endpoint("artist", feeds.ARTIST_FEED, "artist_id", 50)
ALBUM_ENDPOINT = Endpoint("album", feeds.ALBUM_FEED, "album_id", 20)
ENDPOINTS = (TRACK_ENDPOINT, FEATURE_ENDPOINT, ARTIST_ENDPOINT, ALBUM_ENDPOINT)

_RESPONSE_ARRAY_FIELDS = {endpoint.kind: endpoint.feed.array for endpoint in ENDPOINTS}

# Maximum rows per archive file. Each call reads one or two files.
ARCHIVE_FILE_ROWS = 5000

# Takes a DataFrame of ids per endpoint, and returns one typed entry for each id found.
CatalogLookup = Callable[[Mapping[Endpoint, DataFrame]], dict[Endpoint, DataFrame]]


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency and retry settings. The backoff doubles after each failed attempt.

    Responses are checkpointed after about ``calls_per_task`` calls, limiting a lost task's rework.
    """

    max_concurrent: int = 8
    attempts: int = 4
    pause_seconds: float = 0.5
    calls_per_task: int = 2000


def plan_calls(ids_by_endpoint: Mapping[Endpoint, DataFrame]) -> DataFrame:
    """Batch each endpoint's distinct ids into calls: rows of ``kind``, ``response_id`` and ``ids``.

    Only an endpoint's last batch can be partial. Ids are numbered in checksum order, so the
    numbering is distributed across the cluster and deterministic when recomputed.
    """
    ids_df = union_by_name(
        distinct_keys(df, endpoint.key).select(
            F.lit(endpoint.kind).alias("kind"),
            F.lit(endpoint.limit).alias("size"),
            F.col(endpoint.key).alias("id"),
            F.crc32(endpoint.key).alias("checksum"),
        )
        for endpoint, df in ids_by_endpoint.items()
    )
    numbered_df = with_preceding_sum(
        materialize(ids_df),
        "number",
        F.lit(1),
        group=["kind"],
        order=["checksum", "id"],
        slice_by=F.shiftright("checksum", 18),
    )
    call_id = F.expr("number div size").alias("response_id")
    return numbered_df.groupBy("kind", call_id).agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )


def call_service(
    calls_df: DataFrame, service: Service, policy: CallPolicy
) -> DataFrame:
    """Eagerly execute the planned calls and return them with the landed response columns added.

    Failed calls and malformed responses are retried; the job fails once retries are exhausted.
    Responses are checkpointed so that downstream actions never call the service again.
    """
    # Capture plain numbers rather than the policy so executors don't need this package installed.
    max_attempts = policy.attempts
    backoff_seconds = policy.pause_seconds

    def fetch(kind: str, ids: list[str]) -> str:
        payload = service(kind, ids)
        body = json.loads(payload)
        array_field = _RESPONSE_ARRAY_FIELDS[kind]
        if not isinstance(body.get(array_field) if array_field else body, list):
            raise ValueError(f"the service refused a {kind} lookup: {payload}")
        return payload

    def fetch_with_retry(kind: str, ids: list[str]) -> str:
        for attempt in range(max_attempts - 1):
            try:
                return fetch(kind, ids)
            except Exception:
                time.sleep(backoff_seconds * 2**attempt)
        return fetch(kind, ids)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Responses are much larger than requests, so yield them in small chunks.
            for _, chunk in batch.groupby(batch.index // 100):
                now = pd.Timestamp.now("UTC").tz_localize(None)
                payloads = [
                    fetch_with_retry(row.kind, list(row.ids))
                    for row in chunk.itertuples()
                ]
                yield chunk.assign(fetched_at=now, landed_at=now, payload=payloads)

    schema = (
        "kind string, response_id bigint, ids array<string>, "
        "fetched_at timestamp_ntz, landed_at timestamp_ntz, payload string"
    )
    calls_df = materialize(calls_df)
    calls_per_round = policy.max_concurrent * policy.calls_per_task
    num_rounds = max(1, math.ceil(calls_df.count() / calls_per_round))
    round_col = (
        F.floor(F.col("response_id") / math.ceil(policy.calls_per_task / 10))
        % num_rounds
    )

    def run_round(round_index: int) -> DataFrame:
        # Each task makes one call at a time, so the number of partitions caps the concurrency.
        sort_keys = ("kind", "response_id")
        round_df = calls_df.where(round_col == round_index).repartitionByRange(
            policy.max_concurrent, *sort_keys
        )
        return materialize(
            round_df.sortWithinPartitions(*sort_keys).mapInPandas(
                fetch_partition, schema
            )
        )

    return union_by_name(map(run_round, range(num_rounds)))


def parse_endpoint_responses(responses_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse an endpoint's responses into typed entries, keeping the earliest per requested id."""
    endpoint_df = responses_df.where(F.col("kind") == endpoint.kind)
    entries_df = get_earliest_entries(
        flatten(parse(endpoint_df, endpoint.feed), endpoint.feed), endpoint.key
    )
    return entries_df.join(
        endpoint_df.select(F.explode("ids").alias(endpoint.key)),
        endpoint.key,
        "left_semi",
    )


def open_catalog(
    inputs: Inputs, service: Service | None, policy: CallPolicy
) -> CatalogLookup:
    """Return a lookup that calls ``service`` if given, or joins to the earliest landed entries."""

    def lookup(
        ids_by_endpoint: Mapping[Endpoint, DataFrame],
    ) -> dict[Endpoint, DataFrame]:
        responses_df = call_service(plan_calls(ids_by_endpoint), service, policy)
        return {
            endpoint: parse_endpoint_responses(responses_df, endpoint)
            for endpoint in ids_by_endpoint
        }

    return lookup if service else _open_landed_catalog(inputs)


def _open_landed_catalog(inputs: Inputs) -> CatalogLookup:
    def load_entries(endpoint: Endpoint) -> DataFrame:
        return materialize(
            get_earliest_entries(inputs.entries(endpoint.feed), endpoint.key)
        )

    catalog = dict(
        zip(
            ENDPOINTS,
            run_in_parallel(inputs.spark, load_entries, ENDPOINTS),
            strict=True,
        )
    )

    def lookup(endpoint: Endpoint, ids_df: DataFrame) -> DataFrame:
        candidates_df = catalog[endpoint].where(approx_key_filter(ids_df, endpoint.key))
        return candidates_df.join(ids_df, endpoint.key, "left_semi")

    return lambda requested: {
        endpoint: lookup(endpoint, df) for endpoint, df in requested.items()
    }


def build_archive_service(inputs: Inputs) -> Service:
    """Build an offline service that returns the earliest landed entry for each id.

    Entries are written to the shared folder as small files sorted by checksum. Each call finds
    candidate files by binary search, so its cost does not grow with the catalog.
    """
    entries_df = union_by_name(
        explode_entries(inputs.parsed(endpoint.feed), endpoint.feed).select(
            F.lit(endpoint.kind).alias("kind"),
            F.crc32("entry.id").alias("checksum"),
            "entry.id",
            F.to_json("entry").alias("description"),
            *FETCH_ORDER,
        )
        for endpoint in ENDPOINTS
    )
    path = new_scratch_path(inputs.spark, "archive")
    earliest_df = first_per_key(entries_df, ["kind", "id"], FETCH_ORDER).drop(
        *FETCH_ORDER
    )
    sorted_df = earliest_df.orderBy("kind", "checksum")
    sorted_df.write.options(
        maxRecordsPerFile=ARCHIVE_FILE_ROWS, compression="zstd"
    ).parquet(path)
    file_stats = (
        inputs.spark.read.schema(earliest_df.schema)
        .parquet(path)
        .groupBy("kind", "_metadata.file_name")
        .agg(F.min("checksum").alias("low"), F.max("checksum").alias("high"))
        .collect()
    )
    # Convert the Hadoop-specific s3a and s3n schemes to s3 for PyArrow.
    folder = re.sub(r"^s3[an]:", "s3:", path)
    file_index = {endpoint.kind: [] for endpoint in ENDPOINTS}
    for kind, name, low, high in sorted(
        file_stats, key=lambda file: (file.low, file.high)
    ):
        file_index[kind].append((low, high, f"{folder}/{name}"))
    file_cache: dict[str, pa.Table] = {}

    def read_entries(file: str, kind: str, ids: list[str]) -> dict[str, str]:
        if (table := file_cache.get(file)) is None:
            file_cache.clear()
            table = pq.read_table(
                file, columns=["kind", "id", "description"], use_threads=False
            )
            file_cache[file] = table
        is_requested = pc.and_(
            pc.equal(table["kind"], kind), pc.is_in(table["id"], pa.array(ids))
        )
        return {
            row["id"]: row["description"]
            for row in table.filter(is_requested).to_pylist()
        }

    def handle_request(kind: str, ids: list[str]) -> str:
        files, candidates, entries_by_id = file_index[kind], set(), {}
        for checksum in (zlib.crc32(id_.encode()) for id_ in ids):
            start = bisect_left(files, checksum, key=lambda f: f[1])
            candidates.update(
                files[start : bisect_right(files, checksum, key=lambda f: f[0])]
            )
        for _, _, file in sorted(candidates):
            entries_by_id |= read_entries(file, kind, ids)
        entries_json = f"[{','.join(entries_by_id.get(id_, 'null') for id_ in ids)}]"
        array_field = _RESPONSE_ARRAY_FIELDS[kind]
        return f'{{"{array_field}":{entries_json}}}' if array_field else entries_json

    return handle_request
