"""Streaming jobs for the catalog feeds."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import loading
from playledger.feeds import DIMENSION_FEEDS, FEATURE_FEED, TRACK_FEED
from playledger.operators.dimensions import kind_and_id
from playledger.operators.flatten import LANDING_ORDER, flatten
from playledger.operators.keys import first_per_key, union_by_name
from playledger.operators.sequences import join_asof_forward
from playledger.runtime import materialize
from playledger.sources.inputs import Inputs
from playledger.sources.warehouse import (
    TableChange,
    Warehouse,
    append,
    collect_partitions,
    replace,
)
from playledger.streaming.runner import TriggerConfig, Stream, run_streams
from playledger.tables import AUDIO_FEATURES, DIMENSIONS, Partitioning, Table, by_day

# Maximum delay between fetching a track and fetching its audio features.
FEATURE_DELAY_SECONDS = 600

# Lineage table recording the source response of each streamed dimension row.
DIMENSION_ARRIVALS = Table(
    "staging",
    "dimension_arrivals",
    {
        "kind": "string",
        "id": "string",
        "name": "string",
        "popularity": "int",
        "response_id": "bigint",
        "landed_at": "timestamp_ntz",
    },
    key=("kind", "id"),
    partitioned_by=Partitioning("kind"),
)

_ENTRY_COLUMNS = {
    "response_id": "bigint",
    "position": "int",
    "fetched_at": "timestamp_ntz",
    "track_id": "string",
}

FEATURE_ENTRIES = Table(
    "staging",
    "feature_entries",
    {**_ENTRY_COLUMNS, **AUDIO_FEATURES},
    key=("response_id", "position"),
    partitioned_by=by_day("fetched_at"),
)

TRACKS_WITH_FEATURES = Table(
    "reporting",
    "tracks_with_features",
    {
        **_ENTRY_COLUMNS,
        "name": "string",
        "feature_response_id": "bigint",
        **AUDIO_FEATURES,
    },
    key=("response_id", "position"),
    partitioned_by=by_day("fetched_at"),
)


def insert_arrivals(
    warehouse: Warehouse, responses: DataFrame, kind: str
) -> list[TableChange]:
    """Insert the earliest landed entry for each id missing from the ``kind`` dimension."""
    table = DIMENSIONS[kind]
    earliest_df = first_per_key(
        flatten(responses, DIMENSION_FEEDS[kind]), table.key, LANDING_ORDER
    )
    new_df = materialize(loading.filter_new_keys(warehouse, table, earliest_df))
    arrivals_df = new_df.select("*", *kind_and_id(kind))
    null_cols = {
        name: F.lit(None) for name in table.columns if name not in new_df.columns
    }
    return [
        append(table, new_df.withColumns(null_cols)),
        append(DIMENSION_ARRIVALS, arrivals_df),
    ]


def stream_dimensions(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Insert new tracks, artists and albums as they land, and return their lineage.

    The first entry to land for each id is kept. Tracks are inserted without audio features, which
    ``track_dimension_upsert`` backfills later.
    """
    inputs = Inputs(spark, location)
    root = loading.open_target(inputs, target).root

    def build_stream(kind: str) -> Stream:
        sources = [inputs.files(DIMENSION_FEEDS[kind])]
        step = partial(insert_arrivals, kind=kind)
        return Stream(
            f"{kind}_dimension", sources, root, step, pace, in_landing_order=True
        )

    run_streams(*map(build_stream, DIMENSION_FEEDS))
    return Warehouse(spark, root).read(DIMENSION_ARRIVALS)


def pair_with_features(
    warehouse: Warehouse, track_responses: DataFrame, feature_responses: DataFrame
) -> list[TableChange]:
    """Recompute the as-of join of tracks to features for every day the batch can affect."""
    batch_tracks_df = flatten(track_responses, TRACK_FEED)
    features_df = flatten(feature_responses, FEATURE_FEED)
    new_features_df = loading.filter_new_events(
        warehouse, FEATURE_ENTRIES, features_df, "fetched_at"
    )

    max_delay = F.make_dt_interval(secs=F.lit(FEATURE_DELAY_SECONDS))
    fetched_at = F.col("fetched_at")
    affected_times = F.explode(F.array(fetched_at, fetched_at - max_delay)).alias(
        "fetched_at"
    )
    days = collect_partitions(
        TRACKS_WITH_FEATURES,
        union_by_name([batch_tracks_df, features_df]).select(affected_times),
    )
    next_days = [str(date.fromisoformat(day) + timedelta(days=1)) for day in days]

    tracks_df = union_by_name(
        df.select(*_ENTRY_COLUMNS, "name")
        for df in (batch_tracks_df, warehouse.read(TRACKS_WITH_FEATURES, days))
    )
    joined_df = join_asof_forward(
        tracks_df.distinct(),
        new_features_df.unionByName(
            warehouse.read(FEATURE_ENTRIES, {*days, *next_days})
        ),
        key=["track_id"],
        time="fetched_at",
        tiebreak=FEATURE_ENTRIES.key,
        reach_seconds=FEATURE_DELAY_SECONDS,
    ).select(
        *tracks_df.columns,
        F.col("partner.response_id").alias("feature_response_id"),
        *(f"partner.{name}" for name in AUDIO_FEATURES),
    )
    return [
        append(FEATURE_ENTRIES, new_features_df),
        replace(TRACKS_WITH_FEATURES, joined_df, days),
    ]


def stream_tracks_with_features(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally join each track entry to the audio features fetched just after it.

    Either side may land days late. A watermarked stream-stream join would drop those rows, so each
    track is written immediately and updated when its first match, or an earlier one, arrives.
    """
    inputs = Inputs(spark, location)
    root = loading.open_target(inputs, target).root
    sources = [inputs.files(feed) for feed in (TRACK_FEED, FEATURE_FEED)]
    run_streams(Stream("tracks_with_features", sources, root, pair_with_features, pace))
    return Warehouse(spark, root).read(TRACKS_WITH_FEATURES)
