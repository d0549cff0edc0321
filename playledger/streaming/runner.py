"""Stream feeds into a warehouse with exactly-once processing of each response."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.times import timestamp_ntz_literal
from playledger.loading import insert_if_absent
from playledger.operators.flatten import parse
from playledger.operators.keys import union_by_name
from playledger.runtime import cached
from playledger.sources.files import spooled
from playledger.sources.landing import ParquetFeed, needs_repartition
from playledger.sources.warehouse import TableChange, Warehouse
from playledger.tables import Partitioning, Table

CHECKPOINT_FOLDER = "_streams"

# Lines in JSON landing folders that do not match their feed's schema.
MALFORMED_LINES = Table(
    "staging",
    "misfit_lines",
    {"feed": "string", "file": "string", "line": "string"},
    key=("feed", "file", "line"),
    partitioned_by=Partitioning("feed"),
)

# Called with the warehouse and one DataFrame of parsed responses per feed.
BatchStep = Callable[..., Iterable[TableChange]]

_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for ingesting landed files.

    ``files_per_batch`` limits the size of each commit. If ``every`` is set to an interval such as
    ``"5 minutes"``, the stream runs until stopped; otherwise it processes the backlog and exits.
    """

    files_per_batch: int | None = None
    every: str | None = None


@dataclass(frozen=True)
class Stream:
    """A stream that applies ``step`` to new responses, resuming from the checkpoint for ``name``.

    Spark splits a backlog into batches by file modification time, which is unrelated to the file
    contents. With ``in_landing_order``, the stream instead reads all new files in one micro-batch
    and splits it into commits by ``landed_at``.
    """

    name: str
    sources: Sequence[ParquetFeed]
    root: str
    step: BatchStep
    pace: TriggerConfig
    in_landing_order: bool = False

    def start(self) -> StreamingQuery:
        files_per_batch = None if self.in_landing_order else self.pace.files_per_batch
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        return (
            union_by_name(source.stream(files_per_batch) for source in self.sources)
            .writeStream.foreachBatch(self._take)
            .option(
                "checkpointLocation", f"{self.root}/{CHECKPOINT_FOLDER}/{self.name}"
            )
            .trigger(**trigger)
            .start()
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch together with its progress, skipping data already committed.

        Spark replays a batch if it stopped between the last commit and writing its checkpoint.
        """
        # The query id has the same lifetime as the checkpoint, and therefore as the batch ids.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_key = f"{self.name}/{query_id}"
        offset_key = f"{self.name}/{query_id}/landed_before"
        warehouse = Warehouse(batch_df.sparkSession, self.root)
        if batch_id <= warehouse.last_batch(batch_key):
            return
        resume_from = (
            datetime.min + max(warehouse.last_batch(offset_key), 0) * _MICROSECOND
        )
        check_malformed = any(source.may_misfit for source in self.sources)
        with cached(*[batch_df] * (check_malformed or len(self.sources) > 1)):
            if check_malformed:
                lines = (
                    batch_df.selectExpr("feed", "file", "misfit AS line")
                    .dropna()
                    .distinct()
                )
                warehouse.commit(insert_if_absent(warehouse, MALFORMED_LINES, lines))
            for end, responses in self._parts(batch_df, resume_from):
                progress = {batch_key: batch_id, offset_key: 0}
                if end < datetime.max:
                    progress = {offset_key: (end - datetime.min) // _MICROSECOND}
                with spooled(*self._parse(responses)) as parsed:
                    warehouse.commit(*self.step(warehouse, *parsed), batches=progress)

    def _parts(self, df: DataFrame, start: datetime) -> Iterator[tuple[datetime, list]]:
        """Yield each commit's exclusive ``landed_at`` upper bound and its responses per feed."""
        if not (self.in_landing_order and self.pace.files_per_batch):
            pending_df = df.where(
                F.col("misfit").isNull() & _landed_between(start, datetime.max)
            )
            yield datetime.max, [
                _select_feed_rows(pending_df, source) for source in self.sources
            ]
            return
        min_max = F.min("landed_at").alias("first"), F.max("landed_at").alias("last")
        file_stats = (
            df.where("misfit IS NULL").groupBy("feed", "file").agg(*min_max).collect()
        )
        start_times = sorted(stats.first for stats in file_stats)[
            :: self.pace.files_per_batch
        ]
        boundaries = sorted(
            {time for time in start_times if time > max(start, start_times[0])}
        )
        for lower, upper in pairwise([start, *boundaries, datetime.max]):
            paths_by_feed = defaultdict(list)
            for stats in file_stats:
                if stats.first < upper and stats.last >= lower:
                    paths_by_feed[stats.feed].append(stats.file)
            feed_dfs = (
                source.read(paths_by_feed[source.feed.name]) for source in self.sources
            )
            yield upper, [
                feed_df.where(_landed_between(lower, upper)) for feed_df in feed_dfs
            ]

    def _parse(self, responses: list[DataFrame]) -> list[DataFrame]:
        parallelism = responses[0].sparkSession.sparkContext.defaultParallelism
        return [
            parse(df.repartition(parallelism) if repartition else df, source.feed)
            for df, source, repartition in zip(
                responses, self.sources, self._spreads, strict=True
            )
        ]

    @cached_property
    def _spreads(self) -> list[bool]:
        return [needs_repartition(source.read()) for source in self.sources]


def run_streams(*streams: Stream) -> None:
    """Run streams concurrently until all terminate. If one fails, stop the others and raise."""
    queries = []
    try:
        queries.extend(stream.start() for stream in streams)
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _select_feed_rows(batch_df: DataFrame, source: ParquetFeed) -> DataFrame:
    return batch_df.where(F.col("feed") == source.feed.name).select(
        *source.feed.columns
    )


def _landed_between(start: datetime, end: datetime) -> Column:
    landed_at = F.col("landed_at")
    return (landed_at >= timestamp_ntz_literal(str(start))) & (
        landed_at < timestamp_ntz_literal(str(end))
    )
