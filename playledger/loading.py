"""Compute warehouse table changes from landed data, for both batch and streaming jobs.

The changes are applied with ``Warehouse.commit``. Recomputing them after that commit yields a
no-op, which makes every load idempotent.
"""

import dataclasses
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.feeds import PLAY_FEED, TOP_LIST_FEED
from playledger.functions.times import LISTENING_ZONE, truncate_to_day, utc_to_local
from playledger.operators.balance import balanced_partition_count, colocate
from playledger.operators.flatten import flatten
from playledger.operators.history import (
    ReentryPolicy,
    build_validity_intervals,
    merge_changes,
    add_validity_columns,
)
from playledger.operators.keys import (
    filter_new_rows,
    join_skewed_aggregate,
    approx_key_filter,
    union_by_name,
)
from playledger.runtime import ROWS_PER_SORT, materialize, new_scratch_path
from playledger.sources.inputs import Inputs
from playledger.sources.warehouse import (
    TableChange,
    Warehouse,
    append,
    collect_partitions,
    replace,
)
from playledger.tables import (
    APPLIED_LISTS,
    CLOSED_PARTITION,
    CORE_TABLES,
    LIST_KEY,
    LIST_LENGTH,
    LISTENER_BUCKET,
    LISTENER_BUCKETS,
    PLAYS,
    QUARANTINE,
    RANKING_STAGE,
    RANKINGS,
    SONG_KEYS,
    UNTRACKED_PLAYS,
    Table,
)

# Up to this many listener ids go into an IN filter, which lets a scan skip other listeners' pages.
MAX_LISTENERS_IN_FILTER = 500


@dataclasses.dataclass(frozen=True)
class Listeners:
    """A set of listeners, given as a ``condition`` matching all their rows, plus their buckets.

    The filter is applied to stored rows before any shuffle, so cost scales with the batch size.
    """

    condition: Column
    buckets: Collection[int]

    @classmethod
    def everyone(cls) -> "Listeners":
        return cls(F.lit(True), range(LISTENER_BUCKETS))

    @classmethod
    def of(cls, df: DataFrame) -> "Listeners":
        """Return the listeners in ``df``, which should be cheap to re-read."""
        distinct_listeners = df.selectExpr("listener_id", LISTENER_BUCKET).distinct()
        bucket_by_listener = dict(
            distinct_listeners.limit(MAX_LISTENERS_IN_FILTER + 1).collect()
        )
        if len(bucket_by_listener) > MAX_LISTENERS_IN_FILTER:
            return cls(approx_key_filter(df, "listener_id"), range(LISTENER_BUCKETS))
        return cls(
            F.col("listener_id").isin(list(bucket_by_listener)),
            set(bucket_by_listener.values()),
        )

    def partitions(self, prefixes: Iterable[str]) -> list[str]:
        """Return the partition names of these listeners' buckets under each prefix."""
        return [f"{prefix}.{bucket}" for prefix in prefixes for bucket in self.buckets]


def open_target(inputs: Inputs, root: str | None = None) -> Warehouse:
    """Open the target warehouse at ``root``, or a new one in the shared scratch directory.

    Missing tables are initialized from ``inputs`` without copying any data.
    """
    warehouse = Warehouse(
        inputs.spark, root or new_scratch_path(inputs.spark, "warehouse")
    )
    tables = (*CORE_TABLES.values(), SONG_KEYS, UNTRACKED_PLAYS, APPLIED_LISTS)
    missing = {
        table: inputs.layout(table) for table in tables if not warehouse.holds(table)
    }
    if missing:
        warehouse.adopt(missing)
    return warehouse


def publish(inputs: Inputs, root: str | None, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a derived table in the target warehouse with ``df``, and read it back."""
    warehouse = open_target(inputs, root)
    warehouse.commit(replace(table, df))
    return warehouse.read(table)


def insert_if_absent(warehouse: Warehouse, table: Table, df: DataFrame) -> TableChange:
    """Append the rows (one per key) whose key is not in the table. Existing rows never change."""
    return append(table, filter_new_rows(df, warehouse.read(table), table.key))


def filter_new_keys(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Return the rows of the batch ``df`` whose key is not in the table. Reads ``df`` twice.

    The table is filtered during the scan, so it shuffles roughly as many rows as the batch has.
    """
    key_cols = (F.col(name).cast(table.columns[name]) for name in table.key)
    return filter_new_rows(
        df, warehouse.read(table).where(approx_key_filter(df, *key_cols)), table.key
    )


def filter_new_events(
    warehouse: Warehouse, table: Table, events: DataFrame, time_col: str
) -> DataFrame:
    """Return the distinct ``events`` not yet in a log table partitioned by ``time_col``.

    Only the partitions that the events fall into are read, regardless of table size, and only rows
    with the same entity and day as an event are shuffled. The entity is the first key column.
    Duplicates on either side are combined map-side, before any shuffle. Reads ``events`` twice.
    """
    events = table.conform(events)
    entity_col = table.key[0]
    day = truncate_to_day(F.col(time_col))
    event_days = materialize(
        events.groupBy(entity_col, day.alias("day")).agg(
            F.min(time_col).alias(time_col)
        )
    )
    existing = warehouse.read(table, collect_partitions(table, event_days))
    if entity_col == "listener_id":
        existing = existing.where(Listeners.of(event_days).condition)
    existing = existing.where(approx_key_filter(event_days, entity_col, day))
    grouped = union_by_name(
        [events, existing.withColumn("is_logged", F.lit(True))]
    ).groupBy(*table.columns)
    return (
        grouped.agg(F.count("is_logged").alias("copies"))
        .where("copies = 0")
        .drop("copies")
    )


def quarantine(warehouse: Warehouse, rejected_dfs: Iterable[DataFrame]) -> TableChange:
    """Append rejected records from any number of feeds to the quarantine table."""
    rejected = union_by_name(rejected_dfs)
    if warehouse.layout(QUARANTINE):
        # Compare keys first so that a rerun does not shuffle payloads that are already stored.
        new_keys = materialize(
            filter_new_keys(warehouse, QUARANTINE, rejected.select(*QUARANTINE.key))
        )
        rejected = rejected.where(approx_key_filter(new_keys, "feed", "response_id"))
        return append(
            QUARANTINE, rejected.join(new_keys, list(QUARANTINE.key), "left_semi")
        )
    return append(QUARANTINE, rejected)


def append_plays(
    warehouse: Warehouse, polls: DataFrame, zone: str = LISTENING_ZONE
) -> TableChange:
    """Append plays from parsed, overlapping polls that are not in the play log, regardless of age.

    Plays are deduplicated on local time, to the second. Two plays of a track therefore count as one
    if they fall in the same second, or exactly an hour apart in the hour repeated when DST ends.
    """
    plays = flatten(polls, PLAY_FEED)
    local_plays = plays.withColumn("played_at", utc_to_local(F.col("played_utc"), zone))
    new_plays = filter_new_events(warehouse, PLAYS, local_plays, "played_at")
    return append(PLAYS, new_plays, spread_by="listener_id")


def partition_by_owner(top_lists: DataFrame) -> DataFrame:
    """Partition parsed top lists so that deduplication and stale filtering share one shuffle."""
    return colocate(top_lists, LIST_KEY, rows_per_task=ROWS_PER_SORT // LIST_LENGTH)


def flag_stale_lists(
    warehouse: Warehouse, top_lists: DataFrame, listeners: Listeners
) -> DataFrame:
    """Add ``is_stale``, true for lists at or before the watermark of their listener and range.

    Merging a stale list would invert validity intervals, so only a backfill can load it.
    """
    history = warehouse.read(RANKINGS).withColumnRenamed("valid_from", "applied_until")
    watermarks = _get_latest_watermarks(
        warehouse.read(APPLIED_LISTS), history, among=listeners
    )
    is_stale = F.coalesce(F.col("fetched_at") <= F.col("applied_until"), F.lit(False))
    joined = join_skewed_aggregate(top_lists, watermarks, LIST_KEY, "left")
    return joined.select(*top_lists.columns, is_stale.alias("is_stale"))


def filter_fresh_lists(
    warehouse: Warehouse, top_lists: DataFrame, listeners: Listeners | None = None
) -> DataFrame:
    """Return the parsed top lists that are not stale."""
    flagged = flag_stale_lists(warehouse, top_lists, listeners or Listeners.everyone())
    return flagged.where(~F.col("is_stale")).drop("is_stale")


def to_staging_rows(top_lists: DataFrame) -> DataFrame:
    """Flatten parsed top lists into rows of the staging table."""
    return RANKING_STAGE.conform(
        add_validity_columns(flatten(top_lists, TOP_LIST_FEED))
    )


def merge_staged(
    warehouse: Warehouse,
    staged: DataFrame,
    top_lists: DataFrame,
    reentry: ReentryPolicy = ReentryPolicy.DROP,
    listeners: Listeners | None = None,
) -> list[TableChange]:
    """Build validity intervals from the ``staged`` rows of ``top_lists`` and merge into history.

    Unless the data is skewed by listener, staged and stored rows are shuffled just once, by
    listener, and then merged and written by the same task.
    """
    history = _read_history(warehouse, listeners or Listeners.everyone())
    listener_ids = union_by_name(df.select("listener_id") for df in (history, staged))
    if num_partitions := balanced_partition_count(
        listener_ids, ["listener_id"], ROWS_PER_SORT
    ):
        intervals = build_validity_intervals(
            staged.repartition(num_partitions, "listener_id")
        )
    else:
        intervals = materialize(build_validity_intervals(colocate(staged, LIST_KEY)))
    return merge_rankings(
        warehouse, intervals, top_lists, reentry, listeners, num_partitions
    )


def merge_rankings(
    warehouse: Warehouse,
    intervals: DataFrame,
    top_lists: DataFrame,
    reentry: ReentryPolicy = ReentryPolicy.DROP,
    listeners: Listeners | None = None,
    num_partitions: int | None = None,
) -> list[TableChange]:
    """Close and open history rows for ``intervals``, and mark their ``top_lists`` as applied.

    If the lists' ``listeners`` are given, only their rows are merged and their buckets rewritten.
    Intervals already in ``num_partitions`` partitions by listener are not shuffled again.
    """
    listeners = listeners or Listeners.everyone()
    history = _read_history(warehouse, listeners)
    if num_partitions:
        history = history.repartition(num_partitions, "listener_id")
    merged = merge_changes(
        history, intervals, reentry, whole_slots=bool(num_partitions)
    )
    rankings_change = warehouse.rewrite(
        RANKINGS, listeners.partitions(["current"]), listeners.condition, merged
    )
    stored_watermarks = warehouse.read(APPLIED_LISTS).where(listeners.condition)
    return [
        # Partitions and buckets use the same hash, so each task writes only one or two buckets.
        dataclasses.replace(rankings_change, is_clustered=bool(num_partitions)),
        append(
            APPLIED_LISTS,
            filter_new_rows(
                build_watermarks(top_lists), stored_watermarks, APPLIED_LISTS.key
            ),
        ),
    ]


def _read_history(warehouse: Warehouse, listeners: Listeners) -> DataFrame:
    partitions = [*listeners.partitions(["current"]), CLOSED_PARTITION]
    return warehouse.read(RANKINGS, partitions).where(listeners.condition)


def build_watermarks(top_lists: DataFrame) -> DataFrame:
    """Build watermarks that record ``top_lists`` as applied, including empty and unchanged ones."""
    watermarks = top_lists.withColumnRenamed("fetched_at", "applied_until")
    return _get_latest_watermarks(watermarks, among=Listeners.everyone())


def _get_latest_watermarks(*watermarks: DataFrame, among: Listeners) -> DataFrame:
    combined = union_by_name(
        df.select(*APPLIED_LISTS.columns) for df in watermarks
    ).where(among.condition)
    return combined.groupBy(*LIST_KEY).agg(
        F.max("applied_until").alias("applied_until")
    )
