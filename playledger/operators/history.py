"""SCD Type 2 history: one row per interval ``[from, to)`` during which a key held a value.

Any number of snapshots can be merged in one pass, with the same result as merging them
sequentially. For rankings, the key is a listener, time range and rank, and the value is the track
at that rank.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.times import OPEN_END, truncate_to_day, timestamp_ntz_literal
from playledger.operators.keys import filter_new_rows, first_per_key, union_by_name
from playledger.operators.sequences import with_preceding_sum
from playledger.tables import SLOT_KEY

# The order in which staged rows take effect.
SNAPSHOT_ORDER = ("valid_from", "response_id")


class ReentryPolicy(str, Enum):
    """How to handle a key reverting to a value it held before.

    ``DROP`` keeps one row per key and value: the recurring value closes its predecessor but is not
    inserted, leaving the key without a current row. ``REOPEN`` stores every interval.
    """

    DROP = "drop"
    REOPEN = "reopen"


def add_validity_columns(
    entries: DataFrame, observed_at_col: str = "fetched_at"
) -> DataFrame:
    """Stage entries as current, open-ended rows that are valid from their observation time."""
    with_valid_from = entries.withColumn("valid_from", F.col(observed_at_col))
    return with_valid_from.withColumns(
        {"is_current": F.lit(True), "valid_to": timestamp_ntz_literal(OPEN_END)}
    )


def build_validity_intervals(
    staged: DataFrame, key_cols: Sequence[str] = SLOT_KEY, value_col: str = "track_id"
) -> DataFrame:
    """Collapse each key's consecutive staged rows with the same value into validity intervals.

    Each interval ends where the next begins, and the last is current. ``previous`` is the preceding
    interval's value, or null for the first. A key missing from a snapshot keeps its interval open.

    To avoid sending all of a key's rows to one task, intervals are first built per day. Only each
    day's first and last intervals are then shuffled together, to merge those that span midnight.
    """
    is_change = ~F.col(value_col).eqNullSafe(F.col("previous"))
    daily_window = Window.partitionBy(*key_cols, "day").orderBy(*SNAPSHOT_ORDER)
    is_interior = F.col("previous").isNotNull() & F.col("ends_at").isNotNull()
    daily_intervals = (
        staged.select(
            *key_cols,
            value_col,
            *SNAPSHOT_ORDER,
            truncate_to_day(F.col("valid_from")).alias("day"),
        )
        .withColumn("previous", F.lag(value_col).over(daily_window))
        .where(is_change)
        .withColumn("ends_at", F.lead("valid_from").over(daily_window))
        .withColumn("lane", F.when(is_interior, F.col("day")))
    )
    cross_day_window = Window.partitionBy(*key_cols, "lane").orderBy(*SNAPSHOT_ORDER)
    # A day's first row may just extend the previous interval. The next change is then at its end.
    changes_at = F.when(is_change, F.col("valid_from")).otherwise(F.col("ends_at"))
    merged_intervals = (
        daily_intervals.withColumn(
            "previous", F.coalesce("previous", F.lag(value_col).over(cross_day_window))
        )
        .withColumn("changes_at", changes_at)
        .where(F.col("changes_at").isNotNull())
        .withColumn(
            "ends_at",
            F.coalesce("ends_at", F.lead("changes_at").over(cross_day_window)),
        )
        .where(is_change)
    )
    return merged_intervals.select(
        *key_cols,
        value_col,
        "previous",
        *SNAPSHOT_ORDER,
        F.col("ends_at").isNull().alias("is_current"),
        F.coalesce("ends_at", timestamp_ntz_literal(OPEN_END)).alias("valid_to"),
    )


def snapshot_to_intervals(
    snapshot: DataFrame, value_col: str = "track_id"
) -> DataFrame:
    """Shuffle-free equivalent of ``build_validity_intervals`` for one staged row per key."""
    return snapshot.withColumn(
        "previous", F.lit(None).cast(snapshot.schema[value_col].dataType)
    )


def close_superseded_rows(
    current: DataFrame,
    intervals: DataFrame,
    key_cols: Sequence[str] = SLOT_KEY,
    value_col: str = "track_id",
) -> DataFrame:
    """Return the stored current rows, closing each at its key's first value change, if any."""
    first_intervals = intervals.where(F.col("previous").isNull()).select(
        *key_cols,
        F.struct(value_col, "valid_from", "valid_to", "is_current").alias("stay"),
    )
    closed_at = _replacement_time(F.col(value_col), F.col("stay"), value_col)
    return (
        current.join(first_intervals, list(key_cols), "left")
        .withColumn("is_current", closed_at.isNull())
        .withColumn("valid_to", F.coalesce(closed_at, "valid_to"))
        .select(*current.columns)
    )


def _replacement_time(
    stored_value: Column, first_interval: Column, value_col: str
) -> Column:
    replaced_at_start = F.when(
        first_interval[value_col] != stored_value, first_interval["valid_from"]
    )
    return replaced_at_start.when(
        ~first_interval["is_current"], first_interval["valid_to"]
    )


def build_new_versions(
    history: DataFrame,
    intervals: DataFrame,
    reentry: ReentryPolicy = ReentryPolicy.DROP,
    key_cols: Sequence[str] = SLOT_KEY,
    value_col: str = "track_id",
) -> DataFrame:
    """Return the intervals to insert into ``history`` as new rows."""
    join_key = [*key_cols, value_col]
    if ReentryPolicy(reentry) is ReentryPolicy.DROP:
        new_rows = filter_new_rows(
            first_per_key(intervals, join_key, SNAPSHOT_ORDER), history, join_key
        )
    else:
        # Only a key's first interval can be a continuation of a stored row.
        current = history.where("is_current").withColumn("is_first", F.lit(True))
        flagged = intervals.withColumn("is_first", F.col("previous").isNull())
        new_rows = filter_new_rows(flagged, current, [*join_key, "is_first"])
    return new_rows.select(*history.columns)


def merge_changes(
    history: DataFrame,
    intervals: DataFrame,
    reentry: ReentryPolicy = ReentryPolicy.DROP,
    key_cols: Sequence[str] = SLOT_KEY,
    value_col: str = "track_id",
    whole_slots: bool = False,
) -> DataFrame:
    """Merge ``intervals`` into ``history`` and return the rows that replace its current rows.

    The result contains the previously current rows, closed if superseded, and the new versions.
    Rows that were already closed never change and are omitted. Scans ``intervals`` twice unless
    ``whole_slots`` indicates that both DataFrames are co-partitioned by key, in which case they are
    merged within each partition.
    """
    if whole_slots:
        return _merge_in_single_sort(
            history, intervals, ReentryPolicy(reentry), key_cols, value_col
        )
    updated = close_superseded_rows(
        history.where("is_current"), intervals, key_cols, value_col
    )
    return updated.unionByName(
        build_new_versions(history, intervals, reentry, key_cols, value_col)
    )


def _merge_in_single_sort(
    history: DataFrame,
    intervals: DataFrame,
    reentry: ReentryPolicy,
    key_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Combine ``close_superseded_rows`` and ``build_new_versions`` in one sort by key and value."""
    is_stored = F.col("is_stored")
    is_current = F.col("is_current")
    is_first = F.col("is_first")
    if reentry is ReentryPolicy.DROP:
        stored, is_duplicate = history, F.col("recurs")
    else:
        stored = history.where(is_current)
        is_duplicate = F.col("recurs") & is_first
    incoming = intervals.select(
        *history.columns, "response_id", F.isnull("previous").alias("is_first")
    )
    value_window = Window.partitionBy(*key_cols).orderBy(
        value_col, is_stored.desc(), *SNAPSHOT_ORDER
    )
    unbounded_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_interval = F.when(
        is_first, F.struct(value_col, "valid_from", "valid_to", is_current)
    )
    window_exprs = {
        "stay": F.first(first_interval, ignorenulls=True).over(unbounded_window),
        "recurs": F.coalesce(
            F.lag(value_col).over(value_window) == F.col(value_col), F.lit(False)
        ),
    }
    closed_at = F.when(
        is_stored, _replacement_time(F.col(value_col), F.col("stay"), value_col)
    )
    return (
        union_by_name([stored, incoming])
        .withColumn("is_stored", is_first.isNull())
        .withColumns(window_exprs)
        .where(F.when(is_stored, is_current).otherwise(~is_duplicate))
        .withColumn("is_current", is_current & closed_at.isNull())
        .withColumn("valid_to", F.coalesce(closed_at, "valid_to"))
        .select(*history.columns)
    )


def with_version(intervals: DataFrame, key_cols: Sequence[str] = SLOT_KEY) -> DataFrame:
    """Add a 1-based ``version`` number to each key's intervals. Scans ``intervals`` twice."""
    day = truncate_to_day(F.col("valid_from"))
    numbered = with_preceding_sum(
        intervals,
        "version",
        F.lit(1),
        group=key_cols,
        order=SNAPSHOT_ORDER,
        slice_by=day,
    )
    return numbered.withColumn("version", (F.col("version") + 1).cast("int"))
