"""Ordered computations over groups that are too large for one task.

A window partitioned by listener sends all of a listener's rows to one task. These operators also
partition by a *slice* of the sort order, such as the day, and exchange only one or two rows per
slice between slices. A slice expression must be non-decreasing in the sort order.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playledger.functions.constants import typed_literal
from playledger.functions.times import epoch_seconds
from playledger.operators.balance import is_balanced
from playledger.runtime import materialize


def rows_before(group: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_previous(
    df: DataFrame,
    name: str,
    value: str,
    *,
    group: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
) -> DataFrame:
    """Add the previous row's ``value`` as ``name``, or null for the first row of a group.

    ``value`` must not contain nulls.
    """
    slice_window = Window.partitionBy(*group, "_slice").orderBy(*order)
    previous = F.lag(value).over(slice_window)
    is_interior = previous.isNotNull() & F.lead(F.lit(True), default=False).over(
        slice_window
    )
    # Each slice's first and last rows share the null _lane partition; interior rows are resolved.
    lagged = df.withColumn("_slice", slice_by).withColumns(
        {name: previous, "_lane": F.when(is_interior, F.col("_slice"))}
    )
    boundary_window = Window.partitionBy(*group, "_lane").orderBy(*order)
    resolved = F.coalesce(name, F.lag(value).over(boundary_window))
    return lagged.withColumn(name, resolved).drop("_slice", "_lane")


def with_preceding_max(
    df: DataFrame,
    name: str,
    value: Column | str,
    *,
    group: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows as ``name``. Reads ``df`` twice."""
    return _with_running_aggregate(
        df, name, value, group, order, slice_by, F.max, F.greatest
    )


def with_preceding_sum(
    df: DataFrame,
    name: str,
    value: Column | str,
    *,
    group: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows as ``name``. Reads ``df`` twice."""

    def add(left: Column, right: Column) -> Column:
        return F.zeroifnull(left) + F.zeroifnull(right)

    return _with_running_aggregate(df, name, value, group, order, slice_by, F.sum, add)


def _with_running_aggregate(
    df: DataFrame,
    name: str,
    value: Column | str,
    group: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    if is_balanced(df, group):
        preceding = aggregate(value).over(rows_before(group, order))
        return df.withColumn(name, combine(F.lit(None), preceding))

    sliced = df.withColumn("_slice", slice_by)
    slice_key = [*group, "_slice"]
    preceding_slices = aggregate("_summary").over(rows_before(group, ["_slice"]))
    slice_prefixes = (
        sliced.groupBy(*slice_key)
        .agg(aggregate(value).alias("_summary"))
        .select(*slice_key, preceding_slices.alias("_carried"))
    )
    within_slice = aggregate(value).over(rows_before(slice_key, order))
    running = combine(F.col("_carried"), within_slice)
    return sliced.join(slice_prefixes, slice_key).select(
        *df.columns, running.alias(name)
    )


def with_lookahead_slices(df: DataFrame, time: str, reach_seconds: int) -> DataFrame:
    """Add a time ``slice`` that groups each row with all rows up to ``reach_seconds`` after it.

    Rows near the start of a slice are replicated to the previous slice, with ``is_copy`` set. A
    slice is about eight times the lookahead, so about one row in eight is replicated.
    """
    slice_seconds = 8 * (reach_seconds + 1)
    timestamp = epoch_seconds(F.col(time))
    own_slice = F.floor(timestamp / slice_seconds)
    slices = F.sequence(
        F.floor((timestamp - reach_seconds - 1) / slice_seconds), own_slice
    )
    return df.withColumn("slice", F.explode(slices)).withColumn(
        "is_copy", F.col("slice") != own_slice
    )


def join_asof_forward(
    left: DataFrame,
    right: DataFrame,
    *,
    key: Sequence[str],
    time: str,
    tiebreak: Sequence[str],
    reach_seconds: int,
) -> DataFrame:
    """Forward as-of join: add the match as a ``partner`` struct, or null, to each ``left`` row.

    The match is the first row of ``right``, by ``time`` and then ``tiebreak``, that has the same
    key and comes 0 to ``reach_seconds`` later. Both sides are sorted together and scanned once, so
    a key that is hot on both sides does not cause a join explosion.
    """
    candidates = right.select(*key, time, F.struct("*").alias("partner"))
    combined = left.unionByName(candidates, allowMissingColumns=True)
    # At equal times, left rows (null partner) sort last so their frame includes every candidate.
    reverse_window = (
        Window.partitionBy(*key, "slice")
        .orderBy(
            F.desc(time), *(F.desc_nulls_last(f"partner.{name}") for name in tiebreak)
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    max_time = F.col(time) + F.make_dt_interval(secs=F.lit(reach_seconds))
    valid_match = F.when(F.col("_nearest")[time] <= max_time, F.col("_nearest"))
    return (
        with_lookahead_slices(combined, time, reach_seconds)
        .withColumn(
            "_nearest", F.last("partner", ignorenulls=True).over(reverse_window)
        )
        .where(F.col("partner").isNull() & ~F.col("is_copy"))
        .select(*left.columns, valid_match.alias("partner"))
    )


def gap_bucket(position: Column, max_gap: int) -> Column:
    """Bucket integer positions so that those sharing a ``cell`` are at most ``max_gap`` apart."""
    return F.floor(position / (max_gap + 1)).alias("cell")


def with_island_number(
    buckets: DataFrame,
    name: str,
    *,
    group: Sequence[str],
    low: Column,
    high: Column,
    max_gap: int,
) -> DataFrame:
    """Gaps and islands: number islands from 1, starting a new one at each gap over ``max_gap``.

    ``buckets`` has one row per group and ``gap_bucket`` value, covering ``low`` to ``high``. All
    rows in a bucket belong to the same island, so they can be pre-aggregated before this window.
    """
    previous_high = F.max(high).over(rows_before(group, ["cell"]))
    starts_island = previous_high.isNull() | (low - previous_high > max_gap)
    island_number = F.count_if(name).over(Window.partitionBy(*group).orderBy("cell"))
    return buckets.withColumn(name, starts_island).withColumn(name, island_number)


def with_offsets(
    df: DataFrame, order: Sequence[Column | str], **sizes: Column
) -> DataFrame:
    """Add one column per keyword with the exclusive prefix sum of that size over the whole table.

    A size of 1 gives zero-based row numbers. The table is range-partitioned by ``order``, and only
    the partition totals are collected to the driver.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranges)
    sums = ranged.groupBy("_range").agg(
        *(F.sum(size).alias(name) for name, size in sizes.items())
    )
    totals = {row["_range"]: row for row in sums.collect()}
    offsets = {}
    for name, size in sizes.items():
        subtotals = (
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        )
        start = typed_literal(list(accumulate(subtotals, initial=0)), "array<bigint>")[
            F.col("_range")
        ]
        offsets[name] = start + F.zeroifnull(
            F.sum(size).over(rows_before(["_range"], order))
        )
    return ranged.withColumns(offsets).drop("_range")
