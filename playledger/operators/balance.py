"""Skew detection, and skew-aware partitioning and joins.

The jobs avoid collecting a whole group in one task, at the cost of extra shuffles. When no
oversized group is detected, a single shuffle on the group key can serve all their steps.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.constants import map_literal
from playledger.operators.keys import broadcast_if_small, union_by_name
from playledger.runtime import (
    ROWS_PER_SORT,
    ROWS_PER_TASK,
    get_max_partitions,
    materialize,
    choose_partition_count,
)

# A partition is skewed if its row count exceeds this multiple of the mean.
TOLERATED_EXCESS = 2

# With fewer partitions, even one holding a third of all rows would not be detected as skewed.
_MIN_PARTITIONS = 8

# Approximate number of rows a task gets from each side of a per-key cross join.
BLOCK_ROWS = 1000

# Columns that identify a pair of left and right blocks.
BLOCK_COLUMNS = ("_left_block", "_right_block")


@dataclass(frozen=True)
class _SkewProfile:
    """The skew of a shuffle into ``width`` partitions.

    ``shares`` maps each skewed partition id to its size as a multiple of the mean, rounded up.
    """

    width: int
    shares: dict[int, int]


def _measure_skew(
    df: DataFrame, key: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> _SkewProfile:
    def next_power_of_two(minimum: int) -> int:
        return 2 ** math.ceil(math.log2(max(minimum, _MIN_PARTITIONS)))

    # The partition count depends on the row count, so count finer buckets and then roll them up.
    num_buckets = next_power_of_two(get_max_partitions(df.sparkSession))
    bucket_counts = df.groupBy(F.pmod(F.hash(*key), num_buckets)).count().collect()
    total = sum(count for _, count in bucket_counts)
    num_partitions = min(
        num_buckets,
        next_power_of_two(
            choose_partition_count(df.sparkSession, total, rows_per_task)
        ),
    )
    size_ratios = Counter()
    for bucket, count in bucket_counts:
        size_ratios[bucket % num_partitions] += count * num_partitions / total
    skewed = (
        partition_id
        for partition_id, ratio in size_ratios.items()
        if ratio > TOLERATED_EXCESS
    )
    return _SkewProfile(
        num_partitions,
        {partition_id: math.ceil(size_ratios[partition_id]) for partition_id in skewed},
    )


def is_balanced(df: DataFrame, group: Sequence[str]) -> bool:
    """Return whether a shuffle by ``group`` would be free of skew. Scans only those columns."""
    return not _measure_skew(df, group).shares


def balanced_partition_count(
    df: DataFrame, group: Sequence[str], rows_per_task: int
) -> int | None:
    """Return a power-of-two partition count for a shuffle by ``group``, or ``None`` if skewed."""
    skew = _measure_skew(df, group, rows_per_task)
    return None if skew.shares else skew.width


def colocate(
    df: DataFrame,
    group: Sequence[str],
    like: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repartition by ``group`` unless it is skewed, so finer groupings need no further shuffle.

    If ``df`` is expensive to compute twice, pass ``like`` as a proxy to measure skew on.
    """
    num_partitions = balanced_partition_count(
        df if like is None else like, group, rows_per_task
    )
    return df.repartition(num_partitions, *group) if num_partitions else df


def colocate_with_salt(
    df: DataFrame, group: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Repartition by ``group`` and a new salt, ``lane``, splitting skewed data on ``salt_cols``.

    Wide rows that are similar within a group compress well when they are shuffled together.
    """
    skew = _measure_skew(df, group, ROWS_PER_SORT)
    salted = df.withColumn("lane", F.pmod(F.hash(*salt_cols), _lanes(skew, group)))
    return salted.repartition(skew.width, *group, "lane")


def _lanes(skew: _SkewProfile, key: Sequence[str]) -> Column:
    partition_id = F.pmod(F.hash(*key), skew.width)
    return F.coalesce(map_literal(skew.shares, "int")[partition_id], F.lit(1))


def salted_left_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Left-join on ``key``, salting skewed ``left`` partitions and replicating ``right`` per salt.

    Adaptive query execution detects skew by compressed size, so it misses a hot key whose rows are
    exact duplicates. This function counts the rows of ``left`` (or ``like``) instead. Duplicates
    differ only in their input partition, so the salt is derived from the partition id.
    """
    skew = _measure_skew(left if like is None else like, key)
    if not skew.shares:
        return left.join(right, list(key), "left")
    num_salts = _lanes(skew, key)
    salted = left.withColumn("_lane", F.spark_partition_id() % num_salts)
    replicated = right.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*key, "_lane"], "left").drop("_lane")


def partition_into_blocks(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_rows: int,
    right_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Repartition two deduplicated DataFrames by ``key`` and ``BLOCK_COLUMNS``. Reads both twice.

    The rows of a hot key are split into blocks on each side, and each block is replicated once per
    block of the other side. Every left-right pair of rows with the same key then appears in exactly
    one group of bounded size.
    """
    tagged_keys = union_by_name(
        df.select(*key, F.lit(1).alias(name))
        for df, name in zip((left, right), BLOCK_COLUMNS, strict=True)
    )
    block_counts = (
        F.ceil(F.count(name) / block_size).cast("int").alias(name)
        for name, block_size in zip(BLOCK_COLUMNS, (left_rows, right_rows), strict=True)
    )
    is_hot_key = (F.least(*BLOCK_COLUMNS) > 0) & (F.greatest(*BLOCK_COLUMNS) > 1)
    hot_keys = materialize(
        tagged_keys.groupBy(*key).agg(*block_counts).where(is_hot_key)
    )
    num_hot_keys = hot_keys.count()

    def assign_blocks(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        blocked = df.withColumns(dict.fromkeys(BLOCK_COLUMNS, F.lit(0)))
        if num_hot_keys:
            blocked = (
                df.join(broadcast_if_small(hot_keys, num_hot_keys), list(key), "left")
                .fillna(1, list(BLOCK_COLUMNS))
                .withColumn(
                    block_col, F.pmod(F.xxhash64(*df.columns), block_col).cast("int")
                )
                .withColumn(
                    other_block_col,
                    F.explode(F.sequence(F.lit(0), F.col(other_block_col) - 1)),
                )
            )
        return blocked.repartition(
            get_max_partitions(df.sparkSession), *key, *BLOCK_COLUMNS
        )

    return assign_blocks(left, *BLOCK_COLUMNS), assign_blocks(
        right, *reversed(BLOCK_COLUMNS)
    )


def blocked_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_rows: int = BLOCK_ROWS,
    right_rows: int | None = None,
) -> DataFrame:
    """Inner-join on a key that may be skewed on both sides, using ``partition_into_blocks``."""
    left, right = partition_into_blocks(
        left, right, key, left_rows, right_rows or left_rows
    )
    return left.join(right, [*key, *BLOCK_COLUMNS]).drop(*BLOCK_COLUMNS)
