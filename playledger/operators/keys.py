"""Key-based helpers for loads: distinct keys, deduplication, lookups and key validation."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.runtime import materialize

# Maximum number of key rows to broadcast: about 30 MB.
MAX_BROADCAST_ROWS = 500_000

# Number of hash buckets used to broadcast a key set of arbitrary size.
HASH_BUCKETS = 1 << 21


class KeyViolation(ValueError):
    """Raised when a key is null or duplicated."""


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(key_col).dropna().distinct()


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a 1-based row number in column ``place``.

    Spark also applies the row-number filter before the shuffle, so each input partition emits at
    most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(place, row_number).where(F.col(place) <= limit)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Nulls are not filled from later rows."""
    return top_per_group(df, key_cols, order_by, 1, place="_place").drop("_place")


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in ``stored``, for an insert that skips conflicts."""
    return incoming.join(stored, list(key_cols), "left_anti").select(*incoming.columns)


def flag_matches(
    df: DataFrame, lookup: DataFrame, key_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Left join ``lookup``, whose keys must be unique, and flag matched rows in ``flag_col``."""
    joined = df.join(lookup.withColumn(flag_col, F.lit(True)), list(key_cols), "left")
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the limit."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def approx_key_filter(df: DataFrame, *key_cols: Column | str) -> Column:
    """Build a predicate that matches every key in ``df``, with some false positives.

    It filters a large table without shuffling it. Only hash bucket IDs are broadcast, so ``df`` may
    be any size; the false positive rate grows with the number of occupied buckets.
    """
    bucket = F.xxhash64(*key_cols).bitwiseAND(HASH_BUCKETS - 1)
    return bucket.isin(F.broadcast(df.select(bucket).distinct()))


def deduplicate_wide_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by key. Intended for wide rows that are cheap to rescan and rarely duplicated.

    Keys are counted first, so only potential duplicates are shuffled with all their columns.
    """
    maybe_duplicate = approx_key_filter(
        materialize(df.groupBy(*key_cols).count().where("count > 1")), *key_cols
    )
    return union_by_name(
        [
            df.where(~maybe_duplicate),
            df.where(maybe_duplicate).dropDuplicates(list(key_cols)),
        ]
    )


def join_skewed_aggregate(
    df: DataFrame, aggregate: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with a potentially skewed key to an aggregate over the same key.

    Adaptive query execution splits a skewed key across tasks only if both join sides come directly
    from a shuffle. The aggregate is already partitioned by its key, which would prevent that, so it
    is rebalanced first.
    """
    return df.join(aggregate.hint("rebalance"), list(key_cols), how)


def require_unique_key(df: DataFrame, key_cols: Sequence[str], table_name: str) -> None:
    """Raise ``KeyViolation``, with an example, if any key in ``df`` is null or duplicated."""
    has_null = reduce(or_, (F.col(column).isNull() for column in key_cols))
    violation = (
        df.groupBy(*key_cols).count().where(has_null | (F.col("count") > 1)).first()
    )
    if violation:
        raise KeyViolation(
            f"{table_name} has a null or repeated key: {violation.asDict()}"
        )
