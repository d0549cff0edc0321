"""Dictionary-encode long keys as integers, for jobs that shuffle each key many times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.balance import salted_left_join
from playledger.operators.sequences import with_offsets
from playledger.runtime import materialize


def count_keys(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of ``column`` as ``key``, with its row count as ``uses``."""
    return materialize(
        df.groupBy(F.col(column).alias("key")).agg(F.count("*").alias("uses"))
    )


def build_key_index(keys: DataFrame, *order_by: str) -> DataFrame:
    """Assign each non-null ``key`` a zero-based ``number``, ordered by ``order_by``, then key."""
    indexed = with_offsets(
        keys.where("key IS NOT NULL"), [*order_by, "key"], number=F.lit(1)
    )
    return materialize(indexed.withColumn("number", F.col("number").cast("int")))


def encode_keys(df: DataFrame, column: str, key_index: DataFrame) -> DataFrame:
    """Replace each key in ``column`` with its number in ``key_index``, dropping unmatched rows."""
    lookup = key_index.select(
        F.col("key").alias(column), F.col("number").alias("_number")
    )
    joined = salted_left_join(df, lookup.hint("shuffle_hash"), [column])
    matched = joined.where(F.col("_number").isNotNull())
    return matched.withColumn(column, F.col("_number")).select(*df.columns)
