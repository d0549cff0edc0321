"""Set similarity self-join using prefix filtering followed by verification.

With elements ordered by ascending frequency, two sets with enough overlap must share elements in
their prefixes. See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Very common elements sort last, so they only generate candidates among sets with few other elements.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.balance import BLOCK_ROWS, blocked_join
from playledger.operators.keys import join_skewed_aggregate, union_by_name
from playledger.operators.sequences import with_preceding_sum
from playledger.runtime import materialize

# The prefix length and the required prefix matches both grow by one per this many set elements.
_ELEMENTS_PER_PREFIX_MATCH = 12

# Tolerance applied to bounds, well above floating-point rounding error.
_EPSILON = 1e-6


def find_similar_sets(
    members: DataFrame, threshold: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find owner pairs ``a < b`` whose sets have Jaccard ``similarity`` of at least ``threshold``.

    ``members`` has ``owner`` and ``element`` columns. No pair is missed, and ``shared`` is exact.
    Identical sets are deduplicated before the search, and no set is collected into a single row.
    """
    members = materialize(members.select("owner", "element").distinct())
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "element")) for seed in range(2))
    )
    sets = members.groupBy("owner").agg(
        F.count("*").alias("size"), fingerprint.alias("print")
    )
    canonical = sets.groupBy("print", "size").agg(F.min("owner").alias("leader"))
    owners = materialize(
        join_skewed_aggregate(sets, canonical, ["print", "size"]).drop("print")
    )
    distinct_sets = owners.where(F.col("owner") == F.col("leader")).drop("leader")

    ordered = _order_by_frequency(members.join(distinct_sets, "owner"))
    similar_pairs = _verify_pairs(
        _generate_candidate_pairs(ordered, threshold, block_rows), members, threshold
    )
    for side in ("a", "b"):
        owner_lookup = owners.select(F.col("leader").alias(side), "owner")
        expanded = similar_pairs.join(owner_lookup, side).drop(side)
        similar_pairs = expanded.withColumnRenamed("owner", side)

    left = owners.selectExpr("leader", "owner AS a", "size AS shared")
    same_set = blocked_join(
        left, owners.selectExpr("leader", "owner AS b"), ["leader"], block_rows
    )
    identical_pairs = same_set.where("a < b").withColumn("similarity", F.lit(1.0))
    return union_by_name([similar_pairs, identical_pairs]).select(
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        "shared",
        "similarity",
    )


def _order_by_frequency(elements: DataFrame) -> DataFrame:
    """Rank each set's elements rarest first and add ``left``, the inclusive suffix length."""
    frequencies = elements.groupBy("element").agg(F.count("*").alias("holders"))
    ranked = with_preceding_sum(
        materialize(join_skewed_aggregate(elements, frequencies, ["element"])),
        "before",
        F.lit(1),
        group=["owner"],
        order=["holders", "element"],
        slice_by=F.col("holders"),
    )
    return materialize(
        ranked.selectExpr("owner", "element", "size", "size - before AS left")
    )


def _generate_candidate_pairs(
    ordered: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return pairs of a smaller set ``a`` and a larger set ``b`` with enough prefix overlap.

    If two sets share at least n elements, the suffix starting at their (i + 1)-th shared element
    has at least n - i elements in each set. A pair can therefore be required to have several
    prefix matches rather than just one.
    """

    def min_overlap(total_size: Column) -> Column:
        return F.ceil(threshold / (1 + threshold) * total_size - _EPSILON)

    def extra_matches(size: Column) -> Column:
        return F.floor(size / _ELEMENTS_PER_PREFIX_MATCH)

    def get_prefixes(name: str, size_ratio: float) -> DataFrame:
        size = F.col("size")
        df = ordered.where(
            F.col("left") >= min_overlap((1 + size_ratio) * size) - extra_matches(size)
        )
        return df.toDF(name, "element", f"size_{name}", f"left_{name}")

    size_a, size_b = F.col("size_a"), F.col("size_b")
    is_ordered = (size_a < size_b) | (size_a == size_b) & (F.col("a") < F.col("b"))
    return (
        blocked_join(
            get_prefixes("a", 1), get_prefixes("b", threshold), ["element"], block_rows
        )
        .where(is_ordered & (size_a >= min_overlap(size_a + size_b)))
        .where(
            F.least("left_a", "left_b")
            >= min_overlap(size_a + size_b) - extra_matches(size_a)
        )
        .groupBy("a", "b", size_a, size_b)
        .count()
        .where(
            F.col("count")
            >= F.least(min_overlap(size_a + size_b), extra_matches(size_a) + 1)
        )
    )


def _verify_pairs(pairs: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Compute each candidate pair's exact overlap and keep those that meet the threshold."""
    shared = F.col("shared")
    similarity = shared / (F.col("size_a") + F.col("size_b") - shared)
    return (
        pairs.join(members.withColumnRenamed("owner", "a"), "a")
        .join(members.withColumnRenamed("owner", "b"), ["b", "element"], "left_semi")
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
        .select("a", "b", shared, similarity.alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
