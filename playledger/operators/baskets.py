"""Exact frequent itemset counts for baskets of any size.

Pruning is lossless (the Apriori property): an infrequent item is in no frequent pair, and an
infrequent pair is in no frequent triple. Each item in a basket is shuffled with its suffix, the
array of more frequent items, to the task that counts its itemsets. Itemsets are therefore
enumerated only where they are counted, which avoids shuffling infrequent ones. A basket too large
for one array is split into blocks, and each task combines two of them.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.aggregates import total
from playledger.operators.balance import BLOCK_ROWS, blocked_join
from playledger.operators.keys import broadcast_if_small, union_by_name
from playledger.operators.numbering import encode_keys, count_keys, build_key_index
from playledger.runtime import get_max_partitions, materialize, choose_partition_count

# Itemsets with the same first item get one salt value per this many baskets containing that item.
BASKETS_PER_LANE = 100_000

# Approximate number of itemset occurrences counted per task.
SETS_PER_TASK = 750_000


class Baskets:
    """Baskets formed by grouping ``df`` by ``basket_cols``, each a set of non-null labels.

    A row's label is its ``item_col`` value, optionally mapped through the two-column lookup table
    ``labels`` (e.g. track to artist). ``items`` lists the labels found in at least ``min_baskets``
    baskets, with their ``label``, ``support`` and a numeric ``code`` that increases with row count.
    Itemsets are returned as codes ``a < b < c`` with the number of ``baskets`` containing them.
    Reads ``df`` several times.
    """

    def __init__(
        self,
        df: DataFrame,
        basket_cols: Sequence[str],
        item_col: str,
        min_baskets: int,
        block_rows: int = BLOCK_ROWS,
        labels: DataFrame | None = None,
    ):
        self._basket = list(basket_cols)
        self._min_baskets = min_baskets
        self._block_rows = block_rows
        df = df.select(*basket_cols, F.col(item_col).alias("a")).dropna()
        label_codes, item_codes = _encode_labels(count_keys(df, "a"), labels)

        basket_sizes = df.groupBy(*basket_cols).count()
        large_baskets = materialize(
            basket_sizes.where(F.col("count") > block_rows).drop("count")
        )
        self._loose: list[DataFrame] = []
        if num_large_baskets := large_baskets.count():
            large_baskets = broadcast_if_small(large_baskets, num_large_baskets)
            members = materialize(
                df.join(large_baskets, self._basket, "left_semi").distinct()
            )
            self._loose.append(
                materialize(encode_keys(members, "a", item_codes).distinct())
            )
            df = df.join(large_baskets, self._basket, "left_anti")
        self._arrays = _collect_members(
            encode_keys(df, "a", item_codes).repartition(*basket_cols), basket_cols, "a"
        )

        occurrences = union_by_name(
            [self._arrays.select(F.explode("members").alias("a")), *self._loose]
        )
        self.items = materialize(
            occurrences.groupBy(F.col("a").alias("code"))
            .agg(F.count("*").alias("support"))
            .where(F.col("support") >= min_baskets)
            .join(label_codes.selectExpr("key AS label", "number AS code"), "code")
        )
        num_salts = (
            F.ceil(F.col("support") / BASKETS_PER_LANE).cast("int").alias("lanes")
        )
        hot_items = self.items.select(F.col("code").alias("a"), num_salts).where(
            "lanes > 1"
        )
        self._common = broadcast_if_small(hot_items, hot_items.count())

    def count(self) -> int:
        """Return the number of baskets, including those with only infrequent items."""
        large_basket_counts = (
            members.select(*self._basket).distinct().count() for members in self._loose
        )
        return self._arrays.count() + sum(large_basket_counts)

    def frequent_pairs(self) -> DataFrame:
        """Return the pairs that occur in at least ``min_baskets`` baskets."""
        return self._frequent(self._arrays, self._loose_pairs, "a", "b")

    def frequent_triples(self, pairs: DataFrame) -> DataFrame:
        """Return the triples in at least ``min_baskets`` baskets, given all frequent ``pairs``."""
        num_partitions = _estimate_partition_count(self._arrays)
        all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        replicated_pairs = self._deal(pairs, ["a"], num_partitions, all_salts).hint(
            "shuffle_hash"
        )
        # Within a basket, only items that form a frequent pair with ``a`` can extend it.
        extensions = (
            self._deal(
                _explode_suffixes(self._arrays, "a", at_least=2),
                ["a"],
                num_partitions,
                _position_salt(),
            )
            .withColumn("tail", F.monotonically_increasing_id())
            .withColumn("b", F.explode("later"))
            .join(replicated_pairs, ["shard", "a", "b"], "left_semi")
        )
        item_arrays = _collect_members(
            extensions, ["shard", "tail"], "b", kept=["a"], at_least=2
        )
        large_basket_triples = [
            self._combine(basket_pairs.join(pairs, ["a", "b"], "left_semi"), "b", "c")
            for basket_pairs in self._loose_pairs
        ]
        return self._frequent(item_arrays, large_basket_triples, "a", "b", "c")

    def describe(self, itemsets: DataFrame, *code_cols: str) -> DataFrame:
        """Add ``<col>_label`` and ``<col>_support`` for each column in ``code_cols``."""
        for code_col in code_cols:
            renames = {
                "code": code_col,
                "label": f"{code_col}_label",
                "support": f"{code_col}_support",
            }
            itemsets = itemsets.join(
                self.items.withColumnsRenamed(renames), code_col, "left"
            )
        return itemsets

    @cached_property
    def _loose_pairs(self) -> list[DataFrame]:
        frequent_items = self.items.select(F.col("code").alias("a"))
        pruned = (
            members.join(frequent_items, "a", "left_semi") for members in self._loose
        )
        return [self._combine(members, "a", "b") for members in pruned]

    def _combine(self, df: DataFrame, first_col: str, second_col: str) -> DataFrame:
        """Generate all unordered pairs of ``first_col`` values by self-joining on other columns."""
        df = materialize(df)
        join_keys = df.drop(first_col).columns
        right = df.withColumnRenamed(first_col, second_col)
        return blocked_join(df, right, join_keys, self._block_rows).where(
            f"{first_col} < {second_col}"
        )

    def _deal(
        self,
        df: DataFrame,
        prefix_cols: Sequence[str],
        num_partitions: int,
        salt: Column,
    ) -> DataFrame:
        """Repartition by ``shard``, a hash of the prefix and one of item ``a``'s salt values."""
        return (
            df.join(self._common, "a", "left")
            .fillna(1, ["lanes"])
            .withColumn("shard", salt)
            .withColumn("shard", F.pmod(F.hash(*prefix_cols, "shard"), num_partitions))
            .repartitionById(num_partitions, "shard")
        )

    def _frequent(
        self,
        item_arrays: DataFrame,
        large_basket_itemsets: list[DataFrame],
        *code_cols: str,
    ) -> DataFrame:
        """Count candidate itemsets and return the frequent ones.

        Candidates either end in two members of an array in ``item_arrays``, or are already
        enumerated in ``large_basket_itemsets``.
        """
        *prefix_cols, last_col = code_cols
        singletons = (
            df.select(*prefix_cols, F.array(last_col).alias("later"))
            for df in large_basket_itemsets
        )
        suffixes = union_by_name(
            [_explode_suffixes(item_arrays, prefix_cols[-1]), *singletons]
        )
        is_frequent = F.col("baskets") >= self._min_baskets
        return (
            self._deal(
                suffixes,
                prefix_cols,
                _estimate_partition_count(item_arrays),
                _position_salt(),
            )
            .withColumn(last_col, F.explode("later"))
            .groupBy("shard", *code_cols)
            .agg(F.count("*").alias("baskets"), F.max("lanes").alias("lanes"))
            .where(is_frequent | (F.col("lanes") > 1))
            .groupBy(*code_cols)
            .agg(F.sum("baskets").alias("baskets"))
            .where(is_frequent)
        )


def _encode_labels(
    item_counts: DataFrame, labels: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return label-to-``number`` and item-to-``number`` lookups, numbering rarest labels first."""
    if labels is None:
        codes = build_key_index(item_counts, "uses")
        return codes, codes
    labelled = item_counts.withColumnRenamed("key", "item").join(
        labels.toDF("item", "key"), "item"
    )
    label_counts = materialize(labelled.groupBy("key").agg(F.sum("uses").alias("uses")))
    codes = build_key_index(label_counts, "uses")
    return codes, labelled.join(codes, "key").selectExpr("item AS key", "number")


def _collect_members(
    df: DataFrame,
    group_cols: Sequence[str],
    code_col: str,
    kept: Sequence[str] = (),
    at_least: int = 1,
) -> DataFrame:
    """Collect each group's distinct codes into sorted ``members``, retaining ``kept`` columns."""
    members = F.sort_array(F.collect_set(code_col)).alias("members")
    item_arrays = df.groupBy(*group_cols, *kept).agg(members).drop(*group_cols)
    return materialize(item_arrays.where(F.size("members") >= at_least))


def _explode_suffixes(
    item_arrays: DataFrame, code_col: str, at_least: int = 1
) -> DataFrame:
    """Explode ``members`` into ``code_col``, with the suffix after each member as ``later``."""
    passthrough_cols = item_arrays.drop("members").columns
    suffix = F.slice("members", F.col("at") + 2, F.size("members") - F.col("at") - 1)
    return (
        item_arrays.select("*", F.posexplode("members").alias("at", code_col))
        .where(F.col("at") + at_least < F.size("members"))
        .select(*passthrough_cols, code_col, suffix.alias("later"))
    )


def _estimate_partition_count(item_arrays: DataFrame) -> int:
    size = F.size("members").cast("bigint")
    num_itemsets = item_arrays.agg(total(size * (size - 1))).first()[0] // 2
    spark = item_arrays.sparkSession
    return max(
        get_max_partitions(spark),
        choose_partition_count(spark, num_itemsets, SETS_PER_TASK),
    )


def _position_salt() -> Column:
    """Derive a salt from the partition id, since many suffixes of a hot item are identical."""
    return F.spark_partition_id() % F.col("lanes")
