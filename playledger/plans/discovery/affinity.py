"""Affinity analysis: track co-occurrence, artist association rules and listener similarity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.times import truncate_to_day
from playledger.operators.balance import BLOCK_ROWS
from playledger.operators.baskets import Baskets
from playledger.operators.keys import union_by_name, top_per_group
from playledger.operators.set_similarity import find_similar_sets
from playledger.runtime import materialize
from playledger.sources.inputs import Inputs
from playledger.tables import TRACKS

_LISTENING_DAY = ("listener_id", "day")


def _daily_plays(inputs: Inputs) -> DataFrame:
    return inputs.track_plays().withColumn("day", truncate_to_day(F.col("played_at")))


def _rotate_itemsets(itemsets: DataFrame, *item_cols: str) -> DataFrame:
    """Emit every rotation of each itemset, so each item appears in the first column once."""
    rotations = (
        item_cols[offset:] + item_cols[:offset] for offset in range(len(item_cols))
    )
    rotated_structs = (
        F.struct(
            *(
                F.col(old).alias(new)
                for old, new in zip(rotation, item_cols, strict=True)
            )
        )
        for rotation in rotations
    )
    return itemsets.select(F.inline(F.array(*rotated_structs)), "baskets")


def co_played_tracks(
    spark: SparkSession,
    location: str,
    *,
    places: int = 10,
    min_baskets: int = 3,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top co-occurring tracks for each track, ranked by similarity.

    A basket is the set of tracks one listener played on one day. ``similarity`` is the Jaccard
    index: baskets containing both tracks divided by baskets containing either.
    """
    plays = _daily_plays(Inputs(spark, location))
    baskets = Baskets(plays, _LISTENING_DAY, "track_id", min_baskets, block_rows)
    pairs = _rotate_itemsets(baskets.frequent_pairs(), "a", "b")
    for side in "ab":
        supports = baskets.items.selectExpr(
            f"code AS {side}", f"support AS {side}_baskets"
        )
        pairs = pairs.join(supports.hint("shuffle_hash"), side)
    union_size = F.col("a_baskets") + F.col("b_baskets") - F.col("baskets")
    scored = pairs.select(
        "a",
        "b",
        F.col("baskets").alias("shared_baskets"),
        (F.col("baskets") / union_size).alias("similarity"),
    )
    # Track ids are long and only break ties, so look them up only for the top-ranked candidates.
    sort_order = [F.desc("similarity"), F.desc("shared_baskets")]
    rank = F.rank().over(Window.partitionBy("b").orderBy(*sort_order))
    candidates = scored.withColumn("standing", rank).where(F.col("standing") <= places)
    labelled = baskets.describe(candidates, "a", "b").withColumnsRenamed(
        {"b_label": "track_id", "a_label": "other_track_id"}
    )
    return top_per_group(
        labelled, ["b"], [*sort_order, "other_track_id"], places
    ).select("track_id", "place", "other_track_id", "shared_baskets", "similarity")


def artist_association_rules(
    spark: SparkSession,
    location: str,
    *,
    min_baskets: int = 20,
    min_confidence: float = 0.5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Mine association rules with one or two antecedent artists from listener-day baskets.

    ``confidence`` is P(consequent | antecedent), and ``lift`` is confidence / P(consequent).
    """
    inputs = Inputs(spark, location)
    plays = _daily_plays(inputs)
    artists = inputs.table(TRACKS).select("track_id", "artist_id")
    baskets = Baskets(
        plays, _LISTENING_DAY, "track_id", min_baskets, block_rows, labels=artists
    )
    pairs = materialize(baskets.frequent_pairs())

    # The consequent is always ``a``; the antecedent is ``b``, or ``b`` and ``c``.
    pair_rules = _rotate_itemsets(pairs, "a", "b")
    triple_rules = _rotate_itemsets(baskets.frequent_triples(pairs), "a", "b", "c")
    antecedents = pair_rules.toDF("b", "c", "pair_support")
    rules = baskets.describe(
        union_by_name([pair_rules, triple_rules.join(antecedents, ["b", "c"])]),
        "a",
        "b",
        "c",
    )

    confidence = F.col("baskets") / F.coalesce("pair_support", "b_support")
    return rules.where(confidence >= min_confidence).select(
        F.array_join(F.sort_array(F.array("b_label", "c_label")), ",").alias(
            "if_artist_ids"
        ),
        F.col("a_label").alias("then_artist_id"),
        "baskets",
        confidence.alias("confidence"),
        (confidence * baskets.count() / F.col("a_support")).alias("lift"),
    )


def similar_listeners(
    spark: SparkSession, location: str, *, threshold: float = 0.3
) -> DataFrame:
    """Find listener pairs with similar current top lists, combined across all time ranges."""
    rankings = Inputs(spark, location).current_rankings()
    members = rankings.selectExpr("listener_id AS owner", "track_id AS element")
    return find_similar_sets(members, threshold).select(
        F.col("a").alias("listener_a"),
        F.col("b").alias("listener_b"),
        F.col("shared").cast("int").alias("shared_tracks"),
        "similarity",
    )
