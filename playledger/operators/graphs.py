"""Graph algorithms implemented with joins and aggregations. Every iteration is checkpointed.

The undirected algorithms take *memberships*: distinct rows of ``clique`` and ``node``, where all
nodes in a clique are adjacent, such as the artists credited on one track. This represents a clique
of n nodes with n rows instead of n^2 edges.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.balance import BLOCK_ROWS, blocked_join
from playledger.operators.keys import (
    first_per_key,
    join_skewed_aggregate,
    union_by_name,
)
from playledger.runtime import cached, materialize, choose_partition_count

# Nodes and cliques with more edges than this are salted across several tasks.
EDGES_PER_SALT = 50_000

# Target nodes per PageRank hash bucket. This bounds a high-degree node's edges in each bucket.
NODES_PER_SALT = 1_500_000

# Edges between two buckets are streamed through their task, so this limit can be high.
_EDGES_PER_TILE = 20_000_000

# Completed BFS levels are checkpointed together once this many accumulate in the query plan.
_LEVELS_PER_CHECKPOINT = 32


def count_neighbours(memberships: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return each ``node`` with its number of distinct ``neighbours``.

    Neighbours in a node's largest clique are counted from the clique size. Members of its other
    cliques are enumerated with a blocked join, excluding any that are also in the largest clique.
    """
    with_sizes = join_skewed_aggregate(
        memberships, memberships.groupBy("clique").count(), ["clique"]
    )
    largest_cliques = first_per_key(
        with_sizes, ["node"], [F.desc("count"), "clique"]
    ).select(
        "node", F.col("clique").alias("largest"), (F.col("count") - 1).alias("count")
    )
    other_members = memberships.withColumnRenamed("node", "other")
    remaining_cliques = join_skewed_aggregate(
        memberships, largest_cliques, ["node"]
    ).where("clique != largest")
    extra_neighbours = (
        blocked_join(
            materialize(remaining_cliques), other_members, ["clique"], block_rows
        )
        .select("node", "other", F.col("largest").alias("clique"))
        .distinct()
        .join(other_members, ["clique", "other"], "left_anti")
        .select("node", F.lit(1).alias("count"))
    )
    return (
        union_by_name([largest_cliques, extra_neighbours])
        .groupBy("node")
        .agg(F.sum("count").alias("neighbours"))
    )


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and it converges quickly even on long chains.
    """
    min_nodes = memberships.groupBy("clique").agg(F.min("node").alias("low"))
    star_edges = join_skewed_aggregate(
        memberships, min_nodes, ["clique"]
    ).withColumnRenamed("node", "high")
    edges = materialize(_clean_edges(star_edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    labels = [
        memberships.select("node", F.col("node").alias("low")),
        edges.withColumnRenamed("high", "node"),
    ]
    return union_by_name(labels).groupBy("node").agg(F.min("low").alias("component"))


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.select("high", "low").where(F.col("high") != F.col("low")).distinct()


def _lowest_neighbours(edges: DataFrame, node: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_skewed_aggregate(
        edges, _lowest_neighbours(edges, "low"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_skewed_aggregate(edges, _lowest_neighbours(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _clean_edges(joined.select(high.alias("high"), F.col("lowest").alias("low")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("edges")
    )
    return nodes.where("points_down = 1 AND edges > 1").isEmpty()


def shortest_hops(
    memberships: DataFrame, sources: DataFrame, edges_per_lane: int = EDGES_PER_SALT
) -> DataFrame:
    """Compute ``hops`` from the nearest source to each reachable ``node`` by breadth-first search.

    ``via`` is the smallest predecessor on a shortest path, or null for a source. Memberships are
    partitioned once by node and once by clique, so each hop shuffles only the frontier.
    """
    with_salt_counts = memberships
    for side in ("node", "clique"):
        num_salts = F.ceil(F.count("*") / edges_per_lane).alias(f"{side}_lanes")
        with_salt_counts = join_skewed_aggregate(
            with_salt_counts, memberships.groupBy(side).agg(num_salts), [side]
        )
    with_salt_counts = materialize(with_salt_counts)
    num_partitions = choose_partition_count(
        with_salt_counts.sparkSession, with_salt_counts.count()
    )
    by_node, by_clique = (
        with_salt_counts.withColumn(
            "lane", F.pmod(F.xxhash64("node", "clique"), f"{side}_lanes")
        )
        .drop(f"{side}_lanes")
        .repartition(num_partitions, side, "lane")
        for side in ("node", "clique")
    )

    def expand_frontier(
        senders: DataFrame, edges: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        salt = F.explode(F.sequence(F.lit(0), F.col(f"{side}_lanes") - 1)).alias("lane")
        joined = edges.join(
            senders.select(side, "via", salt).hint("shuffle_hash"), [side, "lane"]
        )
        return joined.groupBy(other_side, f"{other_side}_lanes").agg(
            F.min("via").alias("via")
        )

    null_node = F.lit(None).cast(memberships.schema["node"].dataType)
    levels = [sources.select("node", null_node.alias("via"), F.lit(0).alias("hops"))]
    frontier = (
        with_salt_counts.join(sources, "node", "left_semi")
        .select("node", "node_lanes")
        .distinct()
    )
    cliques = with_salt_counts.limit(0)
    with cached(by_node, by_clique):
        for hops in count(1):
            # Only the previous hop's nodes and cliques can be revisited, so excluding them suffices.
            reached_cliques = expand_frontier(
                frontier.withColumn("via", F.col("node")), by_node, "node", "clique"
            )
            cliques = materialize(reached_cliques.join(cliques, "clique", "left_anti"))
            reached_nodes = expand_frontier(cliques, by_clique, "clique", "node")
            frontier = materialize(reached_nodes.join(frontier, "node", "left_anti"))
            if frontier.isEmpty():
                return union_by_name(levels)
            levels.append(frontier.select("node", "via", F.lit(hops).alias("hops")))
            if len(levels) == _LEVELS_PER_CHECKPOINT:
                levels = [materialize(union_by_name(levels))]


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_lane: int = NODES_PER_SALT,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``. Scans ``edges`` several times.

    Edges have ``node``, ``target`` and ``weight`` columns. Dangling nodes distribute their score
    evenly across all nodes. Each iteration therefore adds the same *base* score to every node, and
    a final score is the sum of each base's contribution after the remaining steps. The loop only
    propagates a unit mass along the edges; base scores are derived afterwards from per-step totals.

    Edges are partitioned once into *tiles*, one per pair of source and target hash buckets. Each
    iteration shuffles at most two values per node and bucket, regardless of the edge count.
    """
    spark = edges.sparkSession
    degrees = materialize(
        union_by_name([nodes, edges])
        .groupBy("node")
        .agg(F.sum("weight").alias("out_weight"))
    )
    min_buckets = math.ceil(
        math.sqrt(choose_partition_count(spark, edges.count(), _EDGES_PER_TILE))
    )
    num_buckets = max(min_buckets, math.ceil(degrees.count() / edges_per_lane))

    def hash_to_bucket(endpoint_col: str) -> Column:
        return F.pmod(F.xxhash64(endpoint_col), num_buckets).cast("int")

    tiled_edges = edges.withColumn(
        "tile", hash_to_bucket("node") * num_buckets + hash_to_bucket("target")
    )
    partitioned_edges = tiled_edges.repartitionById(num_buckets**2, "tile")
    contribution = (damping * F.col("amount") / F.col("out_weight")).alias("share")
    incoming_mass = F.sum(F.col("share") * F.col("weight")).alias("amount")
    with cached(partitioned_edges):
        routes = partitioned_edges.select("node", "tile").distinct()
        routing_table = routes.groupBy("node").agg(
            F.sort_array(F.collect_list("tile")).alias("tiles")
        )
        outgoing = materialize(degrees.join(routing_table, "node", "left"))
        mass_by_step = [outgoing.withColumn("amount", F.lit(1.0))]
        for _ in range(iterations):
            contributions = mass_by_step[-1].select(
                "node", contribution, F.explode("tiles").alias("tile")
            )
            senders = contributions.repartitionById(num_buckets**2, "tile")
            messages = partitioned_edges.join(
                senders.hint("shuffle_hash"), ["tile", "node"]
            )
            received = messages.groupBy(F.col("target").alias("node")).agg(
                incoming_mass
            )
            mass_by_step.append(
                materialize(received.join(outgoing.hint("shuffle_hash"), "node"))
            )

    steps = union_by_name(
        mass.withColumn("step", F.lit(step)) for step, mass in enumerate(mass_by_step)
    )
    totals = dict(steps.groupBy("step").sum("amount").collect())
    # Base scores are ordered newest first. Each is chosen so that all scores sum to 1.
    base_scores: list[float] = []
    for _ in mass_by_step:
        propagated_mass = sum(
            base * totals.get(step, 0) for step, base in enumerate(base_scores, start=1)
        )
        base_scores.insert(0, (1 - propagated_mass) / totals.get(0, 1))
    score = F.sum(F.col("amount") * F.lit(base_scores)[F.col("step")])
    return steps.groupBy("node").agg(score.alias("score"))
