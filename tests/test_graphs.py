"""Tests comparing graph operators with Python reference implementations."""

import random

import numpy as np
import pytest

from playledger.operators import graphs
from playledger.plans.discovery import track_flow_rank
from playledger.sql import load_statement
from tests.support import assert_same_rows, connect, rows_of


def make_memberships_df(spark, cliques):
    rows = [
        (clique_id, node) for clique_id, clique in enumerate(cliques) for node in clique
    ]
    return spark.createDataFrame(rows, "clique int, node int")


def power_iteration(nodes: list, edges: list[tuple], iterations: int) -> dict:
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * (scores / weights.sum(axis=1)) @ weights
    return dict(zip(nodes, scores.tolist(), strict=True))


def test_connected_components_handles_long_shuffled_chains(spark):
    nodes = random.Random(0).sample(range(2000), 2000)
    chains = [nodes[:1500], nodes[1500:1999]]
    cliques = [
        chain[start : start + 2] for chain in chains for start in range(len(chain))
    ]
    result_df = graphs.connected_components(
        make_memberships_df(spark, [*cliques, nodes[-1:]])
    )
    expected = {node: min(chain) for chain in [*chains, nodes[-1:]] for node in chain}
    assert dict(rows_of(result_df)) == expected


@pytest.mark.parametrize("block_rows", [2, 1000])
def test_neighbours_are_counted_once_across_overlapping_cliques(spark, block_rows):
    rng = random.Random(1)
    small_cliques = (
        rng.sample(range(2990, 3020), rng.randint(1, 6)) for _ in range(25)
    )
    cliques = [range(3000), range(2950, 3010), *small_cliques]
    expected = {
        node: len({other for clique in cliques if node in clique for other in clique})
        - 1
        for node in set().union(*cliques)
    }
    result_df = graphs.count_neighbours(make_memberships_df(spark, cliques), block_rows)
    assert dict(rows_of(result_df)) == expected


@pytest.mark.parametrize("edges_per_lane", [1, 1000])
def test_shortest_hops_picks_smallest_predecessor(spark, monkeypatch, edges_per_lane):
    monkeypatch.setattr(graphs, "_LEVELS_PER_CHECKPOINT", 2)
    cliques = [(5, 4, 3), (4, 9), (3, 9), (9, 1), (1, 0, 2), (7, 8)]
    sources = spark.createDataFrame([(5,)], "node int")
    result_df = graphs.shortest_hops(
        make_memberships_df(spark, cliques), sources, edges_per_lane
    )
    assert rows_of(result_df, "node", "hops", "via") == [
        (0, 4, 1),
        (1, 3, 9),
        (2, 4, 1),
        (3, 1, 5),
        (4, 1, 5),
        (5, 0, None),
        (9, 2, 3),
    ]


def test_page_rank_handles_skewed_dangling_and_isolated_nodes(spark):
    edges = [*((0, target, target) for target in range(1, 9)), (1, 0, 1), (2, 3, 5)]
    scores = graphs.page_rank(
        spark.range(10).toDF("node"),
        spark.createDataFrame(edges, "node bigint, target bigint, weight bigint"),
        iterations=4,
        edges_per_lane=2,
    )
    expected = power_iteration(list(range(10)), edges, 4)
    assert dict(rows_of(scores)) == pytest.approx(expected, rel=1e-12)


def test_track_flow_rank_matches_twenty_power_iterations(spark, awkward):
    conn = connect(awkward)
    edges = conn.sql(load_statement("track_transitions")).fetchall()
    tracks = sorted(
        {row[1] for row in conn.sql(load_statement("track_plays")).fetchall()}
    )
    expected = [
        (track, score, sum(count for _, target, count in edges if target == track))
        for track, score in power_iteration(tracks, edges, 20).items()
    ]
    assert_same_rows(rows_of(track_flow_rank(spark, awkward)), expected)
