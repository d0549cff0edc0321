"""Tests that optimized similarity searches match brute-force all-pairs comparisons."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.operators.balance import blocked_join
from playledger.operators.neighbours import find_nearest_neighbours
from playledger.operators.set_similarity import find_similar_sets
from playledger.plans import discovery
from playledger.plans.catalog.sound import UNIT_MEASURES, similar_sounding_tracks
from playledger.sources.inputs import Inputs
from playledger.tables import TRACKS
from tests.support import (
    assert_matches_sql,
    at,
    get_physical_plan,
    play,
    rows_of,
    write_inputs,
)


def test_blocked_join_splits_hot_key_across_tasks(spark):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    left_df, right_df = (df.withColumnRenamed("id", name) for name in "ab")
    joined_df = blocked_join(left_df, right_df, ["key"], 100).withColumn(
        "task", F.spark_partition_id()
    )
    assert joined_df.agg(F.count("*"), F.count_distinct("a", "b")).first() == (
        1_002_000,
        1_002_000,
    )
    assert (
        max(count for _, count in joined_df.groupBy("task").count().collect()) < 250_000
    )


@pytest.mark.parametrize("block_rows", [1, 4])
@pytest.mark.parametrize(
    "job", [discovery.co_played_tracks, discovery.artist_association_rules]
)
def test_basket_counts_are_exact_with_small_blocks(
    spark, small_sample, job, block_rows
):
    assert_matches_sql(
        job(spark, small_sample, block_rows=block_rows), job.__name__, small_sample
    )


def test_basket_jobs_handle_large_baskets_and_hot_track(spark, tmp_path):
    rng = random.Random(0)
    baskets = [rng.sample(range(2600), 2300) for _ in range(3)]
    baskets += [rng.sample(range(14), rng.randint(1, 12)) for _ in range(100)]
    location = write_inputs(
        tmp_path,
        stored_plays=[
            play(listener, f"t{track}", at())
            for listener, tracks in enumerate(baskets)
            for track in (0, *tracks)
        ],
        stored_tracks=[
            {"track_id": f"t{i}", "artist_id": f"a{i}"} for i in range(2600)
        ],
    )
    for job in discovery.co_played_tracks, discovery.artist_association_rules:
        assert_matches_sql(job(spark, location), job.__name__, location)


def brute_force_similar_pairs(sets: dict, threshold: float) -> set[tuple]:
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return {pair for pair in scored_pairs if pair[-1] >= threshold}


@pytest.mark.parametrize("threshold", [0.3, 0.75])
def test_find_similar_sets_handles_duplicates_hot_element_and_large_set(
    spark, threshold
):
    rng = random.Random(0)
    sets = {
        set_id: {-1, *rng.sample(range(40), rng.randint(1, 12))} for set_id in range(80)
    }
    sets |= dict.fromkeys(range(80, 120), sets[7]) | {-5: set(range(-1, 1500))}
    sets |= {
        set_id: {-1, *rng.sample(range(150), set_id - 180)}
        for set_id in range(200, 320)
    }
    rows = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    members_df = spark.createDataFrame(rows * 2, "owner int, element int")
    actual = rows_of(find_similar_sets(members_df, threshold, block_rows=16))
    assert sorted(actual) == sorted(brute_force_similar_pairs(sets, threshold))


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_similar_listeners_match_brute_force(spark, request, data):
    location = request.getfixturevalue(data)
    tracks_by_listener = {}
    rankings_df = Inputs(spark, location).current_rankings()
    for listener, track in rows_of(rankings_df, "listener_id", "track_id"):
        tracks_by_listener.setdefault(listener, set()).add(track)
    expected = brute_force_similar_pairs(tracks_by_listener, 0.3)
    actual = rows_of(discovery.similar_listeners(spark, location))
    assert sorted(actual) == sorted(expected) != []


def assert_nearest(actual: list[tuple], points: dict, k: int) -> None:
    """Assert that the (id, neighbour, rank, distance) rows in ``actual`` match brute-force k-NN."""
    neighbours_by_id = {}
    for id_, neighbour, rank, distance in actual:
        assert neighbour != id_
        assert distance == pytest.approx(math.dist(points[id_], points[neighbour]))
        neighbours_by_id.setdefault(id_, []).append((distance, neighbour, rank))
    matrix = np.array(list(points.values()))
    for id_, point in points.items():
        expected_distances = np.sort(np.linalg.norm(matrix - point, axis=1))[1 : k + 1]
        distances, neighbours, ranks = zip(*sorted(neighbours_by_id[id_]), strict=True)
        assert distances == pytest.approx(expected_distances)
        assert ranks == tuple(range(1, len(set(neighbours)) + 1))


@pytest.mark.parametrize(("size", "points_per_box"), [(900, 40), (12, 2), (3, 100)])
def test_knn_is_exact_across_boxes_with_duplicate_points(spark, size, points_per_box):
    coordinates = np.random.default_rng(0).random((size, 3)).round(2)
    coordinates[::3] = 0.5
    points = {f"p{i}": point for i, point in enumerate(coordinates.tolist())}
    rows = [(id_, *point) for id_, point in points.items()]
    points_df = spark.createDataFrame(rows, "id string, x double, y double, z double")
    neighbours_df = find_nearest_neighbours(
        points_df, ["x", "y", "z"], 5, points_per_box
    )
    assert "NestedLoopJoin" not in get_physical_plan(neighbours_df)
    assert_nearest(
        rows_of(neighbours_df, "id", "neighbour", "place", "distance"), points, 5
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_similar_sounding_tracks_match_brute_force(spark, request, data):
    location = request.getfixturevalue(data)
    tracks = rows_of(Inputs(spark, location).table(TRACKS), "track_id", *UNIT_MEASURES)
    points = {track_id: point for track_id, *point in tracks if None not in point}
    assert_nearest(rows_of(similar_sounding_tracks(spark, location)), points, 5)
