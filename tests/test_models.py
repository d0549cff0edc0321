"""Tests that models beat their baselines on held-out data and that saved models can be reused."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.feeds import TOP_LIST_FEED
from playledger.operators.factors import Factors, factorize
from playledger.operators.top_products import find_top_k_unseen
from playledger.plans import models
from playledger.plans.models.recommendations import LISTENER_FACTORS, TRACK_FACTORS
from playledger.plans.models.registry import MODEL_SCORES, load_model
from playledger.plans.models.tracks import (
    GENRE_MODEL,
    POPULARITY_COEFFICIENTS,
    assign_sound_clusters,
)
from playledger.sources.inputs import Inputs
from playledger.sources.warehouse import Warehouse
from playledger.sql import load_statement
from playledger.tables import AUDIO_MEASURES, TRACKS
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    connect,
    ids,
    get_physical_plan,
    play,
    ranking,
    response,
    rows_of,
    write_inputs,
)

MEASURES = list(AUDIO_MEASURES)
HAS_ALL_MEASURES = " AND ".join(f"{name} IS NOT NULL" for name in MEASURES)


@pytest.fixture(params=["sample", "awkward"])
def location(request) -> str:
    return request.getfixturevalue(request.param)


def read_saved_scores(spark, target: str) -> dict[str, float]:
    return dict(rows_of(Warehouse(spark, target).read(MODEL_SCORES), "metric", "value"))


def test_sound_clusters_are_compact_and_saved_model_is_reusable(
    spark, location, target
):
    query = f"FROM stored_tracks WHERE {HAS_ALL_MEASURES}"
    tracks = connect(location).sql(query).df().set_index("track_id")
    points = (tracks[MEASURES] - tracks[MEASURES].mean()).round(12)
    points = (points / points.std(ddof=0)).fillna(0)
    clusters = models.track_sound_clusters(spark, location, target=target)
    result = clusters.toPandas().set_index("track_id")
    assert sorted(result.index) == sorted(points.index) and set(result.cluster) <= set(
        range(8)
    )

    points = points.loc[result.index]
    centroids = points.groupby(result.cluster).mean().loc[result.cluster]
    distances = np.linalg.norm(points - centroids.to_numpy(), axis=1)
    assert result.distance.to_numpy() == pytest.approx(distances)
    assert (result.distance**2).sum() <= 0.65 * (points**2).sum().sum()
    assigned_df = assign_sound_clusters(
        Warehouse(spark, target), Inputs(spark, location).table(TRACKS)
    )
    nearest_cluster = assigned_df.toPandas().set_index("track_id").cluster[result.index]
    assert (nearest_cluster == result.cluster).mean() >= 0.95


def test_sound_clusters_do_not_depend_on_row_order(spark, awkward, tmp_path):
    reversed_dir = write_inputs(
        tmp_path, stored_tracks=make_edge_case_tables()["stored_tracks"][::-1]
    )
    results = (
        models.track_sound_clusters(spark, path) for path in (awkward, reversed_dir)
    )
    assert_same_rows(*map(rows_of, results))


def test_genre_prediction_labels_every_track_and_saves_model(
    spark, location, sample, target
):
    query = f"""
        SELECT track_id, CASE WHEN genres[1] IS NULL THEN 'unlabelled'
                              WHEN artist_id[-1] BETWEEN '0' AND '4' THEN 'test' ELSE 'train' END,
               genres[1]
        FROM stored_tracks LEFT JOIN stored_artists USING (artist_id) WHERE {HAS_ALL_MEASURES}
    """
    result_df = models.track_genre_prediction(spark, location, target=target)
    rows = result_df.collect()
    assert_same_rows([row[:3] for row in rows], connect(location).sql(query).fetchall())
    train_genres = {row.genre for row in rows if row.split == "train"}
    assert {row.predicted_genre for row in rows} <= train_genres

    scores = read_saved_scores(spark, target)
    accuracy = np.mean(
        [row.genre == row.predicted_genre for row in rows if row.split == "test"]
    )
    assert scores["test_accuracy"] == pytest.approx(accuracy)
    if location == sample:
        assert accuracy >= scores["baseline_accuracy"] + 0.15
    tracks = Inputs(spark, location).table(TRACKS).dropna(subset=MEASURES)
    rescored_df = load_model(Warehouse(spark, target), GENRE_MODEL).transform(tracks)
    prediction_columns = ("track_id", "predicted_genre")
    assert rows_of(rescored_df, *prediction_columns) == rows_of(
        result_df, *prediction_columns
    )


def test_popularity_model_matches_least_squares_fit(spark, location, target):
    query = f"""
        SELECT t.*, a.popularity AS artist_popularity, 1 AS constant
        FROM stored_tracks AS t JOIN stored_artists AS a USING (artist_id)
        WHERE {HAS_ALL_MEASURES} AND a.popularity IS NOT NULL
    """
    tracks = connect(location).sql(query).df().set_index("track_id")
    features = tracks[[*MEASURES, "artist_popularity", "constant"]].astype(float)
    has_label = tracks.popularity.notna()
    coefs = np.linalg.lstsq(
        features[has_label], tracks.popularity[has_label].astype(float)
    )[0]

    result = models.track_popularity_model(spark, location, target=target).toPandas()
    predictions = result.set_index("track_id").expected_popularity
    assert sorted(predictions.index) == sorted(tracks.index)
    fitted = list(features[has_label] @ coefs)
    assert predictions[tracks.index[has_label]].tolist() == pytest.approx(
        fitted, abs=1e-5
    )
    saved_coefs = dict(rows_of(Warehouse(spark, target).read(POPULARITY_COEFFICIENTS)))
    rescored = list(features @ [saved_coefs[name] for name in features.columns])
    assert predictions[tracks.index].tolist() == pytest.approx(rescored, abs=1e-5)


def brute_force_top_k(rows: dict, columns: dict, seen: set, k: int) -> list[tuple]:
    """Return each row's top ``k`` unseen columns by dot product, as (row, rank, column) tuples."""
    top_k = []
    matrix = np.array(list(columns.values()))
    for row, row_vector in sorted(rows.items()):
        ranked = sorted(
            zip(-np.cumsum(matrix * row_vector, axis=1)[:, -1], columns, strict=True)
        )
        unseen = [column for _, column in ranked if (row, column) not in seen]
        top_k += [(row, *entry) for entry in enumerate(unseen[:k], start=1)]
    return top_k


def test_recommendations_beat_popularity_baseline(spark, sample, target):
    query = f"""
        SELECT DISTINCT listener_id, track_id, played_at > max(played_at) OVER () - INTERVAL 28 DAY
        FROM ({load_statement("track_plays")})
    """
    plays = connect(sample).sql(query).fetchall()
    train, test = (
        {row[:2] for row in plays if row[2] == held_out} for held_out in (False, True)
    )
    listener_counts = Counter(track for _, track in train)
    popular_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )

    rows = sorted(models.track_recommendations(spark, sample, target=target).collect())
    baseline_hits = 0
    for listener in {listener for listener, _ in train}:
        unseen = [track for track in popular_tracks if (listener, track) not in train]
        baseline_hits += sum((listener, track) in test for track in unseen[:10])
        listener_rows = (row for row in rows if row.listener_id == listener)
        _, ranks, tracks, scores, was_played = zip(*listener_rows, strict=True)
        assert ranks == tuple(range(1, 11)) and len(set(tracks) & set(unseen)) == 10
        assert list(scores) == sorted(scores, reverse=True)
        assert list(was_played) == [(listener, track) in test for track in tracks]
    assert sum(row.was_played for row in rows) > baseline_hits

    factors = (
        Warehouse(spark, target).read(table)
        for table in (LISTENER_FACTORS, TRACK_FACTORS)
    )
    listener_factors, track_factors = (
        dict(rows_of(df.drop("entries"))) for df in factors
    )
    assert len(track_factors) > 900
    assert [row[:3] for row in rows] == brute_force_top_k(
        listener_factors, track_factors, train, 10
    )


def test_top_k_unseen_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(3000, 4)) * rng.lognormal(0, 1, (3000, 1))).round(1)
    matrix[:, 0] = np.abs(matrix[:, 0])
    columns = dict(enumerate([*matrix.tolist(), [0.0] * 4]))
    rows = dict(
        enumerate([*rng.normal(size=(60, 4)).tolist(), [0.0] * 4, [-1.0, 0, 0, 0]])
    )
    num_seen = {row: {0: 3001, 1: 2998}.get(row, row) for row in rows}
    seen = {
        (row, int(column))
        for row in rows
        for column in rng.permutation(3001)[: num_seen[row]]
    }
    model = Factors(
        *(
            spark.createDataFrame(
                [
                    (key, num_seen.get(key, 0), [*map(float, vector)])
                    for key, vector in factors.items()
                ],
                "key int, entries long, vector array<double>",
            )
            for factors in (rows, columns)
        )
    )
    seen_df = spark.createDataFrame(sorted(seen), "row int, column int")
    result_df = find_top_k_unseen(
        model, seen_df, 4, 5, columns_per_box=16, rows_per_visit=10
    )
    assert "NestedLoopJoin" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)
    expected = brute_force_top_k(rows, columns, seen, 5)
    assert sorted(rows_of(result_df, "row", "place", "column")) == expected


def test_top_k_handles_ties_and_seen_columns_across_block_groups(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-2, 3, (300, 3)) * 2.0 ** rng.integers(0, 3, (300, 1))
    columns = {f"c{index}": vector for index, vector in enumerate(matrix.tolist())}
    rows = dict(enumerate([*(rng.integers(-2, 3, (30, 3)) * 1.0).tolist(), [0.0] * 3]))
    seen = {
        (row, f"c{index}") for row in rows for index in rng.permutation(300)[3 * row :]
    }
    row_factors, column_factors = (
        spark.createDataFrame(list(factors.items()), ["key", "vector"])
        for factors in (rows, columns)
    )
    seen_df = spark.createDataFrame(sorted(seen), ["row", "column"])
    options = {"columns_per_box": 8, "rows_per_visit": 10, "boxes_per_shelf": 4}
    result_df = find_top_k_unseen(
        Factors(row_factors, column_factors), seen_df, 3, 5, **options
    )
    expected = brute_force_top_k(rows, columns, seen, 5)
    assert sorted(rows_of(result_df, "row", "place", "column")) == expected


def test_recommends_all_unseen_tracks_regardless_of_holdout(spark, tmp_path):
    history = {1: "abcde", 2: "abc", 3: "e"}
    train = [
        play(listener, track, at())
        for listener in history
        for track in history[listener]
    ]
    results = []
    for held_out in "dz":
        plays = [*train, play(2, held_out, at(days=28)), play(4, None, at())]
        location = write_inputs(tmp_path / held_out, stored_plays=plays)
        results.append(
            rows_of(models.track_recommendations(spark, location).drop("was_played"))
        )
    assert results[0] == results[1]
    assert sorted(f"{row[0]}{row[2]}" for row in results[0]) == [
        "2d",
        "2e",
        "3a",
        "3b",
        "3c",
        "3d",
    ]


def test_factorize_separates_preference_groups_with_and_without_salting(spark):
    counts = spark.range(40 * 20).selectExpr(
        "id div 20 AS row", "id % 20 AS column", "3 AS count"
    )
    interactions = counts.where(F.col("row") % 2 == F.col("column") % 2)
    salted = factorize(interactions, 4, counts_per_lane=3)
    unsalted = factorize(interactions, 4)
    rows = dict(rows_of(salted.rows, "key", "vector"))
    columns = dict(rows_of(salted.columns, "key", "vector"))
    assert (len(rows), len(columns)) == (40, 20)
    for salted_vectors, unsalted_df in (rows, unsalted.rows), (
        columns,
        unsalted.columns,
    ):
        for key, vector in rows_of(unsalted_df, "key", "vector"):
            assert salted_vectors[key] == pytest.approx(vector, abs=1e-5)
    for row, row_vector in rows.items():
        top_columns = sorted(
            columns, key=lambda column: -np.dot(row_vector, columns[column])
        )[:10]
        assert {column % 2 for column in top_columns} == {row % 2}


def test_embeddings_predict_held_out_transitions(spark, sample, tmp_path):
    conn = connect(sample)
    train_rows = conn.sql("FROM stored_plays WHERE played_at < '2024-09-01'").fetchall()
    plays = [*(play(*row) for row in train_rows), play(-1, "alone", at())]
    location = write_inputs(tmp_path, stored_plays=plays)
    embeddings = models.track_session_embeddings(spark, location)
    vectors = dict(rows_of(embeddings, "track_id", "embedding"))
    assert vectors.keys() == {"alone"} | {
        row[1] for row in train_rows if row[1] is not None
    }
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1)

    all_transitions, train_transitions = (
        {
            row[:2]
            for row in connect(path).sql(load_statement("track_transitions")).fetchall()
        }
        for path in (sample, location)
    )
    rng, tracks = random.Random(0), sorted(vectors)
    beats_random = [
        np.dot(
            vectors[track],
            np.subtract(vectors[next_track], vectors[rng.choice(tracks)]),
        )
        > 0
        for track, next_track in sorted(all_transitions - train_transitions)
        if track in vectors and next_track in vectors
    ]
    assert np.mean(beats_random) > 0.7


def test_models_handle_single_training_example(spark, tmp_path):
    track = {
        "track_id": "t",
        "artist_id": "a",
        "popularity": 7,
        **dict.fromkeys(MEASURES, 0.1),
    }
    location = write_inputs(
        tmp_path,
        stored_tracks=[track],
        stored_artists=[{"artist_id": "a", "genres": ["rock"], "popularity": 3}],
        stored_rankings=[ranking("t", 1, at())],
        top_list_responses=[response(TOP_LIST_FEED, 1, ids("t"))],
    )
    expected = {
        models.track_sound_clusters: ("t", 0, 0.0),
        models.track_genre_prediction: ("t", "train", "rock", "rock"),
        models.track_popularity_model: ("t", 7, 3, 7.0),
        models.top_50_stay_prediction: (1, "t", 1, "train", True, 1.0),
    }
    for job, row in expected.items():
        assert rows_of(job(spark, location)) == [row]
