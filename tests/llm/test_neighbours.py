import itertools
import logging
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playledger.llm.hilbert import hilbert_index
from playledger.llm.neighbours import SearchConfig, nearest_neighbours


def table(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": [*vectors]})
    )


def recall(spark, vectors: np.ndarray, config: SearchConfig) -> float:
    """Query every tenth vector, assert exact ranks, scores and ordering, and return recall@10."""
    vectors_df = table(spark, vectors)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    neighbours_by_query = defaultdict(list)
    for row in sorted(nearest_neighbours(vectors_df, queries_df, 10, config).collect()):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(range(0, len(vectors), 10))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -math.inf
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.score for row in neighbours] == [
            scores[row.vec_id] for row in neighbours
        ]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(-scores, kind="stable")[:10])
        )
    return hits / (10 * len(neighbours_by_query))


@pytest.mark.parametrize("axes, bits", [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_meets_recall_target_for_isotropic_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 48)) * rng.lognormal(0, 0.4, (3000, 1))
    assert (
        recall(
            spark,
            vectors.astype(np.float32),
            SearchConfig(sample_size=1000, block_rows=40),
        )
        >= 0.9
    )


def test_low_rank_vectors_use_narrow_search_windows(spark, caplog):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(8000, 4)) @ rng.normal(size=(4, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    with caplog.at_level(logging.INFO, "playledger.llm.neighbours"):
        assert recall(spark, vectors, SearchConfig(curves=8)) >= 0.95
    window_radius, num_positions, _ = caplog.records[-1].args
    assert window_radius < 0.005 * num_positions


def test_meets_recall_target_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 16)).astype(np.float32)
    vectors[::3] = 2 * vectors[0]
    assert recall(spark, vectors, SearchConfig()) >= 0.9


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (3, [2.0]),
        (4, [-1.0, 1.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = spark.createDataFrame(
        [
            *valid_rows,
            (4, [9.0, 9.0]),
            (None, [1.0, 1.0]),
            *enumerate(invalid_embeddings, 5),
        ],
        "vec_id long, embedding array<float>",
    ).withColumns({"score": F.lit("clash"), "probe": F.lit(None)})
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id NOT IN (2, 3, 4)")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    single_id_df = vectors_df.where("vec_id = 1")
    assert nearest_neighbours(single_id_df, single_id_df).collect() == []
