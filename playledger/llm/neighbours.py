"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Every vector has a position on each of several curves (``hilbert``). The curves are split into
ranges, which Spark range-partitions. A query scans the ranges in a window around each of its
positions, and the candidates are merged and ranked by exact inner product.

The required window width depends on the data, so it is calibrated: a sample of queries is answered
by brute force over all vectors, and the narrowest window that meets the target recall is used.
Windows are narrow for structured data. For uniformly distributed high-dimensional vectors, the
windows together approach a full scan, as with any index.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.batches import Batches, Columns, map_batches
from playledger.llm.documents import bounded_sample
from playledger.llm.hilbert import Curves
from playledger.llm.ragged import run_bounds, spans
from playledger.llm.slicing import iter_groups
from playledger.operators.keys import (
    join_skewed_aggregate,
    union_by_name,
    top_per_group,
)
from playledger.runtime import get_max_partitions, materialize

# Limits on the vectors indexed per batch and the inner products held in memory at once.
_INDEX_BATCH_SIZE = 4096
_MAX_SCORES_PER_BATCH = 1 << 21

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for a nearest neighbour search."""

    curves: int = 24
    # Target recall for the search windows, and the number of queries sampled to measure it.
    recall: float = 0.95
    measured_queries: int = 400
    # Maximum number of vectors used to fit the curves. All vectors are still indexed.
    sample_size: int = 8192
    # A range with more vectors than this is salted into multiple blocks.
    block_rows: int = 8192
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the top ``k`` ``vec_id`` found per ``query_id``, with ``rank`` and exact ``score``.

    Both inputs have ``vec_id`` and ``embedding`` columns. A query never matches its own id, and
    ties go to the smaller id. A row is ignored if its id is null, or if its vector is null, is all
    zeros or contains a null or non-finite value. For duplicate ids, the smallest vector is used.
    Shorter vectors are zero-padded.
    """
    spark = vectors.sparkSession
    # Only the first k + 1 duplicates of a vector can appear in a result, and duplicate queries have
    # the same candidates. Dropping the rest bounds the cost of heavily duplicated vectors.
    points = materialize(
        top_per_group(_clean_vectors(vectors), ["embedding"], ["vec_id"], k + 1)
    )
    valid_queries = materialize(_clean_vectors(queries))
    probes = materialize(
        valid_queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    )
    if points.isEmpty() or probes.isEmpty():
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )

    dim = union_by_name([points, probes]).agg(F.max(F.size("embedding"))).first()[0]
    sample = _collect_sample(points, config.sample_size, dim)
    curves_bc = spark.sparkContext.broadcast(
        Curves.fit(*sample, config.curves, config.seed)
    )
    tagged_dfs = [
        points.withColumn("probe", F.lit(0)),
        probes.withColumn("probe", F.lit(1)),
    ]
    indexed = materialize(
        _add_curve_positions(union_by_name(tagged_dfs).drop("place"), curves_bc, dim)
    )
    radius = _estimate_window_radius(indexed, curves_bc, dim, k, config)
    candidates = _search_windows(
        indexed, curves_bc.value.length, radius, dim, k + 1, config
    )

    rank_window = Window.partitionBy("probe_id").orderBy(F.desc("score"), "vec_id")
    candidate_struct = F.struct("place", "vec_id", "score")
    top_candidates = (
        candidates.withColumn("place", F.dense_rank().over(rank_window))
        .where(F.col("place") <= k + 1)
        .groupBy("probe_id")
        .agg(F.sort_array(F.collect_set(candidate_struct)).alias("found"))
        .join(probes.withColumnRenamed("vec_id", "probe_id"), "probe_id")
    )
    results = join_skewed_aggregate(
        valid_queries.withColumnRenamed("vec_id", "query_id"),
        top_candidates,
        ["embedding"],
    )
    neighbours = F.slice(
        F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k
    )
    return results.select("query_id", F.posexplode(neighbours)).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    by_id = vectors.where(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min(embedding).alias("embedding"))


def _ids_and_matrix(batch: pa.RecordBatch, dim: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = batch["embedding"].value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = batch["embedding"].flatten().to_numpy()
    return batch["vec_id"].to_numpy(), matrix


def _collect_sample(
    vectors: DataFrame, sample_size: int, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    sample = bounded_sample(
        vectors.select("vec_id", "embedding"), F.col("vec_id"), sample_size
    )
    return _ids_and_matrix(pa.concat_batches(sample.toArrow().to_batches()), dim)


def _add_curve_positions(
    vectors: DataFrame, curves_bc: Broadcast, dim: int
) -> DataFrame:
    """Add a ``positions`` column with each vector's position on every curve."""

    def compute_positions(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, batch.num_rows, _INDEX_BATCH_SIZE):
                chunk = batch.slice(start, _INDEX_BATCH_SIZE)
                positions = curves_bc.value.positions(*_ids_and_matrix(chunk, dim))
                yield dict(
                    zip(chunk.column_names, chunk.columns), positions=list(positions)
                )

    repartitioned = vectors.repartition(
        get_max_partitions(vectors.sparkSession), "vec_id"
    )
    return map_batches(
        repartitioned,
        compute_positions,
        f"{vectors.schema.toDDL()}, positions array<int>",
    )


def _estimate_window_radius(
    indexed: DataFrame, curves_bc: Broadcast, dim: int, k: int, config: SearchConfig
) -> int:
    """Estimate the window radius, in curve positions, needed to meet the target recall."""
    sample = _collect_sample(indexed.where("probe = 1"), config.measured_queries, dim)
    sample_bc = indexed.sparkSession.sparkContext.broadcast(
        (*sample, curves_bc.value.positions(*sample))
    )

    def search_brute_force(batches: Batches) -> Iterator[Columns]:
        probe_ids, probes, probe_positions = sample_bc.value
        for batch in batches:
            ids, matrix = _ids_and_matrix(batch, dim)
            positions = batch["positions"].flatten().to_numpy().reshape(len(ids), -1)
            for probe_idx, point_idx, scores in _top_k_dot_products(
                probes, ids, matrix, k + 1
            ):
                yield {
                    "probe_id": probe_ids[probe_idx],
                    "vec_id": ids[point_idx],
                    "score": scores,
                    "gap": np.abs(
                        probe_positions[probe_idx] - positions[point_idx]
                    ).min(axis=1),
                }

    schema = "probe_id long, vec_id long, score double, gap int"
    candidates = map_batches(indexed.where("probe = 0"), search_brute_force, schema)
    non_self_matches = candidates.where(F.col("probe_id") != F.col("vec_id"))
    ground_truth = top_per_group(
        non_self_matches, ["probe_id"], [F.desc("score"), "vec_id"], k
    )
    gaps = np.array([row.gap for row in ground_truth.select("gap").collect()] or [0])
    # A window must always cover enough of the sample to return k results.
    radius = max(int(np.quantile(gaps, config.recall, method="higher")), k + 1)
    _log.info(
        "windows reach %d of %d positions; measured recall %.3f",
        *(radius, curves_bc.value.length, np.mean(gaps <= radius)),
    )
    return radius


def _search_windows(
    indexed: DataFrame,
    curve_length: int,
    radius: int,
    dim: int,
    k: int,
    config: SearchConfig,
) -> DataFrame:
    """Return the top ``k`` vectors for each probe in each block that its windows overlap."""
    points = indexed.where("probe = 0")
    probes = indexed.where("probe = 1")
    range_width = math.ceil(radius / 2)
    n_salts = math.ceil(
        points.count() * min(range_width / curve_length, 1) / config.block_rows
    )
    curve_positions = F.posexplode("positions").alias("curve", "position")
    first_range, point_range, last_range = (
        F.floor(
            F.least(
                F.greatest(F.col("position") + offset, F.lit(0)),
                F.lit(curve_length - 1),
            )
            / range_width
        )
        for offset in (-radius, 0, radius)
    )
    build_side = points.select("*", curve_positions).withColumns(
        {"range": point_range, "salt": F.pmod(F.hash("vec_id"), F.lit(n_salts))}
    )
    probe_side = (
        probes.select("*", curve_positions)
        .withColumn("range", F.explode(F.sequence(first_range, last_range)))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))))
    )
    block_keys = ["curve", "range", "salt"]

    def search_blocks(batches: Batches) -> Iterator[Columns]:
        """Buffer one block's build side at a time and stream its probe side, of any size."""
        buffered_block = None
        for (*block, is_probe), slices in iter_groups(batches, [*block_keys, "probe"]):
            if not is_probe:
                buffered_block, (ids, matrix) = block, _ids_and_matrix(
                    pa.concat_batches(slices), dim
                )
            elif block == buffered_block:
                for probe_ids, vectors in (
                    _ids_and_matrix(batch, dim) for batch in slices
                ):
                    for probe_idx, point_idx, scores in _top_k_dot_products(
                        vectors, ids, matrix, k
                    ):
                        yield {
                            "probe_id": probe_ids[probe_idx],
                            "vec_id": ids[point_idx],
                            "score": scores,
                        }

    blocks = (
        union_by_name([build_side, probe_side])
        .select(*block_keys, "probe", "vec_id", "embedding")
        .repartitionByRange(get_max_partitions(indexed.sparkSession), *block_keys)
        .sortWithinPartitions(*block_keys, "probe")
    )
    return map_batches(
        blocks, search_blocks, "probe_id long, vec_id long, score double"
    )


def _top_k_dot_products(
    probes: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each probe's top ``k`` points as arrays of probe indices, point indices and scores.

    A matrix product selects the candidates. Their scores are then recomputed by summing from left
    to right, so a pair gets exactly the same floating-point score in every batch.
    """
    chunk_size = max(1, _MAX_SCORES_PER_BATCH // len(points))
    effective_k = min(k, len(points))
    tolerance = 1e-12 * np.abs(points).max()
    for start in range(0, len(probes), chunk_size):
        chunk = probes[start : start + chunk_size]
        approx_scores = chunk @ points.T
        cutoff = np.partition(approx_scores, -effective_k, axis=1)[
            :, -effective_k
        ] - tolerance * np.abs(chunk).sum(axis=1)
        probe_idx, point_idx = np.nonzero(approx_scores >= cutoff[:, None])
        scores = np.zeros(len(probe_idx))
        for probe_coords, point_coords in zip(chunk.T, points.T):
            scores += probe_coords[probe_idx] * point_coords[point_idx]
        order = np.lexsort((ids[point_idx], -scores, probe_idx))
        bounds = run_bounds(probe_idx)
        top_idx = order[spans(bounds[:-1], np.minimum(np.diff(bounds), k))]
        yield start + probe_idx[top_idx], point_idx[top_idx], scores[top_idx]
