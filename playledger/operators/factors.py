"""Low-rank factorization of a sparse count matrix using alternating least squares (ALS).

Each side's counts are partitioned into blocks by key once and cached. Iterations shuffle only the
factor vectors: one copy per block that needs it, regardless of how many counts reference it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.batches import Batches, Columns, map_batches
from playledger.functions.vectors import dot, matrix_vector_product
from playledger.operators.keys import broadcast_if_small
from playledger.operators.numbering import encode_keys, count_keys, build_key_index
from playledger.parcels import (
    BLOCK_MESSAGE_SCHEMA,
    BlockPayloads,
    partition_by_block,
    pack_message,
    map_blocks,
    group_indices_by_label,
)
from playledger.runtime import (
    cached,
    run_in_parallel,
    materialize,
    choose_partition_count,
)

# Target counts per salt bucket when aggregating a skewed row or column. Does not affect results.
COUNTS_PER_SALT = 500_000

# Approximate limits on packed counts and vectors per block: about 500 MB each.
COUNTS_PER_BLOCK = 128_000_000
VECTORS_PER_BLOCK = 8_000_000

# Confidence weight added per unit of log count, and the L2 penalty per non-zero entry.
CONFIDENCE = 2.0
REGULARISATION = 0.1

_OTHER_SIDE = {"column": "row", "row": "column"}


@dataclass(frozen=True)
class Factors:
    """Row and column factors, each with ``key``, ``entries`` (number of non-zeros) and ``vector``.

    The dot product of a row vector and a column vector estimates their affinity.
    """

    rows: DataFrame
    columns: DataFrame


def factorize(
    counts: DataFrame,
    rank: int,
    iterations: int = 5,
    counts_per_lane: int = COUNTS_PER_SALT,
    symmetric_over: DataFrame | None = None,
) -> Factors:
    """Factorize a table of ``row``, ``column`` and ``count``, treating counts as implicit feedback.

    Implements Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets"
    (2008). Keys may be of any type. The normal equations of a skewed key are partially aggregated
    across several tasks, then merged and solved once. Scans ``counts`` several times.

    For a symmetric matrix, pass a key index as ``symmetric_over`` to scan and pack it only once.
    ``counts`` must then encode each ``key`` as its ``number`` in the index, whose ``uses`` column
    estimates the number of counts per key.
    """
    spark = counts.sparkSession
    if symmetric_over is None:
        sides = list(_OTHER_SIDE)
        key_indexes = run_in_parallel(
            spark, lambda side: build_key_index(count_keys(counts, side)), sides
        )
        for side, key_index in zip(sides, key_indexes, strict=True):
            counts = materialize(encode_keys(counts, side, key_index))
    else:
        sides, key_indexes = ["row"], [symmetric_over]
    sizes = [
        key_index.agg(F.count("*"), F.sum("uses")).first() for key_index in key_indexes
    ]
    num_entries = sizes[0][1] or 0
    blocks = _block_count(
        spark.sparkContext.defaultParallelism, max(sizes)[0], num_entries
    )

    def build_count_blocks(side: str, key_index: DataFrame) -> DataFrame:
        salted = _salt_counts(counts, side, key_index, counts_per_lane)
        partitioned = salted.repartition(
            choose_partition_count(spark, num_entries), "number", "lane"
        )
        return partition_by_block(
            map_batches(
                partitioned, partial(_pack_counts, blocks), BLOCK_MESSAGE_SCHEMA
            ),
            blocks,
        )

    def build_requests(count_blocks: DataFrame) -> DataFrame:
        return partition_by_block(
            materialize(map_blocks(partial(_request_vectors, blocks), count_blocks)),
            blocks,
        )

    def key_by_side(dfs: list[DataFrame]) -> dict[str, DataFrame]:
        return {"column": dfs[0], "row": dfs[-1]}

    initial_factors = key_indexes[-1].select(
        "number", "uses", _initial_vector(rank).alias("vector")
    )
    factors = {
        "row": map_batches(
            initial_factors, partial(_initialize_blocks, blocks), BLOCK_MESSAGE_SCHEMA
        )
    }
    packed_counts = list(map(build_count_blocks, sides, key_indexes))
    with cached(*packed_counts):
        requests = run_in_parallel(spark, build_requests, packed_counts)
        with cached(*requests):
            for side, other_side in list(_OTHER_SIDE.items()) * iterations:
                owner_blocks = partition_by_block(factors[other_side], blocks)
                fixed_factors = map_blocks(
                    partial(_send_vectors, blocks, rank),
                    key_by_side(requests)[side],
                    owner_blocks,
                )
                update_fn = partial(_update_factors, blocks, rank)
                updated = map_blocks(
                    update_fn,
                    key_by_side(packed_counts)[side],
                    partition_by_block(fixed_factors, blocks),
                )
                factors[side] = materialize(updated)

    def decode_factors(side: str) -> DataFrame:
        schema = "number int, entries long, vector array<double>"
        vectors = map_blocks(
            partial(_to_factor_rows, rank),
            partition_by_block(factors[side], blocks),
            schema=schema,
        )
        joined = key_by_side(key_indexes)[side].join(vectors, "number")
        return joined.select("key", "entries", "vector")

    return Factors(decode_factors("row"), decode_factors("column"))


def normalize_row_factors(factors: Factors, rank: int) -> DataFrame:
    """Return the row factors as unit vectors in ``direction``, for row-to-row similarity.

    The basis of a factorization is arbitrary, so angles between raw vectors are too. Vectors are
    rescaled so that the dot product of two directions is the cosine similarity of the
    reconstructed rows.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(_gram_matrix(factors.columns, rank))
    gram_sqrt = (eigenvectors * np.sqrt(eigenvalues.clip(0))) @ eigenvectors.T

    scaled = F.col("scaled")
    unit_vector = F.transform(
        scaled, lambda value: F.zeroifnull(F.try_divide(value, "length"))
    )
    return (
        factors.rows.withColumn(
            "scaled", matrix_vector_product(gram_sqrt.tolist(), F.col("vector"))
        )
        .withColumn("length", F.sqrt(dot(scaled, scaled, rank)))
        .select("key", "entries", unit_vector.alias("direction"))
    )


def _initial_vector(rank: int) -> Column:
    """Return an initial vector of roughly unit length, derived from a hash of ``key``."""
    scale = (3 / rank) ** 0.5 / 2**63
    dims = F.sequence(F.lit(1), F.lit(rank))
    return F.transform(dims, lambda dim: F.xxhash64("key", dim) * scale)


def _gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of each vector's outer product with itself."""
    exploded = vectors.select("vector", F.posexplode("vector").alias("axis", "value"))
    sums = (F.expr(f"sum(value * vector[{axis}])") for axis in range(rank))
    gram = np.zeros((rank, rank))
    for axis, *row in exploded.groupBy("axis").agg(*sums).collect():
        gram[axis] = row
    return gram


def _block_count(num_cores: int, num_keys: int, num_entries: int) -> int:
    """Return the smallest number of blocks that fit in memory and keep half the cores busy.

    Each additional block shuffles up to one more copy of every vector per iteration.
    """
    capacity = COUNTS_PER_BLOCK if num_keys <= VECTORS_PER_BLOCK else VECTORS_PER_BLOCK
    return max(2, num_cores // 2, math.ceil(num_entries / capacity))


def _salt_counts(
    counts: DataFrame, side: str, key_index: DataFrame, counts_per_lane: int
) -> DataFrame:
    """Key counts by ``number`` and ``other``. The salt ``lane`` is >= 1 for skewed keys, else 0."""
    num_salts = F.ceil(F.col("uses") / counts_per_lane).alias("lanes")
    skewed_keys = key_index.select("number", num_salts).where("lanes > 1")
    side_counts = counts.withColumnsRenamed(
        {side: "number", _OTHER_SIDE[side]: "other"}
    )
    return side_counts.join(
        broadcast_if_small(skewed_keys, skewed_keys.count()), "number", "left"
    ).select(
        "number",
        F.zeroifnull(F.pmod(F.hash("other"), "lanes") + 1).alias("lane"),
        "other",
        F.col("count").cast("double"),
    )


def _pack_counts(blocks: int, batches: Batches) -> Iterator[Columns]:
    """Pack a partition's counts into one message per block. Salt 0 maps to the key's owner block."""
    batch_arrays = [
        [column.to_numpy() for column in batch.columns] for batch in batches
    ]
    if not batch_arrays:
        return
    columns = [np.concatenate(column) for column in zip(*batch_arrays, strict=True)]
    order = np.argsort(columns[0].astype(np.int64) << 32 | columns[2])
    ids, salts, other_ids, counts = (column[order] for column in columns)
    for block, indices in group_indices_by_label((ids + salts) % blocks):
        unique_ids, starts = np.unique(ids[indices], return_index=True)
        yield pack_message(
            block,
            unique_ids,
            salts[indices][starts],
            starts,
            other_ids[indices],
            counts[indices],
        )


def _request_vectors(blocks: int, packed_counts: BlockPayloads) -> Iterator[Columns]:
    """Request the vectors this block needs from the blocks that own them."""
    id_arrays = []
    for ids, salts, _, other_ids, _ in packed_counts:
        block = (ids[:1] + salts[:1]) % blocks
        id_arrays.append(other_ids)
        if sum(map(len, id_arrays)) > 2 * len(id_arrays[0]):
            id_arrays = [pd.unique(np.concatenate(id_arrays))]
    requested_ids = np.sort(pd.unique(np.concatenate(id_arrays)))
    for owner_block, indices in group_indices_by_label(requested_ids % blocks):
        yield pack_message(owner_block, block, requested_ids[indices])


def _initialize_blocks(blocks: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        ids = batch["number"].to_numpy()
        entry_counts = batch["uses"].to_numpy()
        for owner_block, indices in group_indices_by_label(ids % blocks):
            yield pack_message(
                owner_block,
                ids[indices],
                entry_counts[indices],
                _lists_to_matrix(batch["vector"])[indices],
            )


def _send_vectors(
    blocks: int, rank: int, requests: BlockPayloads, factors: BlockPayloads
) -> Iterator[Columns]:
    """Send every block its requested vectors and this owner block's partial Gram matrix."""
    ids, _, vectors = map(
        np.concatenate, zip(*_merge_block_factors(rank, factors), strict=True)
    )
    index = pd.Index(ids)
    vectors_f64 = vectors.astype(float)
    gram = vectors_f64.T @ vectors_f64
    ids_by_block = {block.item(): requested_ids for block, requested_ids in requests}
    for block in range(blocks):
        requested_ids = ids_by_block.get(block, ids[:0])
        yield pack_message(
            block, gram, requested_ids, vectors[index.get_indexer(requested_ids)]
        )


def _update_factors(
    blocks: int, rank: int, packed_counts: BlockPayloads, fixed_factors: BlockPayloads
) -> Iterator[Columns]:
    """Solve a block's unsalted keys and send partial sums for salted keys to their owner blocks."""
    grams, fixed_ids, vectors = map(np.concatenate, zip(*fixed_factors, strict=True))
    gram = grams.reshape(-1, rank, rank).sum(axis=0)
    vectors = vectors.reshape(-1, rank)
    index = pd.Index(fixed_ids)
    for ids, salts, starts, other_ids, counts in packed_counts:
        offsets = np.append(starts, len(other_ids))
        other_vectors = vectors.take(index.get_indexer(other_ids), axis=0).astype(float)
        sums = _build_normal_equations(
            other_vectors, CONFIDENCE * np.log1p(counts), offsets
        )
        entry_counts = np.diff(offsets)
        for label, indices in group_indices_by_label(2 * (ids % blocks) + (salts > 0)):
            owner_block, is_salted = divmod(label, 2)
            results = (
                (sums[indices], gram)
                if is_salted
                else (
                    _solve_normal_equations(sums[indices], entry_counts[indices], gram),
                )
            )
            yield pack_message(
                owner_block, ids[indices], entry_counts[indices], *results
            )


def _build_normal_equations(
    vectors: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build normal equations for each segment of counts, with the right-hand side as the last row."""
    rank = vectors.shape[1]
    weighted = np.empty((len(vectors), rank + 1))
    np.multiply(vectors, weights[:, None], out=weighted[:, :rank])
    weighted[:, rank] = 1 + weights
    sums = np.empty((len(offsets) - 1, rank + 1, rank))
    for segment_sums, (start, end) in zip(
        sums, pairwise(offsets.tolist()), strict=True
    ):
        np.dot(weighted[start:end].T, vectors[start:end], out=segment_sums)
    return sums


def _solve_normal_equations(
    sums: np.ndarray, entry_counts: np.ndarray, gram: np.ndarray
) -> np.ndarray:
    penalty = REGULARISATION * entry_counts[:, None, None] * np.eye(len(gram))
    solution = np.linalg.solve(gram + sums[:, :-1] + penalty, sums[:, -1, :, None])
    # Casting to float32 masks rounding differences caused by summation order.
    return solution[:, :, 0].astype(np.float32)


def _merge_block_factors(
    rank: int, factors: BlockPayloads
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield an owner block's IDs, entry counts and vectors, merging and solving salted keys."""
    partial_sums = []
    for ids, entry_counts, values, *gram in factors:
        if gram:
            partial_sums.append(
                (ids, entry_counts, values.reshape(-1, rank + 1, rank), *gram)
            )
        else:
            yield ids, entry_counts, values.reshape(-1, rank)
    if partial_sums:
        ids, entry_counts, sums, grams = map(
            np.concatenate, zip(*partial_sums, strict=True)
        )
        order = np.argsort(ids)
        ids, starts = np.unique(ids[order], return_index=True)
        entry_counts, sums = (
            np.add.reduceat(values[order], starts) for values in (entry_counts, sums)
        )
        yield ids, entry_counts, _solve_normal_equations(
            sums, entry_counts, grams.reshape(-1, rank, rank)[0]
        )


def _to_factor_rows(rank: int, factors: BlockPayloads) -> Iterator[Columns]:
    for ids, entry_counts, vectors in _merge_block_factors(rank, factors):
        yield {
            "number": ids,
            "entries": entry_counts,
            "vector": _matrix_to_lists(vectors.astype(float)),
        }


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
