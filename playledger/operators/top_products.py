"""Each row's best columns under a factor model: exactly, but without scoring every pair.

Columns are put in boxes, longest vectors first and by direction among those of like length, and the
boxes on shelves. A row searches the first shelf, whose last place sets a bar, and then only shelves
with vectors long enough to clear it. On a shelf it skips the boxes whose bounds on length and on
each axis stay below the bar, which rises as it goes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.batches import Columns, map_groups
from playledger.functions.constants import typed_literal
from playledger.functions.vectors import dot
from playledger.operators.balance import BLOCK_COLUMNS, partition_into_blocks
from playledger.operators.factors import Factors
from playledger.operators.keys import top_per_group
from playledger.operators.numbering import encode_keys
from playledger.operators.sequences import with_offsets
from playledger.parcels import group_indices_by_label
from playledger.runtime import materialize

COLUMNS_PER_BLOCK = 128
BLOCKS_PER_SHARD = 512

# The most rows that visit a shelf at once.
ROWS_PER_QUERY_BATCH = 20_000

# Vectors are of like length if they differ by less than this factor.
_NORM_BUCKET_RATIO = 1.25

# Bounds are widened by this share, far more than rounding can move a score.
_EPSILON = 1e-9

# A visit cuts its contenders down to the best whenever it has more than this many.
_MAX_CANDIDATES = 2_000_000


def find_top_k_unseen(
    factors: Factors,
    seen: DataFrame,
    rank: int,
    places: int,
    columns_per_box: int = COLUMNS_PER_BLOCK,
    rows_per_visit: int = ROWS_PER_QUERY_BATCH,
    boxes_per_shelf: int = BLOCKS_PER_SHARD,
) -> DataFrame:
    """For each ``row``, the best ``column`` outside ``seen`` at each ``place``, with its ``score``.

    ``seen`` has pairs of ``row`` and ``column``. Ties go to the smaller column.
    """
    shelf_size = columns_per_box * boxes_per_shelf

    def shelved(numbered: DataFrame, number: str) -> DataFrame:
        shelf = F.floor(F.col(number) / shelf_size)
        seat = F.col(number) % shelf_size
        return numbered.withColumns(
            {"shelf": shelf.cast("int"), "seat": seat.cast("int")}
        )

    columns = shelved(_index_columns(factors.columns, rank), "number")
    rows = factors.rows.selectExpr("key AS row", "vector AS taste")
    rows = rows.withColumn("reach", _l2_norm(F.col("taste"), rank))
    numbered = encode_keys(seen, "column", columns.withColumnRenamed("column", "key"))
    by_shelf = shelved(numbered, "column").groupBy("row", "shelf")
    seen_seats = materialize(by_shelf.agg(F.collect_list("seat").alias("seen")))
    types = dict(rows.dtypes + columns.dtypes)
    schema = f"row {types['row']}, column {types['column']}, score double"

    def search(visits: DataFrame, shelves: str) -> DataFrame:
        guests = visits.join(seen_seats, ["row", "shelf"], "left")
        hosts = columns.where(shelves).select(
            "shelf", "seat", "column", "vector", "length"
        )
        parties = partition_into_blocks(
            guests, hosts, ["shelf"], rows_per_visit, shelf_size
        )
        work = partial(_search_shard, places, columns_per_box)
        return map_groups(parties, ["shelf", *BLOCK_COLUMNS], work, schema)

    def best(scores: DataFrame) -> DataFrame:
        return top_per_group(scores, ["row"], [F.desc("score"), "column"], places)

    newcomers = materialize(
        rows.withColumns({"shelf": F.lit(0), "bar": F.lit(-math.inf)})
    )
    first = materialize(best(search(newcomers, "shelf = 0")))
    bars = first.where(F.col("place") == places).selectExpr("row", "score AS bar")
    barred = rows.join(bars, "row", "left").fillna(-math.inf, ["bar"])
    later = search(_find_candidate_shards(materialize(barred), columns), "shelf > 0")
    return best(first.drop("place").unionByName(later))


def _index_columns(columns: DataFrame, rank: int) -> DataFrame:
    vector = F.col("vector")
    signed = F.concat(vector, F.transform(vector, lambda value: -value))
    described = columns.select(
        F.col("key").alias("column"),
        vector,
        _l2_norm(vector, rank).alias("length"),
        F.array_position(signed, F.array_max(signed)).alias("direction"),
    ).withColumn("level", F.floor(F.log(_NORM_BUCKET_RATIO, "length")))
    order = [F.desc("level"), "direction", "column"]
    return materialize(with_offsets(materialize(described), order, number=F.lit(1)))


def _find_candidate_shards(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Each row with each ``shelf`` after the first that might reach its ``bar``."""
    # The range of floating-point numbers bounds the number of levels.
    ends = (F.max(name).alias(name) for name in ("length", "shelf"))
    extents = columns.groupBy("level").agg(*ends).drop("level")
    levels = [level.asDict() for level in extents.collect()]
    long_enough = F.filter(
        typed_literal(levels, "array<struct<length: double, shelf: int>>"),
        lambda level: (1 + _EPSILON) * F.col("reach") * level["length"] >= F.col("bar"),
    )
    return (
        rows.withColumn("last", F.array_max(long_enough["shelf"]))
        .where("last > 0")
        .select(*rows.columns, F.explode(F.sequence(F.lit(1), "last")).alias("shelf"))
    )


def _search_shard(
    places: int, box_size: int, guests: pa.Table, hosts: pa.Table
) -> Iterator[Columns]:
    """The best unseen ``hosts`` of each of ``guests``, as far as they might reach its ``bar``."""
    if not (guests.num_rows and hosts.num_rows):
        return
    hosts = hosts.sort_by("seat")
    tastes = _to_matrix(guests["taste"])
    vectors = _to_matrix(hosts["vector"])
    precedence = pc.rank(hosts["column"].combine_chunks()).to_numpy()

    def best(contenders: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        guest, host = pairs = np.hstack(contenders)
        # Unlike a matrix product, a sum axis by axis rounds alike wherever a pair is scored.
        scores = sum(
            tastes[guest, axis] * vectors[host, axis] for axis in range(tastes.shape[1])
        )
        order = np.lexsort((precedence[host], -scores, guest))
        kept = order[
            np.arange(len(order)) - np.searchsorted(guest[order], guest[order]) < places
        ]
        return pairs[:, kept], scores[kept]

    held, count = [np.empty((2, 0), int)], 0
    for pairs in _iter_candidates(
        places, box_size, guests, tastes, vectors, hosts["length"].to_numpy()
    ):
        held.append(pairs)
        count += pairs.shape[1]
        if count > _MAX_CANDIDATES:
            held, count = [best(held)[0]], 0
    (guest, host), scores = best(held)
    yield {
        "row": guests["row"].take(guest).combine_chunks(),
        "column": hosts["column"].take(host).combine_chunks(),
        "score": scores,
    }


def _iter_candidates(
    places: int,
    box_size: int,
    guests: pa.Table,
    tastes: np.ndarray,
    vectors: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[np.ndarray]:
    """Box by box, the positions of guests and of unseen vectors that are among their best yet."""
    reach = guests["reach"].to_numpy()
    seen = guests["seen"].combine_chunks()
    viewers = pc.list_parent_indices(seen).to_numpy()
    seats = seen.flatten().to_numpy()
    seen_by_box = dict(group_indices_by_label(seats // box_size))
    signed = np.hstack([tastes.clip(min=0), tastes.clip(max=0)])
    slack = _EPSILON * reach * lengths.max()
    leading = np.repeat(guests["bar"].to_numpy()[:, None], places, axis=1)
    bars = leading[:, 0] - slack
    for box, start in enumerate(range(0, len(vectors), box_size)):
        own = vectors[start : start + box_size]
        by_length = reach * lengths[start : start + box_size].max()
        by_corner = signed @ np.concatenate([own.max(axis=0), own.min(axis=0)])
        is_near = np.minimum(by_length, by_corner) >= bars
        near = np.flatnonzero(is_near)
        scores = tastes[near] @ own.T
        if (at := seen_by_box.get(box)) is not None:
            at = at[is_near[viewers[at]]]
            scores[np.searchsorted(near, viewers[at]), seats[at] - start] = -np.inf
        gains = scores.max(axis=1) >= bars[near]
        near, scores = near[gains], scores[gains]
        leading[near] = np.partition(np.hstack([leading[near], scores]), -places)[
            :, -places:
        ]
        bars[near] = leading[near, 0] - slack[near]
        guest, host = np.nonzero((scores >= bars[near, None]) & (scores > -np.inf))
        yield np.stack([near[guest], start + host])


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _l2_norm(vector: Column, rank: int) -> Column:
    return F.sqrt(dot(vector, vector, rank))
