"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

The space is split at quantiles, one axis at a time, into cells with roughly equal point counts
(the ``box`` column). Each point first searches its own cell. It then probes only the cells that are
closer than its k-th neighbour so far, which keeps the result exact.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.balance import BLOCK_COLUMNS, partition_into_blocks
from playledger.operators.keys import broadcast_if_small, top_per_group
from playledger.runtime import materialize, choose_partition_count

POINTS_PER_CELL = 1500

# Estimated number of cells each point probes, used to size partitions.
_PROBES_PER_POINT = 10

# Relative jitter added to coordinates so that splits can separate equal values.
_JITTER = 1e-9

_NEIGHBOUR_SCHEMA = "id string, neighbour string, distance double"


def find_nearest_neighbours(
    points: DataFrame, axes: list[str], k: int, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Find the ``k`` nearest other points to each point by Euclidean distance over ``axes``.

    ``points`` must have a string ``id``. Returns ``id``, ``neighbour``, ``distance`` and the rank
    as ``place``. Ties for the k-th neighbour are broken arbitrarily.
    """
    num_points, *stddevs = points.agg(F.count("*"), *map(F.stddev_pop, axes)).first()
    stddev_by_axis = dict(zip(axes, stddevs, strict=True))
    num_partitions = choose_partition_count(
        points.sparkSession, num_points * _PROBES_PER_POINT
    )
    indexed = points.select("id", *axes, F.lit(0).cast("bigint").alias("box"))
    levels, num_cells = [], 1
    for axis, bins in _choose_bins_per_axis(
        stddev_by_axis, boxes=num_points / points_per_cell
    ).items():
        quantiles = [i / bins for i in range(1, bins)]
        splits = F.percentile_approx(
            _jittered_coordinate(axis), quantiles, 100 * bins
        ).alias("cuts")
        level = _SplitLevel(
            axis, bins, num_cells, materialize(indexed.groupBy("box").agg(splits))
        )
        levels.append(level)
        indexed = level.settle(indexed)
        num_cells = num_cells * bins
    indexed = materialize(indexed).repartition(num_partitions, "box")

    search = _make_cell_search(axes, k)
    same_cell = materialize(
        indexed.withColumn("reach", F.lit(math.inf))
        .groupBy("box")
        .applyInPandas(lambda cell: search(cell, cell), _NEIGHBOUR_SCHEMA)
    )
    search_radius = F.when(F.count("*") == k, F.max("distance")).alias("reach")
    probes = (
        indexed.join(same_cell.groupBy("id").agg(search_radius), "id", "left")
        .fillna(math.inf, ["reach"])
        .withColumnRenamed("box", "home")
        .withColumns({"box": F.lit(0).cast("bigint"), "away": F.lit(0.0)})
    )
    for level in levels:
        probes = level.visit(probes)
    # Cells in dense regions get many probes. Limit skew by batching them, with a cell copy each.
    queries, candidates = partition_into_blocks(
        probes.where(F.col("box") != F.col("home")),
        indexed.toDF(*indexed.columns),
        ["box"],
        left_rows=4 * points_per_cell,
        right_rows=4 * points_per_cell,
    )
    blocks = queries.groupBy("box", *BLOCK_COLUMNS).cogroup(
        candidates.groupBy("box", *BLOCK_COLUMNS)
    )
    cross_cell = blocks.applyInPandas(search, _NEIGHBOUR_SCHEMA)
    return top_per_group(
        same_cell.unionByName(cross_cell), ["id"], ["distance", "neighbour"], k
    )


def _choose_bins_per_axis(
    stddev_by_axis: dict[str, float], boxes: float
) -> dict[str, int]:
    """Return the bin count of each split axis, repeatedly halving the widest bins."""
    bins = dict.fromkeys(stddev_by_axis, 1)
    while math.prod(bins.values()) < boxes:
        bins[
            max(stddev_by_axis, key=lambda axis: stddev_by_axis[axis] / bins[axis])
        ] *= 2
    return {axis: count for axis, count in bins.items() if count > 1}


def _jittered_coordinate(axis: str) -> Column:
    jitter = F.xxhash64("id", F.lit(axis)) * (_JITTER / 2**63)
    return F.col(axis) + jitter * (1 + F.abs(axis))


@dataclass(frozen=True)
class _SplitLevel:
    """Split points (``cuts``) dividing each of ``boxes`` cells into ``slabs`` bins on one axis."""

    axis: str
    slabs: int
    boxes: int
    cuts: DataFrame

    def settle(self, points: DataFrame) -> DataFrame:
        """Assign each point to the child cell that contains it."""
        bin_index = F.size(
            F.filter("cuts", lambda split: split < _jittered_coordinate(self.axis))
        )
        return (
            self._with_cuts(points)
            .withColumn("box", self._box_of(bin_index))
            .drop("cuts")
        )

    def visit(self, points: DataFrame) -> DataFrame:
        """Replicate each point to every child cell closer than its search radius (``reach``)."""
        bin_index = F.col("slab")
        position = _jittered_coordinate(self.axis)
        lower = F.get("cuts", bin_index - 1)
        upper = F.get("cuts", bin_index)
        axis_distance = F.greatest(lower - position, position - upper, F.lit(0.0))
        return (
            self._with_cuts(points)
            .withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(self.slabs - 1))))
            .withColumns(
                {"away": F.hypot("away", axis_distance), "box": self._box_of(bin_index)}
            )
            .where(F.col("away") < F.col("reach"))
            .drop("cuts", "slab")
        )

    def _box_of(self, bin_index: Column) -> Column:
        return F.col("box") * self.slabs + bin_index

    def _with_cuts(self, points: DataFrame) -> DataFrame:
        if self.boxes == 1:
            return points.withColumn("cuts", self.cuts.select("cuts").scalar())
        # If the split points are too many to broadcast, there are enough cells to shuffle evenly.
        return points.join(
            broadcast_if_small(self.cuts, self.boxes * self.slabs), "box"
        )


def _make_cell_search(axes: list[str], k: int) -> Callable[..., pd.DataFrame]:
    """Build a function that finds each query's ``k`` nearest candidates within radius ``reach``."""

    def search_batch(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        sq_dists = np.zeros((len(queries), len(candidates)))
        for axis in axes:
            sq_dists += (
                np.subtract.outer(queries[axis].to_numpy(), candidates[axis].to_numpy())
                ** 2
            )
        self_idx = pd.Index(candidates["id"]).get_indexer(queries["id"])
        sq_dists[self_idx >= 0, self_idx[self_idx >= 0]] = np.inf
        num_neighbours = min(k, len(candidates))
        neighbour_idx = np.argpartition(sq_dists, num_neighbours - 1, axis=1)[
            :, :num_neighbours
        ].ravel()
        query_idx = np.repeat(np.arange(len(queries)), num_neighbours)
        neighbours = pd.DataFrame(
            {
                "id": queries["id"].to_numpy()[query_idx],
                "neighbour": candidates["id"].to_numpy()[neighbour_idx],
                "distance": np.sqrt(sq_dists[query_idx, neighbour_idx]),
            }
        )
        return neighbours[
            neighbours["distance"] < queries["reach"].to_numpy()[query_idx]
        ]

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        candidates = candidates.sort_values("id")
        # Batch the queries to bound the size of the distance matrix.
        starts = range(0, len(queries), 256)
        return pd.concat(
            search_batch(queries[i : i + starts.step], candidates) for i in starts
        )

    return search
