"""Approximate monthly metrics from sketches whose size is bounded regardless of play volume."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.times import truncate_to_month
from playledger.loading import publish
from playledger.sources.inputs import Inputs
from playledger.tables import TRACKS, Table, by_month

ARTIST_REACH = Table(
    "reporting",
    "artist_reach",
    {
        "artist_id": "string",
        "month_start": "date",
        "plays": "bigint",
        "audience": "binary",
    },
    key=("artist_id", "month_start"),
    partitioned_by=by_month("month_start"),
)

# HyperLogLog sketches with 2^14 registers: at most 16 KB each, with a standard error of 0.8%.
_REGISTER_BITS = 14

QUANTILE_FEATURES = ("tempo", "energy", "loudness", "valence")
PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of ``percentile_approx`` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Each sketch is sampled at this many evenly spaced ranks, which adds 1 / steps of rank error.
_QUANTILE_STEPS = 500


def _monthly_plays(inputs: Inputs) -> DataFrame:
    return inputs.track_plays().withColumn(
        "month_start", truncate_to_month(F.col("played_at"))
    )


def approx_artist_reach(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Estimate each artist's distinct listeners per month and overall (period ``all``).

    Writes one HyperLogLog sketch per artist and month. The overall estimate is the union of these
    sketches, and any other range of months can be computed from them without rescanning the plays.
    """
    inputs = Inputs(spark, location)
    merge_aggs = F.sum("plays").alias("plays"), F.hll_union_agg("audience").alias(
        "audience"
    )
    sketches = (
        _monthly_plays(inputs)
        .groupBy("track_id", "month_start")
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("listener_id", _REGISTER_BITS).alias("audience"),
        )
        .join(inputs.table(TRACKS).where(F.col("artist_id").isNotNull()), "track_id")
        .groupBy(*ARTIST_REACH.key)
        .agg(*merge_aggs)
    )
    published = publish(inputs, target, ARTIST_REACH, sketches)
    monthly = published.withColumn(
        "period", F.left(F.col("month_start").cast("string"), F.lit(7))
    )
    overall = published.groupBy("artist_id", F.lit("all").alias("period")).agg(
        *merge_aggs
    )
    return overall.unionByName(monthly.drop("month_start")).select(
        "artist_id",
        "period",
        "plays",
        F.hll_sketch_estimate("audience").alias("listeners"),
    )


def approx_feature_quantiles(
    spark: SparkSession, location: str, *, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly percentiles of tempo, energy, loudness and valence across all plays.

    Plays are counted per track before the catalog join, so the raw log is never shuffled. Each
    count is decomposed into powers of two. Each power gets a quantile sketch of equally weighted
    tracks, and a month's sketches are then merged by weight.
    """
    inputs = Inputs(spark, location)
    probabilities = F.lit(np.arange(1, _QUANTILE_STEPS + 1) / _QUANTILE_STEPS)
    sketches = (
        F.struct(
            F.lit(name).alias("feature"),
            (F.col("weight") * F.count(name)).alias("plays"),
            F.percentile_approx(name, probabilities, _QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        for name in QUANTILE_FEATURES
    )
    powers = F.expr(
        "transform(sequence(0, int(log2(count)) + 1), bit -> count & (1L << bit))"
    )
    feature_window = Window.partitionBy("month_start", "feature")
    reaches_percentile = 100 * F.col("so_far") >= F.col("percentile") * F.col("in_all")
    return (
        _monthly_plays(inputs)
        .groupBy("month_start", "track_id")
        .count()
        .join(inputs.table(TRACKS), "track_id")
        .withColumn("weight", F.explode(F.array_remove(powers, 0)))
        .groupBy("month_start", "weight")
        .agg(F.array(*sketches).alias("sketches"))
        .select("month_start", F.inline("sketches"))
        .select("month_start", "feature", "plays", F.explode("values").alias("value"))
        .withColumn("so_far", F.sum("plays").over(feature_window.orderBy("value")))
        .withColumn("in_all", F.sum("plays").over(feature_window))
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .where(reaches_percentile)
        .groupBy("month_start", "feature", "percentile")
        .agg(
            F.expr(f"max(in_all) div {_QUANTILE_STEPS}").alias("value_count"),
            F.min("value").alias("estimate"),
        )
    )


def approx_heavy_tracks(
    spark: SparkSession, location: str, *, share: float = 0.001
) -> DataFrame:
    """Find each month's most played tracks (heavy hitters) using a frequent-items sketch.

    Returns every track with at least ``share`` of a month's plays, and none with less than
    ``share / 2``. The count error is less than ``share / 4`` of the month's plays.
    """
    # A sketch that tracks m items has a count error of at most 2.7 / m of all plays.
    max_items_tracked = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    monthly_top = (
        _monthly_plays(Inputs(spark, location))
        .groupBy("month_start")
        .agg(
            F.count("*").alias("month_plays"),
            F.expr(f"approx_top_k(track_id, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
        )
    )
    tracks = monthly_top.select(
        "month_start",
        F.inline("top").alias("track_id", "estimated_plays"),
        "month_plays",
    )
    return tracks.where(F.col("estimated_plays") >= 0.75 * share * F.col("month_plays"))
