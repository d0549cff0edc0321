"""Audio feature correlations and track similarity across the catalog."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.aggregates import spread
from playledger.operators.neighbours import find_nearest_neighbours
from playledger.sources.inputs import Inputs
from playledger.tables import AUDIO_MEASURES, TRACKS

CORRELATED_COLUMNS = sorted((*AUDIO_MEASURES, "duration_ms", "popularity"))

# Measures in the range [0, 1], which can be compared without scaling.
UNIT_MEASURES = [name for name in AUDIO_MEASURES if name not in ("loudness", "tempo")]


def audio_feature_correlations(spark: SparkSession, location: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the audio measures, duration and popularity.

    Each pair uses the tracks where both values are non-null. The correlation is null if either
    column is constant. All pairs are aggregated in one pass over the catalog.
    """
    tracks = Inputs(spark, location).table(TRACKS)
    # Add an all-null row so that every pair appears in the result even if the catalog is empty.
    padded = tracks.unionByName(
        spark.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    pairs_sql = ", ".join(
        f"named_struct('column_a', '{a}', 'column_b', '{b}', "
        f"'a', nvl2({b}, double({a}), NULL), 'b', nvl2({a}, double({b}), NULL))"
        for a, b in combinations(CORRELATED_COLUMNS, 2)
    )
    correlation = F.try_divide(F.covar_pop("a", "b"), spread("a") * spread("b"))
    return (
        padded.selectExpr(f"inline(array({pairs_sql}))")
        .groupBy("column_a", "column_b")
        .agg(F.count("a").alias("tracks"), correlation.alias("correlation"))
    )


def similar_sounding_tracks(
    spark: SparkSession, location: str, *, count: int = 5
) -> DataFrame:
    """Find each track's nearest neighbours over the seven audio measures in the range [0, 1]."""
    tracks = Inputs(spark, location).table(TRACKS).dropna(subset=UNIT_MEASURES)
    neighbours = find_nearest_neighbours(
        tracks.withColumnRenamed("track_id", "id"), UNIT_MEASURES, count
    )
    return neighbours.select(
        F.col("id").alias("track_id"),
        F.col("neighbour").alias("neighbour_id"),
        "place",
        "distance",
    )
