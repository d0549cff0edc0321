"""Audio feature models: mood clustering, genre classification and popularity regression.

Only tracks with all nine audio features are included.
"""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.aggregates import spread
from playledger.functions.arrays import first_element
from playledger.functions.constants import map_literal
from playledger.functions.vectors import distance, dot, vector_mean
from playledger.loading import open_target, publish
from playledger.plans.models.registry import save_model
from playledger.runtime import materialize
from playledger.sources.inputs import Inputs
from playledger.sources.warehouse import Warehouse
from playledger.tables import ARTISTS, AUDIO_MEASURES, TRACKS, Table

# ``means`` and ``scales`` standardise the features; ``centre`` is the centroid after scaling.
SOUND_CLUSTERS = Table(
    "models",
    "sound_clusters",
    {"cluster": "int", **dict.fromkeys(("centre", "means", "scales"), "array<double>")},
    key=("cluster",),
)

POPULARITY_COEFFICIENTS = Table(
    "models",
    "popularity_coefficients",
    {"term": "string", "coefficient": "double"},
    key=("term",),
)

POPULARITY_FEATURES = (*AUDIO_MEASURES, "artist_popularity")

GENRE_MODEL = "track_genre"

_NUM_FEATURES = len(AUDIO_MEASURES)
_MIN_TASKS = 4
_POINTS_PER_TASK = 100_000


def _drop_missing_measures(tracks_df: DataFrame) -> DataFrame:
    return tracks_df.dropna(subset=list(AUDIO_MEASURES))


def _standardise_features(means: list[float], scales: list[float]) -> Column:
    feature_stats = zip(AUDIO_MEASURES, means, scales, strict=True)
    return F.array(
        *(
            (F.col(name) - mean) / scale if scale else F.lit(0.0)
            for name, mean, scale in feature_stats
        )
    )


def track_sound_clusters(
    spark: SparkSession, location: str, *, target: str | None = None, clusters: int = 8
) -> DataFrame:
    """Cluster tracks with k-means on standardised audio features, as a basis for playlists.

    ``distance`` is measured from a track to its cluster centroid. The scaling parameters and
    centroids are saved for ``assign_sound_clusters``.
    """
    inputs = Inputs(spark, location)
    tracks_df = _drop_missing_measures(inputs.table(TRACKS))
    agg_exprs = (
        F.array(*map(agg_func, AUDIO_MEASURES)) for agg_func in (F.avg, spread)
    )
    num_tracks, means, scales = tracks_df.agg(F.count("*"), *agg_exprs).first()
    if num_tracks == 0:
        return tracks_df.select(
            "track_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    # k-means initialisation samples by row position, so partition and sort by ID for determinism.
    points_df = materialize(
        tracks_df.select(
            "track_id", _standardise_features(means, scales).alias("point")
        )
        .repartition(_MIN_TASKS + num_tracks // _POINTS_PER_TASK, "track_id")
        .sortWithinPartitions("track_id")
    )
    points_df = points_df.withColumn("features", array_to_vector("point"))
    # The default solver fails if there are fewer distinct tracks than clusters.
    k_means = KMeans(
        k=clusters, maxIter=40, tol=0.01, seed=0, solver="row", predictionCol="cluster"
    )
    clustered_df = k_means.fit(points_df).transform(points_df)
    centroids = dict(
        clustered_df.groupBy("cluster")
        .agg(vector_mean(F.col("point"), _NUM_FEATURES))
        .collect()
    )
    cluster_rows = [
        (cluster, centroid, means, scales) for cluster, centroid in centroids.items()
    ]
    publish(inputs, target, SOUND_CLUSTERS, SOUND_CLUSTERS.literal(spark, cluster_rows))

    assigned_centroid = map_literal(centroids, "array<double>")[F.col("cluster")]
    return clustered_df.withColumn("centre", assigned_centroid).select(
        "track_id",
        "cluster",
        distance(F.col("point"), F.col("centre"), _NUM_FEATURES).alias("distance"),
    )


def assign_sound_clusters(warehouse: Warehouse, tracks_df: DataFrame) -> DataFrame:
    """Assign each new track to the nearest cluster saved in ``warehouse``."""
    cluster_rows = warehouse.read(SOUND_CLUSTERS).collect()
    if not cluster_rows:
        raise LookupError("no sound clusters have been saved")
    candidates = (
        F.struct(
            distance(F.col("point"), F.lit(row.centre), _NUM_FEATURES).alias(
                "distance"
            ),
            F.lit(row.cluster).alias("cluster"),
        )
        for row in cluster_rows
    )
    return (
        _drop_missing_measures(tracks_df)
        .withColumn(
            "point",
            _standardise_features(cluster_rows[0].means, cluster_rows[0].scales),
        )
        .withColumn("nearest", F.array_min(F.array(*candidates)))
        .select("track_id", "nearest.cluster", "nearest.distance")
    )


def track_genre_prediction(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Predict the artist's primary genre from audio features, to label tracks that lack one.

    Artists whose ID ends in 0 to 4 are held out, so no artist is in both the training and test
    sets. The model is Gaussian naive Bayes, which trains in one pass. It is saved with its test
    accuracy and that of a majority-class baseline.
    """
    inputs = Inputs(spark, location)
    primary_genre = first_element(F.col("genres")).alias("genre")
    genres_df = inputs.table(ARTISTS).select("artist_id", primary_genre)
    split = (
        F.when(F.col("genre").isNull(), "unlabelled")
        .when(F.col("artist_id").rlike(r"[0-4]\z"), "test")
        .otherwise("train")
    )
    tracks_df = materialize(
        _drop_missing_measures(inputs.table(TRACKS))
        .join(genres_df, "artist_id", "left")
        .select("track_id", split.alias("split"), "genre", *AUDIO_MEASURES)
    )
    output_cols = ["track_id", "split", "genre", "predicted_genre"]
    train_df = tracks_df.where(F.col("split") == "train")
    if train_df.isEmpty():
        return tracks_df.withColumn(
            "predicted_genre", F.lit(None).cast("string")
        ).select(output_cols)

    indexer = StringIndexer(inputCol="genre", outputCol="label").fit(train_df)
    model = _build_genre_pipeline(indexer.labels).fit(indexer.transform(train_df))
    predictions_df = model.transform(tracks_df).select(output_cols)
    metrics_df = predictions_df.where(F.col("split") == "test").agg(
        F.avg((F.col("genre") == F.col("predicted_genre")).cast("int")).alias(
            "test_accuracy"
        ),
        F.avg((F.col("genre") == indexer.labels[0]).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    save_model(
        open_target(inputs, target), GENRE_MODEL, model, metrics_df.first().asDict()
    )
    return predictions_df


def _build_genre_pipeline(genres: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(AUDIO_MEASURES), outputCol="features"),
            NaiveBayes(modelType="gaussian"),
            IndexToString(
                inputCol="prediction", outputCol="predicted_genre", labels=genres
            ),
        ]
    )


def track_popularity_model(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Compare each track's popularity with a prediction from audio features and artist popularity.

    The least-squares fit needs only means and covariances, which are computed in a single pass.
    """
    inputs = Inputs(spark, location)
    artists_df = inputs.table(ARTISTS).selectExpr(
        "artist_id", "popularity AS artist_popularity"
    )
    tracks_df = _drop_missing_measures(inputs.table(TRACKS)).join(
        artists_df.dropna(), "artist_id"
    )
    train_df = tracks_df.dropna(subset="popularity")
    coefficients = _fit_least_squares(train_df, POPULARITY_FEATURES, "popularity")
    coefficients_df = POPULARITY_COEFFICIENTS.literal(spark, list(coefficients.items()))
    publish(inputs, target, POPULARITY_COEFFICIENTS, coefficients_df)

    prediction = F.lit(None).cast("double")
    if coefficients:
        terms = F.array(*POPULARITY_FEATURES, F.lit(1))
        prediction = dot(terms, F.lit(list(coefficients.values())), len(coefficients))
    return tracks_df.select(
        "track_id",
        "popularity",
        "artist_popularity",
        prediction.alias("expected_popularity"),
    )


def _fit_least_squares(
    df: DataFrame, feature_cols: tuple[str, ...], label_col: str
) -> dict[str, float]:
    """Return each feature's coefficient and the intercept (``constant``); empty if ``df`` is empty.

    If features are constant or collinear, the minimum-norm solution is used.
    """
    columns = (*feature_cols, label_col)
    exploded_df = df.select(
        *columns, F.posexplode(F.array(*columns)).alias("axis", "value")
    )
    moments_df = exploded_df.groupBy("axis").agg(
        F.avg("value"),
        spread("value"),
        *(F.covar_pop("value", name) for name in feature_cols),
    )
    moments = np.array(sorted(moments_df.collect()))
    if not moments.size:
        return {}
    means = moments[:, 1]
    scale = moments[:-1, 2]
    covariance = moments[:, 3:]

    # Standardise before solving so that a small-magnitude feature is not treated as constant.
    scale[scale == 0] = np.inf
    correlation = covariance[:-1] / np.outer(scale, scale)
    slopes = (
        np.linalg.lstsq(correlation, covariance[-1] / scale, rcond=1e-12)[0] / scale
    )
    intercept = means[-1] - slopes @ means[:-1]
    return {
        **dict(zip(feature_cols, slopes.tolist(), strict=True)),
        "constant": float(intercept),
    }
