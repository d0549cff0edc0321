"""Retention model that predicts which tracks remain in a listener's short-term top list."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.feeds import TOP_LIST_FEED
from playledger.functions.arrays import distinct_elements
from playledger.functions.times import seconds_between
from playledger.functions.vectors import dot
from playledger.loading import open_target
from playledger.operators.flatten import get_latest_responses
from playledger.operators.keys import join_skewed_aggregate
from playledger.plans.models.registry import save_model
from playledger.runtime import materialize
from playledger.sources.inputs import Inputs
from playledger.tables import LIST_LENGTH, RANK_COLUMNS, RANKINGS, TRACKS

RETENTION_MODEL = "top_50_stay"

_LISTENER_TRACK_KEY = ["listener_id", "track_id"]
_RESULT_COLUMNS = [*_LISTENER_TRACK_KEY, "rank", "split", "stayed"]

# Half-life of the exponential decay used to weight plays by recency.
_HALF_LIFE_DAYS = 14


def top_50_stay_prediction(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Predict the probability that each track in a stored short-term list is in the latest one.

    Trains a logistic regression on 80% of listeners, using only features stored in the warehouse
    before the latest lists. The model is saved with its ROC AUC on the remaining listeners.
    """
    inputs = Inputs(spark, location)
    features_df = build_retention_features(inputs)
    labelled_df = materialize(
        join_skewed_aggregate(
            features_df, _get_latest_short_term_lists(inputs), ["listener_id"]
        )
        .withColumn("stayed", F.array_contains("listed", F.col("track_id")))
        .withColumn(
            "split", F.when(F.col("listener_id") % 5 == 0, "test").otherwise("train")
        )
        .withColumn("label", F.col("stayed").cast("double"))
        .drop("listed")
    )
    train_df = labelled_df.where(F.col("split") == "train")
    retention_rate = train_df.agg(F.avg("label")).first()[0]
    if retention_rate in (None, 0, 1):
        # The training set is empty or has a single class, so fall back to a constant prediction.
        fallback_probability = 0.5 if retention_rate is None else retention_rate
        return labelled_df.select(
            *_RESULT_COLUMNS, F.lit(fallback_probability).alias("probability")
        )

    feature_cols = [
        name for name in features_df.columns if name not in _LISTENER_TRACK_KEY
    ]
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    probability = _predict_probability(model.stages[-1], feature_cols).alias(
        "probability"
    )
    test_predictions_df = labelled_df.where(F.col("split") == "test").select(
        "label", probability
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = (
        None
        if test_predictions_df.isEmpty()
        else evaluator.evaluate(test_predictions_df)
    )
    save_model(
        open_target(inputs, target),
        RETENTION_MODEL,
        model,
        {"test_area_under_roc": auc},
    )
    return labelled_df.select(*_RESULT_COLUMNS, probability)


def _predict_probability(
    model: LogisticRegressionModel, feature_cols: list[str]
) -> Column:
    """Build a column expression for the predicted probability from the model's coefficients.

    A newly trained model references its SparkSession, so it cannot always be serialised to
    executors.
    """
    weights = F.lit(model.coefficients.toArray().tolist())
    log_odds = dot(F.array(*feature_cols), weights, len(feature_cols)) + model.intercept
    return 1 / (1 + F.exp(-log_odds))


def build_retention_features(inputs: Inputs) -> DataFrame:
    """Build model features for each track currently in a listener's short-term list."""
    rankings_df = inputs.table(RANKINGS)
    plays_df = inputs.track_plays()
    is_short_term = F.col("time_range") == "short_term"

    def get_current_rank(time_range: str) -> Column:
        is_current_in_range = F.col("is_current") & (F.col("time_range") == time_range)
        return F.min(F.when(is_current_in_range, F.col("rank")))

    rank_stats_df = materialize(
        rankings_df.withColumn("age", _days_before_latest(rankings_df, "valid_from"))
        .groupBy(*_LISTENER_TRACK_KEY)
        .agg(
            *(
                get_current_rank(time_range).alias(name)
                for time_range, name in RANK_COLUMNS.items()
            ),
            F.count_if(is_short_term).alias("short_stays"),
            F.min(F.when(is_short_term & F.col("is_current"), F.col("age"))).alias(
                "ranked_age"
            ),
        )
        .where(F.col("short_rank").isNotNull())
    )
    list_stats_df = rank_stats_df.groupBy("listener_id").agg(
        F.min("ranked_age").alias("list_age"), F.count("*").alias("list_length")
    )
    play_stats_df = (
        plays_df.withColumn("age", _days_before_latest(plays_df, "played_at"))
        .groupBy(*_LISTENER_TRACK_KEY)
        .agg(
            F.count("*").alias("plays"),
            F.sum(F.pow(0.5, F.col("age") / _HALF_LIFE_DAYS)).alias("recent_plays"),
        )
    )
    joined_df = join_skewed_aggregate(
        rank_stats_df.join(play_stats_df, _LISTENER_TRACK_KEY, "left"),
        list_stats_df,
        ["listener_id"],
    )
    # Impute a rank well past the end of the list for tracks missing from a longer-term list.
    imputed_df = joined_df.fillna(2 * LIST_LENGTH, list(RANK_COLUMNS.values()))
    long_tailed_cols = (
        *RANK_COLUMNS.values(),
        "plays",
        "recent_plays",
        "ranked_age",
        "list_age",
    )
    features_df = imputed_df.join(inputs.table(TRACKS), "track_id", "left").select(
        *_LISTENER_TRACK_KEY,
        F.col("short_rank").alias("rank"),
        *(F.log1p(name).alias(f"log_{name}") for name in long_tailed_cols),
        # A row that predates its list's last change may just be a stale entry from a longer list.
        (F.col("ranked_age") > F.col("list_age")).cast("int").alias("is_unmoved"),
        "short_stays",
        "list_length",
        "popularity",
    )
    return features_df.fillna(0)


def _days_before_latest(df: DataFrame, timestamp_col: str) -> Column:
    return (
        seconds_between(F.col(timestamp_col), df.agg(F.max(timestamp_col)).scalar())
        / 86_400
    )


def _get_latest_short_term_lists(inputs: Inputs) -> DataFrame:
    """Return the track IDs (``listed``) in each listener's latest non-empty short-term list."""
    lists_df = (
        inputs.parsed(TOP_LIST_FEED)
        .where(F.col("time_range") == "short_term")
        .withColumn("listed", distinct_elements(F.col("entries.id")))
        .where(F.size("listed") > 0)
    )
    return get_latest_responses(lists_df, TOP_LIST_FEED).select("listener_id", "listed")
