"""Collaborative filtering and track co-occurrence embeddings, trained on the play log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.loading import open_target, publish
from playledger.operators.balance import colocate
from playledger.operators.factors import Factors, factorize, normalize_row_factors
from playledger.operators.keys import flag_matches
from playledger.operators.numbering import encode_keys, count_keys, build_key_index
from playledger.operators.sessions import with_next_plays
from playledger.operators.top_products import find_top_k_unseen
from playledger.runtime import materialize
from playledger.sources.inputs import Inputs
from playledger.sources.warehouse import replace
from playledger.tables import Table

FACTOR_RANK = 16

_FACTOR_COLUMNS = {"entries": "bigint", "vector": "array<double>"}
_LISTENER_TRACK_KEY = ["listener_id", "track_id"]

LISTENER_FACTORS = Table(
    "models",
    "listener_tastes",
    {"listener_id": "bigint", **_FACTOR_COLUMNS},
    key=("listener_id",),
)

TRACK_FACTORS = Table(
    "models",
    "track_appeal",
    {"track_id": "string", **_FACTOR_COLUMNS},
    key=("track_id",),
)

RECOMMENDATIONS = Table(
    "reporting",
    "recommendations",
    {
        "listener_id": "bigint",
        "place": "int",
        "track_id": "string",
        "score": "double",
        "was_played": "boolean",
    },
    key=("listener_id", "place"),
)

TRACK_EMBEDDINGS = Table(
    "models",
    "track_embeddings",
    {"track_id": "string", "companions": "bigint", "embedding": "array<double>"},
    key=("track_id",),
)


def track_recommendations(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    places: int = 10,
    held_out_days: int = 28,
) -> DataFrame:
    """Factorise the play-count matrix and recommend unplayed tracks to each listener.

    The last ``held_out_days`` of the log are excluded from training; ``was_played`` flags tracks
    the listener played in that holdout period. The model and recommendations are saved as tables.
    """
    inputs = Inputs(spark, location)
    warehouse = open_target(inputs, target)
    plays_df = inputs.track_plays()
    cutoff = plays_df.agg(
        F.max("played_at") - F.make_dt_interval(days=F.lit(held_out_days))
    ).scalar()
    is_held_out = F.col("played_at") > cutoff

    play_counts_df = materialize(
        plays_df.where(~is_held_out).groupBy(*_LISTENER_TRACK_KEY).count()
    )
    factors = factorize(play_counts_df.toDF("row", "column", "count"), FACTOR_RANK)
    warehouse.commit(
        replace(LISTENER_FACTORS, factors.rows.withColumnRenamed("key", "listener_id")),
        replace(TRACK_FACTORS, factors.columns.withColumnRenamed("key", "track_id")),
    )
    top_k_df = recommend(
        warehouse.read(LISTENER_FACTORS),
        warehouse.read(TRACK_FACTORS),
        play_counts_df,
        places,
    )
    holdout_df = plays_df.where(is_held_out).select(*_LISTENER_TRACK_KEY).distinct()
    evaluated_df = flag_matches(top_k_df, holdout_df, _LISTENER_TRACK_KEY, "was_played")
    warehouse.commit(replace(RECOMMENDATIONS, evaluated_df))
    return warehouse.read(RECOMMENDATIONS)


def recommend(
    listener_factors_df: DataFrame,
    track_factors_df: DataFrame,
    played_df: DataFrame,
    top_k: int,
) -> DataFrame:
    """Return each listener's ``top_k`` tracks from the full catalog, excluding ``played_df``.

    The two factor DataFrames are the saved tables of the model trained on ``played_df``.
    """
    model = Factors(
        *(
            df.toDF("key", *_FACTOR_COLUMNS)
            for df in (listener_factors_df, track_factors_df)
        )
    )
    top_k_df = find_top_k_unseen(
        model,
        played_df.select(*_LISTENER_TRACK_KEY).toDF("row", "column"),
        FACTOR_RANK,
        top_k,
    )
    return top_k_df.withColumnsRenamed({"row": "listener_id", "column": "track_id"})


def track_session_embeddings(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    dimensions: int = 16,
    window: int = 2,
) -> DataFrame:
    """Compute a unit-length embedding per played track, placing co-occurring tracks close together.

    Factorises the co-occurrence matrix of tracks within ``window`` plays of each other in a
    session, weighted by inverse distance. Unlike word2vec, the vocabulary need not fit on a single
    machine. ``companions`` is the number of other tracks that a track co-occurs with.
    """
    inputs = Inputs(spark, location)
    plays_df = inputs.track_plays()
    track_index_df = build_key_index(count_keys(plays_df, "track_id"))
    encoded_df = colocate(
        encode_keys(plays_df, "track_id", track_index_df),
        ["listener_id"],
        like=plays_df,
    )
    # Pair each track with itself so that tracks only ever played alone still get an embedding.
    next_track_cols = (f"next_{offset}.track_id" for offset in range(1, window + 1))
    context_track = F.posexplode(F.array("track_id", *next_track_cols)).alias(
        "steps", "other"
    )
    pair_cols = ("track_id", "other")
    cooccurrences_df = (
        with_next_plays(encoded_df, window)
        .select("track_id", context_track)
        .dropna()
        .groupBy(F.least(*pair_cols).alias("a"), F.greatest(*pair_cols).alias("b"))
        .agg(F.sum(1 / F.greatest("steps", F.lit(1))).alias("count"))
    )
    row = F.col("row")
    matrix_df = (
        cooccurrences_df.withColumn(
            "row", F.explode(F.array_distinct(F.array("a", "b")))
        )
        .withColumn(
            "column", F.when(row == F.col("a"), F.col("b")).otherwise(F.col("a"))
        )
        .select(row, "column", "count")
    )
    # Estimate only: a play pairs with up to ``window`` others on each side, but many pairs repeat.
    scaled_index_df = track_index_df.withColumn("uses", F.col("uses") * max(window, 1))
    factors = factorize(matrix_df, dimensions, symmetric_over=scaled_index_df)
    embeddings_df = normalize_row_factors(factors, dimensions).selectExpr(
        "key AS track_id", "entries - 1 AS companions", "direction AS embedding"
    )
    return publish(inputs, target, TRACK_EMBEDDINGS, embeddings_df)
