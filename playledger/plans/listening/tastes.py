"""Listener taste reports: genre mix, year in review and monthly discovery."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.aggregates import total
from playledger.functions.text import normalize_genres
from playledger.functions.times import (
    MILLIS_PER_MINUTE,
    truncate_to_day,
    truncate_to_month,
)
from playledger.operators.balance import colocate
from playledger.operators.keys import (
    first_per_key,
    join_skewed_aggregate,
    top_per_group,
)
from playledger.runtime import materialize
from playledger.sources.inputs import Inputs
from playledger.tables import ARTISTS, TRACKS


def listener_genre_mix(spark: SparkSession, location: str) -> DataFrame:
    """Compute each listener's share of plays per genre and its lift over the global share.

    Each play is split evenly across the genres of its primary artist. ``lift`` is above 1 when the
    listener's share of a genre exceeds its share across all listeners.
    """
    inputs = Inputs(spark, location)
    normalized_genres = normalize_genres(F.col("genres")).alias("genres")
    artist_genres = inputs.table(ARTISTS).select("artist_id", normalized_genres)
    track_genres = (
        inputs.table(TRACKS)
        .join(artist_genres, "artist_id")
        .select("track_id", "genres")
    )
    genre_plays = materialize(
        inputs.track_plays()
        .groupBy("listener_id", "track_id")
        .count()
        .join(track_genres, "track_id")
        .withColumn("weight", F.try_divide("count", F.size("genres")))
        .withColumn("genre", F.explode("genres"))
        .groupBy("listener_id", "genre")
        .agg(F.sum("weight").alias("weighted_plays"))
    )
    total_weight = F.sum("weighted_plays")
    with_totals = genre_plays
    for key, name in (("listener_id", "listener_weight"), ("genre", "genre_weight")):
        with_totals = join_skewed_aggregate(
            with_totals, genre_plays.groupBy(key).agg(total_weight.alias(name)), [key]
        )
    share = F.col("weighted_plays") / F.col("listener_weight")
    lift = share / (F.col("genre_weight") / genre_plays.agg(total_weight).scalar())
    return with_totals.select(
        *genre_plays.columns, share.alias("share"), lift.alias("lift")
    )


def listener_year_review(
    spark: SparkSession, location: str, *, top_n: int = 5
) -> DataFrame:
    """Return play totals, top tracks, top artist and busiest day per listener and year."""
    inputs = Inputs(spark, location)
    year_key = ["listener_id", "play_year"]
    plays = inputs.track_plays().withColumn("day", truncate_to_day(F.col("played_at")))
    plays = plays.withColumn("play_year", F.year("day"))
    by_track = plays.groupBy(*year_key, "track_id").agg(F.count("*").alias("plays"))

    by_artist = (
        by_track.join(inputs.table(TRACKS), "track_id", "left")
        .groupBy(*year_key, "artist_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.count("*").alias("tracks"),
            total(F.col("plays") * F.col("duration_ms")).alias("duration_ms"),
        )
    )
    artist_sort_key = F.when(
        F.col("artist_id").isNotNull(), F.struct(-F.col("plays"), "artist_id")
    )
    totals = by_artist.groupBy(*year_key).agg(
        F.sum("plays").alias("plays"),
        F.sum("tracks").alias("tracks"),
        F.count("artist_id").alias("artists"),
        F.expr(f"sum(duration_ms) div {MILLIS_PER_MINUTE}").alias("minutes"),
        F.min(artist_sort_key)["artist_id"].alias("top_artist_id"),
    )
    sorted_tracks = F.sort_array(F.collect_list(F.struct("place", "track_id")))
    top_tracks = (
        top_per_group(by_track, year_key, [F.desc("plays"), "track_id"], top_n)
        .groupBy(*year_key)
        .agg(sorted_tracks["track_id"].alias("top_track_ids"))
    )
    busiest_days = first_per_key(
        plays.groupBy(*year_key, "day").count(), year_key, [F.desc("count"), "day"]
    )
    artists = inputs.table(ARTISTS)
    artist_names = artists.selectExpr(
        "artist_id AS top_artist_id", "name AS top_artist_name"
    )
    return (
        totals.join(top_tracks, year_key)
        .join(busiest_days, year_key)
        .join(artist_names, "top_artist_id", "left")
        .select(
            *year_key,
            "plays",
            "tracks",
            "artists",
            "minutes",
            "top_track_ids",
            "top_artist_id",
            "top_artist_name",
            F.col("day").alias("busiest_date"),
        )
    )


def monthly_discovery(spark: SparkSession, location: str) -> DataFrame:
    """Count first-time tracks and artists per listener and month, with the new-track play share."""
    inputs = Inputs(spark, location)
    month = F.col("month_start")

    def is_first_month(id_column: str) -> Column:
        return month == F.min(month).over(Window.partitionBy("listener_id", id_column))

    by_artist = (
        colocate(inputs.track_plays(), ["listener_id"])
        .groupBy(
            "listener_id",
            "track_id",
            truncate_to_month(F.col("played_at")).alias("month_start"),
        )
        .count()
        .withColumn("is_new", is_first_month("track_id"))
        .join(inputs.table(TRACKS), "track_id", "left")
        .groupBy("listener_id", "artist_id", month)
        .agg(
            F.sum("count").alias("plays"),
            F.count("*").alias("tracks"),
            F.count_if("is_new").alias("new_tracks"),
            total(F.when(F.col("is_new"), F.col("count"))).alias("new_plays"),
        )
        .withColumn(
            "is_new", F.col("artist_id").isNotNull() & is_first_month("artist_id")
        )
    )
    return by_artist.groupBy("listener_id", month).agg(
        F.sum("plays").alias("plays"),
        F.sum("tracks").alias("tracks"),
        F.sum("new_tracks").alias("new_tracks"),
        F.count_if("is_new").alias("new_artists"),
        (F.sum("new_plays") / F.sum("plays")).alias("new_play_share"),
    )
