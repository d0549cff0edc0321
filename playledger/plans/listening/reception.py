"""Track and album engagement metrics: trends, skip rates and completion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.aggregates import total, weighted_mean
from playledger.functions.times import truncate_to_week
from playledger.operators.keys import flag_matches, join_skewed_aggregate, top_per_group
from playledger.operators.sessions import SESSION_GAP_SECONDS, build_transitions
from playledger.plans.catalog.credits import explode_album_tracks
from playledger.runtime import materialize
from playledger.sources.inputs import Inputs
from playledger.tables import TRACKS


def trending_tracks(
    spark: SparkSession, location: str, *, places: int = 50
) -> DataFrame:
    """Return each week's top tracks by week-over-week listener gain, excluding the first week."""
    inputs = Inputs(spark, location)
    plays = inputs.track_plays()
    week = F.col("week_start")
    weekly = plays.groupBy(
        truncate_to_week(F.col("played_at")).alias("week_start"), "track_id"
    ).agg(
        F.count_distinct("listener_id").alias("listeners"), F.count("*").alias("plays")
    )
    window = Window.partitionBy("track_id").orderBy(week)
    is_consecutive_week = F.lag(week).over(window) == F.date_sub(week, 7)
    previous_listeners = F.when(
        is_consecutive_week, F.lag("listeners").over(window)
    ).otherwise(0)
    first_week = plays.agg(truncate_to_week(F.min("played_at"))).scalar()
    trending = (
        weekly.withColumn("previous_listeners", previous_listeners)
        .withColumn("gain", F.col("listeners") - F.col("previous_listeners"))
        .where((F.col("gain") > 0) & (week > first_week))
    )
    track_names = inputs.table(TRACKS).select(
        "track_id", F.col("name").alias("track_name")
    )
    metric_cols = ("listeners", "previous_listeners", "gain", "plays")
    return (
        top_per_group(
            trending,
            ["week_start"],
            [F.desc("gain"), F.desc("plays"), "track_id"],
            places,
        )
        .join(track_names, "track_id", "left")
        .select(week, "place", "track_id", "track_name", *metric_cols)
    )


def track_skip_rates(
    spark: SparkSession, location: str, *, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute skip rates per track. A play is a skip if the next one starts before its midpoint.

    The last play of a session and tracks without a duration cannot be classified and are excluded.
    """
    inputs = Inputs(spark, location)
    gaps = (
        build_transitions(inputs.track_plays(), gap_seconds)
        .groupBy("track_id", "seconds")
        .agg(F.sum("plays").alias("plays"))
    )
    fraction_played = F.least(
        F.col("seconds") * 1000 / F.col("duration_ms"), F.lit(1.0)
    )
    skips = total(F.when(F.col("heard") < 0.5, F.col("plays")))
    return (
        gaps.join(inputs.table(TRACKS).where(F.col("duration_ms") > 0), "track_id")
        .withColumn("heard", fraction_played)
        .groupBy("track_id")
        .agg(
            F.sum("plays").alias("judged_plays"),
            skips.alias("skips"),
            (skips / F.sum("plays")).alias("skip_rate"),
            weighted_mean("heard", "plays").alias("mean_heard"),
        )
    )


def album_completion(spark: SparkSession, location: str) -> DataFrame:
    """Compute listeners, full-album listeners and mean completion for each multi-track album.

    A hit track can have many albums and many listeners, so joining the two would fan out. To avoid
    this, each album's lead (the track with the most listeners) contributes only its listener count,
    and is looked up only for listeners who played another track on the album.
    """
    inputs = Inputs(spark, location)
    listener_tracks = materialize(
        inputs.track_plays().select("listener_id", "track_id").distinct()
    )
    listener_counts = listener_tracks.groupBy("track_id").agg(
        F.count("*").alias("audience")
    )
    album_tracks = explode_album_tracks(inputs).where(F.col("listed_tracks") >= 2)
    albums = materialize(
        join_skewed_aggregate(album_tracks, listener_counts, ["track_id"], "left")
        .groupBy("album_id", "listed_tracks")
        .agg(
            F.max(F.struct("audience", "track_id"))["track_id"].alias("lead"),
            F.zeroifnull(F.max("audience")).alias("lead_audience"),
            F.sum("audience").alias("hearings"),
        )
    )
    non_lead_counts = (
        album_tracks.join(albums, ["album_id", "listed_tracks"])
        .where(F.col("track_id") != F.col("lead"))
        .join(listener_tracks, "track_id")
        .groupBy("album_id", "listed_tracks", "lead", "listener_id")
        .count()
    )
    lead_lookup = listener_tracks.withColumnRenamed("track_id", "lead")
    heard_lead = F.col("heard_lead")
    heard_rest = F.col("count") + 1 == F.col("listed_tracks")
    non_lead_listener_stats = (
        flag_matches(
            non_lead_counts, lead_lookup, ["listener_id", "lead"], "heard_lead"
        )
        .groupBy("album_id")
        .agg(
            F.count_if(~heard_lead).alias("without_lead"),
            F.count_if(heard_lead & heard_rest).alias("heard_all"),
        )
    )
    listeners = F.col("lead_audience") + F.zeroifnull("without_lead")
    return albums.join(non_lead_listener_stats, "album_id", "left").select(
        "album_id",
        "listed_tracks",
        listeners.alias("listeners"),
        F.zeroifnull("heard_all").alias("full_listeners"),
        F.try_divide("hearings", F.col("listed_tracks") * listeners).alias(
            "mean_completion"
        ),
    )
