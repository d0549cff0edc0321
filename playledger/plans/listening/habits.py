"""Listener sessions, activity and retention. Timestamps are local, as stored in the play log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.aggregates import total, weighted_mean
from playledger.functions.times import (
    MILLIS_PER_MINUTE,
    truncate_to_day,
    truncate_to_month,
    calendar_months_between,
)
from playledger.operators.balance import salted_left_join
from playledger.operators.sessions import SESSION_GAP_SECONDS, aggregate_session_tracks
from playledger.sources.inputs import Inputs
from playledger.tables import TRACKS

HOURS_PER_WEEK = 7 * 24

MOOD_MEASURES = ("energy", "valence", "tempo")


def listening_sessions(
    spark: SparkSession, location: str, *, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each listener's plays at gaps over ``gap_seconds`` and summarize each session.

    Plays are rolled up by track, then by artist, then by session, which gives exact distinct counts
    without collecting a session's tracks in memory.
    """
    inputs = Inputs(spark, location)
    session_key = ["listener_id", "session_number"]
    track_details = inputs.table(TRACKS).select("track_id", "artist_id", "energy")
    by_artist = (
        aggregate_session_tracks(inputs.track_plays(), gap_seconds, track_details)
        .withColumn("session_number", F.col("session_number").cast("int"))
        .groupBy(*session_key, "artist_id")
        .agg(
            F.min(F.struct("first", "track_id")).alias("opening"),
            F.max("last").alias("last"),
            F.sum("plays").alias("plays"),
            F.count("*").alias("tracks"),
            weighted_mean("energy", "plays").alias("energy"),
            F.sum(F.when(F.col("energy").isNotNull(), F.col("plays"))).alias(
                "measured_plays"
            ),
        )
    )
    return by_artist.groupBy(*session_key).agg(
        F.min("opening")["first"].alias("first_play"),
        F.max("last").alias("last_play"),
        F.min("opening")["track_id"].alias("opening_track_id"),
        F.sum("plays").alias("plays"),
        F.sum("tracks").alias("tracks"),
        F.count("artist_id").alias("artists"),
        weighted_mean("energy", "measured_plays").alias("mean_energy"),
    )


def listener_daily_activity(spark: SparkSession, location: str) -> DataFrame:
    """Compute each listener's daily plays, minutes, rolling 28-day play count and activity streak.

    Inactive days between a listener's first and last play are zero-filled. Window functions run
    over one row per listener and day, regardless of play volume.
    """
    inputs = Inputs(spark, location)
    plays = inputs.track_plays()
    by_track = plays.groupBy(
        "listener_id", truncate_to_day(F.col("played_at")).alias("day"), "track_id"
    )
    minutes = total(F.col("count") * F.col("duration_ms")) / MILLIS_PER_MINUTE
    active_days = (
        salted_left_join(
            by_track.count(), inputs.table(TRACKS), ["track_id"], like=plays
        )
        .groupBy("listener_id", "day")
        .agg(F.sum("count").alias("plays"), minutes.alias("minutes"))
    )
    next_active_day = F.lead("day").over(
        Window.partitionBy("listener_id").orderBy("day")
    )
    is_active = F.col("days_on") == 0
    all_days = (
        active_days.withColumn(
            "quiet_days", F.zeroifnull(F.datediff(next_active_day, "day") - 1)
        )
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .select(
            "listener_id",
            F.date_add("day", "days_on").alias("play_date"),
            F.when(is_active, F.col("plays")).otherwise(0).alias("plays"),
            F.when(is_active, F.col("minutes")).otherwise(0).alias("minutes"),
        )
    )
    window = Window.partitionBy("listener_id").orderBy("play_date")
    last_inactive_day = F.max(F.when(F.col("plays") == 0, F.col("play_date"))).over(
        window
    )
    streak = F.coalesce(
        F.datediff("play_date", last_inactive_day), F.row_number().over(window)
    )
    rolling_plays = F.sum("plays").over(window.rowsBetween(-27, Window.currentRow))
    return all_days.withColumns({"plays_28_days": rolling_plays, "streak_days": streak})


def listening_clock(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate plays, listeners and mood for all 168 hours of the week. Weekday 1 is Monday."""
    inputs = Inputs(spark, location)
    hour_of_week = F.weekday(truncate_to_day(F.col("played_at"))) * 24 + F.hour(
        "played_at"
    )
    plays = inputs.track_plays().withColumn("hour", hour_of_week)
    hourly_counts = plays.groupBy("hour").agg(
        F.count("*").alias("plays"), F.count_distinct("listener_id").alias("listeners")
    )
    mood_means = (
        plays.groupBy("hour", "track_id")
        .count()
        .join(inputs.table(TRACKS), "track_id")
        .groupBy("hour")
        .agg(
            *(
                weighted_mean(name, "count").alias(f"mean_{name}")
                for name in MOOD_MEASURES
            )
        )
    )
    all_hours = spark.range(HOURS_PER_WEEK, numPartitions=1).selectExpr(
        "CAST(id AS int) AS hour"
    )
    return (
        all_hours.join(hourly_counts, "hour", "left")
        .fillna(0)
        .join(mood_means, "hour", "left")
        .select(
            (F.col("hour") / 24 + 1).cast("int").alias("weekday"),
            (F.col("hour") % 24).alias("hour_of_day"),
            "plays",
            "listeners",
            F.try_divide("plays", plays.agg(F.count("*")).scalar()).alias("play_share"),
            *(f"mean_{name}" for name in MOOD_MEASURES),
        )
    )


def listener_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention for listener cohorts defined by first active month."""
    plays = Inputs(spark, location).all_plays()
    activity = plays.select(
        "listener_id", truncate_to_month(F.col("played_at")).alias("month")
    ).distinct()
    counts = (
        activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("listener_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between(F.col("cohort_month"), F.col("month")).alias(
                "since"
            ),
        )
        .count()
    )
    cohorts = counts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("since", "count"))).alias("active")
    )
    last_day = plays.agg(truncate_to_day(F.max("played_at"))).scalar()
    cohort_size = F.col("active")[0]
    retained = F.zeroifnull(F.col("active")[F.col("months_since")])
    return (
        cohorts.withColumn(
            "age", calendar_months_between(F.col("cohort_month"), last_day)
        )
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), "age")))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            retained.alias("active_listeners"),
            (retained / cohort_size).alias("retention"),
        )
    )
