"""Load steps that turn polled responses into play log rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import loading
from playledger.feeds import ALL_FEEDS, PLAY_FEED
from playledger.functions.times import LISTENING_ZONE, parse_instant, utc_to_local
from playledger.operators.flatten import (
    explode_entries,
    flatten,
    get_latest_responses,
    page,
    filter_readable,
)
from playledger.operators.keys import union_by_name
from playledger.sources.inputs import Inputs
from playledger.tables import LIST_LENGTH


def response_inventory(spark: SparkSession, location: str) -> DataFrame:
    """List the landed responses of all feeds with their entry counts (null if unparseable)."""
    inputs = Inputs(spark, location)
    return union_by_name(
        inputs.parsed(feed).select(
            F.lit(feed.name).alias("feed"),
            *feed.envelope,
            F.array_size("entries").alias("entries")
        )
        for feed in ALL_FEEDS
    )


def latest_plays(
    spark: SparkSession,
    location: str,
    *,
    limit: int = LIST_LENGTH,
    zone: str = LISTENING_ZONE
) -> DataFrame:
    """Return each listener's recent plays, newest first, from their latest parseable response."""
    responses = get_latest_responses(
        filter_readable(Inputs(spark, location).parsed(PLAY_FEED)), PLAY_FEED
    )
    played_at = utc_to_local(F.col("played_utc"), zone).alias("played_at")
    plays = flatten(page(responses, 0, limit), PLAY_FEED)
    return plays.select("listener_id", "position", "track_id", played_at)


def _explode_timestamped_entries(responses: DataFrame) -> DataFrame:
    instant = parse_instant(F.col("entry.played_at"), keep_fraction=True)
    return explode_entries(responses, PLAY_FEED).withColumn("instant", instant)


def play_time_readings(spark: SparkSession, location: str) -> DataFrame:
    """Return each polled play's raw timestamp string and parsed UTC value (null if invalid)."""
    return _explode_timestamped_entries(
        Inputs(spark, location).distinct_responses(PLAY_FEED)
    ).select(
        "response_id",
        "position",
        F.col("entry.played_at").alias("time_text"),
        "instant",
    )


def plays_by_second(spark: SparkSession, location: str) -> DataFrame:
    """Count distinct full-precision play timestamps per listener, track and UTC second."""
    entries = _explode_timestamped_entries(
        Inputs(spark, location).parsed(PLAY_FEED)
    ).dropna(subset="instant")
    track_id = F.col("entry.track.id").alias("track_id")
    grouped_plays = entries.groupBy("listener_id", track_id, "entry.played_utc")
    return grouped_plays.agg(F.count_distinct("instant").alias("instants"))


def plays_by_wall_clock(
    spark: SparkSession, location: str, *, zone: str = LISTENING_ZONE
) -> DataFrame:
    """Count the distinct UTC seconds of polled plays per listener, track and local timestamp.

    The count is two if a track was played at the same local time in both occurrences of the
    repeated hour when daylight saving time ends.
    """
    played_at = utc_to_local(F.col("played_utc"), zone).alias("played_at")
    grouped_plays = (
        Inputs(spark, location)
        .entries(PLAY_FEED)
        .groupBy("listener_id", "track_id", played_at)
    )
    return grouped_plays.agg(F.count_distinct("played_utc").alias("utc_seconds"))


def pending_plays(
    spark: SparkSession, location: str, *, zone: str = LISTENING_ZONE
) -> DataFrame:
    """Return the rows that a run would append to the play log."""
    inputs = Inputs(spark, location)
    return loading.append_plays(
        loading.open_target(inputs), inputs.parsed(PLAY_FEED), zone
    ).rows
