"""Feed ingestion: landing metrics, quarantine, health checks and polling coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.feeds import ALL_FEEDS, PLAY_FEED, Feed
from playledger.functions.aggregates import total
from playledger.functions.times import (
    LISTENING_ZONE,
    truncate_to_day,
    epoch_seconds,
    local_to_utc,
    seconds_between,
)
from playledger.loading import open_target, quarantine
from playledger.operators.flatten import (
    validate_responses,
    filter_readable,
    to_quarantine_rows,
)
from playledger.operators.keys import union_by_name
from playledger.operators.sequences import with_lookahead_slices, with_preceding_max
from playledger.runtime import get_max_partitions, materialize
from playledger.sources.inputs import Inputs
from playledger.tables import LIST_LENGTH, QUARANTINE

POLL_INTERVAL_HOURS = (1, 2, 4, 8, 24, 168)


def summarize_landing(raw: DataFrame) -> DataFrame:
    """Count rows, responses, listeners and payload bytes per feed and landing date."""
    # Duplicates of a response match on every column, so this yields one row per response.
    responses = raw.groupBy(
        "feed", "landed_date", "listener_id", "response_id", "fetched_at"
    ).agg(
        F.count("*").alias("copies"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
    )
    return responses.groupBy("feed", "landed_date").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("responses"),
        F.count_distinct("listener_id").alias("listeners"),
        F.sum("null_payloads").alias("null_payloads"),
        total("payload_bytes").alias("payload_bytes"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def quarantine_bad_input(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Quarantine invalid responses and entries, and return them with the rejection reason.

    The reason is ``unreadable`` for a whole response (position 0), ``no_id`` for an entry without
    an id and ``bad_time`` for a play without a valid time. The written table keeps the payloads.
    """
    inputs = Inputs(spark, location)
    warehouse = open_target(inputs, target)
    rejected = [
        to_quarantine_rows(validate_responses(inputs.parsed(feed), feed), feed)
        for feed in ALL_FEEDS
    ]
    warehouse.commit(quarantine(warehouse, rejected))
    return warehouse.read(QUARANTINE).drop("payload")


def feed_health(
    spark: SparkSession, location: str, *, late_seconds: int = 3600
) -> DataFrame:
    """Count duplicate, late and unreadable responses and rejected entries per feed and fetch date.

    A change in these metrics is the first sign of an outage or a new payload format.
    """
    inputs = Inputs(spark, location)

    def get_response_metrics(feed: Feed) -> DataFrame:
        return validate_responses(inputs.parsed(feed), feed).select(
            F.lit(feed.name).alias("feed"),
            truncate_to_day(F.col("fetched_at")).alias("fetched_date"),
            "response_id",
            seconds_between(F.col("fetched_at"), F.col("landed_at")).alias("delay"),
            F.array_size("entries").alias("entries"),
            F.when(F.col("entries").isNotNull(), F.size("faults")).alias("rejected"),
        )

    metrics = union_by_name(map(get_response_metrics, ALL_FEEDS))
    return (
        metrics.groupBy(*metrics.columns)
        .count()
        .groupBy("feed", "fetched_date")
        .agg(
            F.count("*").alias("responses"),
            F.sum(F.col("count") - 1).alias("repeats"),
            F.count_if(F.col("delay") > late_seconds).alias("late"),
            F.max("delay").alias("longest_delay_seconds"),
            F.count_if(F.col("entries").isNull()).alias("unreadable"),
            total("entries").alias("entries"),
            total("rejected").alias("rejected_entries"),
        )
    )


def poll_schedule(
    spark: SparkSession,
    location: str,
    *,
    poll_size: int = LIST_LENGTH,
    zone: str = LISTENING_ZONE
) -> DataFrame:
    """Find each listener's longest poll interval that loses no plays, based on their history.

    ``poll_every_hours`` is the longest of ``POLL_INTERVAL_HOURS`` in which their play count never
    exceeded ``poll_size``, or 1 if none qualifies. ``peak_plays`` is their highest play count in an
    interval of that length. Intervals are sliding windows of elapsed time, starting at any second.
    """
    played_utc = local_to_utc(F.col("played_at"), zone).alias("played_utc")
    play_counts = (
        Inputs(spark, location).all_plays().groupBy("listener_id", played_utc).count()
    )
    sliced = with_lookahead_slices(
        play_counts, "played_utc", 3600 * max(POLL_INTERVAL_HOURS)
    )
    # Sweep line: add plays at their timestamp and subtract them at the window's exclusive end.
    deltas = (
        F.struct(
            F.lit(hours).alias("hours"),
            (epoch_seconds(F.col("played_utc")) + offset_seconds).alias("second"),
            (sign * F.col("count")).alias("step"),
        )
        for hours in POLL_INTERVAL_HOURS
        for offset_seconds, sign in ((0, 1), (3600 * hours, -1))
    )
    window = Window.partitionBy("listener_id", "slice", "hours").orderBy(
        "second", "step"
    )
    return (
        sliced.repartition(get_max_partitions(spark), "listener_id", "slice")
        .select("listener_id", "slice", F.inline(F.array(*deltas)))
        .withColumn(
            "plays",
            F.sum("step").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("listener_id", "hours")
        .agg(F.max("plays").alias("peak"))
        .where((F.col("peak") <= poll_size) | (F.col("hours") == 1))
        .groupBy("listener_id")
        .agg(
            F.max("hours").alias("poll_every_hours"), F.max("peak").alias("peak_plays")
        )
    )


def poll_gaps(
    spark: SparkSession, location: str, *, poll_size: int = LIST_LENGTH
) -> DataFrame:
    """Find time ranges where plays may be missing because polls were too far apart.

    A gap occurs when a full poll does not overlap the listener's earlier polls. It runs from the
    latest previously seen play to the earliest play in that poll, both in UTC.
    """
    poll_ranges = filter_readable(Inputs(spark, location).parsed(PLAY_FEED)).select(
        "response_id",
        "listener_id",
        "fetched_at",
        F.size("entries").alias("size"),
        F.array_min("entries.played_utc").alias("gap_to"),
        F.array_max("entries.played_utc").alias("newest"),
    )
    polls = with_preceding_max(
        materialize(poll_ranges.distinct()),
        "gap_from",
        "newest",
        group=["listener_id"],
        order=["fetched_at", "response_id"],
        slice_by=truncate_to_day(F.col("fetched_at")),
    )
    gap_from = F.col("gap_from")
    gap_to = F.col("gap_to")
    return polls.where((F.col("size") >= poll_size) & (gap_to > gap_from)).select(
        "response_id",
        "listener_id",
        "fetched_at",
        gap_from,
        gap_to,
        seconds_between(gap_from, gap_to).alias("gap_seconds"),
    )
