"""Charts derived from rankings and plays, and point-in-time joins between the two."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.times import (
    LISTENING_ZONE,
    local_to_utc,
    ceil_to_week,
    truncate_to_week,
)
from playledger.operators.balance import salted_left_join
from playledger.operators.keys import top_per_group
from playledger.plans.rankings.changes import (
    LIST_TRACK_KEY,
    get_best_current_ranks,
    is_valid_at,
    ranks_by_range,
)
from playledger.sources.inputs import Inputs
from playledger.tables import (
    LIST_KEY,
    LIST_LENGTH,
    PLAYS,
    RANK_COLUMNS,
    RANKINGS,
    SLOT_KEY,
)

# Lookback window in days for the two shorter time ranges. The long-term range covers all plays.
RANGE_DAYS = {"short_term": 28, "medium_term": 182}


def global_weekly_chart(
    spark: SparkSession, location: str, *, places: int = 50
) -> DataFrame:
    """Build a weekly chart per time range from all listeners' ranking histories.

    Rankings are scored as of Monday 00:00 UTC, from 50 points for rank 1 to 1 point for rank 50.
    Only point deltas are emitted, and totals are rebuilt with running sums, so the cost of a
    ranking does not depend on how long it stays valid.
    """
    rankings = Inputs(spark, location).table(RANKINGS)
    last_monday = rankings.agg(truncate_to_week(F.max("valid_from"))).scalar()
    weekly_deltas = (
        _compute_point_deltas(rankings)
        .where(F.col("monday") <= last_monday)
        .groupBy("time_range", "track_id", "monday")
        .agg(F.sum("points").alias("points"), F.sum("listeners").alias("listeners"))
    )
    track_window = Window.partitionBy("time_range", "track_id").orderBy("monday")
    running_totals = weekly_deltas.select(
        "time_range",
        "track_id",
        "monday",
        F.coalesce(
            F.date_sub(F.lead("monday").over(track_window), 7), last_monday
        ).alias("holds_until"),
        F.sum("points").over(track_window).alias("points"),
        F.sum("listeners").over(track_window).alias("listeners"),
    ).where(F.col("listeners") > 0)

    day_offsets = F.sequence(F.lit(0), F.datediff("holds_until", "monday"), F.lit(7))
    weekly_totals = running_totals.withColumn(
        "days_on", F.explode(day_offsets)
    ).withColumn("chart_date", F.date_add("monday", "days_on"))
    chart_keys = ["chart_date", "time_range"]
    sort_order = [F.desc("points"), F.desc("listeners"), "track_id"]
    return top_per_group(weekly_totals, chart_keys, sort_order, places).select(
        *chart_keys, "place", "track_id", "points", "listeners"
    )


def _compute_point_deltas(rankings: DataFrame) -> DataFrame:
    """Compute the weekly changes in points and listener count for each track in each top list."""
    intervals = rankings.where(F.col("rank").between(1, LIST_LENGTH)).select(
        *LIST_TRACK_KEY,
        (LIST_LENGTH + 1 - F.col("rank")).alias("points"),
        ceil_to_week(F.col("valid_from")).alias("valid_from"),
        ceil_to_week(F.col("valid_to")).alias("valid_to"),
    )
    # A track has one validity interval per rank it has held in a list, so these arrays stay small.
    track_intervals = (
        intervals.where(F.col("valid_from") < F.col("valid_to"))
        .groupBy(*LIST_TRACK_KEY)
        .agg(
            F.collect_list(F.struct("points", "valid_from", "valid_to")).alias("spans")
        )
        .withColumn(
            "monday", F.explode(F.array_union("spans.valid_from", "spans.valid_to"))
        )
    )

    def get_points_as_of(day: Column) -> Column:
        active_intervals = F.filter(
            "spans", lambda interval: is_valid_at(interval, day)
        )
        return F.zeroifnull(F.array_max(active_intervals["points"]))

    scored = track_intervals.withColumns(
        {
            "now": get_points_as_of(F.col("monday")),
            "before": get_points_as_of(F.date_sub("monday", 7)),
        }
    )
    return scored.select(
        "time_range",
        "track_id",
        "monday",
        (F.col("now") - F.col("before")).alias("points"),
        (F.least("now", F.lit(1)) - F.least("before", F.lit(1))).alias("listeners"),
    )


def top_lists_from_plays(spark: SparkSession, location: str) -> DataFrame:
    """Return each listener's top 50 per time range by play count, alongside the service's rank.

    Lookback windows end at the latest play in the log. Ties go to the most recently played track.
    """
    inputs = Inputs(spark, location)
    plays = inputs.track_plays()
    age = plays.agg(F.max("played_at")).scalar() - F.col("played_at")
    play_counts = (
        plays.withColumn("age", age)
        .groupBy("listener_id", "track_id")
        .agg(
            F.max("played_at").alias("last_played"),
            F.count("*").alias("long_term"),
            *(
                F.count_if(F.col("age") < F.make_dt_interval(days=F.lit(days))).alias(
                    time_range
                )
                for time_range, days in RANGE_DAYS.items()
            ),
        )
        .unpivot(
            ["listener_id", "track_id", "last_played"],
            [*RANK_COLUMNS],
            "time_range",
            "plays",
        )
        .where(F.col("plays") > 0)
    )
    sort_order = [F.desc("plays"), F.desc("last_played"), "track_id"]
    return (
        top_per_group(play_counts, LIST_KEY, sort_order, LIST_LENGTH, place="rank")
        .join(
            get_best_current_ranks(inputs, "service_rank"), list(LIST_TRACK_KEY), "left"
        )
        .select(*SLOT_KEY, "track_id", "plays", "last_played", "service_rank")
    )


def plays_with_rank(
    spark: SparkSession, location: str, *, zone: str = LISTENING_ZONE
) -> DataFrame:
    """Enrich each play with its track's point-in-time ranks in the listener's three top lists.

    The few ranking rows per listener and track are collected into an array. This turns a range
    join into an equi-join that cannot drop or duplicate plays.
    """
    inputs = Inputs(spark, location)
    join_keys = ["listener_id", "track_id"]
    interval_struct = F.struct(*ranks_by_range(), "valid_from", "valid_to")
    intervals = (
        inputs.table(RANKINGS)
        .groupBy(*join_keys)
        .agg(F.collect_list(interval_struct).alias("spans"))
    )
    plays = inputs.track_plays().withColumn(
        "played_utc", local_to_utc(F.col("played_at"), zone)
    )
    active_intervals = F.filter(
        "spans", lambda interval: is_valid_at(interval, F.col("played_utc"))
    )
    best_ranks = (
        F.array_min(f"spans.{name}").alias(name) for name in RANK_COLUMNS.values()
    )
    return (
        salted_left_join(plays, intervals, join_keys)
        .withColumn("spans", active_intervals)
        .select(*PLAYS.columns, "played_utc", *best_ranks)
    )
