"""Reports on top list changes over time, and integrity checks for the ranking history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.arrays import distinct_elements, position_in
from playledger.functions.times import (
    truncate_to_day,
    epoch_micros,
    timestamp_ntz_literal,
)
from playledger.operators.keys import union_by_name
from playledger.operators.sequences import (
    rows_before,
    with_preceding_max,
    with_previous,
)
from playledger.runtime import ROWS_PER_SORT, choose_partition_count
from playledger.sources.inputs import Inputs
from playledger.tables import (
    ARTISTS,
    LIST_KEY,
    RANK_COLUMNS,
    RANKINGS,
    SLOT_KEY,
    TRACKS,
)

LIST_TRACK_KEY = (*LIST_KEY, "track_id")

_MICROS_PER_DAY = 86_400_000_000


def get_best_current_ranks(inputs: Inputs, output_col: str) -> DataFrame:
    """Return each track's current rank per list, taking the minimum if it has several."""
    return (
        inputs.current_rankings()
        .groupBy(*LIST_TRACK_KEY)
        .agg(F.min("rank").alias(output_col))
    )


def ranks_by_range() -> list[Column]:
    """Return one rank column per time range, null except for the row's own time range."""
    return [
        F.when(F.col("time_range") == time_range, F.col("rank")).alias(name)
        for time_range, name in RANK_COLUMNS.items()
    ]


def is_valid_at(interval: Column, timestamp: Column) -> Column:
    """Check whether ``timestamp`` falls within a struct's ``[valid_from, valid_to)`` interval."""
    return (interval["valid_from"] <= timestamp) & (timestamp < interval["valid_to"])


def ranking_as_of(
    spark: SparkSession, location: str, *, moment: str = "2024-09-01 00:00:00"
) -> DataFrame:
    """Return a snapshot of all top lists as of ``moment`` (UTC), with each track's current rank."""
    inputs = Inputs(spark, location)
    tracks_df = inputs.table(TRACKS).selectExpr(
        "track_id", "artist_id", "name AS track_name"
    )
    artists_df = inputs.table(ARTISTS).selectExpr("artist_id", "name AS artist_name")
    names_df = tracks_df.join(artists_df, "artist_id", "left")
    is_effective = is_valid_at(
        F.struct("valid_from", "valid_to"), timestamp_ntz_literal(moment)
    )
    return (
        inputs.table(RANKINGS)
        .where(is_effective)
        .join(
            get_best_current_ranks(inputs, "current_rank"), list(LIST_TRACK_KEY), "left"
        )
        .join(names_df, "track_id", "left")
        .select(
            *SLOT_KEY,
            "track_id",
            "valid_from",
            "track_name",
            "artist_name",
            "current_rank",
        )
    )


def previous_ranks(spark: SparkSession, location: str) -> DataFrame:
    """Return the current and previous rank of each currently ranked track (an SCD Type 3 view).

    ``previous_rank`` and ``previous_until`` are null for a track with no previous rank.
    """
    is_current = F.col("is_current")
    current = F.min(F.when(is_current, F.struct("rank", "valid_from")))
    previous = F.max(F.when(~is_current, F.struct("valid_to", -F.col("rank"), "rank")))
    grouped_by_track = Inputs(spark, location).table(RANKINGS).groupBy(*LIST_TRACK_KEY)
    return grouped_by_track.agg(
        current["rank"].alias("rank"),
        current["valid_from"].alias("ranked_since"),
        previous["rank"].alias("previous_rank"),
        previous["valid_to"].alias("previous_until"),
    ).where(F.col("rank").isNotNull())


def rank_movements(spark: SparkSession, location: str) -> DataFrame:
    """Report rank changes, new entries and dropped tracks between consecutive top lists.

    Each list is compared with the previous fetch for the same listener and time range. Lists are
    shuffled as arrays and only exploded after being paired.
    """
    responses_df = Inputs(spark, location).lists_by_owner()
    response_cols = ("response_id", *LIST_KEY, "fetched_at")
    pairs_df = with_previous(
        responses_df.select(*response_cols, F.col("entries.id").alias("now")),
        "before",
        "now",
        group=LIST_KEY,
        order=["fetched_at", "response_id"],
        slice_by=truncate_to_day(F.col("fetched_at")),
    ).where(F.col("before").isNotNull())
    ranks_df = pairs_df.withColumn(
        "track_id", F.explode(distinct_elements(F.concat("now", "before")))
    )
    ranks_df = ranks_df.select(
        *response_cols,
        "track_id",
        position_in(F.col("now"), F.col("track_id")).alias("rank"),
        position_in(F.col("before"), F.col("track_id")).alias("previous_rank"),
    )
    rank_gain = F.col("previous_rank") - F.col("rank")
    movement = (
        F.when(F.col("previous_rank").isNull(), "new")
        .when(F.col("rank").isNull(), "out")
        .when(rank_gain > 0, "up")
        .when(rank_gain < 0, "down")
        .otherwise("same")
    )
    return ranks_df.withColumns({"places_gained": rank_gain, "movement": movement})


def time_range_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Pivot each listener's short, medium and long-term ranks and classify each track's trend."""
    current_df = Inputs(spark, location).current_rankings()
    ranks_df = (
        current_df.where(F.col("time_range").isin(*RANK_COLUMNS))
        .select("listener_id", "track_id", *ranks_by_range())
        .groupBy("listener_id", "track_id")
        .agg(*(F.min(name).alias(name) for name in RANK_COLUMNS.values()))
    )
    in_short_term = F.col("short_rank").isNotNull()
    in_long_term = F.col("long_rank").isNotNull()
    trend = (
        F.when(in_short_term & in_long_term, "lasting")
        .when(in_short_term, "rising")
        .when(in_long_term, "fading")
    )
    return ranks_df.withColumn("trend", trend.otherwise("passing"))


def chart_tenure(spark: SparkSession, location: str) -> DataFrame:
    """Compute the number and duration of each track's stays in a listener's top list, at any rank.

    Overlapping or adjacent intervals are merged into one stay (gaps and islands). Open intervals
    are capped at the latest change in the entire history so that they have a finite duration.
    """
    rankings_df = Inputs(spark, location).table(RANKINGS)
    max_valid_from = rankings_df.agg(F.max("valid_from")).scalar()
    intervals_df = rankings_df.select(
        *LIST_TRACK_KEY,
        "rank",
        "valid_from",
        F.least("valid_to", max_valid_from).alias("until"),
    ).where(F.col("until") > F.col("valid_from"))

    # The history has one row per rank a track has held, so these window partitions are small.
    order_cols = ["valid_from", "until"]
    previous_max_end = F.max("until").over(rows_before(LIST_TRACK_KEY, order_cols))
    island_start = F.when(
        previous_max_end.isNull() | (F.col("valid_from") > previous_max_end),
        F.col("valid_from"),
    )
    running_window = Window.partitionBy(*LIST_TRACK_KEY).orderBy(*order_cols)
    # Rows take far more space in a sort than in a shuffle, so size partitions by row count.
    num_partitions = choose_partition_count(spark, rankings_df.count(), ROWS_PER_SORT)
    islands_df = (
        intervals_df.repartition(num_partitions, *LIST_TRACK_KEY)
        .withColumn("entered", island_start)
        .withColumn("entered", F.max("entered").over(running_window))
        .groupBy(*LIST_TRACK_KEY, "entered")
        .agg(F.min("rank").alias("rank"), F.max("until").alias("left"))
    )
    duration_micros = epoch_micros(F.col("left")) - epoch_micros(F.col("entered"))
    return islands_df.groupBy(*LIST_TRACK_KEY).agg(
        F.count("*").alias("stays"),
        F.min("rank").alias("best_rank"),
        F.min("entered").alias("first_entered"),
        (F.sum(duration_micros) / _MICROS_PER_DAY).alias("total_days"),
        (F.max(duration_micros) / _MICROS_PER_DAY).alias("longest_days"),
    )


def ranking_history_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return the rank slots whose history fails integrity checks.

    A slot is reported if it does not have exactly one current row, if its validity intervals have
    gaps or overlaps, or if its current track is also current at another rank in the same list.
    """
    inputs = Inputs(spark, location)
    history_df = with_preceding_max(
        inputs.table(RANKINGS).drop("track_id"),
        "reached",
        "valid_to",
        group=SLOT_KEY,
        order=["valid_from", "valid_to"],
        slice_by=truncate_to_day(F.col("valid_from")),
    )
    track_window = Window.partitionBy(*LIST_TRACK_KEY)
    duplicates_df = (
        inputs.current_rankings()
        .withColumn(
            "is_doubled",
            F.min("rank").over(track_window) < F.max("rank").over(track_window),
        )
        .where("is_doubled")
        .select(*SLOT_KEY, "is_doubled")
    )
    slot_stats_df = (
        union_by_name([history_df, duplicates_df])
        .groupBy(*SLOT_KEY)
        .agg(
            F.count("valid_from").alias("versions"),
            F.count_if("is_current").alias("current_rows"),
            F.count_if(F.col("valid_from") > F.col("reached")).alias("gap_count"),
            F.count_if(F.col("valid_from") < F.col("reached")).alias("overlap_count"),
            (F.count("is_doubled") > 0).alias("track_elsewhere"),
        )
    )
    return slot_stats_df.where(
        "current_rows != 1 OR gap_count > 0 OR overlap_count > 0 OR track_elsewhere"
    )
