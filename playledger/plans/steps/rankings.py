"""Load steps that turn top lists into the SCD Type 2 ranking history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import loading
from playledger.feeds import TOP_LIST_FEED
from playledger.operators.flatten import (
    flatten,
    get_latest_responses,
    page,
    filter_readable,
)
from playledger.operators.history import (
    ReentryPolicy,
    close_superseded_rows,
    build_validity_intervals,
    merge_changes,
    build_new_versions,
)
from playledger.plans.rankings.report import build_track_details
from playledger.runtime import materialize
from playledger.sources.inputs import Inputs
from playledger.tables import LIST_LENGTH, RANKINGS


def _get_latest_lists(inputs: Inputs) -> DataFrame:
    return get_latest_responses(
        filter_readable(inputs.parsed(TOP_LIST_FEED)), TOP_LIST_FEED
    )


def latest_top_tracks(
    spark: SparkSession,
    location: str,
    *,
    time_range: str = "long_term",
    offset: int = 0,
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """Return each listener's top tracks for a time range from their latest parseable list."""
    top_lists = _get_latest_lists(Inputs(spark, location)).where(
        F.col("time_range") == time_range
    )
    entries = flatten(page(top_lists, offset, limit), TOP_LIST_FEED)
    return entries.select("listener_id", "time_range", "fetched_at", "rank", "track_id")


def rank_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Count the landed lists that have a track at each rank, per time range."""
    entries = flatten(
        Inputs(spark, location).distinct_responses(TOP_LIST_FEED), TOP_LIST_FEED
    )
    return entries.groupBy("time_range", "rank").agg(F.count("*").alias("lists"))


def stamped_entries(spark: SparkSession, location: str) -> DataFrame:
    """Return the entries a run would stage from all non-stale lists, with validity columns."""
    inputs = Inputs(spark, location)
    top_lists = inputs.distinct_responses(TOP_LIST_FEED)
    return loading.to_staging_rows(
        loading.filter_fresh_lists(loading.open_target(inputs), top_lists)
    )


def staged_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Return the entries a snapshot merge would stage, using only the latest non-stale lists."""
    inputs = Inputs(spark, location)
    top_lists = loading.filter_fresh_lists(
        loading.open_target(inputs), _get_latest_lists(inputs)
    )
    return loading.to_staging_rows(top_lists)


def rows_to_close(spark: SparkSession, location: str) -> DataFrame:
    """Return the current rankings that a snapshot merge would close, in their post-merge state."""
    intervals = build_validity_intervals(staged_snapshot(spark, location))
    return close_superseded_rows(
        Inputs(spark, location).current_rankings(), intervals
    ).where("NOT is_current")


def rows_to_open(
    spark: SparkSession, location: str, *, reentry: ReentryPolicy = ReentryPolicy.DROP
) -> DataFrame:
    """Return the rankings that a snapshot merge would insert into the history."""
    intervals = build_validity_intervals(staged_snapshot(spark, location))
    return build_new_versions(
        Inputs(spark, location).table(RANKINGS), intervals, reentry
    )


def history_after_snapshot(
    spark: SparkSession, location: str, *, reentry: ReentryPolicy = ReentryPolicy.DROP
) -> DataFrame:
    """Return the full ranking history as it would be after a snapshot merge."""
    history = Inputs(spark, location).table(RANKINGS)
    intervals = materialize(build_validity_intervals(staged_snapshot(spark, location)))
    return history.where("NOT is_current").unionByName(
        merge_changes(history, intervals, reentry)
    )


def current_rankings(spark: SparkSession, location: str) -> DataFrame:
    """Return the current ranking rows, i.e. the top-50 report before its dimension joins."""
    return Inputs(spark, location).current_rankings()


def named_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the full ranking history with track, artist and album names where available."""
    inputs = Inputs(spark, location)
    enriched = inputs.table(RANKINGS).join(
        build_track_details(inputs), "track_id", "left"
    )
    return enriched.select(*RANKINGS.columns, "track_name", "artist_name", "album_name")
