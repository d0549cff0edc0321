"""Jobs that maintain the ranking history outside the regular sync."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import loading
from playledger.feeds import TOP_LIST_FEED
from playledger.operators.flatten import get_latest_responses, filter_readable
from playledger.operators.history import (
    ReentryPolicy,
    snapshot_to_intervals,
    build_validity_intervals,
    build_new_versions,
    with_version,
)
from playledger.runtime import cached, materialize
from playledger.sources.inputs import Inputs
from playledger.sources.warehouse import replace
from playledger.tables import (
    APPLIED_LISTS,
    RANKING_STAGE,
    RANKINGS,
    SLOT_KEY,
    Partitioning,
    Table,
)

RANKING_VERSIONS = Table(
    "reporting",
    "ranking_versions",
    {**RANKINGS.columns, "version": "int", "previous_track_id": "string"},
    key=(*SLOT_KEY, "version"),
    partitioned_by=Partitioning("IF(is_current, 'current', 'closed')"),
)


def ranking_snapshot_merge(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Stage and merge only the latest top lists, and return the merge action for each entry.

    An entry is ``unchanged`` if its track is current in the slot, ``skipped`` if the track held the
    slot before, and otherwise ``opened``. ``closed_track_id`` is the track it superseded.
    """
    inputs = Inputs(spark, location)
    warehouse = loading.open_target(inputs, target)
    history = warehouse.read(RANKINGS)

    snapshot = get_latest_responses(
        filter_readable(inputs.parsed(TOP_LIST_FEED)), TOP_LIST_FEED
    )
    top_lists = materialize(loading.filter_fresh_lists(warehouse, snapshot))
    warehouse.commit(replace(RANKING_STAGE, loading.to_staging_rows(top_lists)))
    staged = warehouse.read(RANKING_STAGE)
    warehouse.commit(
        *loading.merge_rankings(warehouse, snapshot_to_intervals(staged), top_lists)
    )

    entry_key = [*SLOT_KEY, "track_id", "valid_from"]
    existing = history.select(
        *SLOT_KEY, F.col("track_id").alias("holder"), "is_current"
    )
    is_same_track = F.col("holder") == F.col("track_id")
    was_current = F.max(F.when(is_same_track, F.col("is_current")))
    action = (
        F.when(was_current, "unchanged")
        .when(~was_current, "skipped")
        .otherwise("opened")
    )
    closed_track_id = F.min(
        F.when(F.col("is_current") & ~is_same_track, F.col("holder"))
    )
    return (
        staged.select(*entry_key)
        .join(existing, list(SLOT_KEY), "left")
        .groupBy(*entry_key)
        .agg(action.alias("action"), closed_track_id.alias("closed_track_id"))
    )


def ranking_history_backfill(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    reentry: ReentryPolicy = ReentryPolicy.DROP,
) -> DataFrame:
    """Rebuild the ranking history from all archived top lists, including late-arriving ones.

    The result is equivalent to merging the lists sequentially into an empty history. It atomically
    replaces the existing history.
    """
    inputs = Inputs(spark, location)
    warehouse = loading.open_target(inputs, target)
    top_lists = inputs.lists_by_owner()
    history = build_new_versions(
        RANKINGS.empty(spark),
        build_validity_intervals(loading.to_staging_rows(top_lists)),
        reentry,
    )
    with cached(top_lists):
        watermarks = loading.build_watermarks(top_lists)
        warehouse.commit(replace(RANKINGS, history), replace(APPLIED_LISTS, watermarks))
    return warehouse.read(RANKINGS)


def ranking_history_with_returns(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Build a gapless ranking history, in which a track can re-enter a rank it held before.

    Each slot's rows are numbered by ``version`` and include the preceding version's track id.
    """
    inputs = Inputs(spark, location)
    staged = loading.to_staging_rows(inputs.lists_by_owner())
    versions = with_version(materialize(build_validity_intervals(staged)))
    history = versions.withColumnRenamed("previous", "previous_track_id")
    return loading.publish(inputs, target, RANKING_VERSIONS, history)
