"""Batch sync that loads raw API responses into the five warehouse tables."""

from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import feeds, loading
from playledger.enrichment import DimensionSteps, enrich_from_catalog, enrich_from_feeds
from playledger.feeds import Feed
from playledger.functions.times import LISTENING_ZONE
from playledger.operators.dimensions import distinct_track_ids
from playledger.operators.flatten import (
    explode_faults,
    validate_responses,
    flatten,
    deduplicate_responses,
    filter_readable,
)
from playledger.operators.history import ReentryPolicy
from playledger.operators.keys import deduplicate_wide_rows, flag_matches, union_by_name
from playledger.plans.loads.dimensions import wanted_tracks
from playledger.plans.rankings.report import (
    TRACK_SUMMARY_COLUMNS,
    publish_top_50,
    build_track_details,
)
from playledger.runtime import run_in_parallel
from playledger.sources.files import spooled
from playledger.sources.inputs import Inputs
from playledger.sources.service import (
    CallPolicy,
    CatalogLookup,
    Service,
    build_archive_service,
    open_catalog,
)
from playledger.sources.warehouse import TableChange, Warehouse, replace
from playledger.tables import (
    CORE_TABLES,
    LIST_KEY,
    PLAYS,
    QUARANTINE,
    RANKING_STAGE,
    RANKINGS,
    TRACKS,
)


class RunStoppedError(Exception):
    """Raised from an ``after_step`` hook to stop a run early. Rerun the sync to complete it."""


def sync(
    inputs: Inputs,
    warehouse: Warehouse,
    *,
    fact_feeds: Collection[Feed] = feeds.FACT_FEEDS,
    catalog: CatalogLookup | None = None,
    zone: str = LISTENING_ZONE,
    reentry: ReentryPolicy = ReentryPolicy.DROP,
    after_step: Callable[[str], None] = lambda step: None,
) -> None:
    """Load top lists, plays or both, along with the catalog rows they reference.

    Catalog rows come from ``catalog`` if provided, otherwise from the landed catalog responses.
    """
    active_feeds = fact_feeds if catalog else (*fact_feeds, *feeds.CATALOG_FEEDS)
    validated_dfs = run_in_parallel(
        inputs.spark,
        lambda feed: validate_responses(inputs.parsed(feed), feed),
        active_feeds,
    )
    with spooled(*validated_dfs) as responses:
        run = SyncRun(
            warehouse, dict(zip(active_feeds, responses, strict=True)), zone, reentry
        )
        if catalog:
            run.load(
                enrich_from_catalog(warehouse, run.wanted_tracks(), catalog), after_step
            )
        else:
            run.load(
                enrich_from_feeds(warehouse, run.wanted_tracks(), run.entries),
                after_step,
            )


class SyncRun:
    """Builds and commits the warehouse changes for one batch of parsed, validated responses.

    If ``owners`` (the listeners with top lists in the batch) is set, other listeners' history is
    not rewritten.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        responses: Mapping[Feed, DataFrame],
        zone: str,
        reentry: ReentryPolicy,
        owners: loading.Listeners | None = None,
    ):
        self._warehouse = warehouse
        self._responses = responses
        self._zone = zone
        self._reentry = reentry
        self._owners = owners

    def load(
        self,
        dimensions: DimensionSteps,
        after_step: Callable[[str], None] = lambda step: None,
    ) -> None:
        """Commit ``tracks``, ``artists_and_albums`` and ``facts``, calling ``after_step`` for each.

        This order ensures no fact is visible before its dimensions. The first step also quarantines
        invalid input, which never fails a run. Artists and albums are derived from all referenced
        tracks, not just newly inserted ones, so an interrupted run can simply be restarted. Top
        lists are restaged on every attempt, so staging is deferred to the step before their merge.
        """
        steps = {
            "tracks": [dimensions.tracks, self.quarantine],
            "artists_and_albums": [dimensions.artists_and_albums, self.stage_lists],
            "facts": [self.merge_lists, self.append_plays],
        }
        for step, tasks in steps.items():
            changes = run_in_parallel(self._warehouse.spark, lambda task: task(), tasks)
            self._warehouse.commit(*chain(*changes))
            after_step(step)

    def entries(self, feed: Feed) -> DataFrame:
        return flatten(self._responses[feed], feed)

    def wanted_tracks(self) -> DataFrame:
        active_feeds = (feed for feed in feeds.FACT_FEEDS if feed in self._responses)
        return distinct_track_ids(map(self.entries, active_feeds))

    def quarantine(self) -> list[TableChange]:
        errors_df = union_by_name(
            explode_faults(responses, feed)
            for feed, responses in self._responses.items()
        )
        return [
            loading.quarantine(
                self._warehouse, [deduplicate_wide_rows(errors_df, QUARANTINE.key)]
            )
        ]

    def stage_lists(self) -> list[TableChange]:
        if feeds.TOP_LIST_FEED not in self._responses:
            return []
        lists_df = deduplicate_responses(
            loading.partition_by_owner(
                filter_readable(self._responses[feeds.TOP_LIST_FEED])
            )
        )
        new_lists_df = loading.filter_fresh_lists(
            self._warehouse, lists_df, self._owners
        )
        return [replace(RANKING_STAGE, loading.to_staging_rows(new_lists_df))]

    def merge_lists(self) -> list[TableChange]:
        if feeds.TOP_LIST_FEED not in self._responses:
            return []
        lists_df = filter_readable(self._responses[feeds.TOP_LIST_FEED])
        staged_df = self._warehouse.read(RANKING_STAGE)
        return loading.merge_staged(
            self._warehouse, staged_df, lists_df, self._reentry, self._owners
        )

    def append_plays(self) -> list[TableChange]:
        if feeds.PLAY_FEED not in self._responses:
            return []
        return [
            loading.append_plays(
                self._warehouse, self._responses[feeds.PLAY_FEED], self._zone
            )
        ]


def build_change_report(
    before: Warehouse, after: Warehouse, **extra_tables: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Compare row counts of the five tables in two snapshots, including rows added and closed.

    ``extra_tables`` maps additional table names to their ``(before, after)`` DataFrames.
    """

    def count_rows(table_name: str, metric: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(table_name).alias("table_name"), F.count("*").alias(metric))

    def count_current_by_list(snapshot: Warehouse, output_col: str) -> DataFrame:
        current_df = snapshot.read(RANKINGS).where("is_current")
        return current_df.groupBy(*list_version_key).agg(F.count("*").alias(output_col))

    # A load only inserts rows from lists newer than all stored ones and never deletes rows, so the
    # number of closed rows equals the drop in current rows across the existing list versions.
    list_version_key = [*LIST_KEY, "valid_from"]
    list_counts_df = count_current_by_list(before, "was").join(
        count_current_by_list(after, "still"), list_version_key, "left"
    )
    rows_closed = F.sum(F.col("was") - F.zeroifnull("still")).alias("rows_closed")
    count_dfs = [list_counts_df.agg(F.lit("rankings").alias("table_name"), rows_closed)]
    snapshots = {
        name: (before.read(table), after.read(table))
        for name, table in CORE_TABLES.items()
    }
    for name, (before_df, after_df) in (snapshots | extra_tables).items():
        count_dfs += [
            count_rows(name, "rows_before", before_df),
            count_rows(name, "rows_after", after_df),
        ]
    return (
        union_by_name(count_dfs)
        .groupBy("table_name")
        .agg(
            F.sum("rows_before").alias("rows_before"),
            (F.sum("rows_after") - F.sum("rows_before")).alias("rows_added"),
            F.zeroifnull(F.sum("rows_closed")).alias("rows_closed"),
            F.sum("rows_after").alias("rows_after"),
        )
    )


def warehouse_sync(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    service: Service | None = None,
    policy: CallPolicy = CallPolicy(),
    zone: str = LISTENING_ZONE,
    reentry: ReentryPolicy = ReentryPolicy.DROP,
) -> DataFrame:
    """Load all raw data at ``location`` into the ``target`` warehouse and return a change report.

    If ``service`` is provided, missing catalog rows are fetched from it instead of the raw data.
    """
    inputs = Inputs(spark, location)
    warehouse = loading.open_target(inputs, target)
    before = Warehouse(spark, warehouse.root)
    catalog = open_catalog(inputs, service, policy) if service else None
    sync(inputs, warehouse, catalog=catalog, zone=zone, reentry=reentry)
    return build_change_report(before, warehouse)


def warehouse_sync_from_service(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    service: Service | None = None,
    policy: CallPolicy = CallPolicy(),
    zone: str = LISTENING_ZONE,
    reentry: ReentryPolicy = ReentryPolicy.DROP,
) -> DataFrame:
    """Load top lists and plays after fetching missing dimension rows from the catalog service.

    Returns each referenced track with its ``origin``: already ``stored``, ``fetched`` in this run,
    or ``unknown``. Falls back to the landed catalog responses if no ``service`` is provided.
    """
    inputs = Inputs(spark, location)
    warehouse = loading.open_target(inputs, target)
    existing_ids_df = warehouse.read(TRACKS).select("track_id")
    catalog = open_catalog(inputs, service or build_archive_service(inputs), policy)
    sync(inputs, warehouse, catalog=catalog, zone=zone, reentry=reentry)

    warehouse_inputs = Inputs(spark, warehouse.root)
    join_key = ["track_id"]
    tracks_df = flag_matches(
        wanted_tracks(inputs), existing_ids_df, join_key, "was_held"
    )
    tracks_df = flag_matches(
        tracks_df, build_track_details(warehouse_inputs), join_key, "is_held"
    )
    facts = {
        "plays": warehouse_inputs.track_plays(),
        "current_rankings": warehouse_inputs.current_rankings(),
    }
    for name, fact_df in facts.items():
        tracks_df = tracks_df.join(
            fact_df.groupBy(*join_key).agg(F.count("*").alias(name)), join_key, "left"
        )
    origin = F.when(F.col("was_held"), "stored").when(F.col("is_held"), "fetched")
    counts = (F.zeroifnull(name).alias(name) for name in facts)
    return tracks_df.select(
        *join_key,
        origin.otherwise("unknown").alias("origin"),
        *TRACK_SUMMARY_COLUMNS,
        *counts,
    )


def warehouse_sync_restart(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    stop_after: str = "tracks",
) -> DataFrame:
    """Simulate failure recovery: interrupt a run, restart it and publish the top-50 report.

    The report matches that of an uninterrupted run.
    """

    def interrupt_run(step: str) -> None:
        if step == stop_after:
            raise RunStoppedError(step)

    inputs = Inputs(spark, location)
    root = loading.open_target(inputs, target).root
    with suppress(RunStoppedError):
        sync(inputs, Warehouse(spark, root), after_step=interrupt_run)
    sync(inputs, Warehouse(spark, root))
    return publish_top_50(Inputs(spark, root))


def top_tracks_load(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    reentry: ReentryPolicy = ReentryPolicy.DROP,
) -> DataFrame:
    """Load the top lists and their catalog rows, and return the full ranking history."""
    inputs = Inputs(spark, location)
    warehouse = loading.open_target(inputs, target)
    sync(inputs, warehouse, fact_feeds=[feeds.TOP_LIST_FEED], reentry=reentry)
    return warehouse.read(RANKINGS)


def recent_plays_load(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    zone: str = LISTENING_ZONE,
) -> DataFrame:
    """Load the deduplicated polled plays and their catalog rows, and return the full play log."""
    inputs = Inputs(spark, location)
    warehouse = loading.open_target(inputs, target)
    sync(inputs, warehouse, fact_feeds=[feeds.PLAY_FEED], zone=zone)
    return warehouse.read(PLAYS)
