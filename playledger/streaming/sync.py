"""Streaming warehouse sync: load each batch's dimensions, then its rankings and plays."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import loading
from playledger.enrichment import enrich_from_catalog
from playledger.feeds import FACT_FEEDS, PLAY_FEED, TOP_LIST_FEED
from playledger.functions.times import LISTENING_ZONE, truncate_to_day
from playledger.operators.balance import salted_left_join
from playledger.operators.dimensions import distinct_track_ids
from playledger.operators.flatten import flatten
from playledger.operators.history import ReentryPolicy
from playledger.operators.keys import (
    filter_new_rows,
    broadcast_if_small,
    approx_key_filter,
    union_by_name,
)
from playledger.plans.rankings.report import TRACK_SUMMARY_COLUMNS, build_track_details
from playledger.runtime import materialize
from playledger.sources.inputs import Inputs
from playledger.sources.service import CallPolicy, CatalogLookup, Service, open_catalog
from playledger.sources.warehouse import TableChange, Warehouse
from playledger.streaming.plays import log_plays
from playledger.streaming.rankings import apply_lists
from playledger.streaming.runner import TriggerConfig, Stream, run_streams
from playledger.tables import PLAYS, RANKINGS


def load_batch(
    warehouse: Warehouse,
    lists: DataFrame,
    polls: DataFrame,
    *,
    catalog: CatalogLookup,
    zone: str,
    reentry: ReentryPolicy,
) -> list[TableChange]:
    """Commit the dimension rows that a batch needs and return the fact table changes."""
    track_ids = distinct_track_ids(
        [flatten(lists, TOP_LIST_FEED), flatten(polls, PLAY_FEED)]
    )
    dimensions = enrich_from_catalog(warehouse, track_ids, catalog)
    warehouse.commit(*dimensions.tracks())
    warehouse.commit(*dimensions.artists_and_albums())
    return [*apply_lists(warehouse, lists, reentry), *log_plays(warehouse, polls, zone)]


def stream_warehouse_sync(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    service: Service | None = None,
    policy: CallPolicy = CallPolicy(),
    zone: str = LISTENING_ZONE,
    reentry: ReentryPolicy = ReentryPolicy.DROP,
) -> DataFrame:
    """Load top lists and polls as they land, dimensions first, and return the added facts.

    Unknown tracks and their audio features, primary artists and albums come from ``service``.
    Without a service, they come from the catalog responses that landed before the stream started.
    """
    inputs = Inputs(spark, location)
    before = loading.open_target(inputs, target)
    catalog = open_catalog(inputs, service, policy)
    step = partial(load_batch, catalog=catalog, zone=zone, reentry=reentry)
    sources = [inputs.files(feed) for feed in FACT_FEEDS]
    run_streams(
        Stream("warehouse", sources, before.root, step, pace, in_landing_order=True)
    )
    return get_added_facts(before, Warehouse(spark, before.root))


def get_added_facts(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return the plays and rankings added between two snapshots, with track summary columns."""
    added = {
        "play": after.appended_since(before, PLAYS),
        "ranking": _get_added_rankings(before, after),
    }
    facts = union_by_name(
        df.withColumn("fact", F.lit(fact)) for fact, df in added.items()
    )
    details = build_track_details(Inputs(after.spark, after.root)).select(
        "track_id", *TRACK_SUMMARY_COLUMNS
    )
    ranking_columns = ("time_range", "rank", "is_current", "valid_from", "valid_to")
    enriched_df = salted_left_join(facts, details, ["track_id"], like=added["play"])
    return enriched_df.select(
        "fact", *PLAYS.columns, *ranking_columns, *TRACK_SUMMARY_COLUMNS
    )


def _get_added_rankings(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return the rankings in new files, excluding rows carried over from the replaced files.

    Loads never delete rows, so only ``valid_from`` days whose row count increased are compared.
    """
    new_df = after.appended_since(before, RANKINGS)
    old_df = before.appended_since(after, RANKINGS)
    day = truncate_to_day(F.col("valid_from"))
    new_counts, old_counts = (
        df.groupBy(day.alias("valid_from")).count() for df in (new_df, old_df)
    )
    day_filter = approx_key_filter(materialize(new_counts.subtract(old_counts)), day)
    join_key = [*RANKINGS.key, "valid_from"]
    old_keys = old_df.where(day_filter).select(*join_key)
    return filter_new_rows(
        new_df.where(day_filter),
        broadcast_if_small(old_keys, old_keys.count()),
        join_key,
    )
