"""Streaming job that merges top lists into the ranking history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import loading
from playledger.feeds import TOP_LIST_FEED
from playledger.functions.times import truncate_to_hour
from playledger.operators.flatten import (
    validate_responses,
    deduplicate_responses,
    to_quarantine_rows,
)
from playledger.operators.history import ReentryPolicy
from playledger.operators.keys import approx_key_filter
from playledger.operators.sequences import with_preceding_max
from playledger.runtime import materialize
from playledger.sources.inputs import Inputs
from playledger.sources.warehouse import TableChange, Warehouse, append
from playledger.streaming.runner import TriggerConfig, Stream, run_streams
from playledger.tables import LIST_KEY, RANKINGS, Table

# Stores full responses so that a backfill can still load late-arriving lists.
REJECTED_LISTS = Table(
    "staging",
    "turned_away_lists",
    {**TOP_LIST_FEED.columns, "reason": "string"},
    key=("response_id",),
)


def validate_lists(
    warehouse: Warehouse, lists: DataFrame, listeners: loading.Listeners
) -> DataFrame:
    """Deduplicate parsed responses and add a rejection ``reason``, which is null if accepted.

    A parseable list is ``not_newer`` unless it was fetched after every previously landed list for
    the same listener and time range, in this batch or earlier ones.
    """
    is_parsed = F.col("entries").isNotNull()
    with_prior_max_df = with_preceding_max(
        deduplicate_responses(lists),
        "newest_before",
        F.when(is_parsed, F.col("fetched_at")),
        group=LIST_KEY,
        order=["landed_at", "response_id"],
        slice_by=truncate_to_hour(F.col("landed_at")),
    )
    is_superseded = F.col("is_stale") | (F.col("fetched_at") <= F.col("newest_before"))
    reason = F.when(~is_parsed, "unreadable").when(is_superseded, "not_newer")
    flagged_df = loading.flag_stale_lists(warehouse, with_prior_max_df, listeners)
    return flagged_df.select(*lists.columns, reason.alias("reason"))


def apply_lists(
    warehouse: Warehouse, lists: DataFrame, reentry: ReentryPolicy = ReentryPolicy.DROP
) -> list[TableChange]:
    """Merge a batch's valid lists into the history, and route the rest to ``REJECTED_LISTS``."""
    listeners = loading.Listeners.of(lists)
    validated_df = materialize(
        validate_lists(
            warehouse, loading.partition_by_owner(lists.drop("payload")), listeners
        )
    )
    accepted_df = validated_df.where(F.col("reason").isNull()).drop("reason")
    rejected_ids_df = validated_df.where(F.col("reason").isNotNull()).select(
        "response_id", "reason"
    )
    # Only rejected lists need their payloads, so filter first to avoid shuffling the rest.
    payloads_df = lists.drop("entries").where(
        approx_key_filter(rejected_ids_df, "response_id")
    )
    rejected_df = payloads_df.dropDuplicates(["response_id"]).join(
        loading.filter_new_keys(warehouse, REJECTED_LISTS, rejected_ids_df),
        "response_id",
    )
    return [
        *loading.merge_staged(
            warehouse,
            loading.to_staging_rows(accepted_df),
            accepted_df,
            reentry,
            listeners,
        ),
        append(REJECTED_LISTS, rejected_df),
        loading.quarantine(
            warehouse,
            [
                to_quarantine_rows(
                    validate_responses(lists, TOP_LIST_FEED), TOP_LIST_FEED
                )
            ],
        ),
    ]


def stream_rankings(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    reentry: ReentryPolicy = ReentryPolicy.DROP,
) -> DataFrame:
    """Merge top lists into the ranking history as they land, and return the full history.

    Late and replayed lists would invert validity intervals, so they go to ``REJECTED_LISTS``.
    """
    inputs = Inputs(spark, location)
    root = loading.open_target(inputs, target).root
    sources = [inputs.files(TOP_LIST_FEED)]
    step = partial(apply_lists, reentry=reentry)
    run_streams(Stream("rankings", sources, root, step, pace, in_landing_order=True))
    return Warehouse(spark, root).read(RANKINGS)
