"""Streaming jobs for polls of recently played tracks.

A poll can contain arbitrarily old plays, so no watermark can safely expire deduplication state.
To avoid an unbounded state store, that state is kept in time-partitioned tables, and each batch
reads only the partitions it needs.
"""

import dataclasses
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import loading
from playledger.feeds import PLAY_FEED
from playledger.functions.aggregates import total
from playledger.functions.times import (
    LISTENING_ZONE,
    truncate_to_hour,
    truncate_to_week,
)
from playledger.operators.flatten import validate_responses, flatten, to_quarantine_rows
from playledger.operators.keys import approx_key_filter, union_by_name
from playledger.operators.sessions import (
    SESSION_GAP_SECONDS,
    plays_to_spans,
    merge_spans,
    sessionize_spans,
)
from playledger.runtime import materialize
from playledger.sources.inputs import Inputs
from playledger.sources.warehouse import (
    TableChange,
    Warehouse,
    append,
    collect_partitions,
)
from playledger.streaming.runner import BatchStep, TriggerConfig, Stream, run_streams
from playledger.tables import (
    PLAYS,
    TRACKS,
    Table,
    with_listener_buckets,
    by_month,
    by_week,
)


def _dedup_state_table(name: str) -> Table:
    columns = {
        "listener_id": "bigint",
        "track_id": "string",
        "played_utc": "timestamp_ntz",
    }
    return Table("staging", name, columns, tuple(columns), by_month("played_utc"))


COUNTED_PLAYS = _dedup_state_table("counted_plays")
SESSION_PLAYS = _dedup_state_table("session_plays")

HOURLY_ARTIST_PLAYS = Table(
    "reporting",
    "hourly_artist_plays",
    {
        "hour_start": "timestamp_ntz",
        "artist_id": "string",
        "plays": "bigint",
        "duration_ms": "bigint",
    },
    key=("hour_start", "artist_id"),
    partitioned_by=by_week("hour_start"),
)

SESSIONS = Table(
    "reporting",
    "sessions",
    {
        "listener_id": "bigint",
        "first_play_utc": "timestamp_ntz",
        "last_play_utc": "timestamp_ntz",
        "plays": "bigint",
    },
    key=("listener_id", "first_play_utc"),
    partitioned_by=with_listener_buckets(by_week("last_play_utc")),
)


def log_plays(
    warehouse: Warehouse, polls_df: DataFrame, zone: str = LISTENING_ZONE
) -> list[TableChange]:
    """Append new plays from parsed polls to the play log, and quarantine invalid records."""
    return [
        loading.append_plays(warehouse, polls_df, zone),
        loading.quarantine(
            warehouse,
            [to_quarantine_rows(validate_responses(polls_df, PLAY_FEED), PLAY_FEED)],
        ),
    ]


def _get_unseen_plays(
    warehouse: Warehouse, state_table: Table, polls_df: DataFrame
) -> DataFrame:
    return materialize(
        loading.filter_new_events(
            warehouse, state_table, flatten(polls_df, PLAY_FEED), "played_utc"
        )
    )


def count_artist_plays(warehouse: Warehouse, polls_df: DataFrame) -> list[TableChange]:
    """Add new plays to the hourly artist totals, rewriting only the affected weekly partitions."""
    plays_df = _get_unseen_plays(warehouse, COUNTED_PLAYS, polls_df)
    track_counts_df = plays_df.groupBy(
        truncate_to_hour(F.col("played_utc")).alias("hour_start"), "track_id"
    ).count()
    tracks_df = warehouse.read(TRACKS).where(approx_key_filter(plays_df, "track_id"))
    increments_df = materialize(
        track_counts_df.join(tracks_df, "track_id", "left").select(
            "hour_start",
            F.coalesce("artist_id", F.lit("unknown")).alias("artist_id"),
            F.col("count").alias("plays"),
            (F.col("count") * F.col("duration_ms")).alias("duration_ms"),
        )
    )
    weeks = collect_partitions(HOURLY_ARTIST_PLAYS, increments_df)
    key_filter = approx_key_filter(increments_df, *HOURLY_ARTIST_PLAYS.key)
    totals_df = (
        increments_df.unionByName(
            warehouse.read(HOURLY_ARTIST_PLAYS, weeks).where(key_filter)
        )
        .groupBy(*HOURLY_ARTIST_PLAYS.key)
        .agg(F.sum("plays").alias("plays"), total("duration_ms").alias("duration_ms"))
    )
    upsert = warehouse.rewrite(HOURLY_ARTIST_PLAYS, weeks, key_filter, totals_df)
    return [
        append(COUNTED_PLAYS, plays_df, spread_by="listener_id"),
        dataclasses.replace(upsert, spread_by="hour_start"),
    ]


def extend_sessions(
    warehouse: Warehouse, polls_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> list[TableChange]:
    """Incrementally sessionize new plays by creating, extending or merging sessions.

    Each stored session is treated as a single span covering its plays. Sessions are recomputed
    only for the batch's listeners, from the week of the earliest new play onward, and only
    partitions with changed sessions are rewritten.
    """
    plays_df = _get_unseen_plays(warehouse, SESSION_PLAYS, polls_df)
    lookback_start = F.min("played_utc") - F.make_dt_interval(secs=F.lit(gap_seconds))
    (first_week,) = plays_df.agg(
        truncate_to_week(lookback_start).cast("string")
    ).first()
    if first_week is None:
        return []
    listeners = loading.Listeners.of(plays_df)
    weeks = {
        name.partition(".")[0]
        for name in warehouse.layout(SESSIONS)
        if name >= first_week
    }
    existing_df = warehouse.read(SESSIONS, listeners.partitions(weeks)).where(
        listeners.condition
    )
    spans_df = existing_df.toDF("listener_id", "first", "last", "plays")
    sessionized_df = sessionize_spans(
        union_by_name([spans_df, plays_to_spans(plays_df, "played_utc")]), gap_seconds
    )
    merged_df = merge_spans(sessionized_df, "session_number").select(*spans_df.columns)
    sessions_df = materialize(merged_df.toDF(*SESSIONS.columns))
    diff_df = (
        existing_df.union(sessions_df)
        .groupBy(*SESSIONS.columns)
        .count()
        .where("count = 1")
    )
    changed_partitions = collect_partitions(SESSIONS, diff_df)
    updates_df = sessions_df.where(SESSIONS.partition.isin(changed_partitions))
    return [
        append(SESSION_PLAYS, plays_df, spread_by="listener_id"),
        warehouse.rewrite(
            SESSIONS, changed_partitions, listeners.condition, updates_df
        ),
    ]


def _run_poll_stream(
    inputs: Inputs, root: str, name: str, step: BatchStep, pace: TriggerConfig
) -> Warehouse:
    run_streams(Stream(name, [inputs.files(PLAY_FEED)], root, step, pace))
    return Warehouse(inputs.spark, root)


def stream_plays(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    zone: str = LISTENING_ZONE,
) -> DataFrame:
    """Ingest polls into the play log as they land, and return the plays added by this run."""
    inputs = Inputs(spark, location)
    before = loading.open_target(inputs, target)
    after = _run_poll_stream(
        inputs, before.root, "plays", partial(log_plays, zone=zone), pace
    )
    return after.appended_since(before, PLAYS)


def stream_hourly_artist_plays(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update and return play counts per UTC hour and primary artist."""
    inputs = Inputs(spark, location)
    root = loading.open_target(inputs, target).root
    warehouse = _run_poll_stream(
        inputs, root, "hourly_artist_plays", count_artist_plays, pace
    )
    return warehouse.read(HOURLY_ARTIST_PLAYS)


def stream_listening_sessions(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update and return each listener's sessions, with timestamps in UTC."""
    inputs = Inputs(spark, location)
    root = loading.open_target(inputs, target).root
    return _run_poll_stream(inputs, root, "sessions", extend_sessions, pace).read(
        SESSIONS
    )
