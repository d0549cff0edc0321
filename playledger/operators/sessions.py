"""Sessionization of plays, and track-to-track transitions within sessions.

A listener's plays are ordered by time and then track id. A play continues the current session if
the time since the previous play is at most the session gap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.times import epoch_seconds, seconds_between
from playledger.operators.balance import is_balanced, salted_left_join
from playledger.operators.sequences import (
    gap_bucket,
    with_island_number,
    with_lookahead_slices,
)
from playledger.runtime import ROWS_PER_SORT, choose_partition_count
from playledger.tables import PLAYS

SESSION_GAP_SECONDS = 1800


def plays_to_spans(plays: DataFrame, time_col: str) -> DataFrame:
    """Convert each play to a *span*: ``first`` and ``last`` timestamps and a ``plays`` count."""
    return plays.withColumns(
        {"first": F.col(time_col), "last": F.col(time_col), "plays": F.lit(1)}
    )


def merge_spans(spans: DataFrame, *group: Column | str) -> DataFrame:
    """Aggregate spans into one per listener and ``group``."""
    return spans.groupBy("listener_id", *group).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("plays").alias("plays"),
    )


def sessionize_spans(
    spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge play or session spans by time bucket (``cell``) and add a ``session_number``."""
    first = epoch_seconds(F.col("first"))
    last = epoch_seconds(F.col("last"))
    buckets = merge_spans(spans, gap_bucket(first, gap_seconds))
    return with_island_number(
        buckets,
        "session_number",
        group=["listener_id"],
        low=first,
        high=last,
        max_gap=gap_seconds,
    )


def aggregate_session_tracks(
    plays: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    track_dim: DataFrame | None = None,
) -> DataFrame:
    """Return one span per listener, 1-based ``session_number`` and ``track_id``.

    ``track_dim`` has one row per ``track_id``. Its columns are joined before sessionization, so
    the resulting spans can be rolled up by session without another shuffle.
    """
    enriched, track_cols = plays, ["track_id"]
    if track_dim is not None:
        enriched = salted_left_join(plays, track_dim.hint("shuffle_hash"), track_cols)
        track_cols = track_dim.columns
    if is_balanced(plays, ["listener_id"]):
        window = Window.partitionBy("listener_id").orderBy("played_at")
        expires_at = F.lag("played_at").over(window) + F.make_dt_interval(
            secs=F.lit(gap_seconds)
        )
        num_partitions = choose_partition_count(
            plays.sparkSession, plays.count(), ROWS_PER_SORT
        )
        by_listener = enriched.repartition(num_partitions, "listener_id")
        flagged = by_listener.withColumn("after_pause", F.col("played_at") > expires_at)
        session_number = F.count_if("after_pause").over(window) + 1
        spans = plays_to_spans(
            flagged.withColumn("session_number", session_number), "played_at"
        )
    else:
        join_key = ["listener_id", "cell"]
        buckets = sessionize_spans(plays_to_spans(plays, "played_at"), gap_seconds)
        bucket = gap_bucket(epoch_seconds(F.col("first")), gap_seconds)
        spans = merge_spans(plays_to_spans(enriched, "played_at"), bucket, *track_cols)
        spans = spans.join(buckets.select(*join_key, "session_number"), join_key)
    return merge_spans(spans, "session_number", *track_cols)


def with_next_plays(
    plays: DataFrame, count: int = 1, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Deduplicate plays, adding a ``copies`` count and the next plays ``next_1``, ``next_2``, etc.

    Each next play is a struct of ``track_id`` and ``after_seconds``, or null past the session gap.
    """
    window = Window.partitionBy("listener_id", "slice").orderBy("played_at", "track_id")
    next_plays = {}
    for step in range(1, count + 1):
        elapsed = seconds_between(
            F.col("played_at"), F.lead("played_at", step).over(window)
        )
        next_track = F.lead("track_id", step).over(window)
        next_play = F.struct(
            next_track.alias("track_id"), elapsed.alias("after_seconds")
        )
        next_plays[f"next_{step}"] = F.when(elapsed <= gap_seconds, next_play)
    deduplicated = plays.groupBy(*PLAYS.key).agg(F.count("*").alias("copies"))
    sliced = with_lookahead_slices(deduplicated, "played_at", gap_seconds)
    return (
        sliced.withColumns(next_plays).where(~F.col("is_copy")).drop("slice", "is_copy")
    )


def build_transitions(
    plays: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return in-session transitions from ``track_id`` to ``next_track_id``.

    Each row has the elapsed ``seconds`` and the number of ``plays`` it represents. If the input is
    expensive to compute twice, pass ``like`` as a proxy for the listener skew check.
    """

    def make_transition(next_track: Column, seconds: Column, count: Column) -> Column:
        return F.struct(
            next_track.alias("next_track_id"),
            seconds.alias("seconds"),
            count.alias("plays"),
        )

    if is_balanced(plays if like is None else like, ["listener_id"]):
        window = Window.partitionBy("listener_id").orderBy("played_at", "track_id")
        seconds = seconds_between(F.col("played_at"), F.lead("played_at").over(window))
        transitions = [
            make_transition(F.lead("track_id").over(window), seconds, F.lit(1))
        ]
    else:
        plays = with_next_plays(plays, 1, gap_seconds)
        # Every duplicate of a play except the last yields a zero-second self-transition.
        transitions = [
            make_transition(F.col("track_id"), F.lit(0), F.col("copies") - 1),
            make_transition(
                F.col("next_1.track_id"), F.col("next_1.after_seconds"), F.lit(1)
            ),
        ]
    return (
        plays.withColumn("outcomes", F.array(*transitions))
        .select("track_id", F.inline_outer("outcomes"))
        .where((F.col("seconds") <= gap_seconds) & (F.col("plays") > 0))
    )


def count_transitions(
    plays: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    like: DataFrame | None = None,
) -> DataFrame:
    """Count how often each ``track_id`` is directly followed by a different ``next_track_id``."""
    return (
        build_transitions(plays, gap_seconds, like)
        .where(F.col("track_id") != F.col("next_track_id"))
        .groupBy("track_id", "next_track_id")
        .agg(F.sum("plays").alias("transitions"))
    )
