"""Tests that bound each job's shuffle and read volume relative to its input size.

All IDs, names and payloads in this module are synthetic.
"""

import json
import random
from functools import cache
from pathlib import Path
from urllib.parse import urlparse

import pytest

from playledger.feeds import FEATURE_FEED, PLAY_FEED, TOP_LIST_FEED, TRACK_FEED
from playledger.jobs import JOBS
from playledger.loading import append_plays, open_target, quarantine
from playledger.operators.factors import Factors, factorize
from playledger.operators.flatten import validate_responses, to_quarantine_rows
from playledger.operators.top_products import find_top_k_unseen
from playledger.plans.loads.sync import build_change_report
from playledger.sources import service
from playledger.sources.files import spooled
from playledger.sources.inputs import Inputs
from playledger.sources.landing import LandingFolder
from playledger.tables import PLAYS, QUARANTINE
from tests import support
from tests.support import (
    at,
    play,
    total_shuffle_writes,
    collect_task_metrics,
    write_inputs,
)

PLAY_COUNT = 10_000


@cache
def long_text(seed: int, length: int = 128) -> str:
    """Return a seeded random hex string that compresses poorly."""
    return random.Random(seed).randbytes(length // 2).hex()


@pytest.fixture(scope="module")
def scattered(tmp_path_factory) -> str:
    """Write 100 sessions of 100 tracks each, with low co-occurrence between tracks."""
    rng = random.Random(0)
    plays = [
        play(listener, long_text(track), at(minutes=minute))
        for listener in range(PLAY_COUNT // 100)
        for minute, track in enumerate(rng.sample(range(1000), 100))
    ]
    tracks = [
        {"track_id": long_text(track), "artist_id": f"a{track}"}
        for track in range(1000)
    ]
    input_dir = tmp_path_factory.mktemp("scattered")
    return write_inputs(input_dir, stored_plays=plays, stored_tracks=tracks)


def test_embeddings_do_not_reshuffle_counts_each_iteration(spark, scattered):
    assert (
        total_shuffle_writes(
            collect_task_metrics(spark, "track_session_embeddings", scattered)
        )
        < 12 * PLAY_COUNT
    )


def test_association_rules_do_not_shuffle_infrequent_itemsets(spark, scattered):
    tasks = collect_task_metrics(
        spark, "artist_association_rules", scattered, min_baskets=7
    )
    assert total_shuffle_writes(tasks) < 8 * PLAY_COUNT


def test_frequent_itemset_counts_are_summed_across_buckets(
    spark, small_sample, monkeypatch
):
    monkeypatch.setattr("playledger.operators.baskets.BASKETS_PER_LANE", 25)
    rules_df = JOBS["artist_association_rules"](spark, small_sample)
    support.assert_matches_sql(rules_df, "artist_association_rules", small_sample)


def test_sessionization_shuffles_each_play_only_twice(spark, scattered):
    assert (
        total_shuffle_writes(
            collect_task_metrics(spark, "listening_sessions", scattered)
        )
        < 2.5 * PLAY_COUNT
    )


def test_factorize_iterations_reshuffle_vectors_but_not_counts(spark):
    counts_df = spark.range(10_000).selectExpr(
        "id div 100 AS row", "id % 100 AS column", "2 AS count"
    )
    with support.task_metrics(spark) as tasks:
        factors = factorize(counts_df, 4)
    assert total_shuffle_writes(tasks) < 5 * 10_000
    assert set(support.rows_of(factors.rows.union(factors.columns), "entries")) == {
        (100,)
    }


def test_multi_file_archive_lookups_respect_calls_per_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(service, "ARCHIVE_FILE_ROWS", 70)
    archived_ids = [f"t{i}" for i in range(0, 900, 2)]
    track_responses = [support.response(TRACK_FEED, 1, support.ids(*archived_ids))]
    location = write_inputs(tmp_path, track_responses=track_responses)
    requested_df = spark.range(900).selectExpr("concat('t', id) AS track_id")
    calls_df = service.call_service(
        service.plan_calls({service.TRACK_ENDPOINT: requested_df}),
        service.build_archive_service(Inputs(spark, location)),
        service.CallPolicy(2, calls_per_task=3),
    )
    calls_per_task_df = (
        calls_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert support.rows_of(calls_per_task_df, "count") == [(3,)] * 6
    actual = support.rows_of(
        service.parse_endpoint_responses(calls_df, service.TRACK_ENDPOINT), "track_id"
    )
    assert [track for (track,) in actual] == sorted(archived_ids)


def test_endpoints_sharing_archive_file_are_isolated(spark, tmp_path):
    location = write_inputs(
        tmp_path,
        track_responses=[support.response(TRACK_FEED, 1, support.ids("a", "b"))],
        feature_responses=[support.response(FEATURE_FEED, 1, support.ids("b", "c"))],
    )
    archive_service = service.build_archive_service(Inputs(spark, location))
    assert json.loads(archive_service("track", list("abc"))) == {
        "tracks": support.ids("a", "b", None)
    }
    assert json.loads(archive_service("features", list("abc"))) == support.ids(
        None, "b", "c"
    )


def test_co_played_tracks_does_not_shuffle_infrequent_pairs(spark, scattered):
    tasks = collect_task_metrics(spark, "co_played_tracks", scattered, min_baskets=7)
    assert total_shuffle_writes(tasks) < 8 * PLAY_COUNT


def test_flow_rank_shuffles_play_track_ids_only_once(spark, scattered):
    tasks = collect_task_metrics(spark, "track_flow_rank", scattered, iterations=2)
    assert total_shuffle_writes(tasks, "Bytes") < 2 * PLAY_COUNT * len(long_text(0))


ENTRY_COUNT = 30_000


@pytest.fixture(scope="module")
def reshuffled(tmp_path_factory) -> str:
    """Write 300 stored top lists, each followed by two snapshots that change every rank."""
    listeners = range(ENTRY_COUNT // 100)
    rankings = [
        support.ranking(f"t{(listener + rank) % 200}", rank, at(), listener_id=listener)
        for listener in listeners
        for rank in range(1, 51)
    ]
    top_lists = [
        support.response(
            TOP_LIST_FEED,
            2 * listener + day,
            support.ids(
                *(f"t{(listener + rank + day) % 200}" for rank in range(1, 51))
            ),
            listener_id=listener,
            fetched_at=at(days=day),
        )
        for listener in listeners
        for day in (1, 2)
    ]
    tracks = [
        {"track_id": f"t{track}", "name": long_text(track, 2000)}
        for track in range(200)
    ]
    tables = {
        "stored_rankings": rankings,
        "top_list_responses": top_lists,
        "stored_tracks": tracks,
    }
    return write_inputs(tmp_path_factory.mktemp("reshuffled"), **tables)


def test_sync_shuffles_staged_and_stored_rankings_once(spark, reshuffled):
    assert (
        total_shuffle_writes(collect_task_metrics(spark, "warehouse_sync", reshuffled))
        < 2 * ENTRY_COUNT
    )


def test_top_tracks_load_shuffles_staged_and_stored_rankings_once(spark, reshuffled):
    assert (
        total_shuffle_writes(collect_task_metrics(spark, "top_tracks_load", reshuffled))
        < 2 * ENTRY_COUNT
    )


def test_sync_from_service_shuffles_staged_and_stored_rankings_once(spark, reshuffled):
    tasks = collect_task_metrics(spark, "warehouse_sync_from_service", reshuffled)
    assert total_shuffle_writes(tasks) < 2 * ENTRY_COUNT


def test_streaming_sync_shuffles_rankings_once_each_for_merge_and_report(
    spark, reshuffled
):
    assert (
        total_shuffle_writes(
            collect_task_metrics(spark, "stream_warehouse_sync", reshuffled)
        )
        < 3 * ENTRY_COUNT
    )


def test_change_report_does_not_shuffle_rankings(spark, reshuffled, target):
    before = open_target(Inputs(spark, reshuffled), target)
    JOBS["top_tracks_load"](spark, reshuffled, target=target)
    with support.task_metrics(spark) as tasks:
        report_df = build_change_report(
            before, open_target(Inputs(spark, reshuffled), target)
        )
        assert ("rankings", 15_000, 30_000, 15_000, 45_000) in support.rows_of(
            report_df
        )
    assert total_shuffle_writes(tasks) < ENTRY_COUNT / 10
    assert "track_id" not in support.get_physical_plan(report_df)


def test_landing_files_are_compressed(spark, reshuffled, tmp_path):
    responses_df = Inputs(spark, reshuffled).responses(TOP_LIST_FEED)
    landing_feed = LandingFolder(
        spark, TOP_LIST_FEED, str(tmp_path / TOP_LIST_FEED.name)
    )
    landing_feed.add(responses_df)
    assert support.rows_of(landing_feed.read()) == support.rows_of(responses_df)
    uncompressed_size = sum(
        len(payload) for (payload,) in support.rows_of(responses_df, "payload")
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("part-*"))
        < uncompressed_size / 3
    )


def test_live_view_colocates_track_details_to_reduce_shuffle_bytes(spark, reshuffled):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    with support.task_metrics(session) as tasks:
        JOBS["live_report_view"](session, reshuffled).write.format("noop").mode(
            "append"
        ).save()
    assert total_shuffle_writes(tasks, "Bytes") < ENTRY_COUNT * 2000 / 5


def test_chart_tenure_sizes_sort_tasks_by_row_count(spark, reshuffled):
    tasks = collect_task_metrics(spark, "chart_tenure", reshuffled)
    max_records_read = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    )
    assert 0 < max_records_read < ENTRY_COUNT / 5


PADDING = 2_000_000


@pytest.fixture(scope="module")
def wordy(tmp_path_factory) -> str:
    """Write 100 poll responses, each with one play, one invalid entry and a large unused field."""
    padding_field = {"note": long_text(0, 400) * (PADDING // 100 // 400)}
    entries = ([support.polled("t", at(hours=hour)), None] for hour in range(100))
    payloads = (json.dumps({"items": items} | padding_field) for items in entries)
    polls = [
        support.response(PLAY_FEED, *id_and_payload)
        for id_and_payload in enumerate(payloads)
    ]
    return write_inputs(tmp_path_factory.mktemp("wordy"), play_responses=polls)


def max_bytes_read(tasks: list[dict]) -> int:
    return max(task["Input Metrics"]["Bytes Read"] for task in tasks)


def test_hourly_count_stream_does_not_reread_payloads(spark, wordy):
    assert (
        max_bytes_read(collect_task_metrics(spark, "stream_hourly_artist_plays", wordy))
        < PADDING / 4
    )


def test_spool_files_are_deleted_on_context_exit(spark):
    with spooled(spark.range(3)) as (df,):
        assert support.rows_of(df) == [(0,), (1,), (2,)]
        (spool_dir,) = {
            Path(urlparse(file).path).parents[1] for file in df.inputFiles()
        }
    assert spool_dir.parent.exists() and not spool_dir.exists()


def test_session_stream_does_not_reread_payloads(spark, wordy):
    assert (
        max_bytes_read(collect_task_metrics(spark, "stream_listening_sessions", wordy))
        < PADDING / 4
    )


def test_play_stream_rereads_only_compressed_payloads(spark, wordy):
    assert (
        max_bytes_read(collect_task_metrics(spark, "stream_plays", wordy)) < PADDING / 4
    )


def test_rerun_does_not_shuffle_already_quarantined_payloads(spark, tmp_path, target):
    # Synthetic payloads that are deliberately malformed.
    polls = [support.response(PLAY_FEED, i, long_text(i, 20_000)) for i in range(20)]
    inputs = Inputs(spark, write_inputs(tmp_path / "landed", play_responses=polls))
    warehouse = open_target(inputs, target)
    rejected_df = to_quarantine_rows(
        validate_responses(inputs.parsed(PLAY_FEED), PLAY_FEED), PLAY_FEED
    )
    warehouse.commit(quarantine(warehouse, [rejected_df.where("response_id > 0")]))
    with support.task_metrics(spark) as tasks:
        warehouse.commit(quarantine(warehouse, [rejected_df]))
    assert total_shuffle_writes(tasks, "Bytes") < 5 * 20_000
    quarantined = support.rows_of(warehouse.read(QUARANTINE), "response_id", "payload")
    assert sorted(quarantined) == [
        (poll["response_id"], poll["payload"]) for poll in polls
    ]


def test_top_k_search_shuffles_few_scores_when_high_norm_vectors_score_low(spark):
    row_factors_df = spark.range(200).selectExpr(
        "id AS key", "1L AS entries", "array(0D, 1D) AS vector"
    )
    vector_expr = "IF(id < 500, array(100D, 0D), array(0D, id / 3000)) AS vector"
    column_factors_df = spark.range(3000).selectExpr(
        "id AS key", "1L AS entries", vector_expr
    )
    seen_df = spark.range(200).selectExpr("id AS row", "2999L AS column")
    with support.task_metrics(spark) as tasks:
        actual = support.rows_of(
            find_top_k_unseen(
                Factors(row_factors_df, column_factors_df), seen_df, 2, 2
            ),
            "place",
            "column",
        )
    assert actual == [(1, 2998)] * 200 + [(2, 2997)] * 200
    assert total_shuffle_writes(tasks) < 200 * 3000 / 20


def test_restart_after_track_load_stages_top_lists_only_once(spark, reshuffled):
    tasks = collect_task_metrics(spark, "warehouse_sync_restart", reshuffled)
    # Staging has one row per entry; the history has those plus half as many existing rows.
    assert (
        sum(task["Output Metrics"]["Records Written"] for task in tasks)
        < 3 * ENTRY_COUNT
    )


NAME_BYTES = 500_000


@pytest.fixture(scope="module")
def long_names(tmp_path_factory) -> str:
    """Write a top list of 50 tracks with very long names in both the track table and track feed."""
    names = {f"t{track}": long_text(track, NAME_BYTES // 50) for track in range(50)}
    track_entries = [{"id": track, "name": name} for track, name in names.items()]
    return write_inputs(
        tmp_path_factory.mktemp("long_names"),
        top_list_responses=[support.response(TOP_LIST_FEED, 1, support.ids(*names))],
        track_responses=[support.response(TRACK_FEED, 1, track_entries)],
        stored_tracks=[
            {"track_id": track, "name": name} for track, name in names.items()
        ],
    )


def test_sync_shuffles_stored_track_details_only_once(spark, long_names):
    assert (
        total_shuffle_writes(
            collect_task_metrics(spark, "warehouse_sync", long_names), "Bytes"
        )
        < 1.5 * NAME_BYTES
    )


def test_artist_and_album_lookups_do_not_shuffle_stored_track_details(
    spark, long_names
):
    archive_service = service.build_archive_service(Inputs(spark, long_names))
    tasks = collect_task_metrics(
        spark, "warehouse_sync", long_names, service=archive_service
    )
    assert total_shuffle_writes(tasks, "Bytes") < NAME_BYTES / 4


@pytest.fixture(scope="module")
def busy_week(tmp_path_factory) -> str:
    """Write polls of 50 plays each, all in one week, with a distinct track and artist per play."""
    entries = [
        support.polled(long_text(i), at(hours=i % 50)) for i in range(PLAY_COUNT)
    ]
    polls = [
        support.response(
            PLAY_FEED, start, entries[start : start + 50], listener_id=start
        )
        for start in range(0, PLAY_COUNT, 50)
    ]
    tracks = [
        {"track_id": long_text(i), "artist_id": f"a{i}"} for i in range(PLAY_COUNT)
    ]
    input_dir = tmp_path_factory.mktemp("busy_week")
    return write_inputs(input_dir, play_responses=polls, stored_tracks=tracks)


def test_append_plays_shuffles_once_each_for_deduplication_and_write(
    spark, busy_week, target
):
    inputs = Inputs(spark, busy_week)
    warehouse = open_target(inputs, target)
    with support.task_metrics(spark) as tasks:
        warehouse.commit(append_plays(warehouse, inputs.parsed(PLAY_FEED)))
    assert warehouse.read(PLAYS).count() == PLAY_COUNT
    assert total_shuffle_writes(tasks) < 2.5 * PLAY_COUNT


def max_rows_per_task(spark, job_name: str, location: str) -> int:
    """Run a job without AQE coalescing, as at scale, and return the max shuffle rows per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with support.shuffle_reads(session) as stages:
        JOBS[job_name](session, location)
    return max(map(max, stages))


def test_hourly_count_stream_splits_single_week_across_tasks(spark, busy_week):
    assert (
        0
        < max_rows_per_task(spark, "stream_hourly_artist_plays", busy_week)
        < PLAY_COUNT / 2
    )


def test_session_stream_splits_single_month_across_tasks(spark, busy_week):
    assert (
        0
        < max_rows_per_task(spark, "stream_listening_sessions", busy_week)
        < PLAY_COUNT / 2
    )


def test_play_stream_splits_single_month_across_tasks(spark, busy_week):
    assert 0 < max_rows_per_task(spark, "stream_plays", busy_week) < PLAY_COUNT / 2


def test_initial_load_shuffles_malformed_payloads_only_when_duplicated(
    spark, tmp_path, target
):
    # Synthetic payloads that are deliberately malformed.
    top_lists = [
        support.response(TOP_LIST_FEED, i, long_text(i, 20_000)) for i in range(20)
    ]
    location = write_inputs(
        tmp_path / "landed", top_list_responses=[*top_lists, top_lists[0]]
    )
    tasks = collect_task_metrics(spark, "top_tracks_load", location, target=target)
    assert total_shuffle_writes(tasks, "Bytes") < 5 * 20_000
    quarantined = support.rows_of(
        Inputs(spark, target).table(QUARANTINE), "response_id", "payload"
    )
    assert sorted(quarantined) == [
        (row["response_id"], row["payload"]) for row in top_lists
    ]
