"""Tests that streams match batch results across micro-batch boundaries, restarts and replays."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from time import sleep

import pytest

from playledger import feeds, streaming
from playledger.loading import open_target
from playledger.plans.feeds import quarantine_bad_input
from playledger.sources.inputs import Inputs
from playledger.sources.landing import LandingFolder, import_landing_folders
from playledger.sources.warehouse import Warehouse
from playledger.streaming.plays import HOURLY_ARTIST_PLAYS, SESSIONS
from playledger.streaming.rankings import REJECTED_LISTS
from playledger.streaming.runner import TriggerConfig
from playledger.streaming.sync import get_added_facts
from playledger.tables import PLAYS, RANKINGS
from tests.support import (
    assert_matches_sql,
    at,
    ids,
    polled,
    response,
    rows_of,
    shuffle_reads,
    write_inputs,
    write_rows,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def write_landing_file(
    location: str, feed: feeds.Feed, file_index: int, responses: list[dict]
) -> None:
    """Write a landing file for a feed. A higher ``file_index`` gets an older modification time."""
    path = Path(location, f"{feed.name}.parquet", f"{file_index}.parquet")
    write_rows(path, feed.name, responses)
    os.utime(path, (file_index, at(days=-10 * file_index).timestamp()))


@pytest.fixture(scope="module")
def imported(spark, sample, tmp_path_factory) -> str:
    """Import the sample feeds as raw table files with overlapping time ranges and random mtimes."""
    base_dir = tmp_path_factory.mktemp("imported")
    for feed in feeds.ALL_FEEDS:
        responses_df = Inputs(spark, sample).responses(feed).repartition(2)
        LandingFolder(spark, feed, str(base_dir / "landing" / feed.name)).add(
            responses_df
        )
    import_landing_folders(spark, str(base_dir / "landing"), str(base_dir / "raw"))
    rng = random.Random(0)
    for path in (base_dir / "raw").rglob("*.parquet"):
        os.utime(path, (0, at(days=rng.uniform(-99, 0)).timestamp()))
    return f"{base_dir / 'raw'},{sample}"


@pytest.mark.parametrize(
    "job, table",
    [
        (streaming.stream_plays, PLAYS),
        (streaming.stream_rankings, RANKINGS),
        (streaming.stream_listening_sessions, SESSIONS),
        (streaming.stream_hourly_artist_plays, HOURLY_ARTIST_PLAYS),
    ],
)
def test_small_batch_shuffles_few_rows_and_avoids_full_rewrite(
    spark, tmp_path, target, job, table
):
    def write_batch(batch_index: int, num_listeners: int) -> None:
        tracks = [f"t{batch_index}{rank}" for rank in range(5)]
        top_lists = []
        polls = []
        for listener in range(num_listeners):
            metadata = {
                "listener_id": listener,
                "fetched_at": at(days=40 + batch_index),
            }
            response_id = 9999 * batch_index + listener
            times = [
                at(days=7 * week, hours=listener % 150)
                for week in range(5 - 4 * batch_index)
            ]
            entries = [
                polled(f"own{listener}", time + timedelta(minutes=batch_index))
                for time in times
            ]
            top_lists.append(
                response(feeds.TOP_LIST_FEED, response_id, ids(*tracks), **metadata)
            )
            polls.append(response(feeds.PLAY_FEED, response_id, entries, **metadata))
        write_landing_file(location, feeds.TOP_LIST_FEED, batch_index, top_lists)
        write_landing_file(location, feeds.PLAY_FEED, batch_index, polls)

    catalog = [{"track_id": f"own{i}", "artist_id": f"a{i}"} for i in range(5000)]
    location = write_inputs(tmp_path / "landed", stored_tracks=catalog)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    write_batch(0, num_listeners=5000)
    job(session, location, target=target)
    before = Warehouse(spark, target).layout(table)

    write_batch(1, num_listeners=10)
    with shuffle_reads(spark) as stages:
        job(session, location, target=target)
    after = Warehouse(spark, target).layout(table)
    assert 0 < sum(map(sum, stages)) < 1500
    assert after != before and any(
        after[partition] == before[partition] for partition in before
    )


def test_late_play_merges_sessions_across_week_boundary(spark, tmp_path, target):
    location = write_inputs(tmp_path / "landed")
    sunday = at(minutes=-30)
    midnight = at()
    monday = at(minutes=30)
    polls = [[sunday, monday], [sunday, monday], [midnight]]
    unmerged = [(1, sunday, sunday, 1), (1, monday, monday, 1)]
    for i, expected_sessions in enumerate(
        [unmerged, unmerged, [(1, sunday, monday, 3)]]
    ):
        entries = [polled("a", time) for time in polls[i]]
        write_landing_file(
            location, feeds.PLAY_FEED, i, [response(feeds.PLAY_FEED, i, entries)]
        )
        sessions_df = streaming.stream_listening_sessions(
            spark, location, target=target
        )
        assert rows_of(sessions_df) == expected_sessions


def test_late_and_malformed_lists_are_written_to_rejected_table(
    spark, tmp_path, target
):
    top_lists = [
        response(feeds.TOP_LIST_FEED, 1, ids("a")),
        response(feeds.TOP_LIST_FEED, 2, ids("late"), landed_at=at(days=1)),
        response(feeds.TOP_LIST_FEED, 3, []),
        response(feeds.TOP_LIST_FEED, 4, None),
    ]
    location = write_inputs(tmp_path / "landed", top_list_responses=top_lists)
    history_df = streaming.stream_rankings(spark, location, target=target)
    assert rows_of(history_df, "track_id") == [("a",)]
    rejected_df = Warehouse(spark, target).read(REJECTED_LISTS)
    assert rows_of(rejected_df, "response_id", "reason", "payload") == [
        (2, "not_newer", top_lists[1]["payload"]),
        (4, "unreadable", None),
    ]


def test_running_stream_ingests_new_files_until_stopped(spark, tmp_path, target):
    def make_poll(response_id: int) -> dict:
        return response(feeds.PLAY_FEED, response_id, [polled(f"t{response_id}", at())])

    location = write_inputs(tmp_path / "landed", play_responses=[make_poll(0)])
    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(every="1 second")
        future = pool.submit(
            streaming.stream_plays, spark, location, target=target, pace=trigger
        )
        while not (spark.streams.active or future.done()):
            sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            # Write to a temporary path and rename so the stream never reads a partial file.
            write_rows(tmp_path / "1.parquet", feeds.PLAY_FEED.name, [make_poll(1)])
            (tmp_path / "1.parquet").rename(
                Path(location, "play_responses.parquet", "1.parquet")
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert rows_of(future.result(), "track_id") == [("t0",), ("t1",)]
    assert Warehouse(spark, target).last_batch(f"plays/{query.id}") == 1
