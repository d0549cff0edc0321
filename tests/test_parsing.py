"""Tests for payload, timestamp and date parsing with hand-verified expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from playledger.feeds import FEATURE_FEED, PLAY_FEED, TOP_LIST_FEED, TRACK_FEED
from playledger.functions import times
from playledger.plans import feeds as jobs
from playledger.sources.warehouse import Warehouse
from playledger.tables import QUARANTINE
from tests.support import at, ids, play, polled, response, rows_of, write_inputs


def evaluate(spark, column_func, kind: str, cases: dict) -> dict:
    df = spark.createDataFrame([(value,) for value in cases], f"value {kind}")
    return dict(rows_of(df.withColumn("result", column_func(F.col("value")))))


def test_play_timestamps_are_truncated_to_seconds_and_converted_to_local_time(spark):
    cases = {
        "2024-01-15T03:04:05.678Z": datetime(2024, 1, 14, 21, 4, 5),
        "2024-03-10T07:59:59.9999999999Z": datetime(2024, 3, 10, 1, 59, 59),
        "2024-03-10T08:00:00Z": datetime(2024, 3, 10, 3),
        "2024-11-03T06:30:00.900Z": datetime(2024, 11, 3, 1, 30),
        "2024-11-03T07:30:00.100Z": datetime(2024, 11, 3, 1, 30),
        "2024-07-01T05:30:00+05:30": datetime(2024, 6, 30, 19),
        "2024-07-01T00:00:00.5-00:30": datetime(2024, 6, 30, 19, 30),
        "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 17, 59, 59),
    }

    def parse_local_time(column):
        return times.utc_to_local(times.parse_instant(column))

    assert evaluate(spark, parse_local_time, "string", cases) == cases


def test_naive_or_invalid_timestamps_parse_to_null(spark):
    cases = dict.fromkeys(
        [
            "2024-07-01T00:00:00",
            "2024-07-01 00:00:00Z",
            "2024-07-01T00:00Z",
            "2024-07-01T00:00:00.Z",
            "2024-07-01T00:00:00+0530",
            "2024-07-01T00:00:00+05:60",
            "2024-07-01T00:00:00Z\n",
            "2023-02-29T00:00:00Z",
            "2024-07-01T24:00:00Z",
            "2024-07-01T23:59:60Z",
            "0000-01-01T00:00:00Z",
            "",
        ]
    )
    assert evaluate(spark, times.parse_instant, "string", cases) == cases


def test_local_to_utc_handles_dst_overlap_and_gap(spark):
    cases = {
        datetime(2024, 11, 3, 1, 30): datetime(2024, 11, 3, 6, 30),
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 8, 30),
    }
    assert evaluate(spark, times.local_to_utc, "timestamp_ntz", cases) == cases


def test_parse_release_date_pads_partial_dates_and_nulls_invalid_dates(spark):
    cases = {
        "1999": date(1999, 1, 1),
        "1999-07": date(1999, 7, 1),
        "1999-07-04": date(1999, 7, 4),
        **dict.fromkeys(["0000", "0000-01-01", "2019-02-30"]),
        **dict.fromkeys(["1999-7", " 1999", "1999-07-04T", "junk"]),
    }
    assert evaluate(spark, times.parse_release_date, "string", cases) == cases


def test_durations_are_truncated_to_seconds(spark):
    cases = {215999: 215, 999: 0, 2**31 - 1: 2147483}
    assert evaluate(spark, times.duration_seconds, "int", cases) == cases


def test_ranks_preserve_gaps_for_dropped_entries(spark, tmp_path):
    responses = [response(TOP_LIST_FEED, 1, [*ids("a", None), {}, *ids("c", "a")])] * 2
    location = write_inputs(tmp_path, top_list_responses=responses)
    ranks = rows_of(jobs.flatten_top_lists(spark, location), "rank", "track_id")
    assert ranks == [(1, "a"), (4, "c"), (5, "a")]
    page_df = jobs.top_list_page(
        spark, location, time_range="short_term", offset=2, limit=2
    )
    assert rows_of(page_df, "rank", "track_id") == [(2, "c")]


def test_top_list_page_rejects_negative_offset(spark, empty):
    with pytest.raises(ValueError, match="negative"):
        jobs.top_list_page(spark, empty, offset=-1)


def test_primary_artist_is_first_element_even_with_null_id(spark, tmp_path):
    artist_lists = [ids("a2", "a1", "a2"), ids(None, "a1"), [], None]
    entries = [{"id": "t", "artists": artists} for artists in artist_lists]
    location = write_inputs(
        tmp_path, track_responses=[response(TRACK_FEED, 1, entries)]
    )
    assert rows_of(
        jobs.flatten_tracks(spark, location), "position", "artist_id", "artist_ids"
    ) == [
        (1, "a2", ["a2", "a1", "a2"]),
        (2, None, [None, "a1"]),
        (3, None, []),
        (4, None, None),
    ]


def test_invalid_input_is_quarantined_once_with_raw_payload(spark, tmp_path, target):
    # Synthetic malformed payloads.
    malformed_payloads = [
        '{"items":[{"id":"a"}],"total":',
        '{"items":[{"id":"a"}]} and more',
        '{"items":[{"id":"a"}]}{"items":[]}',
        "{'items':[{'id':'a'}]}",
        '{"items":[{"id":"a"}],"total":NaN}',
        '[{"items":[{"id":"a"}]}]',
        '{"items":{"id":"a"}}',
        '{"items":[{"id":"a"}]},"x":1',
        '{"items":[{"id":"a"}]},"whole":true}<html>',
        '{"error":1},"body":{"items":[{"id":"z"}]}',
        '{"items":[{"id":"a"}]},{"items":[{"id":"0"}]}]',
        '{"items":[{"id":"a"}]}]',
        None,
    ]
    poll = response(PLAY_FEED, 1, [polled("a", "soon"), polled(None, "soon"), None])
    location = write_inputs(
        tmp_path / "landed",
        top_list_responses=[
            response(TOP_LIST_FEED, *case)
            for case in enumerate([*malformed_payloads, []])
        ],
        feature_responses=[response(FEATURE_FEED, 1, '{"id":"a"}')],
        play_responses=[poll, poll],
    )
    for _ in range(2):
        jobs.quarantine_bad_input(spark, location, target=target)

    quarantined = rows_of(
        Warehouse(spark, target).read(QUARANTINE), "position", "reason", "payload"
    )
    expected = [
        (0, "unreadable", payload) for payload in [*malformed_payloads, '{"id":"a"}']
    ]
    entry_errors = [(1, "bad_time"), (2, "no_id"), (3, "no_id")]
    expected += [(*error, poll["payload"]) for error in entry_errors]
    assert sorted(quarantined, key=repr) == sorted(expected, key=repr)
    assert jobs.flatten_top_lists(spark, location).isEmpty()


def test_poll_schedule_uses_sliding_windows_over_elapsed_time(spark, tmp_path):
    play_times = {
        # Three plays within two minutes, spanning an hour boundary.
        1: [at(minutes=-1), at(), at(minutes=1)],
        # Three plays within 1:59:59, spanning three clock hours.
        2: [at(minutes=30), at(minutes=90), at(minutes=150, seconds=-1)],
        3: [at(), at(hours=2), at(hours=4)],
        # The DST transition skips an hour, so these plays span only 50 minutes.
        4: [
            datetime(2024, 3, 10, hour, minute)
            for hour, minute in ((1, 30), (3, 0), (3, 20))
        ],
    }
    plays = [
        play(listener, "a", time)
        for listener in play_times
        for time in play_times[listener]
    ]
    schedule_df = jobs.poll_schedule(
        spark, write_inputs(tmp_path, stored_plays=plays), poll_size=2
    )
    assert rows_of(schedule_df) == [(1, 1, 3), (2, 1, 2), (3, 4, 2), (4, 1, 3)]
