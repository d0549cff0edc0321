"""Tests comparing the single-pass SCD Type 2 merge with merging snapshots sequentially."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playledger.feeds import TOP_LIST_FEED
from playledger.operators.history import (
    ReentryPolicy,
    build_validity_intervals,
    merge_changes,
)
from playledger.plans.loads import (
    ranking_history_backfill,
    ranking_snapshot_merge,
    top_tracks_load,
)
from playledger.sources.warehouse import Warehouse
from playledger.tables import RANKING_STAGE, RANKINGS
from tests.support import (
    OPEN_END,
    at,
    make_df,
    ids,
    ranking,
    response,
    rows_of,
    write_inputs,
)

INTERVAL_COLUMNS = ("rank", "track_id", "valid_from", "valid_to")


def merge_row_by_row(
    history: list[dict], staged: list[dict], reentry: ReentryPolicy
) -> list[dict]:
    rows = [dict(row) for row in history]
    for entry in staged:
        rank_rows = [row for row in rows if row["rank"] == entry["rank"]]
        matching_rows = [
            row for row in rank_rows if row["track_id"] == entry["track_id"]
        ]
        for row in rank_rows:
            if row["is_current"] and row not in matching_rows:
                row.update(is_current=False, valid_to=entry["valid_from"])
        if not any(
            row["is_current"] or reentry is ReentryPolicy.DROP for row in matching_rows
        ):
            rows.append(dict(entry))
    return rows


# One timeline per rank, as a list of (track ID, hours since the previous entry).
SLOT_TIMELINES = st.lists(
    st.lists(
        st.tuples(st.sampled_from("abc"), st.sampled_from([0, 1, 7, 24])), max_size=14
    ),
    min_size=25,
    max_size=25,
)


@pytest.mark.parametrize("reentry", ReentryPolicy)
@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(timelines=SLOT_TIMELINES, num_stored=st.integers(0, 4))
def test_single_pass_merge_matches_sequential_merge(
    spark, reentry, timelines, num_stored
):
    stored, staged = [], []
    for rank, timeline in enumerate(timelines, start=1):
        hour = 0
        for index, (track_id, gap_hours) in enumerate(timeline):
            hour += gap_hours
            entry = ranking(track_id, rank, at(hours=hour), response_id=index)
            (stored if index < num_stored else staged).append(entry)
    history = merge_row_by_row([], stored, reentry)

    history_df = make_df(spark, RANKINGS, history)
    changes_df = merge_changes(
        history_df,
        build_validity_intervals(make_df(spark, RANKING_STAGE, staged)),
        reentry,
    )
    expected = make_df(spark, RANKINGS, merge_row_by_row(history, staged, reentry))
    assert rows_of(
        history_df.where("NOT is_current").unionByName(changes_df)
    ) == rows_of(expected)


@pytest.mark.parametrize("reentry", ReentryPolicy)
def test_backfill_handles_reentry_and_shorter_snapshot(spark, tmp_path, reentry):
    snapshots = enumerate(["ABC", "ABC", "BAC", "AC"])
    responses = [
        response(TOP_LIST_FEED, hour, ids(*tracks)) for hour, tracks in snapshots
    ]
    location = write_inputs(tmp_path, top_list_responses=responses)
    history_df = ranking_history_backfill(spark, location, reentry=reentry)
    t0, t2, t3 = at(hours=0), at(hours=2), at(hours=3)
    expected = {
        (1, "A", t0, t2),
        (1, "B", t2, t3),
        (2, "B", t0, t2),
        (2, "A", t2, t3),
        (2, "C", t3, OPEN_END),
        (3, "C", t0, OPEN_END),
    }
    if reentry is ReentryPolicy.REOPEN:
        expected.add((1, "A", t3, OPEN_END))
    assert sorted(rows_of(history_df, *INTERVAL_COLUMNS)) == sorted(expected)


def test_late_snapshot_is_ignored_even_if_newer_snapshot_was_noop(
    spark, tmp_path, target
):
    on_time = [response(TOP_LIST_FEED, hour, ids("A")) for hour in (1, 3)]
    late = [response(TOP_LIST_FEED, 2, ids("B"))]
    archive_dir = write_inputs(tmp_path / "archive", top_list_responses=on_time)
    ranking_history_backfill(spark, archive_dir, target=target)
    landing_dir = write_inputs(tmp_path / "landed", top_list_responses=late)
    history_df = top_tracks_load(spark, landing_dir, target=target)
    assert rows_of(history_df, *INTERVAL_COLUMNS) == [(1, "A", at(hours=1), OPEN_END)]


def test_snapshot_merge_is_idempotent(spark, tmp_path, target):
    location = write_inputs(
        tmp_path / "landed",
        top_list_responses=[
            response(TOP_LIST_FEED, 1, ids("X")),
            response(TOP_LIST_FEED, 2, ids("B")),
        ],
        stored_rankings=[ranking("A", 1, at(hours=0))],
    )
    expected = [(1, "A", at(hours=0), at(hours=2)), (1, "B", at(hours=2), OPEN_END)]
    for actions, staged in ([("opened", "A")], expected[1:]), ([], []):
        report = ranking_snapshot_merge(spark, location, target=target)
        warehouse = Warehouse(spark, target)
        assert rows_of(report, "action", "closed_track_id") == actions
        assert rows_of(warehouse.read(RANKING_STAGE), *INTERVAL_COLUMNS) == staged
        assert rows_of(warehouse.read(RANKINGS), *INTERVAL_COLUMNS) == expected
