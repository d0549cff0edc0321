"""Tests for load guarantees: idempotency, restarts, key validation and file layout."""

import json
from datetime import datetime

import pytest

from playledger.feeds import ALL_FEEDS, PLAY_FEED
from playledger.loading import open_target
from playledger.operators.keys import KeyViolation
from playledger.plans import loads
from playledger.plans.feeds import flatten_recent_plays
from playledger.plans.loads.maintenance import overwrite_tables
from playledger.plans.rankings import top_50_report
from playledger.plans.steps import pending_plays
from playledger.sources.inputs import Inputs
from playledger.sources.landing import (
    LandingFolder,
    import_landing_folders,
    read_malformed_lines,
)
from playledger.sources.warehouse import Warehouse, append
from playledger.streaming import stream_listening_sessions, stream_rankings
from playledger.streaming.runner import MALFORMED_LINES
from playledger.tables import (
    ALBUMS,
    ARTISTS,
    CORE_TABLES,
    PLAYS,
    RANKINGS,
    TRACKS,
    UNTRACKED_PLAYS,
)
from tests.support import assert_matches_sql, make_df, play, rows_of, write_inputs

EXPECTED_STATE_QUERIES = {
    TRACKS: "track_dimension_load",
    ARTISTS: "artist_dimension_load",
    ALBUMS: "album_dimension_load",
    RANKINGS: "top_tracks_load",
    PLAYS: "recent_plays_load",
}


def test_upsert_is_idempotent(spark, awkward, target):
    first_df = loads.track_dimension_upsert(spark, awkward, target=target)
    second_df = loads.track_dimension_upsert(spark, awkward, target=target)
    assert set(rows_of(second_df, "change")) == {("unchanged",)}
    assert rows_of(second_df.drop("change")) == rows_of(first_df.drop("change"))


def test_repeated_create_registers_tables_without_duplicating_rows(
    spark, awkward, target
):
    for _ in range(2):
        loads.warehouse_create(spark, awkward, target=target)
    for table in CORE_TABLES.values():
        table_df = spark.table(f"source.{table.name}")
        assert rows_of(table_df, *table.columns) == rows_of(
            Inputs(spark, awkward).table(table)
        )
    assert spark.table("staging.fact_top_50_stage").isEmpty()


def test_overwrite_resolves_columns_by_name_and_casts_types(spark, target):
    schema = (
        "popularity string, spare int, genres array<int>, name string, artist_id int"
    )
    warehouse = Warehouse(spark, target)
    overwrite_tables(
        warehouse, {ARTISTS: spark.createDataFrame([("7", 0, [80], "N", 1)], schema)}
    )
    assert rows_of(warehouse.read(ARTISTS)) == [("1", "N", ["80"], 7)]


@pytest.mark.parametrize("keys", [["a", "a"], ["a", None]])
def test_rejects_null_or_duplicate_keys(spark, tmp_path, target, keys):
    location = write_inputs(
        tmp_path / "in", stored_artists=[{"artist_id": key} for key in keys]
    )
    with pytest.raises(KeyViolation, match="dim_artist"):
        loads.warehouse_create(spark, location, target=target)
    assert Warehouse(spark, target).read(ARTISTS).isEmpty()


def test_compacting_one_month_leaves_other_partitions_unchanged(
    spark, tmp_path, target
):
    march = datetime(2024, 3, 31, 23, 59, 59)
    april = datetime(2024, 4, 1)
    plays = [
        play(1, track_id, time) for track_id in ("a", None) for time in (march, april)
    ] * 2
    location = write_inputs(tmp_path / "in", stored_plays=plays)
    metric_columns = ("rows_read", "rows_kept", "rows_set_aside", "copies_dropped")

    def compact(*months: str):
        report = loads.play_log_compaction(
            spark, location, target=target, months=months or None
        )
        return rows_of(report, *metric_columns), Warehouse(spark, target)

    report, after_march = compact("2024-03-01")
    assert report == [(4, 1, 1, 2)]
    assert after_march.read(PLAYS, ["2024-04-01"]).count() == 4

    _, after_april = compact("2024-04-01")
    assert (
        after_april.layout(PLAYS)["2024-03-01"]
        == after_march.layout(PLAYS)["2024-03-01"]
    )

    report, after_all = compact()
    assert report == [(2, 1, 1, 0)] * 2
    assert len(after_all.read(PLAYS).inputFiles()) == 2
    assert rows_of(after_all.read(UNTRACKED_PLAYS)) == [(1, march), (1, april)]


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, awkward, target
):
    def compact() -> list:
        return loads.warehouse_compaction(
            spark, awkward, target=target, most_folders=2
        ).collect()

    def collect_core_tables(warehouse: Warehouse) -> list:
        return [rows_of(warehouse.read(table)) for table in CORE_TABLES.values()]

    initial_warehouse = open_target(Inputs(spark, awkward), target)
    report = compact()
    assert {row.table_name for row in report} == {
        table.name for table in CORE_TABLES.values()
    }
    assert all(
        row.rows_before == row.rows_after and row.files_after == 1 for row in report
    )
    warehouse = Warehouse(spark, target)
    assert collect_core_tables(warehouse) == collect_core_tables(initial_warehouse)

    duplicate_df = make_df(spark, PLAYS, [play(1, None, datetime(2031, 5, 2))])
    for _ in range(3):
        warehouse.commit(append(PLAYS, duplicate_df))
    assert compact() == [(PLAYS.name, "2031-05-01", 3, 1, 3, 3)]
    assert Warehouse(spark, target).appended_since(warehouse, PLAYS).count() == 3
    assert compact() == []


def test_landing_import_feeds_jobs_and_quarantines_malformed_lines(
    spark, awkward, tmp_path
):
    landing_dir = tmp_path / "landing"
    import_dir = str(tmp_path / "imported")
    for feed in ALL_FEEDS:
        responses = Inputs(spark, awkward).responses(feed)
        LandingFolder(spark, feed, str(landing_dir / feed.name)).add(
            responses.repartition(2)
        )
    # Synthetic malformed lines: truncated JSON, a wrong type and missing timestamps.
    malformed = [
        '{"response_id": 7',
        json.dumps({"response_id": "seven"}),
        '{"response_id":7}',
    ]
    (landing_dir / PLAY_FEED.name / "stray.json").write_text("\n".join(malformed))

    import_landing_folders(spark, str(landing_dir), import_dir)
    import_landing_folders(spark, str(landing_dir), import_dir)
    assert sorted(
        row.line for row in read_malformed_lines(spark, import_dir).collect()
    ) == sorted(malformed)
    for feed in ALL_FEEDS:
        imported, original = (
            Inputs(spark, path).responses(feed) for path in (import_dir, awkward)
        )
        assert rows_of(imported) == rows_of(original)
    for job in flatten_recent_plays, stream_listening_sessions:
        assert_matches_sql(job(spark, import_dir), job.__name__, awkward)

    # Streaming jobs can also read directly from the landing folders.
    target = str(tmp_path / "warehouse")
    sessions = stream_listening_sessions(spark, str(landing_dir), target=target)
    assert_matches_sql(sessions, "stream_listening_sessions", awkward)
    quarantined_df = Warehouse(spark, target).read(MALFORMED_LINES)
    assert sorted(row.line for row in quarantined_df.collect()) == sorted(malformed)


def test_feed_without_files_is_imported_as_empty(spark, awkward, tmp_path):
    landing_dir = str(tmp_path / "landing")
    import_dir = str(tmp_path / "imported")
    responses = Inputs(spark, awkward).responses(PLAY_FEED)
    LandingFolder(spark, PLAY_FEED, f"{landing_dir}/{PLAY_FEED.name}").add(responses)
    import_landing_folders(spark, landing_dir, import_dir)
    non_empty = [
        feed
        for feed in ALL_FEEDS
        if not Inputs(spark, import_dir).parsed(feed).isEmpty()
    ]
    assert non_empty == [PLAY_FEED]
