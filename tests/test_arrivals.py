"""Tests for landing sync: incremental batches, reruns and failure recovery."""

import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from playledger import feeds
from playledger.plans.loads import landing_sync
from playledger.sources.landing import IMPORT_CHECKPOINT_FOLDER, import_landing_folders
from playledger.sources.warehouse import Warehouse
from playledger.tables import ARTISTS, PLAYS, QUARANTINE, RANKINGS, TRACKS
from tests.support import at, ids, polled, response, rows_of


def track_description(track_id: str, name: str) -> dict:
    return {"id": track_id, "name": name, "artists": ids("singer")}


FIRST_BATCH = {
    feeds.TOP_LIST_FEED: [(2, ids("a", "b")), (4, [])],
    feeds.PLAY_FEED: [(1, [polled("a", at())]), (2, None)],
    feeds.TRACK_FEED: [(5, [track_description("a", "A"), track_description("c", "C")])],
}

# Covers a top list fetched before the empty one, a duplicate poll and late-arriving metadata.
SECOND_BATCH = {
    feeds.TOP_LIST_FEED: [(3, ids("late")), (6, ids("c"))],
    feeds.PLAY_FEED: [(2, None), (3, [polled("a", at()), polled("b", at(hours=1))])],
    feeds.TRACK_FEED: [
        (1, [track_description("a", "earlier A"), track_description("b", "B")])
    ],
    feeds.ARTIST_FEED: [(1, [{"id": "singer", "name": "Singer"}])],
}


def write_landing_batch(landing_dir: Path, batch_number: int, batch: dict) -> None:
    """Write a batch as JSON Lines. Later batches get older file modification times."""
    for feed, responses in batch.items():
        path = landing_dir / feed.name / f"{batch_number}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        rows = (response(feed, *args) for args in responses)
        path.write_text(
            "\n".join(json.dumps(row, default=datetime.isoformat) for row in rows)
        )
        os.utime(path, (0, at(days=-30 * batch_number).timestamp()))


def assert_both_batches_loaded(warehouse: Warehouse) -> None:
    assert rows_of(warehouse.read(TRACKS), "name") == [("A",), ("B",), ("C",)]
    assert rows_of(warehouse.read(ARTISTS), "name") == [("Singer",)]
    assert rows_of(warehouse.read(PLAYS), "track_id") == [("a",), ("b",)]
    rankings = rows_of(warehouse.read(RANKINGS), "track_id", "is_current")
    assert rankings == [("a", False), ("b", True), ("c", True)]
    assert rows_of(warehouse.read(QUARANTINE), "response_id") == [(2,)]


def test_sync_ingests_only_new_files(spark, tmp_path, target):
    def run_sync() -> dict:
        report = landing_sync(spark, str(tmp_path / "landing"), target=target).collect()
        assert len(report) == 6
        changes = {row.table_name: (row.rows_added, row.rows_closed) for row in report}
        return {name: change for name, change in changes.items() if any(change)}

    write_landing_batch(tmp_path / "landing", 1, FIRST_BATCH)
    assert run_sync() == {
        "raw": (5, 0),
        "tracks": (1, 0),
        "rankings": (2, 0),
        "plays": (1, 0),
    }
    write_landing_batch(tmp_path / "landing", 2, SECOND_BATCH)
    fact_changes = {"rankings": (1, 1), "plays": (1, 0)}
    assert run_sync() == {
        "raw": (6, 0),
        "tracks": (2, 0),
        "artists": (1, 0),
        **fact_changes,
    }
    assert run_sync() == {}
    assert_both_batches_loaded(Warehouse(spark, target))


def test_sync_recovers_from_interrupted_runs(spark, tmp_path, target, monkeypatch):
    landing_dir = tmp_path / "landing"
    write_landing_batch(landing_dir, 1, FIRST_BATCH)
    # Simulate a crash after the import writes its files but before it commits the checkpoint.
    import_landing_folders(spark, str(landing_dir), target)
    for commit_file in Path(target, IMPORT_CHECKPOINT_FOLDER, "commits").iterdir():
        commit_file.unlink()
    landing_sync(spark, str(landing_dir), target=target)

    original_commit = Warehouse.commit

    def fail_before_fact_commit(warehouse, *changes, **options):
        if any(change.table is PLAYS for change in changes):
            raise RuntimeError("power cut")
        original_commit(warehouse, *changes, **options)

    write_landing_batch(landing_dir, 2, SECOND_BATCH)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Warehouse, "commit", fail_before_fact_commit)
        landing_sync(spark, str(landing_dir), target=target)

    report = landing_sync(spark, str(landing_dir), target=target)
    assert rows_of(report.where("table_name = 'raw'"), "rows_added", "rows_after") == [
        (0, 11)
    ]
    assert_both_batches_loaded(Warehouse(spark, target))


def test_sync_fetches_catalog_rows_from_service(spark, tmp_path, target):
    def fake_service(kind: str, requested_ids: list[str]) -> str:
        # Return a stub response that includes one unrequested ID.
        details = {"artists": [{"id": "singer"}], "tempo": 120.0}
        entries = [
            {"id": id_, "name": id_.upper(), **details}
            for id_ in [*requested_ids, "unasked"]
        ]
        return json.dumps(entries if kind == "features" else {f"{kind}s": entries})

    write_landing_batch(tmp_path / "landing", 1, FIRST_BATCH)
    landing_sync(spark, str(tmp_path / "landing"), target=target, service=fake_service)
    warehouse = Warehouse(spark, target)
    assert rows_of(warehouse.read(TRACKS), "name", "tempo") == [
        ("A", 120.0),
        ("B", 120.0),
    ]
    assert rows_of(warehouse.read(ARTISTS), "name") == [("SINGER",)]
