"""Tests for atomic commits, partition-scoped writes and snapshot isolation for readers."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from playledger.feeds import PLAY_FEED
from playledger.loading import open_target
from playledger.runtime import get_shared_folder
from playledger.sources.inputs import Inputs
from playledger.sources.warehouse import Warehouse, WriteConflictError, append, replace
from playledger.tables import ARTISTS, PLAYS
from tests.support import make_df, play, rows_of, write_inputs

MARCH, APRIL = "2024-03-01", "2024-04-01"


def plays(spark, month: str, *track_ids: str):
    return make_df(
        spark, PLAYS, [play(1, id_, datetime.fromisoformat(month)) for id_ in track_ids]
    )


def track_ids(df) -> str:
    return "".join(track_id for (track_id,) in rows_of(df, "track_id"))


def test_failed_commit_publishes_no_tables(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.commit(append(PLAYS, plays(spark, MARCH, "a")))
    failing_df = make_df(spark, ARTISTS, [{"artist_id": "x"}]).withColumn(
        "name", F.raise_error("lost")
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        warehouse.commit(
            replace(PLAYS, plays(spark, MARCH, "b")), append(ARTISTS, failing_df)
        )
    assert track_ids(Warehouse(spark, target).read(PLAYS)) == "a"


def test_partition_overwrite_preserves_other_partitions_and_reader_snapshots(
    spark, target
):
    warehouse = Warehouse(spark, target)
    warehouse.commit(
        append(PLAYS, plays(spark, MARCH, "a").union(plays(spark, APRIL, "b")))
    )
    snapshot_df = warehouse.read(PLAYS)
    april_dirs = warehouse.layout(PLAYS)[APRIL]
    warehouse.commit(replace(PLAYS, plays(spark, MARCH, "c"), [MARCH]))
    assert track_ids(warehouse.read(PLAYS)) == "bc"
    assert warehouse.layout(PLAYS)[APRIL] == april_dirs
    assert all(MARCH in path for path in warehouse.read(PLAYS, [MARCH]).inputFiles())
    assert track_ids(snapshot_df) == "ab"


def test_concurrent_writers_conflict_only_on_same_partition(spark, target):
    first_writer, second_writer, third_writer = (
        Warehouse(spark, target) for _ in range(3)
    )
    first_writer.commit(append(PLAYS, plays(spark, MARCH, "a")))
    second_writer.commit(append(PLAYS, plays(spark, APRIL, "b")))
    with pytest.raises(WriteConflictError):
        third_writer.commit(append(PLAYS, plays(spark, MARCH, "a")))
    assert track_ids(Warehouse(spark, target).read(PLAYS)) == "ab"


def test_external_files_are_filtered_and_superseded_but_never_modified(
    spark, tmp_path, target
):
    stored_plays = [
        play(1, "a", datetime(2024, 3, 5)),
        play(1, "b", datetime(2024, 4, 5)),
    ]
    location = write_inputs(tmp_path / "extracts", stored_plays=stored_plays)
    original_contents = {
        path: path.read_bytes() for path in Path(location).rglob("0.parquet")
    }

    warehouse = open_target(Inputs(spark, location), target)
    assert track_ids(warehouse.read(PLAYS, [APRIL])) == "b"
    warehouse.commit(replace(PLAYS, plays(spark, MARCH, "c"), [MARCH]))
    assert track_ids(open_target(Inputs(spark, location), target).read(PLAYS)) == "bc"
    assert {path: path.read_bytes() for path in original_contents} == original_contents


def test_truncated_table_is_not_reseeded_from_inputs(spark, awkward, target):
    open_target(Inputs(spark, awkward), target).commit(
        replace(PLAYS, PLAYS.empty(spark))
    )
    assert open_target(Inputs(spark, awkward), target).read(PLAYS).isEmpty()


def test_shared_folder_uses_checkpoint_dir_or_falls_back_to_sql_warehouse():
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:/sql"}
    )
    assert get_shared_folder(session) == "hdfs:/sql/checkpoints"
    session.conf["spark.checkpoint.dir"] = "hdfs:/shared"
    assert get_shared_folder(session) == "hdfs:/shared"


def test_latest_commit_is_found_as_commit_log_grows(spark, target):
    for batch_id in range(18):
        assert Warehouse(spark, target).last_batch("stream") == batch_id - 1
        Warehouse(spark, target).commit(batches={"stream": batch_id})


def test_inputs_resolve_tables_and_feeds_from_multiple_paths(spark, awkward, target):
    Warehouse(spark, target).commit(append(PLAYS, plays(spark, MARCH, "a")))
    combined_inputs = Inputs(spark, f"{target},{awkward}")
    assert track_ids(combined_inputs.table(PLAYS)) == "a"
    assert not combined_inputs.responses(PLAY_FEED).isEmpty()
    with pytest.raises(FileNotFoundError, match="play_responses"):
        Inputs(spark, target).responses(PLAY_FEED)
