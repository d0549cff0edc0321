"""Tests for physical plan properties that the jobs need to scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F

from playledger.jobs import JOBS
from playledger.operators.keys import join_skewed_aggregate
from tests.support import (
    at,
    get_physical_plan,
    play,
    shuffle_reads,
    write_inputs,
    write_rows,
)


def test_report_uses_predicate_pushdown_and_column_pruning(spark, small_sample):
    plan = get_physical_plan(JOBS["top_50_report"](spark, small_sample))
    assert "EqualTo(is_current,true)" in plan
    read_schema_tokens = re.findall(
        r"\w+", " ".join(re.findall(r"ReadSchema: .*", plan))
    )
    assert not {"valid_from", "valid_to", "artist_ids", "track_ids"} & set(
        read_schema_tokens
    )


def test_time_range_filter_is_pushed_down(spark, small_sample):
    assert "EqualTo(time_range,long_term)" in get_physical_plan(
        JOBS["top_list_page"](spark, small_sample)
    )


def test_payloads_and_play_timestamps_are_parsed_once(spark, small_sample):
    plan = get_physical_plan(JOBS["flatten_recent_plays"](spark, small_sample))
    assert (plan.count("from_json("), plan.count("RLIKE(")) == (1, 1)


def test_top_n_limit_is_applied_before_shuffle(spark, small_sample):
    assert "row_number(), 50, Partial" in get_physical_plan(
        JOBS["trending_tracks"](spark, small_sample)
    )


@pytest.fixture
def skew_aware(spark):
    """Return a session with auto-broadcast disabled and a 4 KB AQE skewed partition threshold."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "16",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def test_join_skewed_aggregate_splits_hot_key(skew_aware):
    range_df = skew_aware.range(30_000, numPartitions=8)
    df = range_df.selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = join_skewed_aggregate(
        df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
    )
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.fixture(scope="module")
def one_hit(tmp_path_factory) -> str:
    """Write a skewed, multi-file play log in which one track accounts for a third of the plays."""
    input_dir = tmp_path_factory.mktemp("one_hit")
    tracks = [
        {"track_id": f"t{i}", "artist_id": f"a{i}", "tempo": 1.0} for i in range(3000)
    ]
    location = write_inputs(input_dir, stored_tracks=tracks)
    plays = [play(i // 3, f"t{i % 3 and i % 2999}", at()) for i in range(60_000)]
    for file_index in range(16):
        path = input_dir / "stored_plays.parquet" / f"{file_index}.parquet"
        write_rows(path, "stored_plays", plays[file_index::16])
    return location


@pytest.mark.parametrize(
    "name",
    [
        "approx_artist_reach",
        "approx_feature_quantiles",
        "artist_association_rules",
        "listener_daily_activity",
        "play_history_report",
    ],
)
def test_hot_track_is_not_shuffled_to_single_task(skew_aware, one_hit, name):
    skew_aware.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with shuffle_reads(skew_aware) as stages:
        JOBS[name](skew_aware, one_hit).write.format("noop").mode("append").save()
    assert 0 < max(map(max, stages)) < 15_000
