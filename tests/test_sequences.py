"""Tests that operators that split large groups match a sequential pass over each group."""

import random

import pytest
from pyspark.sql import functions as F
from playledger.operators import sequences
from playledger.operators.balance import is_balanced
from tests.support import assert_matches_sql, assert_same_rows, at, rows_of


def test_is_balanced_detects_hot_key(spark):
    df = spark.range(3000).selectExpr(
        "id % 500 AS even", "IF(id % 3 = 0, 0, id) AS hot"
    )
    assert is_balanced(df, ["even"])
    assert not is_balanced(df, ["hot"])


def test_lag_and_running_aggregates_carry_across_slices(spark, either_balance):
    rng = random.Random(0)
    steps = rng.sample(range(400), 150)
    rows = [(rng.choice("aaab"), step, rng.randrange(99)) for step in steps]
    df = spark.createDataFrame(rows, "key string, step int, value int")
    window_kwargs = {
        "group": ["key"],
        "order": ["step"],
        "slice_by": F.floor(F.col("step") / 10),
    }
    df = sequences.with_previous(df, "previous", "value", **window_kwargs)
    df = sequences.with_preceding_max(df, "highest", "value", **window_kwargs)
    df = sequences.with_preceding_sum(df, "total", "value", **window_kwargs)

    expected = []
    for key, step, value in rows:
        preceding = [row[2] for row in sorted(rows) if row[0] == key and row[1] < step]
        previous = preceding[-1] if preceding else None
        expected.append(
            (key, step, value, previous, max(preceding, default=None), sum(preceding))
        )
    assert_same_rows(rows_of(df), expected)


def test_offsets_accumulate_across_partitions(spark):
    df = spark.range(200, numPartitions=4)
    result_df = sequences.with_offsets(
        df, [F.desc("id")], number=F.lit(1), above=F.col("id")
    )
    assert_same_rows(
        rows_of(result_df), [(n, 199 - n, sum(range(n + 1, 200))) for n in range(200)]
    )


def test_forward_asof_join_returns_first_match_within_tolerance(spark):
    rng = random.Random(1)
    left, right = (
        [
            (rng.choice("ab"), at(seconds=rng.randrange(600) / 2), tag)
            for tag in range(count)
        ]
        for count in (400, 120)
    )
    schema = "key string, time timestamp_ntz, tag int"
    input_dfs = (spark.createDataFrame(rows, schema) for rows in (left, right))
    joined_df = sequences.join_asof_forward(
        *input_dfs, key=["key"], time="time", tiebreak=["tag"], reach_seconds=3
    )

    def find_first_match(key, time):
        same_key_rows = (row for row in right if row[0] == key)
        candidates = [
            row for row in same_key_rows if 0 <= (row[1] - time).total_seconds() <= 3
        ]
        return min(candidates)[2] if candidates else None

    actual_df = joined_df.select("tag", F.col("partner.tag").alias("partner"))
    assert_same_rows(
        rows_of(actual_df),
        [(tag, find_first_match(key, time)) for key, time, tag in left],
    )
