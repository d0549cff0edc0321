"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from playledger.functions.aggregates import spread
from playledger.plans import listening
from playledger.plans.listening.summaries import PERCENTILES
from tests.support import connect, rows_of

MONTHLY_PLAYS_SQL = """(
    SELECT *, date_trunc('month', played_at)::DATE AS month_start
    FROM stored_plays LEFT JOIN stored_tracks USING (track_id)
    WHERE track_id IS NOT NULL
)"""


@pytest.fixture(params=["sample", "awkward"])
def location(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_artist_reach_is_within_error_bounds(spark, location):
    query = f"""
        SELECT artist_id, coalesce(strftime(month_start, '%Y-%m'), 'all'),
               count(*), count(DISTINCT listener_id)
        FROM {MONTHLY_PLAYS_SQL} WHERE artist_id IS NOT NULL
        GROUP BY artist_id, ROLLUP (month_start)
    """
    exact = sorted(connect(location).sql(query).fetchall())
    estimated = sorted(rows_of(listening.approx_artist_reach(spark, location)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    exact_counts = [row[3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(exact_counts, rel=0.05, abs=1)


def test_approx_feature_quantiles_are_within_error_bounds(spark, location):
    query = f"""
        SELECT (month_start, feature), list(amount ORDER BY amount)
        FROM {MONTHLY_PLAYS_SQL} UNPIVOT (amount FOR feature IN (tempo, energy, loudness, valence))
        GROUP BY ALL
    """
    exact = dict(connect(location).sql(query).fetchall())
    rows = sorted(rows_of(listening.approx_feature_quantiles(spark, location)))
    assert [row[:3] for row in rows] == [
        (*key, p) for key in sorted(exact) for p in PERCENTILES
    ]
    for month, feature, percentile, count, estimate in rows:
        values = exact[month, feature]
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.002) * count + 1
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.002) * count - 1


@pytest.mark.parametrize("share", [0.001, 0.08])
def test_approx_heavy_tracks_are_within_error_bounds(spark, location, share):
    query = f"""
        SELECT month_start, track_id, count(*), sum(count(*)) OVER (PARTITION BY month_start)
        FROM {MONTHLY_PLAYS_SQL} GROUP BY month_start, track_id
    """
    rows = rows_of(listening.approx_heavy_tracks(spark, location, share=share))
    heavy_hitters = {(month, track): counts for month, track, *counts in rows}
    assert len(heavy_hitters) == len(rows) > 0
    for month, track, plays, month_plays in connect(location).sql(query).fetchall():
        if (month, track) in heavy_hitters:
            assert plays >= share / 2 * month_plays
            tolerance = share / 4 * month_plays
            assert heavy_hitters.pop((month, track)) == [
                pytest.approx(plays, abs=tolerance),
                month_plays,
            ]
        else:
            assert plays < share * month_plays
    assert not heavy_hitters


def test_spread_of_constant_column_is_zero_across_partitions(spark):
    constant_df = spark.range(100, numPartitions=33).selectExpr("0.1D AS value")
    assert rows_of(constant_df.agg(spread("value"))) == [(0.0,)]
