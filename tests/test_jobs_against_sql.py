"""Tests that each job with a reference SQL statement matches that statement's DuckDB result."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from playledger.jobs import JOBS
from playledger.sql import statement_files
from tests.support import assert_matches_sql, get_physical_plan

JOBS_WITH_SQL = [name for name in JOBS if name in statement_files()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in statement_files()]

# These jobs report on every table, even empty ones.
REPORTING_JOBS = {"database_export", "landing_sync"}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, as small jobs spend most of their time waiting."""

    def compare(name: str, location: str) -> None:
        result_df = JOBS[name](spark.newSession(), location)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
        )
        assert_matches_sql(result_df, name, location)

    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(JOBS_WITHOUT_SQL) - REPORTING_JOBS))
def test_job_without_sql_returns_no_rows_for_empty_input(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == []
