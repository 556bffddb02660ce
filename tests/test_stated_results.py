"""Tests that compare each job expressible in SQL against its DuckDB reference query."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from airshed import cross_check
from airshed.jobs import JOBS
from tests.comparing import assert_matches_reference, get_query_plan

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if cross_check.has_statement(name)]

# Physical operators that evaluate every pair of rows or run row-at-a-time Python UDFs.
SLOW_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def compare(spark, name: str, data_dir: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    plan = get_query_plan(result_df)
    assert "Physical Plan" in plan
    assert [operator for operator in SLOW_PLAN_OPERATORS if operator in plan] == []
    assert_matches_reference(result_df, name, data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward, empty):
    """Yield futures for the selected comparisons, run concurrently as small jobs use few cores."""
    data_dirs = {"awkward": awkward, "empty": empty}
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample"] = f"{request.getfixturevalue('samples')}/sf0.01"
    selected_tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected_tests
    ]
    # Run one streaming job first: PySpark's lazy streaming initialization is not thread-safe.
    JOBS["stream_dead_letters"](spark, empty)
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(
            compare, spark.newSession(), name, data_dirs[dataset]
        )
        for name, dataset in cases
        if dataset in data_dirs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(request, comparisons, name, tables):
    if tables == "sample":
        request.getfixturevalue("samples")
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_REFERENCE_SQL]
)
def test_job_without_reference_sql_returns_no_rows_for_empty_input(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == []
