"""Tests that every job expressible in SQL returns the same result as its reference query."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from policybook.catalog import JOBS
from policybook.plain_sql import has_statement
from policybook.streaming.runner import TriggerConfig
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    new_session,
    physical_plan,
)

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if has_statement(name)]
SETTINGS = {
    "sample": {},
    "awkward": NO_BROADCAST_CONF | {"spark.sql.session.timeZone": "America/New_York"},
    "extreme": {},
    "empty": {},
}
UNSCALABLE_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
)


def compare(spark: SparkSession, job: str, book: str, source: str) -> None:
    is_streaming = "pace" in inspect.signature(JOBS[job]).parameters
    options = {"pace": TriggerConfig(files_per_batch=1)} if is_streaming else {}
    result = JOBS[job](new_session(spark, SETTINGS[book]), source, **options)
    assert_matches_sql(result, job, source)
    plan = physical_plan(result)
    assert not [operator for operator in UNSCALABLE_PLAN_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest, spark
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since query planning dominates on small datasets."""
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["job"], case["book"]): pool.submit(
            compare,
            spark,
            case["job"],
            case["book"],
            request.getfixturevalue(case["book"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("book", SETTINGS)
@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(comparisons, job, book):
    comparisons[job, book].result()
