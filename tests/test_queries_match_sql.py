"""Run every query on sample, edge-case and empty tables, comparing it with its SQL spec if it has one."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from carestrata.catalog import discover_queries
from carestrata.sql_specs import SPEC_FILES
from tests.support import assert_same_rows, run_sql_spec, get_physical_plan

QUERIES = discover_queries()

# The edge-case ("awkward") tables also exercise session settings that differ from the library's defaults.
NON_DEFAULT_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.legacy.timeParserPolicy": "LEGACY",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}

# These two queries share a lock because they overwrite the same table in the catalog used by all sessions.
LOCKS = dict.fromkeys(["models_run", "model_tests_run"], threading.Lock())


def run(spark, name: str, data_dir: str, settings: dict):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    with LOCKS.get(name, nullcontext()):
        df = QUERIES[name](session, data_dir)
        return df.toArrow(), get_physical_plan(df)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield (result, plan) futures for the selected cases. Small queries are latency-bound, so run them concurrently."""
    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.module is request.module:
            name = item.callspec.params["name"]
            tables = item.callspec.params["tables"]
            settings = NON_DEFAULT_SESSION_SETTINGS if tables == "awkward" else {}
            futures[name, tables] = pool.submit(
                run, spark, name, request.getfixturevalue(f"{tables}_dir"), settings
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_sql_spec_and_avoids_expensive_operators(
    request, outcomes, name, tables
):
    result, plan = outcomes[name, tables].result()
    assert result.num_rows > 0 or tables != "awkward"
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    if name in SPEC_FILES:
        assert_same_rows(
            result, run_sql_spec(request.getfixturevalue(f"{tables}_dir"), name)
        )
