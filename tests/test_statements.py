"""Check that every query has scalable plans on edge-case tables and returns no rows on empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from strikebook.cli import discover_queries
from strikebook.operators.skew import MIN_SKEW_ROWS_SETTING
from tests.frames import UNSCALABLE_PLAN_PATTERN, PlanLog

QUERIES = discover_queries()

# Queries on the edge-case tables use settings that mimic a large cluster, in a non-UTC time zone.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    MIN_SKEW_ROWS_SETTING: "0",
}


@pytest.fixture(scope="module")
def plan_log(spark, tmp_path_factory):
    log = PlanLog(spark, tmp_path_factory.mktemp("events"))
    yield log
    log.stop()


@pytest.fixture(scope="module")
def plans(results, plan_log):
    wait(future for (_, tables), future in results.items() if tables == "awkward_dir")
    return plan_log.plans()


@pytest.fixture(scope="module")
def results(request, spark, plan_log):
    """Yield futures for the selected test cases, run in a thread pool because each uses only one core."""

    def run_query(name, input_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return QUERIES[name](session, input_dir).toArrow()

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            run_query,
            name,
            request.getfixturevalue(tables),
            (
                {**CLUSTER_LIKE_CONF, PlanLog.LABEL: name}
                if tables == "awkward_dir"
                else {}
            ),
        )
        for name, tables in dict.fromkeys(
            (case["name"], case["tables"]) for case in selected_cases
        )
        if tables != "sample_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_executed_plans_have_no_unscalable_operators(plans, name, tables):
    assert (
        plans[name]
        and [
            match[0]
            for match in map(UNSCALABLE_PLAN_PATTERN.search, plans[name])
            if match
        ]
        == []
    )


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(results, name, tables):
    assert results[name, tables].result().num_rows == 0
