"""Physical plans keep the work inside the JVM and rank without full sorts."""

from __future__ import annotations

import os

import pytest

from loglens import jobs
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
RANKINGS = ("top_clients", "top_failing_clients", "top_hours", "top_url_repos", "top_failing_keys",
            "top_active_repos", "top_failing_urls", "top_failing_watchlist_names", "top_failing_watchlist_repos")
PURE_JVM = RANKINGS + ("line_count", "warning_count", "root_request_count", "request_facts", "access_key_report",
                       "endpoint_kind_stats", "client_sessions", "hourly_timeline", "message_templates",
                       "watchlist_activity", "watchlist_upsert")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", PURE_JVM)
def test_no_python_in_plan(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", RANKINGS)
def test_rankings_take_ordered(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["sample_lines_by_level", "top_repos_per_client"])
def test_group_limits_are_partial_before_shuffle(spark, data_dir, name):
    # Without adaptive execution the whole plan is visible before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = getattr(jobs, name)(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_copies_are_removed_on_the_needed_columns_only(spark, data_dir):
    plan = jobs.failure_rate_by_hour(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [log_file" in line]
    assert len(grouped) == 1
    keys = grouped[0].split("Aggregate [")[1].split("]")[0]
    assert {k.split("#")[0].strip() for k in keys.split(",")} == {"log_file", "line_no", "ts", "outcome"}
