"""Approximate and sampled queries against exact answers."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from loglens import jobs
from loglens.functions.templates import MASKING_RULES
from loglens.operators.parse import parse_log_lines
from loglens.plans import requests
from tests.conftest import data_root


@pytest.fixture(scope="module")
def facts(spark):
    lines = parse_log_lines(spark.read.parquet(os.path.join(data_root(), "sf0.01", "crawl_log.parquet")))
    return requests.request_facts(lines).persist()


def test_distinct_repos_within_five_percent(spark, facts):
    exact = facts.select("api_repo").filter(F.col("api_repo").isNotNull()).distinct().count()
    est = jobs.approx_distinct_repos(spark, os.path.join(data_root(), "sf0.01")).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_clients_per_repo_within_five_percent(facts):
    exact = {r.api_repo: r.n for r in facts.filter(F.col("api_repo").isNotNull()).groupBy("api_repo")
             .agg(F.count_distinct("client_id").alias("n")).collect()}
    est = {r.api_repo: r.clients_estimate for r in requests.approx_distinct_clients_per_repo(facts).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_latency_quantiles_within_rank_error(facts):
    ok = requests.with_endpoint_kind(facts).filter((F.col("outcome") == "success") & F.col("latency_ms").isNotNull())
    values = {}
    for r in ok.select("kind", "latency_ms").collect():
        values.setdefault(r.kind, []).append(r.latency_ms)
    for r in requests.approx_latency_quantiles(facts).collect():
        xs = sorted(values[r.kind])
        assert r["count"] == len(xs)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * len(xs))
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(xs)


def test_heavy_hitters_bounds(facts):
    repos = facts.filter(F.col("api_repo").isNotNull())
    total = repos.count()
    exact = {r.api_repo: r.n for r in repos.groupBy("api_repo").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.api_repo: r.n_estimate for r in requests.approx_top_repos(facts).collect()}
    assert {r for r, c in exact.items() if c > 0.01 * total} <= got.keys()
    assert not {r for r in got if exact[r] < 0.005 * total}
    assert all(abs(got[r] - exact[r]) <= 0.001 * total for r in got)


def _python_template(message: str) -> str:
    out = message
    for pattern, repl in MASKING_RULES:
        out = re.sub(pattern, repl, out)
    return out


def test_clients_of_small_repositories_stay_within_five_percent(spark):
    # Made-up facts: 3000 repositories with 2 to 20 clients each.
    from loglens.plans.requests import approx_distinct_clients_per_repo

    facts = spark.sql(
        "SELECT concat('o/r', r.id) AS api_repo, CAST(r.id * 31 + c AS string) AS client_id, 2 + r.id % 19 AS n "
        "FROM range(3000) r LATERAL VIEW explode(sequence(1, 2 + r.id % 19)) AS c"
    )
    exact = facts.groupBy("api_repo").agg({"n": "max"}).withColumnRenamed("max(n)", "n")
    both = approx_distinct_clients_per_repo(facts).join(exact, "api_repo")
    assert both.count() == 3000
    assert both.filter("abs(clients_estimate - n) > 0.05 * n").count() == 0
