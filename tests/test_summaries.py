"""Stored summaries against exact answers over the same lines."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loglens import jobs
from loglens.functions.timeparts import utc_day
from loglens.operators.parse import parse_log_lines
from loglens.plans import archives, summaries
from loglens.plans.requests import request_facts
from loglens.sources.archives import decode_archives
from loglens.sources.tables import read_crawl_log, read_log_archive
from tests.conftest import data_root


def assert_percentiles(found, lines):
    """Ranks of the percentiles of every rolling day lie within 1% of their places."""
    facts = request_facts(lines, ("ts", "outcome", "kind", "latency_ms")).filter("outcome = 'success' AND latency_ms IS NOT NULL AND ts IS NOT NULL")
    by_hour = defaultdict(list)
    for row in facts.select("kind", "latency_ms", F.floor(F.unix_seconds("ts") / 3600).alias("hour")).collect():
        by_hour[row.kind, row.hour].append(row.latency_ms)
    rows = found.withColumn("hour", F.floor(F.unix_seconds("hour_start") / 3600)).collect()
    assert len(rows) == len(by_hour) and {(r.kind, r.hour) for r in rows} == by_hour.keys()
    for row in rows:
        values = sorted(v for back in range(24) for v in by_hour.get((row.kind, row.hour - back), []))
        assert row["count"] == len(values)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            first, last = bisect.bisect_left(values, row[name]) + 1, bisect.bisect_right(values, row[name])
            place, slack = math.ceil(q * len(values)), 0.01 * len(values)
            assert last >= first and first - slack <= place <= last + slack, (row, name, first, last, place)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_latency_history(spark, dataset):
    folder = os.path.join(data_root(), dataset)
    assert_percentiles(jobs.latency_history(spark, folder), parse_log_lines(read_crawl_log(spark, folder)))


def test_latency_hours_grow_with_new_log_files(spark, tmp_path):
    """Two runs over parts of the log, and a third that finds nothing new, give the whole."""
    lines = parse_log_lines(read_crawl_log(spark, os.path.join(data_root(), "sf0.001")))
    some = lines.filter(F.crc32("log_file") % 2 == 0)
    for part in (some, lines, lines):
        table = summaries.add_latency_hours(spark, part, str(tmp_path / "hours"), "latency_hours_grown")
    assert table.count() == table.select("hour", "kind").distinct().count()
    assert_percentiles(summaries.rolling_latency(table), lines)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_repos_shared_by_days(spark, dataset):
    folder = os.path.join(data_root(), dataset)
    live = parse_log_lines(read_crawl_log(spark, folder))
    archived = archives.parsed_archive_lines(decode_archives(read_log_archive(spark, folder)))
    repos = defaultdict(set)
    for lines in (live, archived):
        picked = lines.filter("(message LIKE 'Successful request. URL: %' OR message LIKE 'Failed request. URL: %') AND ts IS NOT NULL AND api_repo IS NOT NULL")
        for row in picked.select(utc_day(F.col("ts")).alias("day"), "api_repo").distinct().collect():
            repos[row.day].add(row.api_repo)
    found = {(r.day_a, r.day_b): r for r in jobs.repos_shared_by_days(spark, folder).collect()}
    assert found.keys() == set(combinations(sorted(repos), 2))
    for (a, b), row in found.items():
        assert isinstance(a, dt.date)
        assert row.repos_a == pytest.approx(len(repos[a]), rel=0.05) and row.repos_b == pytest.approx(len(repos[b]), rel=0.05)
        assert abs(row.shared - len(repos[a] & repos[b])) <= 0.05 * len(repos[a] | repos[b])
