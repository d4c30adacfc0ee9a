"""Patterns before crashes against every ordered choice from every history."""

from __future__ import annotations

import os
from collections import Counter, defaultdict, deque
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loglens import jobs
from loglens.functions.templates import message_template
from loglens.operators.parse import parse_log_lines
from loglens.plans.precursors import crash_precursors, histories
from loglens.plans.traces import stack_traces
from loglens.sources.tables import read_crawl_log
from tests.conftest import data_root


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_patterns_before_crashes(spark, dataset):
    folder = os.path.join(data_root(), dataset)
    lines = parse_log_lines(read_crawl_log(spark, folder))
    crashes = {(r.log_file, r.record_line_no) for r in stack_traces(lines).collect()}
    rows = lines.filter("client_id IS NOT NULL AND message IS NOT NULL").select(
        "log_file", "line_no", "client_id", message_template(F.col("message")).alias("template")
    ).distinct().collect()
    before = defaultdict(lambda: deque(maxlen=10))
    all_counts, crash_counts, n_crashes = Counter(), Counter(), 0
    for row in sorted(rows):
        history = before[row.log_file, row.client_id]
        history.append(row.template)
        patterns = {p for size in (1, 2, 3) for p in combinations(history, size)}
        all_counts.update(patterns)
        if (row.log_file, row.line_no) in crashes:
            n_crashes += 1
            crash_counts.update(patterns)
    expected = {
        p: (n, all_counts[p], pytest.approx((n / n_crashes) / (all_counts[p] / len(rows))))
        for p, n in crash_counts.items() if n / n_crashes >= 0.05
    }
    found = [(tuple(r.pattern), (r.crashes, r.messages, r.lift)) for r in jobs.crash_precursors(spark, folder).collect()]
    assert n_crashes and len(found) == len(expected) and dict(found) == expected


def test_histories_across_stretches(spark):
    rows = [("f", client, n, n * 10) for n in range(1, 60) for client in ("a", "b") if (n + (client == "b")) % 3]
    found = histories(spark.createDataFrame(rows, "log_file string, client_id string, line_no long, v long"), "v", length=4, block=7)
    for client in ("a", "b"):
        values = [v for _, c, _, v in rows if c == client]
        got = {r.v: r.history for r in found.filter(F.col("client_id") == client).collect()}
        assert got == {v: values[max(0, i - 3) : i + 1] for i, v in enumerate(values)}


def test_no_crashes(spark):
    log = spark.createDataFrame([("f", 1, "INFO, x, fetcher-1 -- crawler.rb: Added user a")], "log_file string, line_no long, line string")
    assert crash_precursors(parse_log_lines(log)).count() == 0
