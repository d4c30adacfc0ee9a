"""Streaming and incremental jobs give the batch answer whatever the batches.

The log is split into several files (one micro-batch each) with redelivered
copies placed in later files; jobs are run, stopped and run again after more
files arrive, and must end with the batch result.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from loglens.plans import sql
from loglens.operators.parse import parse_log_lines
from loglens.plans import questions as q
from loglens.sources.watchlist import parse_watchlist
from loglens.streaming import incremental, recovery
from loglens.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows, normalized


def _rows(df, cols):
    return normalized([tuple(r) for r in df.select(*cols).collect()])


@pytest.fixture(scope="module")
def split_log(spark, sf0001):
    """A folder with the log in three files, copies of some lines of the first
    file repeated in the last one, and a second folder holding only the first two."""
    src = spark.read.parquet(os.path.join(sf0001, "crawl_log.parquet"))
    base = tempfile.mkdtemp(prefix="loglens-stream-")
    parts = src.withColumn("part", F.pmod(F.col("line_no"), 3))
    repeats = parts.filter(F.col("part") == 0).limit(50).withColumn("part", F.lit(2))
    full = parts.unionByName(repeats)
    folder = os.path.join(base, "log")
    for p in range(3):
        full.filter(F.col("part") == p).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"b{p}"))
    return base, folder, src


def _stage(base, folder, upto):
    """A folder holding the first ``upto`` part files (copied as files)."""
    target = os.path.join(base, f"staged{upto}")
    os.makedirs(target, exist_ok=True)
    for p in range(upto):
        d = os.path.join(folder, f"b{p}")
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                dst = os.path.join(target, f"b{p}-{name}")
                if not os.path.exists(dst):
                    shutil.copy(os.path.join(d, name), dst)
    return target


def test_ingest_equals_batch_across_restart(spark, split_log, sf0001):
    base, folder, src = split_log
    root = tempfile.mkdtemp(prefix="loglens-state-")
    live = os.path.join(base, "live")
    os.makedirs(live)

    def arrive(p):
        d = os.path.join(folder, f"b{p}")
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(d, name), os.path.join(live, f"b{p}-{name}"))

    arrive(0)
    arrive(1)
    stream_jobs.stream_log_ingest(spark, live, root, files_per_batch=1)  # stopped here
    arrive(2)
    got = stream_jobs.stream_log_ingest(spark, live, root, files_per_batch=1)
    assert_same_rows(got, sf0001, sql.statement("stream_log_ingest"))


def test_replayed_batch_counts_once(spark, split_log):
    from loglens.streaming.common import append_new_facts, read_facts

    base, folder, src = split_log
    root = tempfile.mkdtemp(prefix="loglens-replay-")
    batch = src.limit(200).withColumn("day", F.lit("d"))
    append_new_facts(batch, 0, root, "day").unpersist()
    append_new_facts(batch, 1, root, "day").unpersist()
    append_new_facts(batch, 1, root, "day").unpersist()  # batch 1 replayed after a crash
    facts = read_facts(spark, root)
    assert facts.count() == batch.dropDuplicates(["log_file", "line_no"]).count()


def test_only_new_lines_are_completed(spark):
    from loglens.streaming.common import append_new_facts

    root = tempfile.mkdtemp(prefix="loglens-complete-")
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def upper(raw):
        seen.add(1)
        return raw.upper()

    rows = [("a.log", i % 5, f"line {i % 5}", "d") for i in range(20)]
    batch = spark.createDataFrame(rows, "log_file string, line_no bigint, raw string, day string")
    complete = lambda new: new.withColumn("upper", upper("raw"))
    append_new_facts(batch.filter("line_no < 3"), 0, root, "day", complete)
    added = append_new_facts(batch, 1, root, "day", complete)
    assert sorted(r.upper for r in added.collect()) == ["LINE 3", "LINE 4"]
    assert seen.value == 5


def test_incremental_report_equals_batch_report(spark, split_log, sf0001):
    base, folder, src = split_log
    staged = _stage(base, folder, 3)
    root = tempfile.mkdtemp(prefix="loglens-incr-")
    got = incremental.log_report_incremental(spark, staged, root, files_per_batch=1)
    assert_same_rows(got, sf0001, sql.statement("log_report"))


def test_repo_status_equals_batch(spark, split_log, sf0001):
    base, folder, src = split_log
    staged = _stage(base, folder, 3)
    root = tempfile.mkdtemp(prefix="loglens-repo-")
    got = incremental.repo_last_seen_merge(spark, staged, root, table="repo_status_test", files_per_batch=1)
    lines = parse_log_lines(src).dropDuplicates(["log_file", "line_no"])
    repo = F.coalesce("api_repo", "repo_mention")
    r = lines.filter(repo.isNotNull()).withColumn("repo", repo)
    last = F.max(F.when(F.col("ts").isNotNull(), F.struct("ts", "log_file", "line_no", "client_id")))
    expected = r.groupBy("repo").agg(
        F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        last.alias("l"),
    ).select("repo", "lines", "first_seen", "last_seen", F.col("l.client_id").alias("last_client"))
    cols = ["repo", "lines", "first_seen", "last_seen", "last_client"]
    assert _rows(got, cols) == _rows(expected, cols)


@pytest.mark.parametrize("name", ["stream_level_windows", "stream_failure_alerts", "stream_key_exhaustion"])
def test_windowed_and_keyed_streams_equal_single_run(spark, split_log, sf0001, name):
    base, folder, src = split_log
    staged = _stage(base, folder, 3)
    root = tempfile.mkdtemp(prefix=f"loglens-{name}-")
    got = getattr(stream_jobs, name)(spark, staged, root, files_per_batch=1)
    assert_same_rows(got, sf0001, sql.statement(name))


def test_watchlist_monitor_uses_current_watchlist(spark, split_log, sf0001):
    base, folder, src = split_log
    staged = _stage(base, folder, 3)
    root = tempfile.mkdtemp(prefix="loglens-monitor-")
    wl = parse_watchlist(spark.read.parquet(os.path.join(sf0001, "watchlist_csv.parquet")))
    got = stream_jobs.stream_watchlist_monitor(spark, staged, root, lambda: q.watched_names(wl), files_per_batch=1)
    assert_same_rows(got, sf0001, sql.statement("stream_watchlist_monitor"))


@pytest.mark.parametrize("job", ["log_report_incremental", "repo_last_seen_merge", "stream_key_exhaustion"])
def test_batch_replayed_after_crash_counts_once(spark, split_log, job):
    """A crash after a batch wrote its state but before Spark committed it
    makes Spark run that batch again on restart; the result must not change."""
    base, folder, src = split_log
    staged = _stage(base, folder, 3)
    root = tempfile.mkdtemp(prefix=f"loglens-crash-{job}-")
    run = {
        "log_report_incremental": lambda: incremental.log_report_incremental(spark, staged, root, files_per_batch=1),
        "repo_last_seen_merge": lambda: incremental.repo_last_seen_merge(
            spark, staged, root, table="repo_status_crash", files_per_batch=1
        ),
        "stream_key_exhaustion": lambda: stream_jobs.stream_key_exhaustion(spark, staged, root, files_per_batch=1),
    }[job]
    first = run()
    cols = first.columns
    before = _rows(first, cols)
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # The commit of the last batch never happened (its checksum file goes too).
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert _rows(run(), cols) == before


def test_final_windows_are_emitted_once(spark, split_log):
    """Files arrive latest first and over two runs: every closed window is emitted
    once, with its final count."""
    base, folder, src = split_log
    live, root = os.path.join(base, "latest_first"), tempfile.mkdtemp(prefix="loglens-emit-")
    # Cut at full hours of the line time, so that no window is split between the runs.
    timed = parse_log_lines(src).filter("ts is not null").select("log_file", "line_no", F.unix_seconds("ts").alias("s"))
    lo, hi = timed.agg(F.min("s"), F.max("s")).first()
    step = (hi - lo) // 10800 * 3600
    part = F.least(F.floor((F.col("s") - lo // 3600 * 3600) / step), F.lit(2))
    parts = src.join(timed.select("log_file", "line_no", part.alias("part")).distinct(), ["log_file", "line_no"])
    for run in ([2, 1], [0]):
        for k in run:
            parts.filter(F.col("part") == k).drop("part").coalesce(1).write.mode("append").parquet(live)
        final = stream_jobs.stream_level_windows(spark, live, root, files_per_batch=1)
    emitted = [tuple(r) for r in spark.read.parquet(f"{root}/emitted").select("window_start", "level", "n").collect()]
    latest = parse_log_lines(src).filter(
        "ts is not null and unix_micros(shipped_at) - unix_micros(ts) <= 3600000000"
    ).agg(F.max(F.unix_micros("shipped_at"))).first()[0]
    closed = final.filter(F.unix_micros("window_end") <= latest - 3_600_000_000).select("window_start", "level", "n")
    assert sorted(emitted) == sorted(tuple(r) for r in closed.collect()) != []


def test_failure_recovery_across_restarts(spark, split_log, sf0001):
    """Two runs give the batch answer; settled failures are emitted once, lasting ones apart."""
    base, folder, _ = split_log
    root = tempfile.mkdtemp(prefix="loglens-state-")
    live = os.path.join(base, "recovery")
    os.makedirs(live)
    for parts in ((0,), (1, 2), ()):
        for p in parts:
            for name in os.listdir(os.path.join(folder, f"b{p}")):
                if name.endswith(".parquet"):
                    shutil.copy(os.path.join(folder, f"b{p}", name), os.path.join(live, f"b{p}-{name}"))
        got = recovery.stream_failure_recovery(spark, live, root, files_per_batch=1)
    assert_same_rows(got, sf0001, sql.statement("stream_failure_recovery"))
    emitted = spark.read.parquet(f"{root}/outcomes")
    assert 0 < emitted.count() == emitted.select("log_file", "line_no").distinct().count() <= got.count()
    assert emitted.filter("lasting <> (recovered_at IS NULL)").count() == 0
