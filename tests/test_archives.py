"""Archive decoding against a direct decode with the Python codecs."""

from __future__ import annotations

import bz2
import gzip
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loglens.plans import archives
from loglens.sources.archives import archive_status, decode_archives
from tests.conftest import data_root


def brute_force_lines(path: str, content: bytes):
    """Lines of one archive, or None when it does not decompress in full."""
    try:
        if path.endswith(".gz"):
            data = gzip.decompress(content)
        elif path.endswith(".bz2"):
            data = bz2.decompress(content)
        else:
            return None
    except Exception:
        return None
    if not content:
        return None
    text = data.decode("utf-8", errors="replace")
    pieces = text.split("\n")
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    return [p[:-1] if p.endswith("\r") else p for p in pieces]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_decoded_lines_match_python_codecs(spark, dataset):
    src = spark.read.parquet(os.path.join(data_root(), dataset, "log_archive.parquet"))
    expected = set()
    ok_paths = set()
    for row in src.select("path", "content").toLocalIterator():
        lines = brute_force_lines(row.path, bytes(row.content))
        if lines is not None:
            ok_paths.add(row.path)
            expected |= {(row.path, i + 1, t) for i, t in enumerate(lines)}
    decoded = decode_archives(src)
    got = {(r.path, r.line_no, r.raw) for r in archives.parsed_archive_lines(decoded).collect()}
    assert got == expected
    status = {r.path: r.ok for r in archive_status(decoded).collect()}
    assert {p for p, ok in status.items() if ok} == ok_paths


def test_cut_and_unknown_archives_yield_nothing(spark):
    # Made-up archive contents: a whole file, the same file cut short, an
    # unknown extension and an empty text.
    text = b"INFO, 2026-03-02T00:00:01+00:00, fetcher-1 -- crawler.rb: Added user a\r\nsecond line\n"
    whole = gzip.compress(text)
    rows = pd.DataFrame({
        "path": ["a.log.gz", "b.log.gz", "c.log.zip", "d.log.bz2", "e.log.gz"],
        "modification_time": pd.Timestamp("2026-03-02"),
        "length": [len(whole), 10, 3, 0, 0],
        "content": [whole, whole[:10], b"abc", bz2.compress(b""), gzip.compress(b"")],
    })
    df = spark.createDataFrame(rows)
    validation = {r.path: r for r in archives.archive_validation(df).collect()}
    assert validation["a.log.gz"].ok and validation["a.log.gz"].n_lines == 2 and validation["a.log.gz"].length_ok
    assert not validation["b.log.gz"].ok and validation["b.log.gz"].n_lines == 0
    assert validation["c.log.zip"].codec is None and not validation["c.log.zip"].ok
    assert validation["d.log.bz2"].ok and validation["d.log.bz2"].n_lines == 0
    assert not validation["d.log.bz2"].length_ok
    lines = archives.parsed_archive_lines(decode_archives(df)).orderBy("path", "line_no").collect()
    assert [(r.path, r.line_no, r.raw) for r in lines] == [
        ("a.log.gz", 1, "INFO, 2026-03-02T00:00:01+00:00, fetcher-1 -- crawler.rb: Added user a"),
        ("a.log.gz", 2, "second line"),
    ]
    assert lines[0].client_id == "1" and lines[0].stage == "crawler"


def test_ingest_appends_each_archive_once(spark, tmp_path):
    src = spark.read.parquet(os.path.join(data_root(), "sf0.001", "log_archive.parquet"))
    table = "loggers_archive_test"
    first = archives.ingest_log_archives(spark, src, log_table=table, quarantine_table="archive_quarantine_test")
    n_lines = first.count()
    archives.ingest_log_archives(spark, src, log_table=table, quarantine_table="archive_quarantine_test")
    assert spark.table(table).count() == n_lines
    bad = spark.table("archive_quarantine_test")
    assert bad.filter(F.col("error").isNull()).count() == 0


def test_history_counts_match_direct_decode(spark):
    from loglens import jobs
    from loglens.operators.parse import parse_log_lines, parse_raw
    from loglens.functions.timeparts import utc_day

    data_dir = os.path.join(data_root(), "sf0.01")
    src = spark.read.parquet(os.path.join(data_dir, "log_archive.parquet"))
    decoded = []
    for row in src.select("path", "content").toLocalIterator():
        lines = brute_force_lines(row.path, bytes(row.content))
        decoded += [(row.path, i + 1, t) for i, t in enumerate(lines or [])]
    archived = parse_raw(spark.createDataFrame(decoded, "path string, line_no bigint, raw string"))
    live = parse_log_lines(spark.read.parquet(os.path.join(data_dir, "crawl_log.parquet"))) \
        .dropDuplicates(["log_file", "line_no"])
    expected = {}
    for df, col in ((live, "live"), (archived, "archived")):
        per = df.filter(F.col("ts").isNotNull()).groupBy(utc_day(F.col("ts")).alias("day"), "level").count()
        for r in per.collect():
            expected.setdefault((r.day, r.level), {"live": 0, "archived": 0})[col] = r["count"]
    got = {(r.day, r.level): (r.live, r.archived, r.n) for r in jobs.history_daily_counts(spark, data_dir).collect()}
    assert got == {k: (v["live"], v["archived"], v["live"] + v["archived"]) for k, v in expected.items()}
