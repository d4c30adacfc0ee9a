"""Table-writing jobs: the log table is shared by several jobs and never loses rows."""

from __future__ import annotations

import csv
import gzip
import os

from loglens import jobs
from loglens.plans import archives, tables
from loglens.streaming.jobs import stream_log_ingest
from loglens.sources.tables import read_crawl_log, read_log_archive
from tests.conftest import data_root


def _keys(df):
    return {(r.log_file, r.line_no) for r in df.select("log_file", "line_no").collect()}


def test_log_table_rerun_adds_nothing(spark):
    data_dir = os.path.join(data_root(), "odd")
    lines = jobs.line_count(spark, data_dir).first()["n"]
    log = read_crawl_log(spark, data_dir)
    tables.load_log_table(spark, log, "loggers_rerun")
    again = tables.load_log_table(spark, log, "loggers_rerun")
    assert again.count() == lines == spark.table("loggers_rerun").count()
    assert len(_keys(again)) == lines


def test_quarantine_and_log_table_split_the_lines(spark):
    data_dir = os.path.join(data_root(), "odd")
    lines = jobs.line_count(spark, data_dir).first()["n"]
    bad = tables.quarantine_and_load(spark, tables.parse_log_lines(read_crawl_log(spark, data_dir)), "quarantine_split", "loggers_split")
    good = spark.table("loggers_split")
    assert bad.count() + good.count() == lines
    assert not _keys(bad) & _keys(good)
    assert good.filter("level NOT IN ('DEBUG', 'INFO', 'WARN', 'ERROR') OR ts IS NULL").count() == 0


def test_jobs_of_two_sessions_share_the_log_table(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    other, table = spark.newSession(), "loggers_shared"
    log = read_crawl_log(spark, data_dir)
    live = tables.load_log_table(spark, log, table)
    held = spark.table(table)  # a reader opened before other jobs add lines
    n_live = live.count()

    lines = tables.parse_log_lines(read_crawl_log(other, data_dir))
    tables.quarantine_and_load(other, lines, "quarantine_shared", table)
    archived = archives.ingest_log_archives(spark, read_log_archive(spark, data_dir), table, "archives_shared")
    n_archived = archived.count()
    assert n_archived > 0 and held.count() >= n_live

    # A new process has an empty catalog but finds the stored rows.
    other.sql(f"DROP TABLE {table}")
    archives.ingest_log_archives(other, read_log_archive(other, data_dir), table, "archives_shared")
    tables.load_log_table(spark, log, table)
    assert spark.table(table).count() == n_live + n_archived
    assert len(_keys(spark.table(table))) == n_live + n_archived


def _rows(df):
    return sorted((r.log_file, r.line_no, r.raw) for r in df.select("log_file", "line_no", "raw").collect())


def test_a_load_replaces_the_lines_of_the_one_before(spark):
    """Both folders hold the same line keys with different text."""
    table = "loggers_replaced"
    small, large = (os.path.join(data_root(), name) for name in ("sf0.001", "sf0.01"))
    tables.load_log_table(spark, read_crawl_log(spark, small), table)
    reader = spark.read.parquet(*spark.table(table).inputFiles())
    n_small = reader.count()
    tables.load_log_table(spark, read_crawl_log(spark, large), table)
    archived = archives.ingest_log_archives(spark, read_log_archive(spark, large), table, "archives_replaced")
    expected = _rows(tables.log_table_rows(read_crawl_log(spark, large)))
    assert _rows(spark.table(table).filter("source = 'shipped'")) == expected
    assert _rows(spark.table(table)) == sorted(expected + _rows(archived.withColumnRenamed("path", "log_file")))
    assert len(_rows(reader)) == n_small  # its files are still there


def test_stream_and_load_take_turns(spark, tmp_path):
    """The newest of both gives the shipped lines; a restarted stream adds nothing."""
    table = "loggers_streamed"
    source = os.path.join(data_root(), "odd", "crawl_log.parquet")
    log = read_crawl_log(spark, os.path.dirname(source))
    expected = _rows(tables.log_table_rows(log))
    tables.load_log_table(spark, log.limit(5), table)
    for _ in range(2):
        stream_log_ingest(spark, source, str(tmp_path / "state"), table=table)
        assert _rows(spark.table(table)) == expected
    tables.load_log_table(spark, log.filter("line_no = 1"), table)
    assert _rows(spark.table(table)) == [row for row in expected if row[1] == 1]


def test_each_compressed_csv_file_has_one_header(spark, tmp_path):
    """Python's own CSV reader finds the same rows, whatever they hold."""
    names = ["id", "name", "description"]
    # made-up rows; one of them reads like the header
    rows = [("1", "plain", 'says "hi", twice'), ("2", " spaced ", "two\tparts"), ("3", "", "é"), ("id", "name", "description")]
    path = str(tmp_path / "rows.csv")
    tables.write_compressed_csv(spark.createDataFrame(rows, names).repartition(3), path)
    found = []
    for file in sorted(tmp_path.glob("rows.csv/part-*.csv.gz")):
        with gzip.open(file, "rt", encoding="utf-8", newline="") as text:
            header, *body = csv.reader(text)
        assert header == names
        found += map(tuple, body)
    assert sorted(found) == sorted(rows)
    assert sorted(map(tuple, tables.read_compressed_csv(spark, path, names).collect())) == sorted(rows)
