"""Hand-written log lines, all made up, through the jobs that keep a crawl going."""

from __future__ import annotations

import glob
import gzip
import hashlib

import pytest

from loglens import jobs
from loglens.operators.parse import parse_log_lines, parse_raw
from loglens.plans import recrawl, release, reports, traces
from loglens.sources.watchlist import WATCHLIST_HEADER, parse_watchlist

HOST = "https://api.codehub.example"


def _log(minute: int, stage: str, message: str, client: int = 1) -> str:
    return f"INFO, 2026-03-10T08:{minute:02d}:00+00:00, fetcher-{client} -- {stage}.rb: {message}"


def _failed(minute: int, path: str, status: int = 404) -> str:
    return _log(minute, "api_client", f"Failed request. URL: {HOST}{path}, Status code: {status}, Status: x, "
                                      "Access: key-1, IP: 10.0.0.1, Remaining: 5")


def _succeeded(minute: int, path: str) -> str:
    return _log(minute, "api_client", f"Successful request. URL: {HOST}{path}, Remaining: 5, Total: 10 ms")


def _parsed(spark, texts: list[str], log_file: str = "a.log"):
    rows = [(log_file, i, None, text) for i, text in enumerate(texts, 1)]
    return parse_log_lines(spark.createDataFrame(rows, "log_file string, line_no bigint, shipped_at timestamp, line string"))


def test_queue_holds_what_failed_after_its_last_success(spark):
    live = _parsed(spark, [
        _failed(1, "/repos/a/b"), _succeeded(2, "/repos/a/b"), _failed(3, "/repos/a/b", 502), _failed(3, "/repos/a/b", 500),
        _failed(4, "/repos/c/d"), _succeeded(4, "/repos/c/d"),  # same instant: obtained
        _log(5, "retriever", f"Failed to fetch {HOST}/repos/a/b"),
        _log(6, "data_retrieval", "Error processing event. Type: Push, ID: 7, Time: 3 ms"),
    ])
    archived = _parsed(spark, [
        _log(1, "data_retrieval", "Error processing event. Type: Push, ID: 8, Time: 3 ms"),
        _log(2, "data_retrieval", "Success processing event. Type: Push, ID: 8, Time: 3 ms"),
    ]).withColumnRenamed("log_file", "path")
    queue = recrawl.recrawl_queue(live.unionByName(live), archived)  # every live line is delivered twice
    got = {(r.kind, r.item): (r.failures, r.first_failure.minute, r.last_failure.minute, r.status_code) for r in queue.collect()}
    assert got == {("url", f"{HOST}/repos/a/b"): (3, 3, 5, None), ("event", "7"): (1, 6, 6, None)}


def test_queue_reads_archives_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    texts = [_failed(1, "/repos/a/b"), _succeeded(2, "/repos/a/b"), _failed(3, "/repos/a/b")]
    rows = spark.createDataFrame([("a.gz", i, text) for i, text in enumerate(texts)], "path string, line_no bigint, raw string")
    archived = parse_raw(rows.mapInPandas(counted, rows.schema))
    assert [r.failures for r in recrawl.recrawl_queue(_parsed(spark, texts[:2]), archived).collect()] == [1]
    assert read.value == len(texts)


def test_release_masks_keys_and_addresses(spark, tmp_path):
    texts = [_failed(1, "/x"), "Access: , IP: ", "Access: k1 Access: k2,IP: 1.2.3.4 \tend", ""] + [str(i) for i in range(50)]
    path = str(tmp_path / "out")
    for _ in range(2):  # a rerun replaces the files
        released = release.publish_log(_parsed(spark, texts, "logs/n1/a.log"), path, salt="s")
    lines = [r.line for r in released.orderBy("line_no").collect()]

    def name(key: str) -> str:
        return hashlib.sha256(("s" + key).encode()).hexdigest()[:11]

    assert f"Access: {name('key-1')}, IP: 0.0.0.0, Remaining: 5" in lines[0]
    assert lines[1:4] == ["Access: , IP: ", f"Access: {name('k1')} Access: {name('k2')},IP: 0.0.0.0 \tend", ""]
    files = glob.glob(f"{path}/*/*.gz")
    assert len(files) == 1
    with gzip.open(files[0], "rt", newline="") as f:
        assert f.read() == "".join(line + "\n" for line in lines)


@pytest.mark.parametrize("block_lines", [2, 100_000])
def test_traces_join_their_record(spark, block_lines):
    lines = _parsed(spark, ["\tearly", _log(1, "crawler", "boom"), "\tone", "\ttwo", "\tthree", "", "\tfour", "end"])
    got = traces.stack_traces(lines, block_lines).orderBy("line_no").collect()
    assert [(r.line_no, r.frames, r.trace, r.record_line_no, r.msg) for r in got] == [
        (1, 1, "\tearly", None, None), (3, 3, "\tone\n\ttwo\n\tthree", 2, "boom"), (7, 1, "\tfour", 6, None)]


def _exports(spark, *exports: tuple[str, list[str]]):
    rows = [(name, i, text) for name, texts in exports for i, text in enumerate([WATCHLIST_HEADER, *texts], 1)]
    return parse_watchlist(spark.createDataFrame(rows, "export_file string, row_no bigint, csv_line string"))


def test_report_from_files_counts_lines_at_newlines_only(spark, tmp_path):
    (tmp_path / "logs" / "n1").mkdir(parents=True)
    (tmp_path / "wl").mkdir()
    (tmp_path / "logs" / "n1" / "a.log").write_bytes(b"WARN, one\rstill one\r\n\nsame\nsame\n")
    (tmp_path / "logs" / "b.log.gz").write_bytes(gzip.compress((_succeeded(1, "/repos/a/b") + "\n").encode()))
    (tmp_path / "wl" / "e.csv").write_text(f"{WATCHLIST_HEADER}\n1,u,9,b,d,Go,t,\\N,0,t\n")
    report = reports.report_from_files(spark, str(tmp_path / "logs"), str(tmp_path / "wl"), None)
    got = {(r.report, r.rank): (r.key, r.n) for r in report.collect()}
    assert got[("line_count", 1)] == (None, 5) and got[("warning_count", 1)] == (None, 1)
    assert got[("watchlist_match_count", 1)] == (None, 1) and got[("top_hours", 1)] == ("08", 1)
    # The other jobs take such a folder too.
    assert jobs.line_count(spark, str(tmp_path)).first()["n"] == 5
    assert jobs.watchlist_count(spark, str(tmp_path)).first()["n"] == 1
