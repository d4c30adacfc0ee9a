"""Text files read back as numbered lines, in plain, gzip and bzip2 form."""

from __future__ import annotations

import bz2
import gzip
import os

from loglens.sources.text import read_log_files, read_text_lines, read_watchlist_files
from loglens.sources.watchlist import parse_watchlist


def test_line_numbers_survive_block_splits(spark, tmp_path):
    # Made-up lines; the plain file is large enough to be read in several blocks.
    lines = [f"INFO, 2026-03-09T00:00:{i % 60:02d}+00:00, fetcher-{i % 7} -- crawler.rb: Added user u{i}" for i in range(40000)]
    text = "\n".join(lines) + "\n"
    (tmp_path / "plain.log").write_text(text)
    (tmp_path / "packed.log.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "packed2.log.bz2").write_bytes(bz2.compress(text.encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        got = read_text_lines(spark, str(tmp_path))
        rows = got.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.log_file), {})[r.line_no] = r.line
    assert set(by_file) == {"plain.log", "packed.log.gz", "packed2.log.bz2"}
    for numbered in by_file.values():
        assert numbered == {i + 1: t for i, t in enumerate(lines)}


def test_log_and_watchlist_files(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text("WARN, 2026-03-09T00:00:01+00:00, fetcher-1 -- api_client.rb: x\n\nlast")
    log = read_log_files(spark, str(tmp_path / "logs")).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in log] == [
        (1, "WARN, 2026-03-09T00:00:01+00:00, fetcher-1 -- api_client.rb: x"), (2, ""), (3, "last")]
    assert log[0].shipped_at is None
    (tmp_path / "wl").mkdir()
    header = "id,url,owner_id,name,description,language,created_at,forked_from,deleted,updated_at"
    (tmp_path / "wl" / "e.csv").write_text(header + "\n1,u,2,n,\"a, b\",Go,t,\\N,0,t\n" + header + "\n")
    rows = parse_watchlist(read_watchlist_files(spark, str(tmp_path / "wl"))).collect()
    assert [(r.row_no, r.name, r.description) for r in rows] == [(2, "n", "a, b")]
