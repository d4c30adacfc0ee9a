"""The command line lists the jobs and runs one of them."""

from __future__ import annotations

import os

from loglens import __main__ as cli
from loglens import jobs
from tests.conftest import data_root


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "top_failing_clients" in names and "stream_log_ingest" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_runs_a_job_to_parquet(spark, tmp_path):
    out = str(tmp_path / "result")
    assert cli.main(["line_count", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).first()["n"] > 0
