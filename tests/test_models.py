"""Learned views: held-out quality and structural checks."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from loglens import jobs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


def test_failure_model_scores_held_out_requests(spark, data_dir):
    scored = jobs.failure_model(spark, data_dir).persist()
    n = scored.count()
    assert n > 0
    stats = scored.agg(
        F.min("p_failure").alias("lo"), F.max("p_failure").alias("hi"),
        F.avg(F.col("failed").cast("double")).alias("rate"),
        # Log loss of the model and of a constant guess at the held-out rate.
        F.avg(-F.when(F.col("failed"), F.log("p_failure")).otherwise(F.log(1 - F.col("p_failure")))).alias("ll"),
    ).first()
    assert 0.0 < stats.lo <= stats.hi < 1.0
    r = stats.rate
    constant_ll = -(r * math.log(r) + (1 - r) * math.log(1 - r))
    # Held out: the model must not be much worse than knowing the true rate.
    assert stats.ll <= constant_ll * 1.1
    keys = scored.select("log_file", "line_no").distinct().count()
    assert keys == n


def test_client_clusters_cover_every_client(spark, data_dir):
    out = jobs.client_behavior_clusters(spark, data_dir)
    rows = out.collect()
    clients = {r.client_id for r in rows}
    assert len(clients) == len(rows)
    assert {r.cluster for r in rows} <= set(range(4))
    assert all(r.distance >= 0 for r in rows)


def test_message_kinds_cover_every_line(spark, data_dir):
    kinds = jobs.message_clusters(spark, data_dir)
    totals = kinds.agg(F.sum("live_lines"), F.sum("archived_lines")).first()
    live = jobs.line_count(spark, data_dir).first()[0]
    archived = jobs.archive_validation(spark, data_dir).agg(F.sum("n_lines")).first()[0]
    assert totals[0] == live and totals[1] == archived
