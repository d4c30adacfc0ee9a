"""Results are UTC-based whatever the session time zone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loglens import jobs
from tests.conftest import data_root

NAMES = ("hourly_timeline", "daily_level_trend", "client_daily_rank", "hour_stage_pivot", "failure_rate_by_hour",
         "shipping_delay_stats", "client_sessions")


def _snapshot(spark, name, data_dir):
    df = getattr(jobs, name)(spark, data_dir)
    cols = [
        F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c).cast("string").alias(c) if t == "date" else F.col(c)
        for c, t in df.dtypes
    ]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("name", NAMES)
def test_same_result_in_another_session_time_zone(spark, name):
    data_dir = os.path.join(data_root(), "sf0.001")
    utc = _snapshot(spark, name, data_dir)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = _snapshot(spark, name, data_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
