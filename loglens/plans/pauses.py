"""Requests under way while clients pause because of rate limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.intervals import count_overlaps
from loglens.operators.lines import distinct_lines
from loglens.plans.messages import PAUSE_PATTERN
from loglens.storage import cut_lineage


def pause_traffic(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per pause with the requests in flight meanwhile, by all clients and by its own.

    A pause begins when it is logged; a request ends when it is logged and began its
    latency before.  ``facts`` are request facts with client_id, ts and latency_ms.
    Pauses of ten or more digits are no real pauses and are left out.
    """
    digits = F.regexp_extract("message", PAUSE_PATTERN, 1)
    start = F.unix_micros("ts")
    pauses = distinct_lines(
        lines.filter((F.col("stage") == "api_client") & F.col("ts").isNotNull() & F.length(digits).between(1, 9)).select(
            "log_file", "line_no", "client_id", F.col("ts").alias("pause_start"), digits.cast("bigint").alias("seconds"),
            start.alias("start"), (start + digits.cast("bigint") * 1_000_000).alias("end"),
        )
    )
    latency = F.greatest(F.coalesce("latency_ms", F.lit(0)), F.lit(0)).cast("bigint")
    requests = cut_lineage(
        facts.filter(F.col("ts").isNotNull()).select("client_id", (start - latency * 1000).alias("start"), start.alias("end"))
    )
    everyone = count_overlaps(pauses, requests, "requests")
    return count_overlaps(everyone, requests, "own_requests", by=["client_id"]).select(
        "log_file", "line_no", "client_id", "pause_start", "seconds", "requests", "own_requests"
    )
