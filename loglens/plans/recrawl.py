"""What the crawler failed to get and still lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import requests as rq
from loglens.operators.lines import distinct_lines
from loglens.plans.messages import EVENT_PATTERN
from loglens.storage import cut_lineage

RETRIEVER_FAILURE = "Failed to fetch "


def fetch_outcomes(lines: DataFrame) -> DataFrame:
    """Lines telling that a URL or an event was obtained or not: log_file, line_no,
    ts, kind, item, failed, status_code."""
    stage, message = F.col("stage"), F.col("message")
    outcome = rq.outcome(message)
    request = (stage == "api_client") & outcome.isNotNull()
    retriever = (stage == "retriever") & message.startswith(RETRIEVER_FAILURE)
    event = (stage == "data_retrieval") & message.rlike(EVENT_PATTERN)

    def found(kind, item, failed, status_code):
        return F.struct(F.lit(kind).alias("kind"), item.alias("item"), failed.alias("failed"),
                        status_code.alias("status_code"))

    no_status = F.lit(None).cast("int")
    what = (
        F.when(request, found("url", rq.url(message), outcome == "failure", rq.status_code(message)))
        .when(retriever, found("url", F.substring(message, len(RETRIEVER_FAILURE) + 1, 2**31 - 1), F.lit(True), no_status))
        .when(event, found("event", F.regexp_extract(message, EVENT_PATTERN, 3),
                           F.regexp_extract(message, EVENT_PATTERN, 1) == "Error", no_status))
    )
    picked = lines.filter(F.col("ts").isNotNull() & (request | retriever | event))
    return picked.select("log_file", "line_no", "ts", what.alias("what")).select(
        "log_file", "line_no", "ts", "what.*").filter(F.col("item") != "")


def recrawl_queue(live_lines: DataFrame, archive_lines: DataFrame) -> DataFrame:
    """Items whose last failures come after every success, with these failures.

    ``archive_lines`` name their file in ``path``.  Outcomes are counted per item and
    instant first, so an item asked for all the time has one row per instant when its
    failures meet its last success.  These rows are stored, so that the lines are parsed
    and the archives decoded once for both sides.
    """
    archived = archive_lines.withColumn("log_file", F.col("path"))
    outcomes = distinct_lines(fetch_outcomes(live_lines)).unionByName(fetch_outcomes(archived))
    failed = F.col("failed")
    instants = cut_lineage(outcomes.groupBy("kind", "item", "ts").agg(
        F.count(F.when(failed, F.lit(1))).alias("failures"),
        F.count(F.when(~failed, F.lit(1))).alias("successes"),
        F.max(F.when(failed, F.col("status_code"))).alias("status_code"),
    ))
    obtained = instants.filter(F.col("successes") > 0).groupBy("kind", "item").agg(F.max("ts").alias("obtained"))
    open_failures = instants.filter(F.col("failures") > 0).join(obtained, ["kind", "item"], "left").filter(
        F.col("obtained").isNull() | (F.col("ts") > F.col("obtained"))
    )
    return open_failures.groupBy("kind", "item").agg(
        F.sum("failures").alias("failures"),
        F.min("ts").alias("first_failure"),
        F.max("ts").alias("last_failure"),
        F.max(F.struct("ts", "status_code"))["status_code"].alias("status_code"),
    )
