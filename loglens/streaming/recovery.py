"""Live alerts for failed URLs that are not fetched within the hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.timeparts import utc_day
from loglens.operators.lines import LINE_KEY
from loglens.operators.parse import parse_log_lines
from loglens.plans.requests import request_facts
from loglens.storage import cut_lineage
from loglens.streaming.common import FILES_PER_BATCH, append_new_facts, log_stream, read_facts, read_or_none, run_to_end
from loglens.streaming.jobs import LATE_LIMIT_S, on_time

OUTCOME_SCHEMA = ("log_file string, line_no bigint, url string, client_id string, status_code int, "
                  "failed_at timestamp, recovered_at timestamp")


def first_recoveries(facts: DataFrame, minutes: int) -> DataFrame:
    """Each failure with the first success of its URL within ``minutes`` after it.

    Time is cut into bins of that length, so the success is in the failure's own bin or
    is the first one of the next bin.  A URL requested all the time is thus spread over
    its bins, and counts only once for each instant.
    """
    length = minutes * 60_000_000
    instants = facts.groupBy("url", "ts").agg(F.max(F.col("outcome") == "success").alias("success")).select(
        "url", "ts", F.when(F.col("success"), F.col("ts")).alias("success_at"), F.floor(F.unix_micros("ts") / length).alias("bin")
    )
    later = Window.partitionBy("url", "bin").orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    in_bin = instants.withColumn("same", F.min("success_at").over(later))
    following = instants.groupBy("url", (F.col("bin") - 1).alias("bin")).agg(F.min("success_at").alias("next"))
    found = in_bin.join(following, ["url", "bin"], "left").withColumn("at", F.coalesce("same", "next")).filter(
        F.unix_micros("at") - F.unix_micros("ts") <= length
    )
    failures = facts.filter(F.col("outcome") == "failure")
    return failures.join(found.select("url", "ts", F.col("at").alias("recovered_at")), ["url", "ts"], "left").select(
        *LINE_KEY, "url", "client_id", "status_code", F.col("ts").alias("failed_at"), "recovered_at"
    )


def _emit_settled(outcomes: DataFrame, latest_shipped, root: str, minutes: int) -> None:
    """Append failures whose outcome is certain to ``root``/outcomes, each once.

    A success counts if it is shipped within an hour, so the outcome is certain once a
    line has arrived that was shipped an hour after the last moment for a success.
    Those without recovery are in the part ``lasting=true``, the alert table.
    """
    certain = F.timestamp_seconds(F.unix_seconds("failed_at") + minutes * 60 + LATE_LIMIT_S + 1) < F.lit(latest_shipped)
    settled = outcomes.filter(certain).withColumn("lasting", F.col("recovered_at").isNull())
    emitted = read_or_none(outcomes.sparkSession, f"{root}/outcomes")
    if emitted is not None:
        settled = settled.join(emitted.select(*LINE_KEY), list(LINE_KEY), "left_anti")
    settled.write.mode("append").partitionBy("lasting").parquet(f"{root}/outcomes")


def stream_failure_recovery(spark: SparkSession, source: str, root: str, minutes: int = 60,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Every failed request, with the time its URL was fetched within ``minutes``, or NULL.

    Lines without a time, and those shipped unknown or more than an hour late, don't
    count.  Outcomes are emitted after all waiting files are stored, so the order of
    the files within a run does not matter.  The result covers all lines taken so far,
    outcomes still open included.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        facts = request_facts(parse_log_lines(batch), ("ts", "shipped_at", "client_id", "outcome", "url", "status_code"))
        counted = facts.filter(F.col("url").isNotNull() & on_time()).withColumn("day", utc_day(F.col("ts")))
        append_new_facts(counted, batch_id, f"{root}/facts", "day")

    run_to_end(log_stream(spark, source, files_per_batch), handle, f"{root}/checkpoint")
    facts = read_facts(spark, f"{root}/facts")
    latest = None if facts is None else facts.agg(F.max("shipped_at")).first()[0]
    if latest is None:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    outcomes = cut_lineage(first_recoveries(facts, minutes))
    _emit_settled(outcomes, latest, root, minutes)
    return outcomes
