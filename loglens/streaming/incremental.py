"""Tables kept current as new log lines arrive in batches.

New lines are taken once through the facts store of ``streaming.common``;
their contribution is aggregated and merged into versioned state with
operations that are associative and commutative (sums, minima, maxima), so
the state after any split of the input into batches equals the state computed
over all lines at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.timeparts import utc_day
from loglens.operators.parse import parse_log_lines
from loglens.plans.questions import question_tags, report_from_counts, tag_counts
from loglens.storage import save_table
from loglens.streaming.common import (
    FILES_PER_BATCH, append_new_facts, log_stream, read_latest, run_to_end, write_version,
)

REPORT_SCHEMA = "report string, rank int, key string, n bigint"


def _arrival_day():
    return F.coalesce(utc_day(F.col("shipped_at")), utc_day(F.col("ts")))


def log_report_incremental(
    spark: SparkSession, source: str, root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """The eight-question log report, rewritten after every batch.

    State is the table of (report, key, n) counts; each batch adds the counts
    of its new lines and the report is ranked from the merged counts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = question_tags(parse_log_lines(batch)).select("log_file", "line_no", "tags", _arrival_day().alias("day"))
        new = append_new_facts(tagged, batch_id, f"{root}/facts", "day")
        delta = tag_counts(new)
        old = read_latest(spark, f"{root}/counts", before=batch_id)
        merged = delta if old is None else old.unionByName(delta).groupBy("report", "key").agg(
            F.sum("n").cast("bigint").alias("n")
        )
        write_version(merged, f"{root}/counts", batch_id)
        counts = read_latest(spark, f"{root}/counts")
        write_version(report_from_counts(counts), f"{root}/report", batch_id)
        new.unpersist()

    run_to_end(log_stream(spark, source, files_per_batch), handle, f"{root}/checkpoint")
    report = read_latest(spark, f"{root}/report")
    if report is None:
        empty = spark.createDataFrame([], "report string, key string, n bigint")
        return report_from_counts(empty)
    return report


REPO_STATUS_TABLE = "repo_status"


def repo_last_seen_merge(
    spark: SparkSession, source: str, root: str, table: str = REPO_STATUS_TABLE, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Per repository: lines, first and last time seen and the client of its
    latest line, merged batch by batch into ``table``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = parse_log_lines(batch)
        repo = F.coalesce(F.col("api_repo"), F.col("repo_mention"))
        rows = lines.filter(repo.isNotNull()).select(
            "log_file", "line_no", repo.alias("repo"), "ts", "client_id", _arrival_day().alias("day")
        )
        new = append_new_facts(rows, batch_id, f"{root}/facts", "day")
        last = F.when(F.col("ts").isNotNull(), F.struct("ts", "log_file", "line_no", "client_id"))
        delta = new.groupBy("repo").agg(
            F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
            F.max(last).alias("last"),
        )
        old = read_latest(spark, f"{root}/state", before=batch_id)
        merged = delta if old is None else old.unionByName(delta).groupBy("repo").agg(
            F.sum("lines").cast("bigint").alias("lines"), F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"), F.max("last").alias("last"),
        )
        write_version(merged, f"{root}/state", batch_id)
        new.unpersist()

    run_to_end(log_stream(spark, source, files_per_batch), handle, f"{root}/checkpoint")
    state = read_latest(spark, f"{root}/state")
    if state is None:
        return spark.createDataFrame(
            [], "repo string, lines bigint, first_seen timestamp, last_seen timestamp, last_client string"
        )
    status = state.select("repo", "lines", "first_seen", "last_seen", F.col("last.client_id").alias("last_client"))
    return save_table(status, table)
