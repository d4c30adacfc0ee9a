"""Summaries of the log that are stored once and answer later questions alone.

They are mergeable sketches: those of single hours or days combine into one for any
stretch of time, with the same bound on the error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.timeparts import SECONDS_PER_HOUR, hour_bucket, utc_day
from loglens.plans.requests import request_facts
from loglens.storage import save_table
from loglens.streaming.common import read_or_none

# Size of a quantile summary; ranks are off by about 0.3% at most, and by nothing in a
# group of fewer rows than this.
QUANTILE_SIZE = 1024
# A summary of distinct values keeps up to 2**14 hashes: a standard error of 0.8%.
DISTINCT_SIZE_LOG2 = 14
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def add_latency_hours(spark: SparkSession, lines: DataFrame, root: str, table: str = "latency_hours") -> DataFrame:
    """Summarise the latencies of log files not seen before and return all summaries.

    ``root`` keeps what each run adds, with the names of the log files it read, so no
    file is read twice.  ``table`` has one summary for each hour and kind of endpoint:
    ``hour`` (counted from 1970), ``kind`` and ``summary``.
    """
    stored = read_or_none(spark, root)
    if stored is not None:
        known = stored.select(F.explode("log_files").alias("log_file")).distinct()
        lines = lines.join(known, "log_file", "left_anti")
    facts = request_facts(lines, ("ts", "outcome", "kind", "latency_ms")).filter(
        (F.col("outcome") == "success") & F.col("latency_ms").isNotNull() & F.col("ts").isNotNull()
    )
    facts.groupBy(hour_bucket(F.col("ts")).alias("hour"), "kind").agg(
        F.kll_sketch_agg_bigint("latency_ms", QUANTILE_SIZE).alias("summary"), F.collect_set("log_file").alias("log_files")
    ).write.mode("append").parquet(root)
    merged = spark.read.parquet(root).groupBy("hour", "kind").agg(F.kll_merge_agg_bigint("summary", QUANTILE_SIZE).alias("summary"))
    return save_table(merged, table)


def rolling_latency(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """Percentiles of the ``hours`` ending with each hour, from the summaries alone."""
    stretch = Window.partitionBy("kind").orderBy("hour").rangeBetween(1 - hours, 0)
    merged = summaries.select("hour", "kind", F.kll_merge_agg_bigint("summary", QUANTILE_SIZE).over(stretch).alias("s"))
    return merged.select(
        F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("hour_start"), "kind",
        F.kll_sketch_get_n_bigint("s").alias("count"),
        *[F.kll_sketch_get_quantile_bigint("s", F.lit(q)).cast("int").alias(name) for name, q in QUANTILES.items()],
    )


def save_repo_days(live_lines: DataFrame, archive_lines: DataFrame, table: str = "repo_days") -> DataFrame:
    """One summary of the repositories requested on each UTC day: ``day``, ``repos``."""
    def requested(lines: DataFrame) -> DataFrame:
        # Repeated lines don't matter: a summary counts each repository once.
        return request_facts(lines.withColumn("line_no", F.lit(0)).withColumn("log_file", F.lit("")), ("ts", "api_repo"))

    both = requested(live_lines).unionByName(requested(archive_lines)).filter("ts IS NOT NULL AND api_repo IS NOT NULL")
    days = both.groupBy(utc_day(F.col("ts")).alias("day")).agg(F.theta_sketch_agg("api_repo", DISTINCT_SIZE_LOG2).alias("repos"))
    return save_table(days, table)


def repos_shared_by_days(days: DataFrame) -> DataFrame:
    """For any two days, the estimated repositories of each and those on both."""
    last = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    sized = days.withColumn("n", F.theta_sketch_estimate("repos").cast("double"))
    first = sized.filter(F.col("day") < last).select(
        F.col("day").alias("day_a"), F.col("repos").alias("a"), F.col("n").alias("repos_a"),
        F.explode(F.sequence(F.date_add("day", 1), last)).alias("day_b"),
    )
    second = sized.select(F.col("day").alias("day_b"), F.col("repos").alias("b"), F.col("n").alias("repos_b"))
    return first.join(second, "day_b").select(
        "day_a", "day_b", "repos_a", "repos_b", F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("shared")
    )
