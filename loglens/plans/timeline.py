"""Volume over time: hourly and daily counts, trends, anomalies and rollups.

All calendar parts are UTC and computed from epoch arithmetic, so results do
not depend on the session time zone.  Ranges of hours or days are generated
from the data's own first and last instant; they grow with the time span of
the log, not with its volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.envelope import LEVELS, STAGES
from loglens.functions.timeparts import (
    SECONDS_PER_HOUR, hour_bucket, hour_start, seconds_between, utc_day, utc_hour_of_day,
)
from loglens.operators.lines import distinct_lines
from loglens.operators.sequences import sessionize
from loglens.storage import cut_lineage


def _timed(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("ts").isNotNull())


def hourly_timeline(lines: DataFrame) -> DataFrame:
    """Lines per UTC clock hour and level (field 0 as written)."""
    hourly = _timed(lines).select(hour_start(F.col("ts")).alias("hour_start"), "level", "log_file", "line_no")
    return distinct_lines(hourly).groupBy("hour_start", "level").agg(F.count(F.lit(1)).alias("n"))


def daily_level_trend(lines: DataFrame) -> DataFrame:
    """Lines per UTC day and level, every day in range and all four levels,
    with the previous day's count and the change."""
    picked = _timed(lines).filter(F.col("level").isin(*LEVELS)).select(
        utc_day(F.col("ts")).alias("day"), "level", "log_file", "line_no"
    )
    counts = distinct_lines(picked).groupBy("day", "level").agg(F.count(F.lit(1)).alias("n"))
    days = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    grid = days.select("day", F.explode(F.array(*[F.lit(v) for v in LEVELS])).alias("level"))
    full = grid.join(counts, ["day", "level"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("level").orderBy("day")
    prev = F.lag("n").over(w)
    return full.select("day", "level", "n", prev.alias("prev_n")).withColumn(
        "delta", F.col("n") - F.col("prev_n")
    )


def hour_stage_pivot(lines: DataFrame) -> DataFrame:
    """24 rows, one per UTC hour of day, with a line count per stage."""
    picked = _timed(lines).filter(F.col("stage").isin(*STAGES)).select(
        utc_hour_of_day(F.col("ts")).alias("hour"), "stage", "log_file", "line_no"
    )
    pivot = distinct_lines(picked).groupBy("hour").pivot("stage", list(STAGES)).agg(F.count(F.lit(1)))
    hours = lines.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    out = hours.join(pivot, "hour", "left")
    return out.select("hour", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in STAGES])


def _hour_counts(lines: DataFrame, keys: list[str]) -> DataFrame:
    picked = _timed(lines).select(*keys, hour_bucket(F.col("ts")).alias("bucket"), "log_file", "line_no")
    return distinct_lines(picked).groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("y"))


def client_hours(lines: DataFrame) -> DataFrame:
    """Lines per client and UTC hour; the hour of lines without a time is NULL."""
    picked = lines.select("client_id", hour_bucket(F.col("ts")).alias("bucket"), "log_file", "line_no")
    return distinct_lines(picked).groupBy("client_id", "bucket").agg(F.count(F.lit(1)).alias("y"))


def hourly_volume_trend(lines: DataFrame) -> DataFrame:
    """Per client, least-squares line y = intercept + slope x over hourly volume.

    Buckets run over every UTC hour from the first to the last line time, with
    zeros.  Zero buckets add nothing to the sums, so only the sums of y and x*y
    over occupied buckets are aggregated and the sums over x come in closed
    form: no zero rows are materialized.
    """
    # One small row per client and hour, read for the span and for the sums.  The
    # span covers every timed line, with or without a client; a client without any
    # timed line has a NULL bucket and sums of zero.
    hours = cut_lineage(client_hours(lines))
    span = hours.agg(F.min("bucket").alias("b0"), F.max("bucket").alias("b1"))
    bounds = span.select(F.struct("b0", (F.col("b1") - F.col("b0") + 1).alias("nb"))).scalar()
    b0, n_buckets = bounds.getField("b0"), bounds.getField("nb")
    timed = F.col("bucket").isNotNull()
    full = hours.filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.coalesce(F.sum(F.when(timed, F.col("y"))), F.lit(0)).cast("double").alias("sy"),
        F.coalesce(F.sum((F.col("bucket") - b0) * F.col("y")), F.lit(0)).cast("double").alias("sxy"),
    )
    b = n_buckets.cast("double")
    sx = b * (b - 1) / 2
    sxx = (b - 1) * b * (2 * b - 1) / 6
    denom = b * sxx - sx * sx
    slope = F.when(b <= 1, F.lit(0.0)).otherwise((b * F.col("sxy") - sx * F.col("sy")) / denom)
    return full.select(
        "client_id",
        slope.alias("slope"),
        ((F.col("sy") - slope * sx) / b).alias("intercept"),
        (F.col("sy") / b).alias("mean_per_hour"),
    )


def volume_anomalies(lines: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """UTC hours whose line count departs from the usual count at that hour of
    day by more than ``z_limit`` population standard deviations."""
    counts = _hour_counts(lines, [])
    buckets = counts.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("bucket")
    )
    full = buckets.join(counts, "bucket", "left").select(
        "bucket", F.coalesce("y", F.lit(0)).cast("bigint").alias("n")
    ).withColumn("hod", F.pmod(F.col("bucket"), 24))
    w = Window.partitionBy("hod")
    stats = full.select(
        "bucket", "n",
        F.avg("n").over(w).alias("mean"),
        F.stddev_pop("n").over(w).alias("std"),
    )
    z = (F.col("n") - F.col("mean")) / F.col("std")
    return stats.filter((F.col("std") > 0) & (F.abs(F.col("n") - F.col("mean")) > z_limit * F.col("std"))).select(
        F.timestamp_seconds(F.col("bucket") * SECONDS_PER_HOUR).alias("hour_start"),
        "n", "mean", "std", z.alias("z"),
    )


def level_stage_rollup(lines: DataFrame) -> DataFrame:
    """Lines per (level, stage) with level, stage and grand subtotals (a cube)."""
    u = distinct_lines(lines.select("level", "stage", "log_file", "line_no"))
    cube = u.cube("level", "stage").agg(
        F.count(F.lit(1)).alias("n"),
        F.grouping("level").alias("gl"),
        F.grouping("stage").alias("gs"),
    )
    return cube.select(
        "level", "stage",
        (F.col("gl") == 1).alias("level_all"),
        (F.col("gs") == 1).alias("stage_all"),
        "n",
    )


def client_last_status(lines: DataFrame) -> DataFrame:
    """Latest line of each client by (ts, log_file, line_no)."""
    picked = lines.filter(F.col("client_id").isNotNull() & F.col("ts").isNotNull())
    latest = picked.groupBy("client_id").agg(
        F.max(F.struct("ts", "log_file", "line_no", "level", "stage")).alias("m")
    )
    return latest.select(
        "client_id",
        F.col("m.ts").alias("last_ts"),
        F.col("m.level").alias("level"),
        F.col("m.stage").alias("stage"),
        F.col("m.log_file").alias("log_file"),
        F.col("m.line_no").alias("line_no"),
    )


def log_file_stats(lines: DataFrame) -> DataFrame:
    """Per log file: lines, redelivered copies, time range, lines without a
    shipping time and the largest shipping delay.

    Copies are identical rows, so line-level facts are taken from the
    deduplicated lines and joined with the raw row count per file.
    """
    rows = lines.groupBy("log_file").agg(F.count(F.lit(1)).alias("rows"))
    u = distinct_lines(lines.select("log_file", "line_no", "ts", "shipped_at"))
    per_file = u.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.when(F.col("shipped_at").isNull(), F.lit(1))).alias("unshipped"),
        F.max(seconds_between(F.col("shipped_at"), F.col("ts"))).alias("max_delay_s"),
    )
    return per_file.join(rows, "log_file").select(
        "log_file", "lines", (F.col("rows") - F.col("lines")).alias("copies"),
        "first_ts", "last_ts", "unshipped", "max_delay_s",
    )


def shipping_delay_stats(lines: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per UTC day of the line time: lines, unshipped, late lines and delays."""
    u = distinct_lines(_timed(lines).select("log_file", "line_no", "ts", "shipped_at"))
    delay = seconds_between(F.col("shipped_at"), F.col("ts"))
    return u.withColumn("day", utc_day(F.col("ts"))).withColumn("delay", delay).groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("shipped_at").isNull(), F.lit(1))).alias("unshipped"),
        F.count(F.when(F.col("delay") > late_after_s, F.lit(1))).alias("late"),
        F.max("delay").alias("max_delay_s"),
        F.avg("delay").alias("mean_delay_s"),
    )


def client_sessions(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each client's activity split at silences longer than ``gap_seconds``."""
    u = distinct_lines(
        lines.filter(F.col("ts").isNotNull() & F.col("client_id").isNotNull()).select(
            "client_id", "ts", "log_file", "line_no"
        )
    )
    return sessionize(u, "client_id", "ts", gap_seconds)
