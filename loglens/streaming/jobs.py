"""Streaming jobs over the shipped crawler log.

Every job reads ``crawl_log`` as a file stream and keeps its state below one
folder (``root``): Spark's checkpoint, a facts store of the lines already
taken (which removes redelivered copies exactly, across batches and restarts)
and, where the result is an aggregate, versioned mergeable state.  Running a
job again resumes after the last committed batch; a batch replayed after a
crash replaces what it wrote before.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.envelope import parse_timestamp, repo_name_part
from loglens.functions.text import field, strip_one_cr, tokenize
from loglens.functions.timeparts import hour_start, utc_day
from loglens.operators.joins import join_checked
from loglens.operators.parse import LOG_TABLE_COLUMNS, parse_log_lines, parse_raw
from loglens.plans.log_store import LOG_TABLE, SHIPPED, own_load, publish, write_part
from loglens.plans.requests import request_facts
from loglens.storage import cut_lineage
from loglens.streaming.common import (
    FILES_PER_BATCH, append_new_facts, log_stream, read_facts, read_latest, read_or_none, run_to_end, write_version,
)

INGEST_COLUMNS = (
    "log_file", "line_no", "raw", "level", "client_id", "stage", "msg", "ts", "access_key", "api_repo",
    "repo_mention",
)
LATE_LIMIT_S = 3600


def _arrival_day(ts: Column | None = None) -> Column:
    """Day of shipping, or else of the line time."""
    return F.coalesce(utc_day(F.col("shipped_at")), utc_day(F.col("ts") if ts is None else ts))


def _typed(lines: DataFrame) -> DataFrame:
    return parse_raw(lines).select(*LOG_TABLE_COLUMNS, "day")


def on_time():
    """Line time known, shipped and shipped at most an hour after it (the
    time is referenced once; a NULL on either side is not on time)."""
    delay = F.unix_micros(F.col("shipped_at")) - F.unix_micros(F.col("ts"))
    return F.coalesce(delay <= LATE_LIMIT_S * 1_000_000, F.lit(False))


# ---------------------------------------------------------------- ingest

def stream_log_ingest(
    spark: SparkSession, source: str, root: str, files_per_batch: int = FILES_PER_BATCH, table: str = LOG_TABLE
) -> DataFrame:
    """Append each shipped line once to the log table, one part for every batch.

    The stream begins a load of its own, which takes the place of the shipped lines
    loaded before.  Late lines and lines without a shipping time are kept.  Lines travel
    as plain text until their copies are removed and are parsed then.
    """
    taken = f"{root}/table"
    load = own_load(spark, hashlib.sha1(root.encode()).hexdigest()[:16], table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("log_file", "line_no", "shipped_at", strip_one_cr(F.col("line")).alias("raw"))
        ts = parse_timestamp(field(tokenize(F.col("raw")), 1))
        rows = lines.select("log_file", "line_no", "raw", _arrival_day(ts).alias("day"))
        new = append_new_facts(rows, batch_id, taken, "day", _typed)
        write_part(new, SHIPPED, load, str(batch_id), table)
        publish(batch.sparkSession, table)

    run_to_end(log_stream(spark, source, files_per_batch), handle, f"{root}/checkpoint")
    return read_facts(spark, taken).select(*INGEST_COLUMNS)


# ---------------------------------------------------------------- event-time windows

def _windowed_counts(facts: DataFrame, minutes: int, keys: list[str]) -> DataFrame:
    counts = facts.groupBy("window_start", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.max("shipped_at").alias("last_shipped")
    )
    return counts.withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES"))


def _emit_final_windows(counts: DataFrame, root: str, keys: list[str], having: Column) -> None:
    """Append the windows that can no longer change to ``root``/emitted, each once.

    Lines count only when shipped within the hour, so a window is final when a line
    shipped more than an hour after its end has been taken.  This runs when all waiting
    files are stored, so their order does not matter; windows emitted by an earlier run
    are left out, whatever their time.
    """
    latest = counts.agg(F.max(F.unix_micros("last_shipped"))).first()[0]
    if latest is None:
        return
    closed = F.unix_micros("window_end") <= latest - LATE_LIMIT_S * 1_000_000
    final = counts.filter(closed & having).drop("last_shipped")
    emitted = read_or_none(counts.sparkSession, f"{root}/emitted")
    if emitted is not None:
        same = [final[k].eqNullSafe(emitted[k]) for k in ("window_start", *keys)]
        final = final.join(emitted, same, "left_anti")
    final.write.mode("append").parquet(f"{root}/emitted")


def _windowed_stream(spark: SparkSession, source: str, root: str, minutes: int, keys: list[str],
                     select_facts, files_per_batch: int, having: Column | None = None) -> DataFrame:
    """Run a windowed count stream; returns the counts over every line taken,
    windows that are still open included."""
    having = F.lit(True) if having is None else having

    def handle(batch: DataFrame, batch_id: int) -> None:
        facts = select_facts(batch).withColumn(
            "window_start", F.window("ts", f"{minutes} minutes").start
        ).withColumn("day", utc_day(F.col("ts")))
        append_new_facts(facts, batch_id, f"{root}/facts", "day")

    run_to_end(log_stream(spark, source, files_per_batch), handle, f"{root}/checkpoint")
    facts = read_facts(spark, f"{root}/facts")
    if facts is None:
        key_cols = ", ".join(f"{k} string" for k in keys)
        return spark.createDataFrame([], f"window_start timestamp, {key_cols}, n bigint, window_end timestamp")
    counts = cut_lineage(_windowed_counts(facts, minutes, keys))
    _emit_final_windows(counts, root, keys, having)
    return counts.filter(having)


def stream_level_windows(
    spark: SparkSession, source: str, root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Ten-minute event-time counts per level; lines shipped over an hour late dropped."""

    def select_facts(batch: DataFrame) -> DataFrame:
        return parse_log_lines(batch).filter(on_time()).select("log_file", "line_no", "ts", "shipped_at", "level")

    out = _windowed_stream(spark, source, root, 10, ["level"], select_facts, files_per_batch)
    return out.select("window_start", "window_end", "level", "n")


def stream_failure_alerts(
    spark: SparkSession, source: str, root: str, k: int = 5, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Clients with at least ``k`` failed requests in a five-minute window."""

    def select_facts(batch: DataFrame) -> DataFrame:
        facts = request_facts(parse_log_lines(batch), ("ts", "client_id", "outcome", "shipped_at"))
        return facts.filter((F.col("outcome") == "failure") & on_time()).select(
            "log_file", "line_no", "ts", "shipped_at", "client_id"
        )

    out = _windowed_stream(
        spark, source, root, 5, ["client_id"], select_facts, files_per_batch, having=F.col("n") >= k
    )
    return out.select("window_start", "window_end", "client_id", F.col("n").alias("failures"))


# ---------------------------------------------------------------- keyed state

def stream_key_exhaustion(
    spark: SparkSession, source: str, root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Per access key, its first failure with zero remaining quota (by ts,
    log_file, line_no).  The per-key minimum is merged into versioned state
    after each batch; late lines are kept."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        facts = request_facts(parse_log_lines(batch), ("ts", "client_id", "outcome", "access_key", "remaining"))
        fails = facts.filter(
            (F.col("outcome") == "failure") & F.col("access_key").isNotNull()
            & (F.col("remaining") == 0) & F.col("ts").isNotNull()
        ).select("log_file", "line_no", "ts", "access_key", "client_id").withColumn("day", utc_day(F.col("ts")))
        new = append_new_facts(fails, batch_id, f"{root}/facts", "day")
        first = new.groupBy("access_key").agg(F.min(F.struct("ts", "log_file", "line_no", "client_id")).alias("f"))
        old = read_latest(spark, f"{root}/state", before=batch_id)
        merged = first if old is None else old.unionByName(first).groupBy("access_key").agg(F.min("f").alias("f"))
        write_version(merged, f"{root}/state", batch_id)
        new.unpersist()

    run_to_end(log_stream(spark, source, files_per_batch), handle, f"{root}/checkpoint")
    state = read_latest(spark, f"{root}/state")
    if state is None:
        return spark.createDataFrame(
            [], "access_key string, first_zero_ts timestamp, client_id string, log_file string, line_no bigint"
        )
    return state.select(
        "access_key", F.col("f.ts").alias("first_zero_ts"), F.col("f.client_id").alias("client_id"),
        F.col("f.log_file").alias("log_file"), F.col("f.line_no").alias("line_no"),
    )


def stream_watchlist_monitor(
    spark: SparkSession, source: str, root: str, watchlist_names, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Hourly failed calls per watched repository name.

    Every failed call is stored; ``watchlist_names`` gives the current distinct
    names when the result is read, so a name added later brings its earlier
    failures without restarting.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        fails = request_facts(parse_log_lines(batch), ("ts", "outcome", "api_repo")).filter(
            (F.col("outcome") == "failure") & F.col("ts").isNotNull() & F.col("api_repo").isNotNull()
        )
        named = fails.select(
            "log_file", "line_no", repo_name_part(F.col("api_repo")).alias("name"),
            hour_start(F.col("ts")).alias("hour_start"), utc_day(F.col("ts")).alias("day"),
        )
        append_new_facts(named, batch_id, f"{root}/failures", "day").unpersist()

    run_to_end(log_stream(spark, source, files_per_batch), handle, f"{root}/checkpoint-failures")
    facts = read_facts(spark, f"{root}/failures")
    if facts is None:
        return spark.createDataFrame([], "hour_start timestamp, name string, failures bigint")
    counts = facts.groupBy("hour_start", "name").agg(F.count(F.lit(1)).alias("failures"))
    return join_checked(counts, watchlist_names(), "name", "left_semi").select("hour_start", "name", "failures")
