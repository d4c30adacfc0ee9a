"""Archived log files: ingestion, validation and the whole-history view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.timeparts import utc_day
from loglens.operators.lines import distinct_lines
from loglens.operators.parse import LOG_TABLE_COLUMNS, parse_raw
from loglens.plans.log_store import LOG_TABLE, add_archived_lines
from loglens.sources.archives import archive_lines, archive_status, decode_archives
from loglens.storage import cut_lineage, save_table

ARCHIVE_LINE_COLUMNS = ("path", "line_no", "raw", "level", "client_id", "stage", "ts")
ARCHIVE_QUARANTINE_TABLE = "archive_quarantine"


def parsed_archive_lines(decoded: DataFrame) -> DataFrame:
    """Lines of fully decodable archives, parsed like shipped lines."""
    return parse_raw(archive_lines(decoded))


def ingest_log_archives(spark: SparkSession, log_archive: DataFrame, log_table: str = LOG_TABLE,
                        quarantine_table: str = ARCHIVE_QUARANTINE_TABLE) -> DataFrame:
    """Decode archives by extension and add their lines to the log table.

    Archives that do not decode in full are written to the quarantine table
    with their error.  Archives that the log table already holds are not added
    again, so a rerun adds nothing.  Returns the parsed
    lines of every decodable archive.
    """
    decoded = cut_lineage(decode_archives(log_archive))
    status = archive_status(decoded)
    save_table(status.filter(~F.col("ok")).select("path", "error"), quarantine_table)

    lines = parsed_archive_lines(decoded)
    rows = lines.select(F.col("path").alias("log_file"), *[c for c in LOG_TABLE_COLUMNS if c != "log_file"])
    add_archived_lines(rows, log_table)
    return lines.select(*ARCHIVE_LINE_COLUMNS)


def archive_validation(log_archive: DataFrame) -> DataFrame:
    """Per archive: codec, full decompression, stored size, line count and time range.

    Status rows and line rows of one decoding pass are aggregated together per
    path, so every archive is decompressed once.
    """
    decoded = parse_raw(decode_archives(log_archive))
    status = F.struct("codec", "ok", "n_lines")
    per_path = decoded.groupBy("path").agg(
        F.max(F.when(F.col("line_no").isNull(), status)).alias("s"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    sizes = log_archive.select("path", (F.col("length") == F.octet_length("content")).alias("length_ok"))
    return per_path.join(sizes, "path").select(
        "path", F.col("s.codec").alias("codec"), F.col("s.ok").alias("ok"), "length_ok",
        F.col("s.n_lines").cast("bigint").alias("n_lines"), "first_ts", "last_ts",
    )


def history_daily_counts(live_lines: DataFrame, log_archive: DataFrame) -> DataFrame:
    """Lines per UTC day and level over the live log and every decodable archive.

    Both sources are tagged and unioned, then counted in one aggregation, so
    no join is needed to line the two counts up.
    """
    live = distinct_lines(live_lines.filter(F.col("ts").isNotNull()).select("log_file", "line_no", "ts", "level"))
    archived = parsed_archive_lines(decode_archives(log_archive)).filter(F.col("ts").isNotNull())
    tagged = live.select("ts", "level", F.lit(True).alias("is_live")).unionByName(
        archived.select("ts", "level", F.lit(False).alias("is_live"))
    )
    counts = tagged.withColumn("day", utc_day(F.col("ts"))).groupBy("day", "level").agg(
        F.count(F.when(F.col("is_live"), F.lit(1))).alias("live"),
        F.count(F.when(~F.col("is_live"), F.lit(1))).alias("archived"),
    )
    return counts.withColumn("n", F.col("live") + F.col("archived"))
