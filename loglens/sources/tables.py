"""Readers of the inputs in one data folder: Parquet tables, or raw text files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loglens.sources.text import read_log_files, read_watchlist_files

CRAWL_LOG = "crawl_log"
LOG_ARCHIVE = "log_archive"
WATCHLIST_CSV = "watchlist_csv"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(data_dir, name)))


def spread(df: DataFrame) -> DataFrame:
    """Spread a small scan over every core.

    A table stored as a few large row groups is read by a few tasks, which
    would then also run all of the per-line parsing.  When a scan has fewer
    splits than cores, it is repartitioned round-robin so that the cores share the parsing; parsed-field filters stay
    above the exchange because the fields come from a generator.  Larger scans
    already have enough splits and are read as they are, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < cores:
        return df.repartition(cores)
    return df


def _has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    try:
        spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_crawl_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped log lines: log_file, line_no, shipped_at, line.

    A folder without the table is read as raw text: its ``.log`` files, compressed
    ones included.
    """
    if not _has_table(spark, data_dir, CRAWL_LOG):
        return read_log_files(spark, data_dir, names="*.log{,.gz,.bz2}")
    return read_table(spark, data_dir, CRAWL_LOG)


def read_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compressed log files: path, modification_time, length, content."""
    return read_table(spark, data_dir, LOG_ARCHIVE)


def read_watchlist_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist export lines: export_file, row_no, csv_line; from the ``.csv`` files
    of a folder without the table."""
    if not _has_table(spark, data_dir, WATCHLIST_CSV):
        return read_watchlist_files(spark, data_dir, names="*.csv{,.gz,.bz2}")
    return read_table(spark, data_dir, WATCHLIST_CSV)
