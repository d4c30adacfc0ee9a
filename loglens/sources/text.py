"""Reading and writing raw text files (plain, gzip or bzip2) as numbered lines.

Spark's text source gives one row per line, splits large uncompressed files
into blocks read by different tasks, and decompresses ``.gz`` and ``.bz2``
files by extension.  A line ends at a newline and nowhere else.  Line numbers
within a file are rebuilt without moving the
lines: each block numbers its own lines in read order, and the lines of the
earlier blocks of the same file are added as an offset taken from a small
table of per-block counts (one row per block, summed per file with a window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _read_text(spark: SparkSession, path: str, names: str | None) -> DataFrame:
    """Lines of every file below ``path``, folders within it included."""
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
    if names:
        reader = reader.option("pathGlobFilter", names)
    return reader.text(path)


def read_text_lines(spark: SparkSession, path: str, file_col: str = "log_file", number_col: str = "line_no",
                    text_col: str = "line", names: str | None = None) -> DataFrame:
    """Rows (file, 1-based line number, text) of every text file under ``path``
    whose name fits the glob ``names``."""
    raw = _read_text(spark, path, names).select(
        F.col("_metadata.file_path").alias(file_col),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias(text_col),
    )
    in_block = Window.partitionBy(file_col, "block").orderBy("seq")
    numbered = raw.withColumn("local", F.row_number().over(in_block))
    sizes = numbered.groupBy(file_col, "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(file_col).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))).select(
        file_col, "block", "offset"
    )
    return numbered.join(offsets, [file_col, "block"]).select(
        file_col, (F.col("offset") + F.col("local")).cast("bigint").alias(number_col), text_col
    )


def read_log_files(spark: SparkSession, path: str, names: str | None = None, numbered: bool = True) -> DataFrame:
    """Crawler log text files as rows shaped like the shipped log table
    (log_file, line_no, shipped_at NULL, line).

    With ``numbered=False`` line_no only tells lines apart, which saves a shuffle of
    the log where no question depends on their order.
    """
    if numbered:
        lines = read_text_lines(spark, path, names=names)
    else:
        lines = _read_text(spark, path, names).select(
            F.col("_metadata.file_path").alias("log_file"),
            F.monotonically_increasing_id().alias("line_no"),
            F.col("value").alias("line"),
        )
    return lines.select("log_file", "line_no", F.lit(None).cast("timestamp").alias("shipped_at"), "line")


def read_watchlist_files(spark: SparkSession, path: str, names: str | None = None) -> DataFrame:
    """Watchlist CSV export files as rows (export_file, row_no, csv_line)."""
    return read_text_lines(spark, path, "export_file", "row_no", "csv_line", names)


def write_text_files(lines: DataFrame, path: str, file_col: str, number_col: str, text_col: str,
                     compression: str = "gzip") -> None:
    """Write one text file per value of ``file_col``, in the order of ``number_col``.

    Each file gets its own folder ``<file_col>=<value>`` below ``path``.  Files that
    an earlier run wrote for the same values are replaced, others stay.
    """
    # A name that cannot be NULL keeps the writer from sorting the lines anew.
    name = F.coalesce(F.col(file_col), F.lit("")).alias(file_col)
    (
        lines.select(name, number_col, text_col)
        .repartition(file_col)
        .sortWithinPartitions(file_col, number_col)
        .select(file_col, text_col)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("compression", compression).option("lineSep", "\n")
        .partitionBy(file_col).text(path)
    )
