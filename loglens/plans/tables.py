"""Loading the inputs into catalog tables.

``loggers`` holds one typed row per log line; ``interesting`` holds the parsed
watchlist rows, which are also kept as gzip-compressed CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.lines import distinct_lines
from loglens.operators.parse import LOG_TABLE_COLUMNS, parse_log_lines, parse_raw
from loglens.plans.log_store import LOG_TABLE, replace_shipped_lines
from loglens.plans.messages import malformed_reason
from loglens.sources.watchlist import WATCHLIST_COLUMNS, parse_watchlist
from loglens.storage import save_table

WATCHLIST_TABLE = "interesting"


def log_table_rows(crawl_log: DataFrame) -> DataFrame:
    """One typed row per distinct (log_file, line_no), blank and junk lines kept.

    Redelivered copies go before parsing, so the shuffle carries raw lines only.
    """
    return parse_log_lines(distinct_lines(crawl_log.select("log_file", "line_no", "line"))).select(*LOG_TABLE_COLUMNS)


def load_log_table(spark: SparkSession, crawl_log: DataFrame, table: str = LOG_TABLE) -> DataFrame:
    """Parse the shipped lines without redelivered copies and return them.

    They replace the shipped lines of the log table; its archived lines stay.
    """
    rows = log_table_rows(crawl_log)
    replace_shipped_lines(rows, table)
    return rows


def write_compressed_csv(df: DataFrame, path: str) -> None:
    """Write rows as gzip-compressed CSV files, each with one header: its first line.

    So every file is a CSV table of its own for any reader, and no reader that knows
    about headers takes one for a row.  Text is written untrimmed; an empty string is written quoted ("") and a
    NULL as an empty field, so ``read_compressed_csv`` tells them apart.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("compression", "gzip")
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Null marker for reading back: an unquoted empty field turns into it (and so
# into NULL) while a quoted empty field stays the empty string.
_NULL_MARKER = "\u0000"


def read_compressed_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", _NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )


def load_watchlist_table(spark: SparkSession, watchlist_csv: DataFrame, csv_path: str,
                         table: str = WATCHLIST_TABLE) -> DataFrame:
    """Parse the exports, keep them as compressed CSV and as table ``interesting``."""
    rows = parse_watchlist(watchlist_csv)
    write_compressed_csv(rows, csv_path)
    stored = read_compressed_csv(spark, csv_path, ["export_file", "row_no", *WATCHLIST_COLUMNS])
    typed = stored.withColumn("row_no", F.col("row_no").cast("bigint"))
    return save_table(typed, table)


QUARANTINE_TABLE = "quarantine"


def quarantine_and_load(spark: SparkSession, lines: DataFrame, quarantine_table: str = QUARANTINE_TABLE,
                        log_table: str = LOG_TABLE) -> DataFrame:
    """Split lines by the envelope checks: malformed lines go to the quarantine
    table with their reason, well-formed ones become the shipped lines of the log table.

    Copies go before parsing, so the shuffle carries raw lines only.  Both writes
    parse the input, which costs less than storing the whole parsed log in between.
    """
    checked = malformed_reason(parse_raw(distinct_lines(lines.select("log_file", "line_no", "raw"))))
    bad = checked.filter(F.col("reason").isNotNull()).select("log_file", "line_no", "raw", "reason")
    good = checked.filter(F.col("reason").isNull()).select(*LOG_TABLE_COLUMNS)
    replace_shipped_lines(good, log_table)
    save_table(bad, quarantine_table)
    return bad
