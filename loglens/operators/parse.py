"""Parsing of shipped log lines into the typed log table.

``parse_log_lines`` is a narrow projection: one output row per input row, no
shuffle.  Redelivered copies are identical rows, so parsing before removing
them is safe, and queries remove copies only after filtering and projecting,
which keeps the deduplicating shuffle small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import envelope
from loglens.functions.text import after_first, field, strip_one_cr, tokenize

# Columns of the typed log table, in order.
LOG_TABLE_COLUMNS = (
    "log_file", "line_no", "raw", "n_fields", "level", "ts_text", "client_id",
    "stage", "msg", "ts", "access_key", "api_repo", "repo_mention",
)


def parse_log_lines(crawl_log: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed envelope to every shipped line.

    Output keeps every input column but ``line_col`` and adds: raw (text without
    one trailing carriage return) and the columns of ``parse_raw``.  Catalyst
    prunes the columns a query does not use.
    """
    keep = [c for c in crawl_log.columns if c != line_col]
    return parse_raw(crawl_log.select(*keep, strip_one_cr(F.col(line_col)).alias("raw")))


def parse_raw(df: DataFrame) -> DataFrame:
    """Parse the line text in column ``raw``.

    Adds fields and n_fields (standard tokenization), level, ts_text,
    client_id, stage, msg (fields 0-4, NULL when missing), ts (UTC instant),
    access_key, api_repo, repo_mention, and message (the text after the first
    '.rb: ').
    """
    # The fields come out of a one-row generator: filters on them cannot be
    # pushed below it, so each line is tokenized once instead of once per
    # filter that reads a field.
    tok = df.select("*", F.inline(F.array(F.struct(tokenize(F.col("raw")).alias("fields")))))
    named = tok.select(
        "*",
        F.size("fields").alias("n_fields"),
        field(F.col("fields"), 0).alias("level"),
        field(F.col("fields"), 1).alias("ts_text"),
        field(F.col("fields"), 2).alias("client_id"),
        field(F.col("fields"), 3).alias("stage"),
        field(F.col("fields"), 4).alias("msg"),
        envelope.access_key(F.col("fields")).alias("access_key"),
        after_first(F.col("raw"), ".rb: ").alias("message"),
    )
    return named.select(
        "*",
        envelope.parse_timestamp(F.col("ts_text")).alias("ts"),
        envelope.api_repo(F.col("stage"), F.col("msg")).alias("api_repo"),
        envelope.repo_mention(F.col("stage"), F.col("msg")).alias("repo_mention"),
    )


def log_table(lines: DataFrame) -> DataFrame:
    """The typed log table columns of parsed lines."""
    return lines.select(*LOG_TABLE_COLUMNS)
