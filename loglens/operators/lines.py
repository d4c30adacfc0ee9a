"""Removal of redelivered copies.

A log line is one distinct (log_file, line_no); a redelivered copy is an
identical row.  Removing copies hash-partitions on the line key, which spreads
evenly however skewed clients, keys or repositories are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LINE_KEY = ("log_file", "line_no")


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per log line.

    Copies are identical rows, so after projecting to columns computed from
    the row alone, a plain ``distinct`` keeps one row per line.  It plans as a
    hash aggregate with no buffers (``dropDuplicates`` on the key would keep
    the other columns with ``first``, which falls back to sorting), and it
    aggregates partially, collapsing copies that share a task before the shuffle.
    """
    return df.distinct()
