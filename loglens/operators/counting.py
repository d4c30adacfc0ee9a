"""Counting, grouping and top-k operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.lines import LINE_KEY


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows; 0 for empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_lines(df: DataFrame, unique_lines: bool = False, name: str = "n") -> DataFrame:
    """One row with the number of distinct log lines of ``df``."""
    if not unique_lines:
        df = df.select(*LINE_KEY).distinct()
    return count_rows(df, name)


def count_lines_by(df: DataFrame, keys: Sequence[str], unique_lines: bool = False,
                   name: str = "n") -> DataFrame:
    """Lines per key; a NULL key is a group of its own.

    Copies are dropped on (key, line) before the count, so the first shuffle is
    spread by the line key and only per-key partial counts cross the second.
    """
    projected = df.select(*keys, *LINE_KEY)
    if not unique_lines:
        projected = projected.distinct()
    return projected.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def order_by_count(counts: DataFrame, key: str, n: str = "n") -> list[Column]:
    """Count descending, then key ascending in binary order with NULL last."""
    return [F.col(n).desc(), F.col(key).asc_nulls_last()]


def top_k(counts: DataFrame, key: str, k: int, n: str = "n") -> DataFrame:
    """The first ``k`` groups by count; ties do not extend the result."""
    return counts.orderBy(*order_by_count(counts, key, n)).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each group (no gaps).

    The rank filter lets Spark insert a partial per-partition limit before the
    shuffle, so a huge group sends at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)
