"""Labelled report tables that answer several questions in one run.

Each report has rows (report, rank, key, n): a count gives rank 1 and a NULL
key, a ranking one row per returned group in order.  A part that fails does not
lose the others: it is logged and leaves one row without rank and count whose key
says why.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.counting import count_rows, top_k
from loglens.operators.lines import distinct_lines
from loglens.operators.parse import parse_log_lines
from loglens.plans import questions as q
from loglens.sources.text import read_log_files, read_watchlist_files
from loglens.sources.watchlist import parse_watchlist
from loglens.storage import cut_lineage, save_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = "report string, rank int, key string, n bigint"

# Parts: (report name, key column or None for a plain count, builder).
Part = tuple[str, "str | None", Callable[[], DataFrame]]


def labelled(report: str, result: DataFrame, key: str | None) -> DataFrame:
    """One part's result in the report layout."""
    if key is None:
        return result.select(
            F.lit(report).alias("report"),
            F.lit(1).alias("rank"),
            F.lit(None).cast("string").alias("key"),
            F.col("n").cast("bigint").alias("n"),
        )
    # A ranking holds at most k rows here, so one ordered window is tiny.
    w = Window.orderBy(F.col("n").desc(), F.col(key).asc_nulls_last())
    return result.select(
        F.lit(report).alias("report"),
        F.row_number().over(w).alias("rank"),
        F.col(key).cast("string").alias("key"),
        F.col("n").cast("bigint").alias("n"),
    )


def collect_parts(spark: SparkSession, parts: Sequence[Part]) -> tuple[DataFrame, dict[str, str]]:
    """Run each part on its own and gather the rows of those that succeed.

    Every part returns a handful of rows (a count or a top-k), so they are
    brought together on the driver.  Returns the report and the failures.
    """
    rows, failures = [], {}
    for report, key, build in parts:
        try:
            rows.extend(labelled(report, build(), key).collect())
        except Exception as exc:  # one failing question must not lose the others
            log.warning("report part %s failed: %s", report, exc)
            failures[report] = f"{type(exc).__name__}: {exc}"
    return spark.createDataFrame(rows, REPORT_SCHEMA), failures


def write_report(report: DataFrame, table: str) -> DataFrame:
    """Replace catalog table ``table`` with the report and read it back."""
    return save_table(report, table)


def log_parts(lines: DataFrame) -> list[Part]:
    """The eight log questions, each reading ``lines`` by itself."""
    return [
        ("line_count", None, lambda: q.line_count(lines)),
        ("warning_count", None, lambda: q.warning_count(lines)),
        ("root_request_count", None, lambda: q.root_request_count(lines)),
        ("top_clients", "client_id", lambda: q.top_clients(lines)),
        ("top_failing_clients", "client_id", lambda: q.top_failing_clients(lines)),
        ("top_hours", "hour", lambda: q.top_hours(lines)),
        ("top_url_repos", "url_slug", lambda: q.top_url_repos(lines)),
        ("top_failing_keys", "access_key", lambda: q.top_failing_keys(lines)),
    ]


def watchlist_parts(lines: DataFrame, watchlist: DataFrame) -> list[Part]:
    """The three watchlist questions, each reading ``lines`` by itself."""
    return [
        ("watchlist_count", None, lambda: q.watchlist_count(watchlist)),
        ("watchlist_match_count", None, lambda: q.watchlist_match_count(lines, watchlist)),
        ("top_failing_watchlist_names", "name", lambda: q.top_failing_watchlist_names(lines, watchlist)),
    ]


def documented_parts(lines: DataFrame, watchlist: DataFrame) -> list[Part]:
    """The four questions as worded, each reading ``lines`` by itself."""
    return [
        ("distinct_repo_count", None, lambda: q.distinct_repo_count(lines)),
        ("top_active_repos", "repo_mention", lambda: q.top_active_repos(lines)),
        ("watchlist_record_count", None, lambda: q.watchlist_record_count(lines, watchlist)),
        ("top_failing_watchlist_repos", "api_repo", lambda: q.top_failing_watchlist_repos(lines, watchlist)),
    ]


def _counted(counts: DataFrame, report: str, key: str = "key") -> DataFrame:
    return counts.filter(F.col("report") == report).select(F.col("key").alias(key), "n")


def log_parts_from_counts(counts: DataFrame) -> list[Part]:
    """The eight log questions answered from counts (report, key, n)."""
    plain = [(name, None, lambda name=name: q.total(_counted(counts, name))) for name in q.COUNT_QUESTIONS]
    ranked = [
        (name, "key", lambda name=name, k=k: top_k(_counted(counts, name), "key", k))
        for name, k in q.RANKED_QUESTIONS.items()
    ]
    return plain + ranked


def watchlist_parts_from_counts(counts: DataFrame, watchlist: DataFrame) -> list[Part]:
    matches, failures = (_counted(counts, name) for name in ("watchlist_match_count", "top_failing_watchlist_names"))
    return [
        ("watchlist_count", None, lambda: q.watchlist_count(watchlist)),
        ("watchlist_match_count", None, lambda: q.total(q.pairs_per_name(matches, watchlist))),
        ("top_failing_watchlist_names", "name", lambda: top_k(q.pairs_per_name(failures, watchlist), "name", 3)),
    ]


def documented_parts_from_counts(counts: DataFrame, watchlist: DataFrame) -> list[Part]:
    named = _counted(counts, "watchlist_record_count", "name")
    failures = _counted(counts, "top_failing_watchlist_repos", "api_repo")
    return [
        ("distinct_repo_count", None, lambda: count_rows(_counted(counts, "distinct_repo_count"))),
        ("top_active_repos", "key", lambda: top_k(_counted(counts, "top_active_repos"), "key", 1)),
        ("watchlist_record_count", None,
         lambda: q.total(named.join(q.watched_names(watchlist), "name", "left_semi"))),
        ("top_failing_watchlist_repos", "api_repo", lambda: top_k(q.on_watchlist(failures, watchlist), "api_repo", 3)),
    ]


def run_report(lines: DataFrame, rules: list[tuple], from_counts: Callable[[DataFrame], list[Part]],
               one_by_one: list[Part], table: str | None, copies: bool = True) -> DataFrame:
    """Answer several questions from one pass over the log.

    Every line is tagged with the (question, key) groups it counts towards; copies
    are removed on the narrow (line, tags) rows, all groups are counted by one
    aggregation and the answers come from these counts.  ``copies=False`` says that
    no line is there twice.  Should that shared pass fail, each question reads the log by itself, so that a failing one does not
    lose the others.
    """
    spark = lines.sparkSession
    try:
        tagged = q.question_tags(lines, rules).select("log_file", "line_no", "tags")
        if copies:
            tagged = distinct_lines(tagged)
        parts = from_counts(cut_lineage(q.tag_counts(tagged)))
    except Exception as exc:
        log.warning("one pass for all questions failed, answering them one by one: %s", exc)
        parts = one_by_one
    report, failures = collect_parts(spark, parts)
    if failures:
        missing = [(name, None, f"failed: {reason}", None) for name, reason in failures.items()]
        report = report.unionByName(spark.createDataFrame(missing, REPORT_SCHEMA))
    return report if table is None else write_report(report, table)


def run_log_report(spark: SparkSession, lines: DataFrame, table: str | None) -> DataFrame:
    """The eight log questions."""
    return run_report(lines, q.log_rules(), log_parts_from_counts, log_parts(lines), table)


def run_watchlist_report(lines: DataFrame, watchlist: DataFrame, table: str | None) -> DataFrame:
    """The three watchlist questions."""
    return run_report(lines, q.watchlist_rules(), lambda counts: watchlist_parts_from_counts(counts, watchlist),
                      watchlist_parts(lines, watchlist), table)


def run_documented_report(lines: DataFrame, watchlist: DataFrame, table: str | None) -> DataFrame:
    """The four questions as worded."""
    return run_report(lines, q.documented_rules(), lambda counts: documented_parts_from_counts(counts, watchlist),
                      documented_parts(lines, watchlist), table)


def report_from_files(spark: SparkSession, log_folder: str, watchlist_folder: str,
                      table: str | None = "file_report") -> DataFrame:
    """The log and watchlist questions answered straight from text files.

    Reads every file below the two folders, plain or compressed (``.gz``, ``.bz2``).
    Equal lines all count: in files there are no redelivered copies.
    """
    lines = parse_log_lines(read_log_files(spark, log_folder, numbered=False))
    watchlist = parse_watchlist(read_watchlist_files(spark, watchlist_folder))
    return run_report(
        lines, q.log_rules() + q.watchlist_rules(),
        lambda counts: log_parts_from_counts(counts) + watchlist_parts_from_counts(counts, watchlist),
        log_parts(lines) + watchlist_parts(lines, watchlist), table, copies=False,
    )
