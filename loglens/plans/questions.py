"""The classic questions about a crawler log and its watchlist.

The first eleven follow the original batch job's reading of the log: fields
come from the standard tokenization and are read by position, so its quirks
(a shifted access key, substring matches on stage and level) are kept on
purpose.  The last four answer the same questions as they are worded, from the
parsed repository columns.

Every function takes parsed lines (``operators.parse.parse_log_lines``), with or
without copies; ``unique_lines=True`` says copies are already gone and skips
the deduplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.envelope import hour_text, repo_name_part
from loglens.functions.text import field, strip_trailing_slashes
from loglens.operators.counting import count_lines, count_lines_by, count_rows, top_k, top_k_per_group


def _url_pieces(text):
    return F.split(strip_trailing_slashes(text), "/", -1)


# ---------------------------------------------------------------- as the job reads the log

def line_count(lines: DataFrame, unique_lines: bool = False) -> DataFrame:
    """Number of log lines, blank and malformed ones included."""
    return count_lines(lines, unique_lines)


def warning_count(lines: DataFrame, unique_lines: bool = False) -> DataFrame:
    """Lines whose field 0 contains 'WARN' (a free-text 'WARNING: ...' line counts)."""
    return count_lines(lines.filter(F.col("level").contains("WARN")), unique_lines)


def root_request_count(lines: DataFrame, unique_lines: bool = False) -> DataFrame:
    """api_client lines whose URL path stops two segments after the resource word.

    msg without trailing '/' must split on '/' into exactly six pieces, so
    /repos/o/n and /users/u/orgs count while deeper paths do not.  It counts
    lines, not repositories.
    """
    picked = lines.filter(
        (F.col("n_fields") >= 5)
        & F.col("stage").contains("api_client")
        & (F.size(_url_pieces(F.col("msg"))) == 6)
    )
    return count_lines(picked, unique_lines)


def top_clients(lines: DataFrame, k: int = 3, unique_lines: bool = False) -> DataFrame:
    """Clients writing the most api_client lines, requests or not."""
    picked = lines.filter((F.col("n_fields") >= 5) & (F.col("stage") == "api_client"))
    return top_k(count_lines_by(picked, ["client_id"], unique_lines), "client_id", k)


def top_failing_clients(lines: DataFrame, k: int = 3, unique_lines: bool = False) -> DataFrame:
    """Clients with the most api_client lines whose msg contains 'Failed'."""
    picked = lines.filter(
        (F.col("n_fields") >= 5) & (F.col("stage") == "api_client") & F.col("msg").contains("Failed")
    )
    return top_k(count_lines_by(picked, ["client_id"], unique_lines), "client_id", k)


def top_hours(lines: DataFrame, k: int = 3, unique_lines: bool = False) -> DataFrame:
    """Busiest hours of the day as written in the line (offset ignored)."""
    picked = (
        lines.filter(F.col("n_fields") >= 3)
        .withColumn("hour", hour_text(F.col("ts_text")))
        .filter(F.col("hour").isNotNull())
    )
    return top_k(count_lines_by(picked, ["hour"], unique_lines), "hour", k)


def url_slug(msg):
    """owner/name from pieces 4 and 5 of msg split on '/', query string cut."""
    pieces = _url_pieces(msg)
    return F.when(
        F.size(pieces) >= 6,
        F.concat(F.get(pieces, 4), F.lit("/"), F.substring_index(F.get(pieces, 5), "?", 1)),
    )


def top_url_repos(lines: DataFrame, k: int = 1, unique_lines: bool = False) -> DataFrame:
    """Most frequent owner/name slug of lines with eight or more fields.

    Lines without a slug form a NULL group that competes like any other.
    """
    picked = lines.filter(F.col("n_fields") >= 8).withColumn("url_slug", url_slug(F.col("msg")))
    return top_k(count_lines_by(picked, ["url_slug"], unique_lines), "url_slug", k)


def top_failing_keys(lines: DataFrame, k: int = 1, unique_lines: bool = False) -> DataFrame:
    """Access key read from field 7 of failed lines; shifted keys are missed."""
    picked = lines.filter(
        (F.col("n_fields") >= 8)
        & F.col("msg").contains("Failed")
        & field(F.col("fields"), 7).contains("Access:")
        & F.col("access_key").isNotNull()
    )
    return top_k(count_lines_by(picked, ["access_key"], unique_lines), "access_key", k)


def _msg_cut():
    """msg up to its first comma, on lines of five or more fields."""
    return F.when(F.col("n_fields") >= 5, F.substring_index(F.col("msg"), ",", 1))


def _is_outcome(msg_cut):
    return (msg_cut.contains("https") & msg_cut.contains("Successful")) | msg_cut.contains("Failed")


def _is_failed_call(msg_cut):
    return msg_cut.contains("https") & msg_cut.startswith("Failed")


def _join_name(msg_cut):
    return F.get(_url_pieces(msg_cut), 5)


def watchlist_count(watchlist: DataFrame) -> DataFrame:
    """Rows of the parsed watchlist, duplicates included."""
    return count_rows(watchlist)


def _names_listed(watchlist: DataFrame) -> DataFrame:
    """Watchlist rows per name (NULL names match nothing)."""
    return (
        watchlist.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("listed"))
    )


def pairs_per_name(per_name: DataFrame, watchlist: DataFrame) -> DataFrame:
    """(line, watchlist row) pairs per name from line counts (key, n), without
    building the pairs.

    Each side has one row per name, whose counts are multiplied, so a name listed
    many times or a hot repository never fans out.
    """
    listed = _names_listed(watchlist)
    return per_name.join(listed, per_name["key"] == listed["name"], "inner").select(
        "name", (F.col("n") * F.col("listed")).alias("n")
    )


def total(counts: DataFrame) -> DataFrame:
    """One row with the sum of ``n``; 0 for empty input."""
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))


def _lines_per_join_name(lines: DataFrame, picks, unique_lines: bool) -> DataFrame:
    cut = lines.filter(picks(_msg_cut())).withColumn("key", _join_name(_msg_cut()))
    return count_lines_by(cut.filter(F.col("key").isNotNull()), ["key"], unique_lines)


def watchlist_match_count(lines: DataFrame, watchlist: DataFrame, unique_lines: bool = False) -> DataFrame:
    """Pairs of request-outcome lines and watchlist rows sharing the bare name."""
    return total(pairs_per_name(_lines_per_join_name(lines, _is_outcome, unique_lines), watchlist))


def top_failing_watchlist_names(lines: DataFrame, watchlist: DataFrame, k: int = 3,
                                unique_lines: bool = False) -> DataFrame:
    """Names with the most failed https calls times their watchlist rows."""
    per_name = _lines_per_join_name(lines, _is_failed_call, unique_lines)
    return top_k(pairs_per_name(per_name, watchlist), "name", k)


# ---------------------------------------------------------------- as the questions are worded

def distinct_repo_count(lines: DataFrame) -> DataFrame:
    """Different repositories named in api_client request URLs (copies do not matter)."""
    return lines.agg(F.count_distinct("api_repo").alias("n"))


def top_active_repos(lines: DataFrame, k: int = 1, unique_lines: bool = False) -> DataFrame:
    """Repository mentioned most often by the crawler stage."""
    picked = lines.filter(F.col("repo_mention").isNotNull())
    return top_k(count_lines_by(picked, ["repo_mention"], unique_lines), "repo_mention", k)


def watched_names(watchlist: DataFrame) -> DataFrame:
    """Distinct non-NULL watchlist names."""
    return watchlist.select("name").filter(F.col("name").isNotNull()).distinct()


def watchlist_record_count(lines: DataFrame, watchlist: DataFrame, unique_lines: bool = False) -> DataFrame:
    """Log lines whose repository name is on the watchlist, each line once.

    Lines are counted per bare name first, so the join sees one row per name
    and a hot repository does not skew it.
    """
    repo = F.coalesce(F.col("api_repo"), F.col("repo_mention"))
    picked = lines.filter(repo.isNotNull()).withColumn("name", repo_name_part(repo))
    return total(count_lines_by(picked, ["name"], unique_lines).join(watched_names(watchlist), "name", "left_semi"))


def top_failing_watchlist_repos(lines: DataFrame, watchlist: DataFrame, k: int = 3,
                                unique_lines: bool = False) -> DataFrame:
    """owner/name repositories with a watched name and the most failed calls."""
    per_repo = count_lines_by(lines.filter(_is_failed_repo_call()), ["api_repo"], unique_lines)
    return top_k(on_watchlist(per_repo, watchlist), "api_repo", k)


def _is_failed_repo_call():
    return (
        (F.col("n_fields") >= 5)
        & (F.col("stage") == "api_client")
        & F.col("msg").contains("Failed")
        & F.col("api_repo").isNotNull()
    )


def on_watchlist(per_repo: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The counts (api_repo, n) of repositories whose bare name is watched."""
    named = per_repo.withColumn("name", repo_name_part(F.col("api_repo")))
    return named.join(watched_names(watchlist), "name", "left_semi").select("api_repo", "n")


# ---------------------------------------------------------------- all questions of a report in one pass

COUNT_QUESTIONS = ("line_count", "warning_count", "root_request_count")
RANKED_QUESTIONS = {
    "top_clients": 3, "top_failing_clients": 3, "top_hours": 3, "top_url_repos": 1, "top_failing_keys": 1,
}


def log_rules() -> list[tuple]:
    """(question, lines that count, key) of the eight log questions."""
    n, stage, msg = F.col("n_fields"), F.col("stage"), F.col("msg")
    api = (n >= 5) & (stage == "api_client")
    hour = hour_text(F.col("ts_text"))
    return [
        ("line_count", F.lit(True), F.lit(None).cast("string")),
        ("warning_count", F.col("level").contains("WARN"), F.lit(None).cast("string")),
        ("root_request_count",
         (n >= 5) & stage.contains("api_client") & (F.size(_url_pieces(msg)) == 6), F.lit(None).cast("string")),
        ("top_clients", api, F.col("client_id")),
        ("top_failing_clients", api & msg.contains("Failed"), F.col("client_id")),
        ("top_hours", (n >= 3) & hour.isNotNull(), hour),
        ("top_url_repos", n >= 8, url_slug(msg)),
        ("top_failing_keys",
         (n >= 8) & msg.contains("Failed") & field(F.col("fields"), 7).contains("Access:")
         & F.col("access_key").isNotNull(),
         F.col("access_key")),
    ]


def watchlist_rules() -> list[tuple]:
    """(question, lines that count, key) of the questions that join the watchlist."""
    name = _join_name(_msg_cut())
    return [
        ("watchlist_match_count", _is_outcome(_msg_cut()) & name.isNotNull(), name),
        ("top_failing_watchlist_names", _is_failed_call(_msg_cut()) & name.isNotNull(), name),
    ]


def documented_rules() -> list[tuple]:
    """(question, lines that count, key) of the questions as they are worded."""
    repo = F.coalesce(F.col("api_repo"), F.col("repo_mention"))
    return [
        ("distinct_repo_count", F.col("api_repo").isNotNull(), F.col("api_repo")),
        ("top_active_repos", F.col("repo_mention").isNotNull(), F.col("repo_mention")),
        ("watchlist_record_count", repo.isNotNull(), repo_name_part(repo)),
        ("top_failing_watchlist_repos", _is_failed_repo_call(), F.col("api_repo")),
    ]


def question_tags(lines: DataFrame, rules: list[tuple] | None = None) -> DataFrame:
    """Adds ``tags``: the (report, key) groups each line counts towards under
    ``rules`` (the eight log questions unless given), so that one aggregation
    counts them all."""
    tags = F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(name).alias("report"), key.alias("key")))
        for name, cond, key in (log_rules() if rules is None else rules)
    ])
    return lines.withColumn("tags", F.filter(tags, lambda t: t.isNotNull()))


def tag_counts(tagged: DataFrame) -> DataFrame:
    """(report, key, n) from lines carrying ``tags``."""
    flat = tagged.select(F.explode("tags").alias("t")).select("t.report", "t.key")
    return flat.groupBy("report", "key").agg(F.count(F.lit(1)).alias("n"))


def report_from_counts(counts: DataFrame) -> DataFrame:
    """The labelled log report (report, rank, key, n) from (report, key, n)."""
    spark = counts.sparkSession
    names = spark.createDataFrame([(c,) for c in COUNT_QUESTIONS], "report string")
    plain = names.join(counts.filter(F.col("report").isin(*COUNT_QUESTIONS)), "report", "left").select(
        "report", F.lit(1).alias("rank"), F.lit(None).cast("string").alias("key"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )
    limits = F.create_map(*[x for name, k in RANKED_QUESTIONS.items() for x in (F.lit(name), F.lit(k))])
    ranked = top_k_per_group(
        counts.filter(F.col("report").isin(*RANKED_QUESTIONS)), ["report"],
        [F.col("n").desc(), F.col("key").asc_nulls_last()], 3,
    ).filter(F.col("rank") <= limits[F.col("report")])
    return plain.unionByName(ranked.select("report", F.col("rank").cast("int"), "key", F.col("n").cast("bigint")))
