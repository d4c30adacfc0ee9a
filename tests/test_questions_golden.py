"""The classic questions on a small log written by hand.

The lines are made up for the test; each one pins down one reading rule.
"""

from __future__ import annotations

import pytest

from loglens.operators.parse import parse_log_lines
from loglens.plans import questions as q
from loglens.sources.watchlist import parse_watchlist

# Made-up log lines; the comment after each says what it checks.
GOLDEN = [
    "DEBUG, 2024-01-05T10:00:01+00:00, fetcher-1 -- crawler.rb: Repo acme/anvil exists",  # mention
    "DEBUG, 2024-01-05T10:00:02+00:00, fetcher-2 -- crawler.rb: Repo acme/anvil exists",  # mention
    "DEBUG, 2024-01-06T10:00:03+00:00, fetcher-2 -- crawler.rb: Repo bolt/gear exists",  # hours pooled across days
    "DEBUG, 2024-01-05T09:00:04+00:00, fetcher-3 -- crawler.rb: Transaction committed (7 ms)",  # no repository
    "INFO, 2024-01-05T10:00:05+00:00, fetcher-1 -- api_client.rb: Successful request. URL: https://api.example.org/repos/acme/anvil/issues?page=1, Remaining: 90, Total: 31 ms",  # deep url
    "INFO, 2024-01-05T11:00:06+00:00, fetcher-1 -- api_client.rb: Successful request. URL: https://api.example.org/repos/acme/anvil?page=1, Remaining: 89, Total: 32 ms",  # query on name
    "INFO, 2024-01-05T11:00:07+00:00, fetcher-1 -- api_client.rb: Successful request. URL: https://api.example.org/repos/acme/anvil/, Remaining: 88, Total: 33 ms",  # trailing slash
    "INFO, 2024-01-05T11:00:08+02:00, fetcher-2 -- api_client.rb: Successful request. URL: https://api.example.org/users/u1/orgs, Remaining: 87, Total: 34 ms",  # offset ignored by hour text
    "WARN, 2024-01-05T20:00:09+00:00, fetcher-2 -- api_client.rb: Failed request. URL: https://api.example.org/repos/bolt/gear/commits?page=1, Status code: 404, Status: Not Found, Access: key-a, IP: 192.0.2.1, Remaining: 86",
    "WARN, 2024-01-05T20:00:10+00:00, fetcher-2 -- api_client.rb: Failed request. URL: https://api.example.org/repos/bolt/gear?page=1, Status code: 404, Status: Not Found, Access: key-a, IP: 192.0.2.1, Remaining: 85",
    "WARN, 2024-01-05T20:00:11+00:00, fetcher-3 -- api_client.rb: Failed request. URL: https://api.example.org/repos/acme/anvil/pulls, Status code: 403, Status: Forbidden, retry later, Access: key-b, IP: 192.0.2.1, Remaining: 84",  # shifted key
    "WARN, 2024-01-05T10:00:12+00:00, fetcher-10 -- api_client.rb: Failed request. URL: https://api.example.org/users/u2, Status code: 404, Status: Not Found, Access: key-b, IP: 192.0.2.1, Remaining: 83",  # short url, '10' < '3'
    "WARN, 2024-01-05T09:00:13+00:00, fetcher-3 -- retriever.rb: Failed to fetch http://api.example.org/repos/cask/lathe/tags",  # no https
    "DEBUG, 2024-01-05T09:00:14+00:00, fetcher-3 -- api_client.rb: Sleeping for 60 seconds",  # api_client, not a request
    "ERROR, 2024-01-05T23:00:15+00:00, fetcher-4 -- event_processing.rb: Event 17 dropped",
    "",  # blank
    "stray WARNING text",  # junk counted by the warning test
    "INFO, 2024-01-05T23:00:18+00:00, fetcher-4 -- data_retrieval.rb: Event 18 done",
]

WATCH = [
    "id,url,owner_id,name,description,language,created_at,forked_from,deleted,updated_at",
    "1,https://api.example.org/repos/acme/anvil,10,anvil,,Go,2020-01-01 00:00:00,\\N,0,2020-01-01 00:00:00",
    "2,https://api.example.org/repos/bolt/gear,11,gear,,C,2020-01-01 00:00:00,\\N,0,2020-01-01 00:00:00",
    "3,https://api.example.org/repos/dune/gear,12,gear,,C,2020-01-01 00:00:00,\\N,0,2020-01-01 00:00:00",
    "id,url,owner_id,name,description,language,created_at,forked_from,deleted,updated_at",
    "4,https://api.example.org/repos/cask/lathe,13,lathe,,Rust,2020-01-01 00:00:00,\\N,0,2020-01-01 00:00:00",
    "5,https://api.example.org/repos/echo/unused,14,unused,,Java,2020-01-01 00:00:00,\\N,0,2020-01-01 00:00:00",
]


@pytest.fixture(scope="module")
def lines(spark):
    # Line 3 is delivered twice: a copy must count once.
    rows = [("golden.log", i + 1, None, t) for i, t in enumerate(GOLDEN)] + [("golden.log", 3, None, GOLDEN[2])]
    df = spark.createDataFrame(rows, "log_file string, line_no bigint, shipped_at timestamp, line string")
    return parse_log_lines(df)


@pytest.fixture(scope="module")
def watchlist(spark):
    rows = [("w.csv", i + 1, t) for i, t in enumerate(WATCH)]
    return parse_watchlist(spark.createDataFrame(rows, "export_file string, row_no bigint, csv_line string"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_counts(lines):
    assert rows(q.line_count(lines)) == [(18,)]
    assert rows(q.warning_count(lines)) == [(6,)]
    assert rows(q.root_request_count(lines)) == [(4,)]


def test_rankings(lines):
    assert rows(q.top_clients(lines)) == [("1", 3), ("2", 3), ("3", 2)]
    assert rows(q.top_failing_clients(lines)) == [("2", 2), ("10", 1), ("3", 1)]
    assert rows(q.top_hours(lines)) == [("10", 5), ("09", 3), ("11", 3)]
    assert rows(q.top_url_repos(lines)) == [("bolt/gear", 2)]
    assert rows(q.top_failing_keys(lines)) == [("key-a", 2)]


def test_watchlist_questions(lines, watchlist):
    assert rows(q.watchlist_count(watchlist)) == [(5,)]
    # Successful/Failed https lines and the http failure: anvil x1 (deep url) + anvil (slash)
    # + gear (deep, listed twice) + anvil (pulls) + lathe (http failure).
    assert rows(q.watchlist_match_count(lines, watchlist)) == [(6,)]
    assert rows(q.top_failing_watchlist_names(lines, watchlist)) == [("gear", 2), ("anvil", 1)]


def test_documented_questions(lines, watchlist):
    assert rows(q.distinct_repo_count(lines)) == [(2,)]
    assert rows(q.top_active_repos(lines)) == [("acme/anvil", 2)]
    assert rows(q.watchlist_record_count(lines, watchlist)) == [(9,)]
    assert rows(q.top_failing_watchlist_repos(lines, watchlist)) == [("bolt/gear", 2), ("acme/anvil", 1)]


def test_one_pass_report_equals_parts(lines):
    counts = q.tag_counts(q.question_tags(lines.dropDuplicates(["log_file", "line_no"])))
    report = {(r.report, r.rank): (r.key, r.n) for r in q.report_from_counts(counts).collect()}
    assert report[("line_count", 1)] == (None, 18)
    assert report[("top_clients", 3)] == ("3", 2)
    assert report[("top_url_repos", 1)] == ("bolt/gear", 2)
    assert ("top_url_repos", 2) not in report


def test_log_report_falls_back_to_separate_questions(spark, lines, monkeypatch):
    from loglens.plans import reports

    def broken(_):
        raise RuntimeError("made-up failure of the shared pass")

    monkeypatch.setattr(reports.q, "question_tags", broken)
    report = {(r.report, r.rank): (r.key, r.n) for r in reports.run_log_report(spark, lines, None).collect()}
    assert report[("line_count", 1)] == (None, 18)
    assert report[("top_failing_keys", 1)] == ("key-a", 2)


def test_failing_part_does_not_lose_the_others(spark, lines):
    from loglens.plans import reports

    def broken():
        raise RuntimeError("made-up failure of one question")

    parts = [("line_count", None, lambda: q.line_count(lines)), ("broken", None, broken)]
    report, failures = reports.collect_parts(spark, parts)
    assert [tuple(r) for r in report.collect()] == [("line_count", 1, None, 18)]
    assert set(failures) == {"broken"}
