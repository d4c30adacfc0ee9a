"""One entry point per query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the input tables as Parquet
(``crawl_log.parquet``, ``log_archive.parquet``, ``watchlist_csv.parquet``).
Each job reads what it needs, builds the query plan and returns the result
lazily, except jobs whose purpose is to write a table: those write it and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.parse import parse_log_lines
from loglens.plans import questions as q
from loglens.plans import (
    archives, fields, lineage, messages, models, pauses, precursors, recrawl, release, reports, requests, shifts,
    summaries, survival, tables, timeline, traces, watchlist,
)
from loglens.sources.archives import decode_archives
from loglens.sources.tables import read_crawl_log, read_log_archive, read_watchlist_csv, table_path
from loglens.sources.watchlist import parse_watchlist
from loglens.storage import save_table, state_dir
from loglens.streaming import incremental, recovery
from loglens.streaming import jobs as stream_jobs


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_log_lines(read_crawl_log(spark, data_dir))


def _watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_watchlist(read_watchlist_csv(spark, data_dir))


# ----------------------------------------------------------------- tables

def load_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed table `loggers`: one parsed row per log line, copies removed, junk kept."""
    return tables.load_log_table(spark, read_crawl_log(spark, data_dir))


def load_watchlist_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed watchlist rows, stored as gzip CSV and as table `interesting`."""
    src = table_path(data_dir, "watchlist_csv")
    csv_path = state_dir(spark, "watchlist_csv_gzip", src) + "/interesting.csv"
    return tables.load_watchlist_table(spark, read_watchlist_csv(spark, data_dir), csv_path)


# ----------------------------------------------------------------- the log questions

def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of log lines, blank and malformed ones included."""
    return q.line_count(_lines(spark, data_dir))


def warning_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines whose level field contains WARN."""
    return q.warning_count(_lines(spark, data_dir))


def root_request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """api_client lines whose URL stops two segments after the resource word."""
    return q.root_request_count(_lines(spark, data_dir))


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three clients writing the most api_client lines."""
    return q.top_clients(_lines(spark, data_dir))


def top_failing_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three clients with the most failed API requests."""
    return q.top_failing_clients(_lines(spark, data_dir))


def top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest hours of the day as written in the lines."""
    return q.top_hours(_lines(spark, data_dir))


def top_url_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent owner/name slug among lines of eight or more fields."""
    return q.top_url_repos(_lines(spark, data_dir))


def top_failing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access key in the most failed requests, read from field 7."""
    return q.top_failing_keys(_lines(spark, data_dir))


def watchlist_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of watchlist rows, duplicates included."""
    return q.watchlist_count(_watchlist(spark, data_dir))


def watchlist_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of request-outcome lines and watchlist rows sharing a bare name."""
    return q.watchlist_match_count(_lines(spark, data_dir), _watchlist(spark, data_dir))


def top_failing_watchlist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three watchlist names with the most failed calls, join-style counting."""
    return q.top_failing_watchlist_names(_lines(spark, data_dir), _watchlist(spark, data_dir))


def distinct_repo_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of different repositories in api_client request URLs."""
    return q.distinct_repo_count(_lines(spark, data_dir))


def top_active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repository the crawler stage mentions most."""
    return q.top_active_repos(_lines(spark, data_dir))


def watchlist_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines naming a watched repository, each once."""
    return q.watchlist_record_count(_lines(spark, data_dir), _watchlist(spark, data_dir))


def top_failing_watchlist_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three owner/name repositories with a watched name and most failed calls."""
    return q.top_failing_watchlist_repos(_lines(spark, data_dir), _watchlist(spark, data_dir))


# ----------------------------------------------------------------- labelled reports

def log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight log questions as one labelled table `log_report`."""
    return reports.run_log_report(spark, _lines(spark, data_dir), "log_report")


def watchlist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three watchlist questions as one labelled table `watchlist_report`."""
    return reports.run_watchlist_report(_lines(spark, data_dir), _watchlist(spark, data_dir), "watchlist_report")


def documented_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four questions as worded, as one labelled table `documented_report`."""
    return reports.run_documented_report(_lines(spark, data_dir), _watchlist(spark, data_dir), "documented_report")


# ----------------------------------------------------------------- request analytics

def _facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Request facts with the line key and ``columns``."""
    return requests.request_facts(_lines(spark, data_dir), columns)


def request_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per API request outcome line."""
    return requests.request_facts(_lines(spark, data_dir))


def access_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per access key: failures, clients, IPs, time range and zero-quota failures."""
    facts = _facts(spark, data_dir, "outcome", "access_key", "client_id", "ip", "ts", "remaining")
    return requests.access_key_report(facts)


def client_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: requests, outcomes, failure rate, mean latency, repositories."""
    return requests.client_request_summary(_facts(spark, data_dir, "client_id", "outcome", "latency_ms", "api_repo"))


def status_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per status code and text, with key and client spread."""
    facts = _facts(spark, data_dir, "outcome", "status_code", "status_text", "access_key", "client_id")
    return requests.status_code_breakdown(facts)


def endpoint_kind_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, failures and median latency per endpoint kind."""
    return requests.endpoint_kind_stats(_facts(spark, data_dir, "kind", "outcome", "latency_ms"))


def top_failing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten URLs that failed most often."""
    return requests.top_failing_urls(_facts(spark, data_dir, "outcome", "url", "client_id"))


def url_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from a URL's first failure to its first later success."""
    return requests.url_recovery(_facts(spark, data_dir, "url", "ts", "outcome"))


def repo_request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested repository: requests, failures, clients and time range."""
    return requests.repo_request_stats(_facts(spark, data_dir, "api_repo", "outcome", "client_id", "ts"))


def top_repos_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's three most requested repositories."""
    return requests.top_repos_per_client(_facts(spark, data_dir, "client_id", "api_repo"))


def client_daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each client by requests on each UTC day."""
    return requests.client_daily_rank(_facts(spark, data_dir, "ts", "client_id"))


def ip_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per reported IP with keys and clients seen."""
    return requests.ip_failure_counts(_facts(spark, data_dir, "outcome", "ip", "access_key", "client_id"))


def key_client_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per (access key, client) with the time range."""
    return requests.key_client_pairs(_facts(spark, data_dir, "outcome", "access_key", "client_id", "ts"))


def failure_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request failure rate per UTC hour of day."""
    return requests.failure_rate_by_hour(_facts(spark, data_dir, "ts", "outcome"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, the longest run of consecutive failed requests."""
    return requests.failure_streaks(_facts(spark, data_dir, "client_id", "ts", "outcome"))


def latency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful requests with extreme latency for their endpoint kind."""
    return requests.latency_outliers(_facts(spark, data_dir, "kind", "outcome", "latency_ms"))


def approx_distinct_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of different request repositories."""
    return requests.approx_distinct_repos(_lines(spark, data_dir))


def approx_distinct_clients_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of different clients per repository."""
    return requests.approx_distinct_clients_per_repo(_facts(spark, data_dir, "api_repo", "client_id"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 success latency per endpoint kind."""
    return requests.approx_latency_quantiles(_facts(spark, data_dir, "kind", "outcome", "latency_ms"))


def approx_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter repositories of request traffic with counts."""
    return requests.approx_top_repos(_facts(spark, data_dir, "api_repo"))


# ----------------------------------------------------------------- volume over time

def hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per UTC clock hour and level."""
    return timeline.hourly_timeline(_lines(spark, data_dir))


def daily_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per UTC day and level with the change from the day before."""
    return timeline.daily_level_trend(_lines(spark, data_dir))


def hour_stage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 rows of line counts by UTC hour, one column per stage."""
    return timeline.hour_stage_pivot(_lines(spark, data_dir))


def hourly_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, least-squares trend of hourly line volume."""
    return timeline.hourly_volume_trend(_lines(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose volume departs over three deviations from their hour of day."""
    return timeline.volume_anomalies(_lines(spark, data_dir))


def level_stage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts by level and stage with all subtotals."""
    return timeline.level_stage_rollup(_lines(spark, data_dir))


def client_last_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's latest line: time, level, stage and position."""
    return timeline.client_last_status(_lines(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client activity split at silences over thirty minutes."""
    return timeline.client_sessions(_lines(spark, data_dir))


def log_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, copies, time range, unshipped lines, largest delay."""
    return timeline.log_file_stats(_lines(spark, data_dir))


def shipping_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: lines, unshipped and late lines, delays."""
    return timeline.shipping_delay_stats(_lines(spark, data_dir))


# ----------------------------------------------------------------- messages and line quality

def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per stage and message template (variable parts masked)."""
    return messages.message_templates(_lines(spark, data_dir))


def sleep_time_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-limit pauses and seconds waited per client."""
    return messages.sleep_time_per_client(_lines(spark, data_dir))


def transaction_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed database transactions per client with durations."""
    return messages.transaction_time_stats(_lines(spark, data_dir))


def event_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed and failed events per event type with mean time."""
    return messages.event_outcomes(_lines(spark, data_dir))


def retriever_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed fetches per repository reported by the retriever."""
    return messages.retriever_failures(_lines(spark, data_dir))


def owner_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository owner: repositories, request lines and mentions."""
    return messages.owner_activity(_lines(spark, data_dir))


def sample_lines_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform random sample of up to 100 lines per level."""
    return messages.sample_lines_by_level(_lines(spark, data_dir))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines breaking the envelope (table `quarantine`); good lines to `loggers`."""
    return tables.quarantine_and_load(spark, _lines(spark, data_dir))


# ----------------------------------------------------------------- archives

def ingest_log_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of decodable archives, appended once to `loggers`; bad archives quarantined."""
    return archives.ingest_log_archives(spark, read_log_archive(spark, data_dir))


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive: codec, decompression, size check, line count and time range."""
    return archives.archive_validation(read_log_archive(spark, data_dir))


def history_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per UTC day and level over the live log and the archives."""
    return archives.history_daily_counts(_lines(spark, data_dir), read_log_archive(spark, data_dir))


# ----------------------------------------------------------------- watchlist

def watchlist_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current watchlist by repository id (table `interesting_current`)."""
    root = state_dir(spark, "watchlist_state", table_path(data_dir, "watchlist_csv"))
    return watchlist.store_current(spark, _watchlist(spark, data_dir), root)


def fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fork families of current watched repositories (connected components)."""
    return watchlist.fork_families(watchlist.watchlist_upsert(_watchlist(spark, data_dir)))


def watchlist_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched repositories that no log line names."""
    return watchlist.watchlist_unseen(_lines(spark, data_dir), _watchlist(spark, data_dir))


def watchlist_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched repository: mentions, requests, failures and time range."""
    lines = _lines(spark, data_dir)
    facts = requests.request_facts(lines, ("api_repo", "outcome", "ts"))
    return watchlist.watchlist_activity(lines, facts, _watchlist(spark, data_dir))


def watchlist_language_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed requests of current watched repositories per language."""
    current = watchlist.watchlist_upsert(_watchlist(spark, data_dir))
    return watchlist.watchlist_language_failures(current, _facts(spark, data_dir, "outcome", "api_repo"))


def watchlist_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log lines naming a watched repository, each once."""
    return watchlist.watchlist_log_records(_lines(spark, data_dir), _watchlist(spark, data_dir))


# ----------------------------------------------------------------- streaming and incremental

def _stream_root(spark: SparkSession, job: str, *sources: str) -> str:
    return state_dir(spark, job, *sources)


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log table kept by a stream, each line once across restarts."""
    src = table_path(data_dir, "crawl_log")
    return stream_jobs.stream_log_ingest(spark, src, _stream_root(spark, "stream_log_ingest", src))


def stream_level_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute counts per level by event time, late lines dropped."""
    src = table_path(data_dir, "crawl_log")
    return stream_jobs.stream_level_windows(spark, src, _stream_root(spark, "stream_level_windows", src))


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with at least five failures in a five-minute window."""
    src = table_path(data_dir, "crawl_log")
    return stream_jobs.stream_failure_alerts(spark, src, _stream_root(spark, "stream_failure_alerts", src))


def stream_key_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per access key, its first failure at zero remaining quota."""
    src = table_path(data_dir, "crawl_log")
    return stream_jobs.stream_key_exhaustion(spark, src, _stream_root(spark, "stream_key_exhaustion", src))


def stream_watchlist_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly failed calls per watched repository name, from a stream."""
    src = table_path(data_dir, "crawl_log")
    wl = table_path(data_dir, "watchlist_csv")
    return stream_jobs.stream_watchlist_monitor(
        spark, src, _stream_root(spark, "stream_watchlist_monitor", src, wl),
        lambda: q.watched_names(_watchlist(spark, data_dir)),
    )


def stream_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed URLs with the time they were fetched within the hour; lasting ones raise an alert."""
    src = table_path(data_dir, "crawl_log")
    return recovery.stream_failure_recovery(spark, src, _stream_root(spark, "stream_failure_recovery", src))


def log_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-question report kept current as batches arrive."""
    src = table_path(data_dir, "crawl_log")
    return incremental.log_report_incremental(spark, src, _stream_root(spark, "log_report_incremental", src))


def repo_last_seen_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository status table merged batch by batch (table `repo_status`)."""
    src = table_path(data_dir, "crawl_log")
    return incremental.repo_last_seen_merge(spark, src, _stream_root(spark, "repo_last_seen_merge", src))


# ----------------------------------------------------------------- models

def failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out requests scored with a learned probability of failure."""
    return models.failure_model(_facts(spark, data_dir, "ts", "client_id", "api_repo", "url", "outcome"))


def client_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients grouped by behaviour with unusual ones flagged."""
    lines = _lines(spark, data_dir)
    return models.client_behavior_clusters(lines, requests.request_facts(lines, ("client_id", "outcome")))


def message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned message kinds over the live log and archives; new kinds flagged."""
    archived = archives.parsed_archive_lines(decode_archives(read_log_archive(spark, data_dir)))
    return models.message_clusters(_lines(spark, data_dir), archived)


def client_key_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, access-key switches between consecutive failures."""
    return requests.client_key_rotation(_facts(spark, data_dir, "outcome", "access_key", "client_id", "ts"))


def repo_fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mentioned repository, time from first mention to first successful fetch."""
    lines = _lines(spark, data_dir)
    return requests.repo_fetch_lag(lines, requests.request_facts(lines, ("outcome", "api_repo", "ts")))


def key_quota_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per access key and UTC hour, failures and the drop in remaining quota."""
    return requests.key_quota_burn(_facts(spark, data_dir, "outcome", "access_key", "ts", "remaining"))


# ----------------------------------------------------------------- crawl upkeep

def recrawl_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs and events that failed and were not obtained since, as table `recrawl_queue`."""
    archived = archives.parsed_archive_lines(decode_archives(read_log_archive(spark, data_dir)))
    return save_table(recrawl.recrawl_queue(_lines(spark, data_dir), archived), "recrawl_queue")


def repeat_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, successful requests for a URL already fetched within the past day."""
    return requests.repeat_fetches(_facts(spark, data_dir, "ts", "client_id", "outcome", "url", "latency_ms"))


def stack_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack traces in one piece, each with the log record it continues."""
    return traces.stack_traces(_lines(spark, data_dir))


def log_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with pseudonymous keys and masked addresses, written as gzip text files."""
    path = state_dir(spark, "log_release", table_path(data_dir, "crawl_log"))
    return release.publish_log(_lines(spark, data_dir), path)


def watchlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each watched repository, as table `interesting_history`."""
    root = state_dir(spark, "watchlist_history", table_path(data_dir, "watchlist_csv"))
    return watchlist.store_history(spark, _watchlist(spark, data_dir), root)


# ----------------------------------------------------------------- stored summaries and intervals

def latency_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency percentiles of every rolling day, from hourly summaries (table `latency_hours`)."""
    root = state_dir(spark, "latency_hours", table_path(data_dir, "crawl_log"))
    return summaries.rolling_latency(summaries.add_latency_hours(spark, _lines(spark, data_dir), root))


def repos_shared_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories requested on both of any two days, from daily summaries (table `repo_days`)."""
    archived = archives.parsed_archive_lines(decode_archives(read_log_archive(spark, data_dir)))
    return summaries.repos_shared_by_days(summaries.save_repo_days(_lines(spark, data_dir), archived))


def pause_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests in flight during each rate-limit pause, by all clients and by the pausing one."""
    return pauses.pause_traffic(_lines(spark, data_dir), _facts(spark, data_dir, "client_id", "ts", "latency_ms"))


# ----------------------------------------------------------------- slow changes and lineage

def failed_url_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status code, the chance that a failed URL is still missing after so many hours."""
    return survival.failed_url_survival(_facts(spark, data_dir, "ts", "outcome", "url", "status_code"))


def client_volume_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each client's log volume changed for good, its daily rhythm set aside."""
    return shifts.client_volume_shifts(_lines(spark, data_dir))


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain of forks from every watched repository back to its original."""
    return lineage.fork_lineage(_watchlist(spark, data_dir))


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and types of the values in log messages; the values go to table `message_values`."""
    return fields.message_fields(fields.save_message_values(_lines(spark, data_dir)))


def crash_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message sequences that come before stack traces, and how much more often than elsewhere."""
    return precursors.crash_precursors(_lines(spark, data_dir))
