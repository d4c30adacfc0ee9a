"""Request analytics: one typed row per API request outcome line and the
reports built on it (per client, key, status, endpoint, URL and repository).

``request_facts`` removes redelivered copies once; every report below
aggregates it with partial (map-side) aggregation, so hot clients, keys or
repositories only produce per-partition partial rows in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import requests as rq
from loglens.functions.timeparts import hour_start, seconds_between, utc_day, utc_hour_of_day
from loglens.operators.counting import top_k_per_group
from loglens.operators.joins import join_checked
from loglens.operators.lines import LINE_KEY, distinct_lines
from loglens.operators.sequences import longest_runs, with_previous
from loglens.storage import cut_lineage

REQUEST_FACT_COLUMNS = (
    "log_file", "line_no", "ts", "client_id", "outcome", "url", "api_repo", "status_code",
    "status_text", "access_key", "ip", "remaining", "latency_ms",
)


def request_facts(lines: DataFrame, columns: Sequence[str] = REQUEST_FACT_COLUMNS) -> DataFrame:
    """One row per api_client request line (success or failure), copies removed.

    Removing copies shuffles every column it is given, so callers name the ones they
    need besides the line key.  They may also name ``kind`` (the endpoint kind of the
    URL) and any column of ``lines``.
    """
    message = F.col("message")
    parts = {
        "outcome": rq.outcome(message),
        "url": rq.url(message),
        "kind": rq.endpoint_kind(rq.url(message)),
        "status_code": rq.status_code(message),
        "status_text": rq.status_text(message),
        "access_key": rq.access_key(message),
        "ip": rq.ip(message),
        "remaining": rq.remaining(message),
        "latency_ms": rq.latency_ms(message),
    }
    picked = lines.filter((F.col("stage") == "api_client") & rq.outcome(message).isNotNull())
    names = dict.fromkeys([*LINE_KEY, *columns])
    return distinct_lines(picked.select(*[parts.get(name, F.col(name)).alias(name) for name in names]))


def _is_failure():
    return F.col("outcome") == "failure"


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def access_key_report(facts: DataFrame) -> DataFrame:
    """Per access key: failures, clients and IPs using it, time range, zero quota."""
    fails = facts.filter(_is_failure() & F.col("access_key").isNotNull())
    return fails.groupBy("access_key").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("client_id").alias("distinct_clients"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.min("ts").alias("first_failure"),
        F.max("ts").alias("last_failure"),
        _count_if(F.col("remaining") == 0).alias("zero_remaining"),
    )


def client_request_summary(facts: DataFrame) -> DataFrame:
    """Per client: requests, successes, failures, failure rate, mean latency, repos."""
    return facts.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        _count_if(F.col("outcome") == "success").alias("successes"),
        _count_if(_is_failure()).alias("failures"),
        (_count_if(_is_failure()) / F.count(F.lit(1))).alias("failure_rate"),
        F.avg(F.when(F.col("outcome") == "success", F.col("latency_ms"))).alias("mean_latency_ms"),
        F.count_distinct("api_repo").alias("distinct_repos"),
    )


def status_code_breakdown(facts: DataFrame) -> DataFrame:
    """Failures per (status code, status text) with the spread over keys and clients."""
    return facts.filter(_is_failure()).groupBy("status_code", "status_text").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("access_key").alias("distinct_keys"),
        F.count_distinct("client_id").alias("distinct_clients"),
    )


def ip_failure_counts(facts: DataFrame) -> DataFrame:
    """Failures per reported IP (NULL is a value) with keys and clients seen."""
    return facts.filter(_is_failure()).groupBy("ip").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("access_key").alias("distinct_keys"),
        F.count_distinct("client_id").alias("distinct_clients"),
    )


def key_client_pairs(facts: DataFrame) -> DataFrame:
    """Which clients fail with which access keys, with the time range."""
    return facts.filter(_is_failure() & F.col("access_key").isNotNull()).groupBy("access_key", "client_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def failure_rate_by_hour(facts: DataFrame) -> DataFrame:
    """Requests, failures and failure rate per UTC hour of day."""
    timed = facts.filter(F.col("ts").isNotNull()).withColumn("hour", utc_hour_of_day(F.col("ts")))
    return timed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"),
        _count_if(_is_failure()).alias("failures"),
    ).withColumn("failure_rate", F.col("failures") / F.col("requests"))


def with_endpoint_kind(facts: DataFrame) -> DataFrame:
    """``facts`` with the endpoint kind of each URL, unless they carry it already."""
    if "kind" in facts.columns:
        return facts
    return facts.withColumn("kind", rq.endpoint_kind(F.col("url")))


def endpoint_kind_stats(facts: DataFrame) -> DataFrame:
    """Requests, failures and the lower median success latency per endpoint kind."""
    return with_endpoint_kind(facts).groupBy("kind").agg(
        F.count(F.lit(1)).alias("requests"),
        _count_if(_is_failure()).alias("failures"),
        F.expr(
            "percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN outcome = 'success' THEN latency_ms END)"
        ).cast("int").alias("median_latency_ms"),
    )


def top_failing_urls(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` URLs that failed most often, ties by URL."""
    per_url = facts.filter(_is_failure() & F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("client_id").alias("distinct_clients"),
    )
    return per_url.orderBy(F.col("failures").desc(), F.col("url").asc()).limit(k)


def url_recovery(facts: DataFrame) -> DataFrame:
    """For URLs that failed and later succeeded: time to the first success after
    the first failure.

    First failures are one row per failed URL; successes are joined to them on
    the URL and only those strictly later are kept before taking the minimum.
    """
    timed = cut_lineage(
        facts.filter(F.col("url").isNotNull() & F.col("ts").isNotNull()).select("url", "ts", "outcome")
    )
    first_fail = timed.filter(_is_failure()).groupBy("url").agg(F.min("ts").alias("first_failure"))
    successes = timed.filter(F.col("outcome") == "success").select("url", F.col("ts").alias("success_ts"))
    joined = successes.join(first_fail, "url").filter(F.col("success_ts") > F.col("first_failure"))
    rec = joined.groupBy("url", "first_failure").agg(F.min("success_ts").alias("first_recovery"))
    return rec.select(
        "url", "first_failure", "first_recovery",
        F.floor(seconds_between(F.col("first_recovery"), F.col("first_failure"))).cast("bigint")
        .alias("seconds_to_recover"),
    )


def repo_request_stats(facts: DataFrame) -> DataFrame:
    """Per repository: requests, failures, clients and first and last request time."""
    return facts.filter(F.col("api_repo").isNotNull()).groupBy("api_repo").agg(
        F.count(F.lit(1)).alias("requests"),
        _count_if(_is_failure()).alias("failures"),
        F.count_distinct("client_id").alias("distinct_clients"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def top_repos_per_client(facts: DataFrame, k: int = 3) -> DataFrame:
    """Each client's ``k`` most requested repositories, ranked without gaps."""
    counts = facts.filter(F.col("api_repo").isNotNull()).groupBy("client_id", "api_repo").agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked = top_k_per_group(counts, ["client_id"], [F.col("n").desc(), F.col("api_repo").asc()], k)
    return ranked.select("client_id", F.col("rank").cast("int"), "api_repo", "n")


def client_daily_rank(facts: DataFrame) -> DataFrame:
    """Rank of each client by requests on each UTC day; ties share a rank."""
    per_day = facts.filter(F.col("ts").isNotNull()).withColumn("day", utc_day(F.col("ts"))).groupBy(
        "day", "client_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("day").orderBy(F.col("n").desc())
    return per_day.withColumn("rank", F.rank().over(w).cast("int"))


def approx_distinct_repos(facts_or_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of different request repositories.

    Sketches merge across partitions and ignore repeats, so no shuffle of rows
    and no removal of copies is needed.
    """
    return facts_or_lines.agg(F.approx_count_distinct("api_repo", rsd).cast("double").alias("n_estimate"))


def approx_distinct_clients_per_repo(facts: DataFrame, lg_buckets: int = 12) -> DataFrame:
    """Estimate of different clients per repository.

    The sketch counts small sets exactly, so repositories with a few clients are
    right as well; 2 ** ``lg_buckets`` buckets keep large ones within 2-3%.
    """
    return facts.filter(F.col("api_repo").isNotNull()).groupBy("api_repo").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", lg_buckets)).cast("double").alias("clients_estimate")
    )


def approx_latency_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95, p99 of success latency per endpoint kind.

    ``percentile_approx`` keeps a mergeable quantile summary per group with rank
    error at most count / accuracy.
    """
    ok = with_endpoint_kind(facts).filter((F.col("outcome") == "success") & F.col("latency_ms").isNotNull())
    qs = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    agg = ok.groupBy("kind").agg(F.count(F.lit(1)).alias("count"), qs.alias("q"))
    return agg.select(
        "kind", "count",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_repos(facts: DataFrame, support: float = 0.0075, k: int = 1000,
                     max_tracked: int = 100_000) -> DataFrame:
    """Heavy-hitter repositories of request traffic with estimated counts.

    One aggregation builds a frequent-items sketch (``approx_top_k``, mergeable
    across tasks, so no repository key is shuffled) together with the total
    number of rows.  With ``max_tracked`` counters a count is off by a few
    hundred-thousandths of the total, so keeping estimates above ``support``
    (0.75%) returns every repository above 1% and none below 0.5%.
    """
    repos = facts.filter(F.col("api_repo").isNotNull())
    sketch = repos.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(api_repo, {k}, {max_tracked})").alias("top"),
    )
    items = sketch.select("total", F.explode("top").alias("t"))
    return items.filter(F.col("t.count") > F.col("total") * F.lit(support)).select(
        F.col("t.item").alias("api_repo"), F.col("t.count").cast("bigint").alias("n_estimate")
    )


def latency_outliers(facts: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Successful requests whose latency is extreme for their endpoint kind.

    Robust score = |latency - median| / (1.4826 * MAD), with the median and the
    median absolute deviation per kind computed by exact aggregates; both join
    back to the rows as one small row per kind.
    """
    ok = cut_lineage(
        with_endpoint_kind(facts)
        .filter((F.col("outcome") == "success") & F.col("latency_ms").isNotNull())
        .select("log_file", "line_no", "kind", "latency_ms")
    )
    med = ok.groupBy("kind").agg(F.percentile("latency_ms", 0.5).alias("m"))
    dev = join_checked(ok, med, "kind").withColumn("dev", F.abs(F.col("latency_ms") - F.col("m")))
    mad = dev.groupBy("kind").agg(F.percentile("dev", 0.5).alias("mad"))
    scored = join_checked(dev, mad.filter(F.col("mad") > 0), "kind").withColumn(
        "score", F.col("dev") / (F.lit(1.4826) * F.col("mad"))
    )
    return scored.filter(F.col("score") > threshold).select("log_file", "line_no", "kind", "latency_ms", "score")


def failure_streaks(facts: DataFrame) -> DataFrame:
    """Per client, the longest run of consecutive failed requests in
    (ts, log_file, line_no) order and when the earliest such run began."""
    timed = facts.filter(F.col("ts").isNotNull()).withColumn("failed", _is_failure())
    runs = longest_runs(timed, "client_id", ["ts", "log_file", "line_no"], "failed")
    return runs.select(
        "client_id", F.col("longest").alias("longest_streak"), F.col("run_start.ts").alias("streak_start")
    )


def client_key_rotation(facts: DataFrame) -> DataFrame:
    """Per client: failures carrying an access key, the keys seen and how often
    the key changes between consecutive such failures (ts, log_file, line_no
    order) -- frequent switching suggests a client cycling through keys."""
    keyed = facts.filter(
        (F.col("outcome") == "failure") & F.col("access_key").isNotNull() & F.col("ts").isNotNull()
    ).select("client_id", "ts", "log_file", "line_no", "access_key")
    seq = with_previous(keyed, "client_id", ["ts", "log_file", "line_no"], "access_key", "previous_key")
    return seq.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("access_key").alias("distinct_keys"),
        F.count(F.when(F.col("previous_key") != F.col("access_key"), F.lit(1))).alias("key_switches"),
    )


def repo_fetch_lag(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Per repository mentioned by the crawler: its first mention, the first
    successful request for it at or after that time, and the lag in seconds
    (NULL when no such request exists)."""
    mentions = lines.filter(F.col("repo_mention").isNotNull() & F.col("ts").isNotNull()).groupBy(
        F.col("repo_mention").alias("repo")
    ).agg(F.min("ts").alias("first_mention"))
    ok = facts.filter((F.col("outcome") == "success") & F.col("api_repo").isNotNull() & F.col("ts").isNotNull()) \
        .select(F.col("api_repo").alias("repo"), F.col("ts").alias("success_ts"))
    after = ok.join(mentions, "repo").filter(F.col("success_ts") >= F.col("first_mention")).groupBy("repo").agg(
        F.min("success_ts").alias("first_success")
    )
    out = mentions.join(after, "repo", "left")
    return out.select(
        "repo", "first_mention", "first_success",
        seconds_between(F.col("first_success"), F.col("first_mention")).alias("lag_s"),
    )


def key_quota_burn(facts: DataFrame) -> DataFrame:
    """Per access key and UTC hour: failures reporting a remaining quota, the
    quota at the hour's first and last such failure (ts, log_file, line_no
    order) and the drop between them, to see how fast a key is exhausted."""
    rows = facts.filter(
        (F.col("outcome") == "failure") & F.col("access_key").isNotNull()
        & F.col("ts").isNotNull() & F.col("remaining").isNotNull()
    ).withColumn("hour_start", hour_start(F.col("ts")))
    point = F.struct("ts", "log_file", "line_no", "remaining")
    per_hour = rows.groupBy("access_key", "hour_start").agg(
        F.count(F.lit(1)).alias("failures"), F.min(point).alias("first"), F.max(point).alias("last")
    )
    return per_hour.select(
        "access_key", "hour_start", "failures",
        F.col("first.remaining").alias("first_remaining"),
        F.col("last.remaining").alias("last_remaining"),
        (F.col("first.remaining") - F.col("last.remaining")).alias("quota_drop"),
    )


def repeat_fetches(facts: DataFrame, hours: int = 24) -> DataFrame:
    """Per client, successful requests for a URL fetched at most ``hours`` before.

    ``repeats`` counts those that any client fetched before, ``own_repeats`` those
    that the same client did; ``repeat_ms`` is the time the repeats took.  The fetch
    just before a request decides, found without ordering a busy URL in one task.
    """
    fetches = facts.filter((F.col("outcome") == "success") & F.col("url").isNotNull() & F.col("ts").isNotNull()).select(
        *LINE_KEY, "ts", "client_id", "url", "latency_ms"
    )
    order = ["ts", *LINE_KEY]
    seen = with_previous(fetches, "url", order, "ts", "fetched")
    seen = with_previous(seen, ["url", "client_id"], order, "ts", "own_fetched")

    def recent(before: str):
        return F.unix_micros("ts") - F.unix_micros(before) <= hours * 3_600_000_000

    return seen.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        _count_if(recent("fetched")).alias("repeats"),
        _count_if(recent("own_fetched")).alias("own_repeats"),
        F.coalesce(F.sum(F.when(recent("fetched"), F.col("latency_ms"))), F.lit(0)).cast("bigint").alias("repeat_ms"),
    )
