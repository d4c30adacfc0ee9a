"""How long failed URLs stay missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3600 * 1_000_000


def failed_url_survival(facts: DataFrame) -> DataFrame:
    """Per status code and hours since the first failure, the chance that a URL is still missing.

    ``facts`` are request facts with url, ts, outcome and status_code.  URLs never fetched
    count as missing for as long as the log watches them (Kaplan-Meier estimate), so the
    chance is not biased by those that failed lately.  Requests are reduced to one row for
    each URL and instant before they meet the URL's first failure.
    """
    known = facts.filter(F.col("url").isNotNull() & F.col("ts").isNotNull())
    end = known.agg(F.max("ts").alias("end")).scalar()
    failed = F.col("outcome") == "failure"
    instants = known.groupBy("url", "ts").agg(
        F.max(failed).alias("failed"), F.max(~failed).alias("obtained"), F.max(F.when(failed, F.col("status_code"))).alias("status_code")
    )
    first = instants.filter("failed").groupBy("url").agg(F.min(F.struct("ts", "status_code")).alias("first"))
    obtained = instants.filter("obtained").select("url", F.col("ts").alias("at"))
    urls = first.join(obtained, "url", "left").groupBy("url", "first").agg(
        F.min(F.when(F.col("at") > F.col("first.ts"), F.col("at"))).alias("at")
    )
    waited = (F.unix_micros(F.coalesce("at", end)) - F.unix_micros("first.ts")) / HOUR_MICROS
    times = urls.select(
        "first.status_code", F.col("at").isNotNull().cast("bigint").alias("recovered"),
        F.when(F.col("at").isNull(), F.floor(waited)).otherwise(F.ceil(waited)).cast("bigint").alias("hours"),
    )
    counts = times.groupBy("status_code", "hours").agg(F.sum("recovered").alias("recovered"), F.count("*").alias("urls"))
    start = counts.select("status_code").distinct().select("status_code", *[F.lit(0).cast("bigint").alias(c) for c in ("hours", "recovered", "urls")])
    counts = counts.unionByName(start).groupBy("status_code", "hours").agg(F.sum("recovered").alias("recovered"), F.sum("urls").alias("urls"))

    by_code = Window.partitionBy("status_code")
    at_risk = F.sum("urls").over(by_code.orderBy(F.col("hours").desc()))
    rows = counts.withColumn("at_risk", at_risk).filter("hours = 0 OR recovered > 0")
    missing = F.product(1 - F.col("recovered") / F.col("at_risk")).over(by_code.orderBy("hours"))
    return rows.select("status_code", "hours", "at_risk", "recovered", missing.alias("still_missing"))
