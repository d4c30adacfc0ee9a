"""Ordered, per-key sequence operators that stay balanced under skew.

Sessionization and run detection need each key's rows in time order.  Ordering
all rows of a key in one task breaks when one key holds a third of the data, so
these operators cut every key's timeline into time buckets: row-level windows
run per (key, bucket), and what must cross a bucket boundary (the last time,
the latest session start, the latest success) is carried by a small summary of
one row per (key, bucket) whose windows run per key over buckets only.  The
summary grows with the time span of the log, not with its volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.storage import cut_lineage

_FOREVER = Window.unboundedPreceding


def _bucket(ts_col: str, bucket_seconds: int):
    return F.floor(F.unix_seconds(F.col(ts_col)) / bucket_seconds)


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions per ``key``: a new session starts at a key's first row and at
    every row more than ``gap_seconds`` after the previous row.

    ``df`` holds one row per event with non-NULL ``key`` and ``ts``.  Returns
    key, session_start, session_end, n_lines.
    """
    gap_micros = gap_seconds * 1_000_000
    # Rows of one instant share a session, so a busy key has one row per instant.
    # Read three times below: materialize once in the shared checkpoint folder.
    instants = df.groupBy(key, ts).agg(F.count(F.lit(1)).alias("n"))
    rows = cut_lineage(instants.withColumn("bucket", _bucket(ts, bucket_seconds)))

    # Last time of the previous non-empty bucket of the same key.
    span = rows.groupBy(key, "bucket").agg(F.max(ts).alias("hi"))
    prev_hi = span.withColumn(
        "prev_hi", F.lag("hi").over(Window.partitionBy(key).orderBy("bucket"))
    ).select(key, "bucket", "prev_hi")

    in_bucket = Window.partitionBy(key, "bucket").orderBy(ts)
    prev_ts = F.coalesce(F.lag(ts).over(in_bucket), F.col("prev_hi"))
    flagged = rows.join(prev_hi, [key, "bucket"]).withColumn(
        "is_start", prev_ts.isNull() | ((F.unix_micros(F.col(ts)) - F.unix_micros(prev_ts)) > gap_micros)
    )
    # Latest start at or before each row inside its bucket (peers with equal ts included).
    upto = in_bucket.rangeBetween(_FOREVER, Window.currentRow)
    with_local = flagged.withColumn("local_start", F.max(F.when(F.col("is_start"), F.col(ts))).over(upto))

    # Latest start of the earlier buckets, for rows before their bucket's first start.
    starts = with_local.groupBy(key, "bucket").agg(F.max(F.when(F.col("is_start"), F.col(ts))).alias("b_start"))
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(_FOREVER, -1)
    carried = starts.withColumn("carried", F.max("b_start").over(earlier)).select(key, "bucket", "carried")

    labelled = with_local.join(carried, [key, "bucket"]).withColumn(
        "session_start", F.coalesce("local_start", "carried")
    )
    return labelled.groupBy(key, "session_start").agg(
        F.max(ts).alias("session_end"), F.sum("n").alias("n_lines")
    )


def longest_runs(df: DataFrame, key: str, order: list[str], flag: str, bucket_seconds: int = 3600) -> DataFrame:
    """Longest run of consecutive rows with ``flag`` true per ``key``.

    ``order`` is a total order of a key's rows whose first column is a
    timestamp.  Every flagged row belongs to the run opened after the latest
    unflagged row before it, so runs are grouped by that row's position and
    counted with partial aggregation.  Returns key, longest (0 if no flagged
    row) and run_start (the first ``order`` struct of the earliest longest run,
    NULL if none).
    """
    ts = order[0]
    pos = F.struct(*order)
    # Read three times below: materialize once in the shared checkpoint folder.
    rows = cut_lineage(
        df.select(key, *order, flag).withColumn("bucket", _bucket(ts, bucket_seconds)).withColumn("pos", pos)
    )
    breaker = F.when(~F.col(flag), F.col("pos"))

    in_bucket = Window.partitionBy(key, "bucket").orderBy(*order).rowsBetween(_FOREVER, Window.currentRow)
    local = rows.withColumn("local_break", F.max(breaker).over(in_bucket))

    breaks = rows.groupBy(key, "bucket").agg(F.max(breaker).alias("b_break"))
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(_FOREVER, -1)
    carried = breaks.withColumn("carried", F.max("b_break").over(earlier)).select(key, "bucket", "carried")

    flagged = local.filter(F.col(flag)).join(carried, [key, "bucket"]).withColumn(
        "run_id", F.coalesce("local_break", "carried")
    )
    runs = flagged.groupBy(key, "run_id").agg(F.count(F.lit(1)).alias("len"), F.min("pos").alias("first"))
    best = runs.groupBy(key).agg(F.min(F.struct((-F.col("len")).alias("neg_len"), F.col("first"))).alias("b"))
    keys = rows.select(key).distinct()
    return keys.join(best, key, "left").select(
        key,
        F.coalesce(-F.col("b.neg_len"), F.lit(0)).cast("bigint").alias("longest"),
        F.col("b.first").alias("run_start"),
    )


def with_previous(df: DataFrame, key: str | list[str], order: list[str], value: str, prev_name: str = "previous",
                  bucket_seconds: int = 3600) -> DataFrame:
    """Adds ``prev_name``: ``value`` of the previous row of the same ``key`` (one
    column or several, not NULL) in ``order`` (whose first column is a timestamp);
    NULL for a key's first row.

    Rows are ordered per (key, hour); the first row of an hour takes the last
    value of the key's previous non-empty hour from a per-hour summary.
    """
    ts = order[0]
    keys = [key] if isinstance(key, str) else list(key)
    rows = df.withColumn("bucket", _bucket(ts, bucket_seconds))
    in_bucket = Window.partitionBy(*keys, "bucket").orderBy(*order)
    local = rows.withColumn("_lag", F.lag(value).over(in_bucket)).withColumn(
        "_first", F.row_number().over(in_bucket) == 1
    )
    last = rows.groupBy(*keys, "bucket").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    carried = last.withColumn(
        "_carried", F.lag("_last").over(Window.partitionBy(*keys).orderBy("bucket"))
    ).select(*keys, "bucket", "_carried")
    joined = local.join(carried, [*keys, "bucket"])
    return joined.withColumn(prev_name, F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_lag"))).drop(
        "_lag", "_first", "_carried", "bucket"
    )
