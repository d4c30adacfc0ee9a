"""Counting which intervals overlap, without building the overlapping pairs.

Of all intervals that start before another one ends, those overlap it that have not
ended when it starts.  So two running counts answer for every interval, and a pair is
never formed, however long the intervals are or however many overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTERS = ("opened", "closed", "brief")


def count_overlaps(intervals: DataFrame, others: DataFrame, name: str, by: Sequence[str] = (),
                   block_seconds: int = 600) -> DataFrame:
    """``intervals`` with the number of ``others`` overlapping each, as column ``name``.

    Both have ``start`` and ``end`` in microseconds, ``start`` not after ``end``.  One
    overlaps if it starts before the interval ends and ends after it starts, both
    strictly.  Only others that are equal in the columns ``by`` count.  Rows of
    ``intervals`` must differ.

    The counts run within blocks of time and a summary with one row for each block
    carries them on, so no task orders the whole time line.  Others are counted for each
    instant first, which bounds a block whatever the number of rows.
    """
    length = block_seconds * 1_000_000
    brief = F.col("start") == F.col("end")
    ends = F.array(
        F.struct(F.col("start").alias("at"), (~brief).cast("long").alias("opened"), F.lit(0).cast("long").alias("closed"), brief.cast("long").alias("brief")),
        F.struct(F.col("end").alias("at"), F.lit(0).cast("long").alias("opened"), (~brief).cast("long").alias("closed"), F.lit(0).cast("long").alias("brief")),
    )
    instants = others.select(*by, F.inline(ends)).groupBy(*by, "at").agg(*[F.sum(c).alias(c) for c in COUNTERS])
    # At one instant, ends of intervals come before what happens then, starts after it.
    asked = intervals.select(*by, F.struct(*intervals.columns).alias("interval"), F.inline(F.array(
        F.struct(F.col("end").alias("at"), F.lit(0).alias("turn")), F.struct(F.col("start").alias("at"), F.lit(2).alias("turn")),
    )))
    events = instants.withColumn("turn", F.lit(1)).unionByName(asked, allowMissingColumns=True).withColumn(
        "block", F.floor(F.col("at") / length)
    )

    so_far = Window.partitionBy(*by, "block").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy(*by, "block").agg(*[F.sum(c).alias(c) for c in COUNTERS]).select(
        *[F.col(c).alias(f"_{c}") for c in (*by, "block")],
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in COUNTERS],
    )
    local = events.select("*", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(f"local_{c}") for c in COUNTERS])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by] + [F.col("block") == F.col("_block")]
    counted = local.filter(F.col("interval").isNotNull()).join(blocks, same)

    def until(counter: str, turn: int):
        return F.sum(F.when(F.col("turn") == turn, F.col(f"local_{counter}") + F.col(f"before_{counter}")))

    # Others without length are counted apart: an interval without length overlaps none.
    overlaps = until("opened", 0) - until("closed", 2) + F.greatest(until("brief", 0) - until("brief", 2), F.lit(0))
    return counted.groupBy("interval").agg(overlaps.alias(name)).select("interval.*", name)
