"""Message sequences that come before crashes of the crawler."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.templates import message_template
from loglens.operators.lines import distinct_lines
from loglens.plans.traces import stack_traces
from loglens.storage import cut_lineage

HISTORY = 10
LONGEST_PATTERN = 3


def histories(messages: DataFrame, value: str, length: int = HISTORY, block: int = 100_000) -> DataFrame:
    """Add to each message the ``value`` of itself and those before it, as ``history``.

    Messages of one client in one log file follow each other by ``line_no``.  They are
    numbered first, then cut into stretches of ``block`` messages that overlap by one
    history, so no task has to order all that a busy client wrote.
    """
    key = ["log_file", "client_id"]
    placed = messages.withColumn("_block", F.floor(F.col("line_no") / block))
    counts = placed.groupBy(*key, "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*key, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy(*key, "_block").orderBy("line_no"))
    numbered = placed.withColumn("_local", local).join(counts, [*key, "_block"]).withColumn("_nth", F.col("_before") + F.col("_local") - 1)

    own = F.floor(F.col("_nth") / block)
    last_ones = F.col("_nth") % block > block - length
    stretches = numbered.withColumn("_own", own).withColumn(
        "_stretch", F.explode(F.when(last_ones, F.array("_own", F.col("_own") + 1)).otherwise(F.array("_own")))
    )
    recent = Window.partitionBy(*key, "_stretch").orderBy("_nth").rowsBetween(1 - length, 0)
    return stretches.withColumn("history", F.collect_list(value).over(recent)).filter("_own = _stretch").select(*messages.columns, "history")


def _count_patterns(templates: np.ndarray):
    """Count the histories that hold each ordered pattern of ``templates`` (ascending).

    A pattern is written as a number whose digits are places in ``templates``, from 1 on.
    """
    base = len(templates) + 1
    picks = [pick for size in range(1, LONGEST_PATTERN + 1) for pick in combinations(range(HISTORY), size)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("history")
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            values = column.flatten().to_numpy(zero_copy_only=False)
            place = np.minimum(np.searchsorted(templates, values), len(templates) - 1)
            digits = np.zeros((len(lengths), HISTORY), dtype=np.int64)
            digits[np.arange(HISTORY) < lengths[:, None]] = np.where(templates[place] == values, place + 1, 0)

            codes = np.zeros((len(lengths), len(picks)), dtype=np.int64)
            for at, pick in enumerate(picks):
                known = (digits[:, pick] > 0).all(axis=1)
                for position in pick:
                    codes[:, at] = codes[:, at] * base + digits[:, position]
                codes[~known, at] = 0
            codes.sort(axis=1)
            once = codes > 0
            once[:, 1:] &= codes[:, 1:] != codes[:, :-1]  # a pattern counts once a history
            crash = np.repeat(batch.column("crash").to_numpy(zero_copy_only=False), once.sum(axis=1))
            found, at = np.unique(codes[once], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.bincount(at, crash, len(found)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(found)))],
                ["code", "crashes", "messages"],
            )

    return count


def crash_precursors(lines: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Patterns of up to three messages that at least ``min_share`` of all crashes follow.

    A crash is a message with a stack trace.  Its history is itself and the nine messages
    before it of the same client in the same log file; a pattern occurs there in order,
    with other messages in between or not.  ``lift`` tells how much more often it comes
    before a crash than before any message.

    Only templates that are frequent before crashes can be part of such a pattern, at most
    ``HISTORY / min_share`` of them, so this list is collected and all other messages are
    passed over.  Every task adds up its own patterns before they are shuffled.
    """
    spark = lines.sparkSession
    messages = distinct_lines(lines.filter(F.col("client_id").isNotNull() & F.col("message").isNotNull()).select(
        "log_file", "line_no", "client_id", message_template(F.col("message")).alias("template")
    ))
    crashed = stack_traces(lines).select("log_file", F.col("record_line_no").alias("line_no"), F.lit(True).alias("crash"))
    marked = cut_lineage(messages.join(crashed, ["log_file", "line_no"], "left").select(
        "log_file", "line_no", "client_id", "template", F.xxhash64("template").alias("id"), F.coalesce("crash", F.lit(False)).alias("crash")
    ))
    n_messages, n_crashes = marked.agg(F.count(F.lit(1)), F.count_if("crash")).first()
    if not n_crashes:
        return spark.createDataFrame([], "pattern array<string>, crashes bigint, messages bigint, lift double")

    known = cut_lineage(histories(marked.drop("template"), "id").select("crash", "history"))
    share = F.col("crashes") / n_crashes
    common = known.filter("crash").select(F.explode(F.array_distinct("history")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("crashes")
    ).filter(share >= min_share)
    names = {row.id: row.template for row in marked.join(common, "id", "left_semi").select("id", "template").distinct().collect()}
    templates = np.array(sorted(names), dtype=np.int64)

    counted = known.mapInArrow(_count_patterns(templates), "code long, crashes long, messages long").groupBy("code").agg(
        F.sum("crashes").alias("crashes"), F.sum("messages").alias("messages")
    ).filter(share >= min_share)
    base = len(templates) + 1
    listed = F.array(*[F.lit(names[i]) for i in templates.tolist()])
    digits = [F.floor(F.col("code") / base**power) % base for power in reversed(range(LONGEST_PATTERN))]
    pattern = F.transform(F.filter(F.array(*digits), lambda d: d > 0), lambda d: F.get(listed, (d - 1).cast("int")))
    return counted.select(pattern.alias("pattern"), "crashes", "messages", (share / (F.col("messages") / n_messages)).alias("lift"))
