"""Stack traces put back together from the separate lines they were logged as."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.lines import distinct_lines

RECORD_COLUMNS = ("level", "client_id", "stage", "ts", "msg")


def stack_traces(lines: DataFrame, block_lines: int = 100_000) -> DataFrame:
    """One row per trace with the log record it continues.

    A trace line starts with a tab; every other line is a record, and the trace
    lines up to the next record belong to it.  Trace lines before a file's first
    record form a trace without one.

    The record before each trace line is found within blocks of ``block_lines`` line
    numbers, and a summary of one row per block carries the last record over, so a
    huge log file is not ordered by a single task.  Only trace lines keep their text
    on the way; records are looked up for the traces found.
    """
    is_trace = F.col("raw").startswith("\t")
    marked = distinct_lines(lines.select(
        "log_file", "line_no", F.when(is_trace, F.col("raw")).alias("frame"),
        F.floor(F.col("line_no") / block_lines).alias("block"),
    ))
    record = F.when(F.col("frame").isNull(), F.col("line_no"))
    so_far = Window.partitionBy("log_file", "block").orderBy("line_no")
    earlier = Window.partitionBy("log_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy("log_file", "block").agg(F.max(record).alias("last")).select(
        "log_file", "block", F.max("last").over(earlier).alias("carried")
    )
    frames = marked.withColumn("local", F.max(record).over(so_far)).filter(F.col("frame").isNotNull())
    traces = (
        frames.join(carried, ["log_file", "block"])
        .groupBy("log_file", F.coalesce("local", "carried").alias("record_line_no"))
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "frame"))).alias("frames"))
        .select(
            "log_file", F.col("frames")[0]["line_no"].alias("line_no"),
            F.size("frames").cast("bigint").alias("frames"),
            F.array_join(F.col("frames")["frame"], "\n").alias("trace"), "record_line_no",
        )
    )
    wanted = traces.select("log_file", F.col("record_line_no").alias("line_no"))
    records = distinct_lines(
        lines.select("log_file", "line_no", *RECORD_COLUMNS).join(wanted, ["log_file", "line_no"], "left_semi")
    ).withColumnRenamed("line_no", "record_line_no")
    return traces.join(records, ["log_file", "record_line_no"], "left").select(
        "log_file", "line_no", "frames", "trace", "record_line_no", *RECORD_COLUMNS
    )
