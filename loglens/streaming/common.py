"""Building blocks shared by the streaming jobs.

Source: ``crawl_log`` read as a file stream, a bounded number of files per
micro-batch.  Sinks use ``foreachBatch`` with two kinds of durable state below
one folder per job:

* a *seen* store of line keys (log_file, line_no), one folder per batch id and
  partitioned by a day column, so a redelivered copy arriving in any later
  batch is recognised by an anti-join that reads only the days the batch
  touches; a replayed batch rewrites its own folder and never counts twice;
* *versioned* tables: each batch appends version = batch id, so a batch that
  is replayed after a crash overwrites its own version and readers take the
  latest one.

Spark's checkpoint (offsets and commits) makes the source resume after the
last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.operators.lines import LINE_KEY


# Log files taken by one micro-batch: enough to share the fixed work of a batch
# (looking up stored keys, merging state), few enough to bound what a restart repeats.
FILES_PER_BATCH = 256


def log_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream of shipped log rows from a Parquet file or folder."""
    path = path.rstrip("/")
    schema = spark.read.parquet(path).schema
    parent, name = path.rsplit("/", 1)
    # A file source lists a folder or a glob; writing the last character as a
    # one-character class makes a glob that matches exactly this name, so a
    # single Parquet file works as well as a folder of them.
    exact_glob = f"{parent}/{name[:-1]}[{name[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("basePath", parent)
        .parquet(exact_glob)
    )


def _spread_batches(handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap ``handle`` so that a micro-batch read in fewer splits than cores is
    spread over the cores (and kept for the batch) before it is parsed."""

    def spread_handle(batch: DataFrame, batch_id: int) -> None:
        cores = batch.sparkSession.sparkContext.defaultParallelism
        small = batch.rdd.getNumPartitions() < cores
        if small:
            batch = batch.repartition(cores).persist()
        try:
            handle(batch, batch_id)
        finally:
            if small:
                batch.unpersist()

    return spread_handle


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handle`` and stop."""
    query = (
        stream.writeStream.foreachBatch(_spread_batches(handle))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_or_none(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException:  # nothing written yet
        return None


def append_new_facts(batch: DataFrame, batch_id: int, facts_root: str, day_col: str,
                     complete: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Rows of ``batch`` whose line was not stored by an earlier batch, one per line.

    ``complete`` may add columns to the new rows before they are stored; columns that
    follow from the others need not be compared to find copies.  Rows are brought
    together by day in partitions of bounded size, which writing sorts.

    The rows are stored as this batch's folder of the facts store (replacing it
    if the batch is replayed) and returned as read back from that folder.  The
    anti-join reads only the ``day_col`` partitions present in the batch (a
    short list of days, taken on the driver).
    """
    spark = batch.sparkSession
    rows = batch.distinct().persist()
    try:
        days = [r[0] for r in rows.select(day_col).distinct().collect()]
        new = rows
        stored = read_or_none(spark, facts_root)
        if stored is not None:
            prior = stored.filter(F.col("batch") < batch_id)
            present = [d for d in days if d is not None]
            cond = F.col(day_col).isin(present) if present else F.lit(False)
            if None in days:
                cond = cond | F.col(day_col).isNull()
            new = rows.join(prior.filter(cond).select(*LINE_KEY), list(LINE_KEY), "left_anti")
        new = new.hint("rebalance", day_col)
        if complete is not None:
            new = complete(new)
        target = f"{facts_root}/batch={batch_id}"
        new.write.mode("overwrite").partitionBy(day_col).parquet(target)
        schema = new.schema
    finally:
        rows.unpersist()
    return spark.read.schema(schema).parquet(target).select(*schema.names)


def read_facts(spark: SparkSession, facts_root: str) -> DataFrame | None:
    """Every stored fact (column ``batch`` dropped)."""
    stored = read_or_none(spark, facts_root)
    return None if stored is None else stored.drop("batch")


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Store ``df`` as version ``version`` (replacing that version if present)."""
    df.write.mode("overwrite").parquet(f"{root}/version={version}")


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None,
                before: int | None = None) -> DataFrame | None:
    """Latest stored version under ``root`` (below ``before`` if given); None
    when there is none.  A batch merges into the state left by the batches
    before it, so reading below its own id makes a replayed batch count once."""
    stored = read_or_none(spark, root, None if schema is None else schema.add("version", "bigint"))
    if stored is None:
        return None
    if before is not None:
        stored = stored.filter(F.col("version") < before)
    latest = stored.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    return stored.filter(F.col("version") == latest).drop("version")
