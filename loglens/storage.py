"""Where jobs keep durable state: checkpoints, stream progress and tables.

State goes below the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
so that it survives the loss of any executor.  Only when the session names no
such folder does it fall back to the session's warehouse folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

STATE_SUBDIR = "loglens"
# Layout version of stored state; a change of layout starts from fresh state
# instead of resuming from folders written in an older layout.
STATE_VERSION = "v3"


def shared_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder when none is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def state_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for one job's durable state, distinct for each set of inputs."""
    digest = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/{STATE_SUBDIR}/{STATE_VERSION}/{job}/{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_location(spark: SparkSession, table: str) -> str:
    """Folder of a catalog table under the session's warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + table


def save_table(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace catalog table ``table`` by ``df``; a rerun never appends.

    The table keeps its data in its warehouse folder, named explicitly so that
    a rerun from a new session replaces the files of an earlier run.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format("parquet").option("path", table_location(spark, table))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return spark.table(table)
