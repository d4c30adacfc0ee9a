"""The catalog table of typed log lines, ``loggers``, filled by several jobs.

Lines come from two *sources*: ``shipped``, the live log, and ``archives``.  Each run
writes its lines to new files and then points the table at them:

* A load of the shipped lines replaces those of the load before, in one step.
* A stream starts a load of its own and adds a part to it with every batch.
* Archives are added next to the ones already there.

Files are never changed or removed, so a reader that is under way keeps working.  What
the table shows follows from its folder alone, which holds
``<source>/<load>/<part>``: everything of the archives, and the newest load of the
shipped lines.  A new session with an empty catalog therefore finds the same rows, and a
run that died before it was complete leaves nothing visible.  Files of replaced loads
stay until they are deleted by hand; do so when no reader needs them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.timeparts import utc_day
from loglens.operators.parse import LOG_TABLE_COLUMNS
from loglens.storage import table_location

LOG_TABLE = "loggers"
SHIPPED, ARCHIVES = "shipped", "archives"
FIRST_PART = "0"


def new_load(owner: str = "load") -> str:
    """Name of a load that sorts after all earlier ones."""
    return f"{time.time_ns():020d}-{owner}"


def _complete_parts(spark: SparkSession, table: str) -> list[tuple[str, str, str]]:
    """(source, load, part) of every part whose files are complete."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_location(spark, table)}/*/*/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [tuple(str(status.getPath()).split("/")[-4:-1]) for status in found or []]


def own_load(spark: SparkSession, owner: str, table: str = LOG_TABLE) -> str:
    """The load that ``owner`` began in an earlier run, or else a new one."""
    mine = [load for source, load, _ in _complete_parts(spark, table) if source == SHIPPED and load.endswith(f"-{owner}")]
    return max(mine, default=new_load(owner))


def write_part(rows: DataFrame, source: str, load: str, part: str = FIRST_PART, table: str = LOG_TABLE) -> None:
    """Write typed log rows as one part of a load; writing a part again replaces it.

    Adaptive execution gives each day of line time files of its own, a big day several,
    so that a query on a range of times skips the other files.
    """
    by_day = rows.select(*LOG_TABLE_COLUMNS, utc_day(F.col("ts")).alias("day")).hint("rebalance", "day")
    by_day.drop("day").write.mode("overwrite").parquet(f"{table_location(rows.sparkSession, table)}/{source}/{load}/{part}")


def publish(spark: SparkSession, table: str = LOG_TABLE) -> bool:
    """Make the catalog table show the archives and the newest load of shipped lines.

    Returns whether anything is stored.
    """
    parts = _complete_parts(spark, table)
    if not parts:
        return False
    root = table_location(spark, table)
    newest = max((load for source, load, _ in parts if source == SHIPPED), default=None)
    # The first part of the shipped lines keeps its name, so changing its place swaps loads.
    wanted = {
        (source, FIRST_PART if source == SHIPPED and part == FIRST_PART else f"{load}-{part}"): f"{root}/{source}/{load}/{part}"
        for source, load, part in parts
        if source == ARCHIVES or load == newest
    }
    if not spark.catalog.tableExists(table):
        schema = spark.read.parquet(next(iter(wanted.values()))).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {table} ({columns}, source STRING, part STRING) USING parquet "
                  f"PARTITIONED BY (source, part) LOCATION '{root}'")
    known = {tuple(piece.split("=", 1)[1] for piece in row[0].split("/")) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}

    def spec(key: tuple[str, str]) -> str:
        return f"PARTITION (source='{key[0]}', part='{key[1]}')"

    if (SHIPPED, FIRST_PART) in known & wanted.keys():
        place = wanted[SHIPPED, FIRST_PART]
        spark.sql(f"ALTER TABLE {table} {spec((SHIPPED, FIRST_PART))} SET LOCATION '{place}'")
    gone = sorted(known - wanted.keys())
    if gone:  # the table is external: its files stay
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(spec, gone))}")
    added = [f"{spec(key)} LOCATION '{place}'" for key, place in sorted(wanted.items()) if key not in known]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(added)}")
    spark.catalog.refreshTable(table)
    return True


def replace_shipped_lines(rows: DataFrame, table: str = LOG_TABLE) -> None:
    """Let ``rows`` be the shipped lines of the log table from now on."""
    write_part(rows, SHIPPED, new_load(), table=table)
    publish(rows.sparkSession, table)


def add_archived_lines(rows: DataFrame, table: str = LOG_TABLE) -> None:
    """Add the lines of archives that the log table does not hold yet.

    Archives are told apart by ``log_file``, their path.  Only this column of the
    archived lines is read to find the new ones.
    """
    spark = rows.sparkSession
    if publish(spark, table):
        held = spark.table(table).filter(F.col("source") == ARCHIVES).select("log_file").distinct()
        rows = rows.join(held, "log_file", "left_anti")
    if not rows.isEmpty():
        write_part(rows, ARCHIVES, new_load(), table=table)
        publish(spark, table)
