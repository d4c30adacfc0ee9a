"""Intermediate tables and readers shared by the corpus operators."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.sources.tables import table_path
from loglens.storage import shared_root

# The six ASCII white-space characters, as a character class.
SPACE = r"[\x20\x09-\x0D]"
# A word is a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


# Folders of the tables that ``staged`` wrote in this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def staged(df: DataFrame, label: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Cuts the lineage: whatever reads the result survives the loss of any
    executor without repeating the work before this point.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/loglens/staged/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", codec).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table made by ``staged`` that nothing reads any more."""
    spark, path = table.sparkSession, _folders.pop(table)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_key(text: Column) -> Column:
    """64-bit hash telling apart the texts of rows that share a doc_id."""
    return F.xxhash64(text)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, spread_by: list[str]) -> DataFrame:
    """Join ``rows`` to the one row of ``groups`` with their ``keys``, whatever the skew.

    ``groups`` is a stored table whose column ``size`` counts the rows of each key.
    Keys holding at least a thousandth of them all, so at most a thousand keys, are
    broadcast to the rows, which then meet copies of such a group in many tasks,
    chosen by a hash of ``spread_by``.  Keys must not be null.
    """
    copies = 256
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = groups.filter(F.col(size) * 1000 >= total).select(*keys, F.lit(True).alias("_hot"))
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*spread_by), F.lit(copies))).otherwise(0).cast("int")
    salted = rows.join(F.broadcast(hot), keys, "left").withColumn("_salt", salt).drop("_hot")
    last = F.when(F.col(size) * 1000 >= total, copies - 1).otherwise(0)
    copied = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), last)))
    return salted.join(copied, [*keys, "_salt"]).drop("_salt")


def pick_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``chosen(doc_id, text_key)``, columns unchanged.

    Of rows repeated with one doc_id and text the first stays.
    """
    keyed = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
        text_key(text_or_empty()).alias("key"),
    )
    wanted = chosen.select(F.coalesce("doc_id", F.lit(-1)).alias("id"), F.col("text_key").alias("key"))
    found = keyed.join(wanted, ["id", "key"], "left_semi")
    repeats = Window.partitionBy("id", "key").orderBy("id")
    return found.withColumn("nth", F.row_number().over(repeats)).filter("nth = 1").select("row.*")
