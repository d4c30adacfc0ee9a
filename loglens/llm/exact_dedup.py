"""Exact duplicates of whole texts, safe when one text fills much of the table.

Texts are equal when they are identical without white space.  Copies meet in
three steps, each grouping by the full content and not only by its digest:

1. every task combines the copies among its own rows,
2. the survivors of one digest are merged in salted groups, so that a text with
   copies everywhere is spread over many tasks,
3. the winners of the salted groups are combined into one per text.

A task therefore never holds more than one row per earlier task and text.  The rows
of a text with very many copies learn in many tasks which of them stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.staging import SPACE, join_groups, read_documents, staged, text_or_empty

# Rank of a row among its copies: more code points first, then the smaller id.
# Kept as one decimal, which hash aggregation can update in place.
_ID_SPAN = "100000000000000000000BD"
_ID_TOP = "9223372036854775808BD"


def _described(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    return (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.length(text).cast("long").alias("n_chars"),
            F.regexp_replace(text, SPACE + "+", "").alias("content"),
        )
        .withColumn("text_sha256", F.sha2("content", 256))
    )


def text_groups(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row per different text: text_sha256, group_size, keep_id, keep_chars.

    The row that stays has the most code points, then the smallest doc_id; rows
    without doc_id come last.  Two different texts with one SHA-256 digest stop
    the job instead of being merged.
    """
    rank = F.expr(
        f"cast(n_chars as decimal(10,0)) * {_ID_SPAN}"
        f" + coalesce({_ID_TOP} - cast(doc_id as decimal(19,0)), 0BD)"
    ).cast("decimal(38,0)")
    salted = (
        _described(docs)
        .withColumn("best", rank)
        .withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("text_sha256", "salt", "content")
        .agg(F.count("*").alias("rows"), F.max("best").alias("best"))
    )
    whole = (
        salted.repartition("text_sha256")
        .groupBy("text_sha256", "content")
        .agg(F.sum("rows").alias("rows"), F.max("best").alias("best"))
        .groupBy("text_sha256")
        .agg(F.count("*").alias("contents"), F.max("rows").alias("group_size"), F.max("best").alias("best"))
    )
    low = F.expr(f"best % {_ID_SPAN}")
    return whole.select(
        "text_sha256",
        F.when(F.col("contents") == 1, F.col("group_size"))
        .otherwise(F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("long"))
        .alias("group_size"),
        F.when(low > 0, F.expr(f"{_ID_TOP} - best % {_ID_SPAN}")).cast("long").alias("keep_id"),
        F.expr(f"floor(best / {_ID_SPAN})").cast("long").alias("keep_chars"),
    )


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every input row with the copy that stays for it.

    Returns doc_id, keep_id, group_size, kept, text_sha256.  A null text counts
    as empty.  Of rows repeated with the same doc_id and length exactly one is
    kept.  An empty table gives an empty result.
    """
    rows = _described(docs).groupBy("doc_id", "n_chars", "text_sha256").agg(F.count("*").alias("repeats"))
    joined = join_groups(rows, staged(text_groups(docs), "texts"), ["text_sha256"], "group_size", ["doc_id"])
    chosen = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars"))
    return (
        joined.withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
        .select("doc_id", "keep_id", "group_size", (chosen & (F.col("nth") == 1)).alias("kept"), "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns unchanged."""
    names = docs.columns
    text = text_or_empty()
    keyed = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in names]).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
        F.length(text).cast("long").alias("chars"),
        F.sha2(F.regexp_replace(text, SPACE + "+", ""), 256).alias("digest"),
    )
    groups = text_groups(docs).select(
        F.col("text_sha256").alias("digest"), F.col("keep_chars").alias("chars"), F.coalesce("keep_id", F.lit(-1)).alias("id")
    )
    kept = keyed.join(groups, ["digest", "chars", "id"])
    # Rows repeated with one doc_id and text all match; the first of them stays.
    # The join already brought them together, so the window moves no text.
    repeats = Window.partitionBy("digest", "chars", "id").orderBy("id")
    return kept.withColumn("nth", F.row_number().over(repeats)).filter("nth = 1").select("row.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the exact duplicates among all documents."""
    return mark_exact_duplicates(read_documents(spark, data_dir))
