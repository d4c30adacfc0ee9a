"""Lines repeated across documents, reported as compressed keep bitmaps.

A line's key is the line without surrounding white space and with A-Z in lower
case.  Keys are hashed to 128 bits and partitioned by ranges of the hash.  Within a
range the lines are sorted by hash, document and position, so that one pass over them
meets the document that keeps a line first and its repeats right after.  A key so
frequent that it would fill a range is cut into slices; a summary of these few keys
tells every slice what the others hold.

The result says which lines of a document go as runs ``(start, length)``, which is the
run-length form of a bitmap; no text is moved until a caller applies it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.staging import read_documents, staged, text_key, text_or_empty

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACES = " \t\n\x0b\f\r"
# A key is frequent when it has at least one in so many lines.
_FREQUENT = 1000
_SLICES = 256


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per long line: doc_id, text_key, pos, and its key's hashes h1, h2."""
    text = text_or_empty()
    lines = docs.select("doc_id", text_key(text).alias("text_key"), F.posexplode(_lines(text)).alias("pos", "line"))
    # Shorter lines cannot hold a key of min_chars; they go before the costlier steps.
    stripped = lines.filter(F.length("line") >= min_chars).select(
        "doc_id", "text_key", "pos", F.btrim("line", F.lit(_SPACES)).alias("line")
    )
    keys = stripped.filter(F.length("line") >= min_chars).select(
        "doc_id", "text_key", "pos", F.translate("line", _UPPER, _UPPER.lower()).alias("key")
    )
    return keys.select(
        "doc_id", "text_key", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )


def _frequent_keys(lines: DataFrame) -> DataFrame:
    """h1, h2, n_docs, keeper of the keys that hold a large part of all lines.

    A sketch finds them; their documents are then counted exactly.  There are about
    as many as ``_FREQUENT`` at most, whatever the size of ``lines``.
    """
    sketch = lines.agg(F.expr(f"approx_top_k(h1, {_FREQUENT}, {32 * _FREQUENT})").alias("top"), F.count("*").alias("n"))
    frequent = sketch.select("n", F.inline("top")).filter(F.col("count") * _FREQUENT >= F.col("n")).select(F.col("item").alias("h1"))
    held = lines.join(F.broadcast(frequent), "h1").select("h1", "h2", "doc_id").distinct()
    return held.groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))


def repeated_occurrences(lines: DataFrame, min_docs: int) -> DataFrame:
    """The rows of ``lines`` that repeat a line which a larger doc_id keeps."""
    sliced = lines.join(F.broadcast(_frequent_keys(lines)), ["h1", "h2"], "left").withColumn(
        "slice", F.when(F.col("n_docs").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(_SLICES))).cast("int")
    )
    key = ["h1", "h2", "slice"]
    latest_first = F.desc_nulls_last("doc_id")
    # The windows use these partitions and this order as they are.
    ordered = sliced.repartitionByRange(*key).sortWithinPartitions(*key, latest_first, "pos")
    nth = F.dense_rank().over(Window.partitionBy(*key).orderBy(latest_first))
    counted = ordered.withColumn("nth", nth).withColumn("in_slice", F.max("nth").over(Window.partitionBy(*key)))
    keeps = F.when(F.col("n_docs").isNull(), F.col("nth") == 1).otherwise(F.col("doc_id").eqNullSafe(F.col("keeper")))
    return counted.filter((F.coalesce("n_docs", "in_slice") >= min_docs) & ~keeps).select(*lines.columns)


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Documents that lose lines: doc_id, text_key, n_lines_dropped, dropped.

    Keys of at least ``min_chars`` code points found in at least ``min_docs``
    documents keep their lines only in the largest doc_id holding them.
    ``dropped`` lists runs of dropped lines as (start, length), 0-based and
    ascending.  Rows without doc_id count as one document, smaller than others.
    """
    lines = staged(line_occurrences(docs, min_chars), "lines")
    lost = repeated_occurrences(lines, min_docs)
    positions = lost.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("pos")).alias("at"))
    # A run starts where the previous position is not dropped; pos - rank is constant along a run.
    starts = F.filter("at", lambda p, i: (i == 0) | (F.get("at", i - 1) != p - 1))
    ends = F.filter("at", lambda p, i: F.coalesce(F.get("at", i + 1) != p + 1, F.lit(True)))
    return positions.select(
        "doc_id",
        "text_key",
        F.size("at").cast("long").alias("n_dropped"),
        F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("start"), (e - s + 1).alias("length"))).alias("dropped"),
    )


def _kept_text(lines: Column, dropped: Column) -> Column:
    """Join the lines outside the dropped runs."""
    before = F.transform(
        dropped,
        lambda run, i: F.slice(
            lines,
            F.when(i == 0, 1).otherwise(F.get(dropped, i - 1)["start"] + F.get(dropped, i - 1)["length"] + 1),
            run["start"]
            - F.when(i == 0, 0).otherwise(F.get(dropped, i - 1)["start"] + F.get(dropped, i - 1)["length"]),
        ),
    )
    last = F.element_at(dropped, -1)
    after = F.slice(lines, last["start"] + last["length"] + 1, F.size(lines))
    return F.array_join(F.concat(F.flatten(before), after), "\n")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Apply the bitmaps: doc_id, n_lines (before), n_dropped, text (after).

    A null or empty text is one empty line.  Rows repeated with one doc_id and
    text give equal rows.
    """
    text = text_or_empty()
    bitmaps = line_keep_bitmaps(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "n_dropped", "dropped"
    )
    rows = docs.select("doc_id", text.alias("text"), text_key(text).alias("text_key"))
    joined = rows.join(bitmaps, rows.doc_id.eqNullSafe(bitmaps.id) & (rows.text_key == bitmaps.key), "left")
    split = joined.select("doc_id", "text", "n_dropped", "dropped", _lines(F.col("text")).alias("lines"))
    return split.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(_kept_text(F.col("lines"), F.col("dropped")))
        .alias("text"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped as repeats, digest of the kept text."""
    kept = drop_repeated_lines(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
