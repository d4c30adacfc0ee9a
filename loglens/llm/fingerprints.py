"""Document fingerprints: a sketch of every word shingle hash below a fixed fraction.

A text's shingles are its runs of five words in lower case (a shorter text is one
shingle), hashed to 32 bits.  The sketch keeps the hashes below a fixed fraction
of the range, so its size follows the text's and two sketches can be merged or
compared whatever the lengths of their texts.  A text with few hashes below the
fraction keeps its ``FLOOR`` smallest ones instead; every sketch is complete up to
its own *reach*, and comparisons use the smaller reach of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.staging import SPACE, read_documents, staged, text_key, text_or_empty

SHINGLE_WORDS = 5
KEEP_ONE_IN = 8
FLOOR = 16
_RANGE = 1 << 32


def _let(value: Column, use) -> Column:
    """Bind ``value`` once for an expression that names it several times."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, keep_one_in: int = KEEP_ONE_IN, floor: int = FLOOR) -> Column:
    """Sorted distinct shingle hashes kept for ``text``; never null, never empty.

    A text without words has the hash of the empty shingle.
    """
    words = F.split(F.lower(F.btrim(text, F.lit(" \t\n\x0b\f\r"))), SPACE + "+", -1)
    hashes = _let(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(1))),
            lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS)).bitwiseAND(F.lit(_RANGE - 1)),
        ),
    )

    def kept(all_hashes: Column) -> Column:
        below = F.array_sort(F.array_distinct(F.filter(all_hashes, lambda h: h < _RANGE // keep_one_in)))
        return _let(
            below,
            lambda b: F.when(F.size(b) >= floor, b).otherwise(
                F.slice(F.array_sort(F.array_distinct(all_hashes)), 1, floor)
            ),
        )

    return _let(hashes, kept)


def reach(kept: Column, keep_one_in: int = KEEP_ONE_IN, floor: int = FLOOR) -> Column:
    """Largest hash value up to which a sketch lacks no hash of its text."""
    return F.when(F.size(kept) < floor, F.lit(_RANGE - 1)).otherwise(
        F.greatest(F.element_at(kept, -1), F.lit(_RANGE // keep_one_in - 1))
    )


def merge(a: Column, b: Column, keep_one_in: int = KEEP_ONE_IN, floor: int = FLOOR) -> Column:
    """Sketch of the two texts' shingles together."""
    union = F.array_sort(F.array_union(a, b))
    return _let(
        union,
        lambda u: _let(
            F.filter(u, lambda h: h < _RANGE // keep_one_in),
            lambda low: F.when(F.size(low) >= floor, low).otherwise(F.slice(u, 1, floor)),
        ),
    )


def _shared(a: Column, b: Column, use) -> Column:
    """Apply ``use(a', b')`` to both sketches cut at the smaller reach."""
    return _let(
        F.least(reach(a), reach(b)),
        lambda top: _let(
            F.struct(F.filter(a, lambda h: h <= top).alias("a"), F.filter(b, lambda h: h <= top).alias("b")),
            lambda cut: use(cut["a"], cut["b"]),
        ),
    )


def similarity(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of both texts, 0 to 1."""
    return _shared(
        a, b, lambda x, y: F.size(F.array_intersect(x, y)) / F.greatest(F.size(F.array_union(x, y)), F.lit(1))
    ).cast("double")


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that also occur in ``b``, 0 to 1."""
    return _shared(
        a, b, lambda x, y: F.size(F.array_intersect(x, y)) / F.greatest(F.size(x), F.lit(1))
    ).cast("double")


def as_string(kept: Column) -> Column:
    """Eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(kept, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def neighbours(docs: DataFrame, buckets: int = 512) -> DataFrame:
    """Link every document to the next and previous one in descending doc_id order.

    Input and result are keyed by (doc_id, text_key), with n_chars; rows repeated
    with one doc_id and text count once, rows without doc_id come last, and the order is
    circular.  Result: doc_id, text_key, n_chars and the structs next and prev.

    The order is found in ranges of ids, each sorted on its own; the ends of the
    ranges, one row per range, are then linked with each other.
    """
    rows = staged(docs.select("doc_id", "text_key", "n_chars").distinct(), "order")
    cuts = rows.approxQuantile("doc_id", [i / buckets for i in range(1, buckets)], 0.1 / buckets)
    cuts = sorted({int(c) for c in cuts})
    place = F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda c: c < F.col("doc_id"))) if cuts else F.lit(0)
    ranged = rows.withColumn("bucket", F.when(F.col("doc_id").isNull(), F.lit(-1)).otherwise(place))

    me = F.struct("doc_id", "text_key", "n_chars")
    order = [F.desc_nulls_last("doc_id"), F.asc("text_key")]
    within = Window.partitionBy("bucket").orderBy(*order)
    linked = ranged.select(
        "bucket", "doc_id", "text_key", "n_chars", F.lead(me).over(within).alias("next"), F.lag(me).over(within).alias("prev")
    )
    # Ends of the ranges: at most buckets + 1 rows each.
    firsts = linked.filter("prev is null").select("bucket", me.alias("first"))
    lasts = linked.filter("next is null").select("bucket", me.alias("last"))
    ends = firsts.join(lasts, "bucket")
    ring = Window.orderBy(F.desc("bucket"))
    top, bottom = ends.agg(F.max_by("first", "bucket").alias("top")), ends.agg(F.min_by("last", "bucket").alias("bottom"))
    joints = (
        ends.select(
            "bucket", F.lead("first").over(ring).alias("after"), F.lag("last").over(ring).alias("before")
        )
        .join(F.broadcast(top))
        .join(F.broadcast(bottom))
        .select("bucket", F.coalesce("after", "top").alias("after"), F.coalesce("before", "bottom").alias("before"))
    )
    return linked.join(F.broadcast(joints), "bucket").select(
        "doc_id",
        "text_key",
        "n_chars",
        F.coalesce("next", "after").alias("next"),
        F.coalesce("prev", "before").alias("prev"),
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited text, and compare them.

    The edited text has its last third (in code points) replaced by as much of
    the start of the next document in descending doc_id order.  Returns doc_id,
    n_chars, edited_text, kept, edited_kept, near_edited, near_next, the last two
    being similarities to the edited and to the next text.  A null text counts
    as empty; a lone document is its own next.
    """
    text = text_or_empty()
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_key(text).alias("text_key"), text.alias("text")
    )
    links = staged(neighbours(rows.withColumn("n_chars", F.length("text").cast("long"))), "links").select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "n_chars", "next", "prev"
    )
    own = rows.join(links, rows.doc_id.eqNullSafe(links.id) & (rows.text_key == links.key)).select(
        "doc_id", "text_key", "text", "n_chars", "prev", sketch(F.col("text")).alias("kept")
    )
    third = F.floor(F.col("prev.n_chars") / 3).cast("int")
    given = own.select(
        F.col("prev.doc_id").alias("to_id"),
        F.col("prev.text_key").alias("to_key"),
        F.substring(F.col("text"), F.lit(1), third).alias("start"),
        F.col("kept").alias("next_kept"),
    ).dropDuplicates(["to_id", "to_key"])
    stays = (F.col("n_chars") - F.floor(F.col("n_chars") / 3)).cast("int")
    edited = own.join(given, own.doc_id.eqNullSafe(given.to_id) & (own.text_key == given.to_key)).select(
        "doc_id",
        "n_chars",
        "kept",
        "next_kept",
        F.concat(F.substring(F.col("text"), F.lit(1), stays), "start").alias("edited_text"),
    )
    sketched = edited.withColumn("edited_kept", sketch(F.col("edited_text")))
    return sketched.select(
        "doc_id",
        "n_chars",
        "edited_text",
        "kept",
        "edited_kept",
        similarity(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        similarity(F.col("kept"), F.col("next_kept")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with similarities."""
    compared = compare_with_edits(read_documents(spark, data_dir))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        as_string(F.col("kept")).alias("fingerprint"),
        as_string(F.col("edited_kept")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
