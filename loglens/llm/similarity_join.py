"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents with the same set of shingles (five consecutive words, in lower case)
form one class and are compared once.  Classes that share a band of MinHash values
become candidates; a pair's MinHash values are then compared a few at a time, and
the pair is dropped as soon as the posterior probability that its similarity
reaches the threshold falls below a tolerance.  What remains is verified on the
full shingle sets.

Pairs are never written out.  Candidates meet in blocks of bounded size inside
tasks, which return for each class the number of its links and one edge towards
its group; a pair that shares several buckets counts in the first of them only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.staging import join_groups, pick_rows, read_documents, staged, text_key, text_or_empty
from loglens.operators.components import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A pair at the threshold shares none of the bands with probability 0.0001.
BANDS, BAND_ROWS = 23, 5
HASHES = BANDS * BAND_ROWS
TOLERANCE = 1e-4
BLOCK = 256

_U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_FACTORS = _mixed(np.arange(1, HASHES + 1, dtype=_U)) | _U(1)
_OFFSETS = _mixed(np.arange(1001, HASHES + 1001, dtype=_U))
_PLACES = _mixed(np.arange(2001, SHINGLE_WORDS + 2001, dtype=_U)) | _U(1)


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words (letters and digits) of ``text`` in lower case."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda w: F.xxhash64(w))


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes; fewer than five words make one shingle."""
    words = np.asarray(words, dtype=np.int64).view(_U)
    span = min(SHINGLE_WORDS, len(words))
    total = np.zeros(len(words) - span + 1, dtype=_U)
    for k in range(span):
        total += words[k : k + len(total)] * _PLACES[k]
    return np.unique(_mixed(total))


def minhashes(hashes: np.ndarray) -> np.ndarray:
    """``HASHES`` 32-bit minima, computed over slices to bound memory."""
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096]
        values = (part[None, :] * _FACTORS[:, None] + _OFFSETS[:, None]) >> _U(32)
        least = np.minimum(least, values.min(axis=1).astype(np.uint32))
    return least


def _bands(minima: np.ndarray) -> np.ndarray:
    rows = minima.astype(_U).reshape(BANDS, BAND_ROWS)
    total = np.arange(BANDS, dtype=_U)
    for k in range(BAND_ROWS):
        total = _mixed(total * _PLACES[k] + rows[:, k])
    return total.view(np.int64)


@lru_cache(maxsize=None)
def least_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values among ``compared`` that keep a pair alive.

    With every similarity equally likely beforehand, the probability of reaching
    the threshold after m matches is that of at most m successes in compared + 1
    trials of that probability.
    """
    reached = 0.0
    for m in range(compared + 1):
        reached += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if reached >= tolerance:
            return m
    return compared


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(words) for words in batch["words"]]
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "set_id": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "bands": [_bands(minhashes(s)) for s in sets],
            }
        )


def _with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(words) for words in batch.pop("words")]
        yield batch.assign(shingles=[s.tobytes() for s in sets], minima=[minhashes(s).tobytes() for s in sets])


def _similar_pairs(sets: list[np.ndarray], minima: np.ndarray, left: np.ndarray, right: np.ndarray):
    """The pairs ``left[i], right[i]`` whose shingle sets reach the threshold."""
    sizes = np.array([len(s) for s in sets])
    a, b = sizes[left], sizes[right]
    near = np.minimum(a, b) >= THRESHOLD * np.maximum(a, b)
    left, right = left[near], right[near]
    matches = np.zeros(len(left), dtype=np.int64)
    for start in range(0, HASHES, BANDS):
        columns = slice(start, start + BANDS)
        matches += (minima[left, columns] == minima[right, columns]).sum(axis=1)
        alive = matches >= least_matches(start + BANDS)
        left, right, matches = left[alive], right[alive], matches[alive]
    for i, j in zip(left.tolist(), right.tolist()):
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if common >= THRESHOLD * (len(sets[i]) + len(sets[j]) - common):
            yield i, j


def _compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
    """Links within one block, or between two blocks, of a bucket."""
    bucket, low, high = key
    block = block.drop_duplicates("set_id").reset_index(drop=True)
    sets = [np.frombuffer(s, dtype=_U) for s in block["shingles"]]
    minima = np.stack([np.frombuffer(m, dtype=np.uint32) for m in block["minima"]])
    if low == high:
        left, right = np.triu_indices(len(block), 1)
    else:
        side = block["own"].to_numpy() == low
        left, right = (x.ravel() for x in np.meshgrid(np.flatnonzero(side), np.flatnonzero(~side)))
    shared = [set(b) for b in block["buckets"]]
    copies = block["copies"].to_numpy()
    links, texts = np.zeros(len(block), dtype=np.int64), np.zeros(len(block), dtype=np.int64)
    lead = list(range(len(block)))

    def top(i: int) -> int:
        while lead[i] != i:
            lead[i] = i = lead[lead[i]]
        return i

    for i, j in _similar_pairs(sets, minima, left, right):
        lead[top(i)] = top(j)
        if min(shared[i] & shared[j]) == bucket:
            links[i] += copies[j]
            links[j] += copies[i]
            texts[i] += 1
            texts[j] += 1
    heads = [block["set_id"][top(i)] for i in range(len(block))]
    found = pd.DataFrame({"set_id": block["set_id"], "head": heads, "n_links": links, "n_texts": texts})
    return found[(links > 0) | [top(i) != i for i in range(len(block))]]


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group all documents that are linked by a similarity of at least 0.8.

    One row per input row: doc_id, text_key, class_id (smallest doc_id of its
    group, null if none has one), n_links (other documents it is linked to, copies
    included), n_linked_texts (different shingle sets it is linked to) and kept, true
    for the document that stands for its group.  A group is a connected component of
    links.  Texts without words are copies of each other,
    and a null text counts as empty.
    """
    text = text_or_empty()
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_key(text).alias("text_key"), word_hashes(text).alias("words")
    )
    described = staged(
        rows.mapInPandas(_describe, "doc_id long, text_key long, set_id binary, bands array<long>"), "minhashes"
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
    classes = staged(
        described.groupBy("set_id").agg(F.count("*").alias("copies"), first.alias("first"), F.first("bands").alias("bands")),
        "classes",
    )

    # Buckets of at least two classes; of buckets with the same classes one is enough.
    members = classes.select("set_id", F.explode("bands").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(set_id))").alias("x"), F.expr("bit_xor(xxhash64(1, set_id))").alias("y"))
        .filter("n > 1")
        .groupBy("n", "x", "y")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "n")
    )
    candidates = (
        members.join(buckets, "bucket")
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("bucket", "n")).alias("places"))
        .join(classes.select("set_id", "copies", "first"), "set_id")
        .select("set_id", "copies", "places", F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key"))
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("text_key", text_key(F.col("text")))
    chosen = texts.join(candidates, texts.doc_id.eqNullSafe(candidates.id) & (texts.text_key == candidates.key)).select(
        "set_id", "copies", "places", word_hashes(F.col("text")).alias("words")
    )
    compared = (
        chosen.mapInPandas(
            _with_sets,
            "set_id binary, copies long, places array<struct<bucket:long,n:long>>, shingles binary, minima binary",
        )
        .withColumn("place", F.explode("places"))
        .withColumn("blocks", F.ceil(F.col("place.n") / BLOCK))
        .withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "set_id", "copies", "shingles", "minima", "own",
            F.col("places.bucket").alias("buckets"), F.col("place.bucket").alias("bucket"),
            F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        )
        .groupBy("bucket", "low", "high")
        .applyInPandas(_compare, "set_id binary, head binary, n_links long, n_texts long")
    )
    found = staged(compared, "links")
    groups = connected_components(found.select(F.col("set_id").alias("id")), found.select(F.col("set_id").alias("src"), F.col("head").alias("dst")))
    totals = found.groupBy("set_id").agg(F.sum("n_links").alias("links"), F.sum("n_texts").alias("texts"))
    labelled = (
        classes.select("set_id", "copies", "first")
        .join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
        .join(totals, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    smallest = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    result = staged(
        labelled.join(smallest, "component").select(
            "set_id", "copies", "leader",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("texts", F.lit(0)).cast("long").alias("n_linked_texts"),
        ),
        "groups",
    )
    stands = F.col("doc_id").eqNullSafe(F.col("leader.doc_id")) & (F.col("text_key") == F.col("leader.text_key"))
    return join_groups(described.drop("bands"), result, ["set_id"], "copies", ["doc_id", "text_key"]).select(
        "doc_id", "text_key", F.col("leader.doc_id").alias("class_id"), "n_links", "n_linked_texts", stands.alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the one with the
    smallest doc_id, with all its columns."""
    return pick_rows(docs, near_duplicates(docs).filter("kept").select("doc_id", "text_key"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates(read_documents(spark, data_dir)).drop("text_key")
