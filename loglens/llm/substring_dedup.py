"""Passages repeated across documents, found by sliding runs of pieces of text.

A piece is a sentence, or a part of a long one between places that its words alone
determine.  Every run of several consecutive pieces with enough words is hashed; runs
that occur in more than one place are joined over the whole corpus, and the pieces
they cover are removed everywhere but in the first place.  Any repeated passage of 50
words holds such a run, whatever stands around it.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loglens.llm.staging import discard, read_documents, staged, text_or_empty

MIN_PIECES = 2
MIN_WORDS = 15
# Of so many consecutive words within a sentence, a piece ends after one at least.
CUT_WINDOW = 16

# Stands for a missing doc_id, after all others.
NO_ID = (1 << 63) - 1

# A sentence ends with its punctuation before white space, or with its line.
_SENTENCE = re.compile(r"\S(?:[^.!?\n]|[.!?]+(?!\s|$|[.!?]))*(?:[.!?]+|$)?", re.MULTILINE)
_WORD = re.compile(r"\w+")
_HASH = struct.Struct("<qh")
# The columns that hold the hash of a run, and those that name its text.
_RUN = ["run", "run_rest"]
_PLACE = ["doc_id", "text_key"]
# A run is frequent when it has at least one in so many places.
_FREQUENT = 1000
_SLICES = 256


def _cuts(words: list[str]) -> list[int]:
    """Places of the words that end a piece: the last smallest hash of every window.

    Equal words are cut equally, wherever their sentence begins and ends.
    """
    keys, cuts, at = [zlib.crc32(word.encode()) for word in words], [], -1
    for start in range(len(keys) - CUT_WINDOW + 1):
        last = start + CUT_WINDOW - 1
        if at < start:
            at = min(range(last, start - 1, -1), key=keys.__getitem__)
        elif keys[last] <= keys[at]:
            at = last
        else:
            continue
        cuts.append(at)
    return cuts


def _pieces(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and words of every sentence, or of the parts of a long one."""
    for found in _SENTENCE.finditer(text):
        words = _WORD.findall(found[0].lower())
        if len(words) <= CUT_WINDOW:
            if words:
                yield *found.span(), words
            continue
        places = [word.span() for word in _WORD.finditer(text, *found.span())]
        words = [text[a:b].lower() for a, b in places]
        start, first = found.start(), 0
        for cut in _cuts(words[:-1]):
            yield start, places[cut][1], words[first : cut + 1]
            start, first = places[cut + 1][0], cut + 1
        yield start, found.end(), words[first:]


def passage_runs(text: str) -> list[tuple[int, int, int]]:
    """Runs of pieces as (hash, start, end): 10 bytes, and the places in code points.

    From every piece a run leads forward, and to every piece one leads from before,
    each as short as ``MIN_PIECES`` and ``MIN_WORDS`` allow; so the runs inside a
    repeated passage cover it from its first to its last piece.
    """
    places, digests, upto = [], [], [0]
    for start, end, words in _pieces(text):
        places.append((start, end))
        digests.append(xxhash.xxh3_64_digest(" ".join(words)))
        upto.append(upto[-1] + len(words))
    runs, count, first = set(), len(places), 0
    end = 0
    for start in range(count):
        end = max(end, start + MIN_PIECES)
        while end <= count and upto[end] - upto[start] < MIN_WORDS:
            end += 1
        if end > count:
            break
        runs.add((start, end))
    for end in range(MIN_PIECES, count + 1):
        while first + 1 <= end - MIN_PIECES and upto[end] - upto[first + 1] >= MIN_WORDS:
            first += 1
        if upto[end] - upto[first] >= MIN_WORDS:
            runs.add((first, end))
    return [(xxhash.xxh3_128_digest(b"".join(digests[a:b]))[: _HASH.size], places[a][0], places[b - 1][1]) for a, b in sorted(runs)]


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = []
            for doc_id, key, text in batch.iloc[at : at + 500][["doc_id", "text_key", "text"]].itertuples(index=False):
                seen: set[bytes] = set()
                for run, start, end in passage_runs(text):
                    rows.append((doc_id, key, *_HASH.unpack(run), start, end, run in seen))
                    seen.add(run)
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "run", "run_rest", "start", "end", "again"])


def _frequent_runs(runs: DataFrame) -> DataFrame:
    """The first place of each run that holds a large part of all rows: run, run_rest, known.

    There are about as many as ``_FREQUENT`` at most, whatever the size of ``runs``.
    """
    sketch = runs.agg(F.expr(f"approx_top_k(run, {_FREQUENT}, {8 * _FREQUENT})").alias("top"), F.count("*").alias("rows")).first()
    frequent = [found["item"] for found in sketch["top"] or [] if found["count"] * _FREQUENT >= sketch["rows"]]
    return runs.filter(F.col("run").isin(frequent)).groupBy(*_RUN).agg(F.min(F.struct(*_PLACE)).alias("known"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages to remove: doc_id, text_key, spans.

    ``spans`` lists (start, end, first_doc_id) in code points.  The first place of a
    passage is in the smallest doc_id, and there the first one in the text; rows
    without doc_id come after all others.  Of different texts with one doc_id a single one
    comes first.  ``text_key`` is a 32-bit hash that tells these apart; a missing doc_id
    is given as ``NO_ID``.
    """
    text = text_or_empty()
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.hash(text).alias("text_key"), text.alias("text")
    )
    runs = staged(
        rows.mapInPandas(_runs, "doc_id long, text_key int, run long, run_rest int, start int, end int, again boolean"), "runs"
    )
    # Places of a frequent run are told the first one and spread over slices; those of others are sorted, the first one leading.
    place, in_slice = F.struct(*_PLACE), F.pmod(F.xxhash64("doc_id", "start"), F.lit(_SLICES)).cast("int")
    sliced = runs.join(F.broadcast(_frequent_runs(runs)), _RUN, "left").withColumn("slice", F.when(F.col("known").isNotNull(), in_slice))
    in_order = Window.partitionBy(*_RUN, "slice").orderBy(*_PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sliced.withColumn("first", F.coalesce("known", F.first(place).over(in_order)))
    covered = placed.filter(F.col("again") | (place != F.col("first")))
    first_doc_id = F.nullif("first.doc_id", F.lit(NO_ID)).alias("first_doc_id")
    spans = staged(
        covered.groupBy(*_PLACE).agg(F.array_sort(F.collect_set(F.struct("start", "end", first_doc_id))).alias("spans")), "spans"
    )
    discard(runs)
    return spans


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series, copies: pd.Series) -> pd.Series:
    def cut(text: str, places, copy: bool) -> str:
        if copy:  # the first copy of the row holds all its passages
            places = [{"start": start, "end": end} for start, end in sorted(run[1:] for run in passage_runs(text))]
        if places is None:
            return text
        kept, at = [], 0
        for place in places:
            if place["start"] > at:
                kept.append(text[at : place["start"]])
            at = max(at, place["end"])
        return "".join([*kept, text[at:]])

    return pd.Series([cut(*row) for row in zip(texts, spans, copies)], dtype=object)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without its repeated passages: doc_id, text, n_removed (code
    points), first_doc_ids (documents that keep the removed passages).

    Of rows repeated with one doc_id and text the first keeps its passages.  A null text
    counts as empty; other columns are ignored.
    """
    text = text_or_empty()
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.hash(text).alias("text_key"), text.alias("full")
    )
    # The join brings copies of a row together, so the window moves no text.
    copies = Window.partitionBy("doc_id", "text_key").orderBy("doc_id")
    joined = rows.join(repeated_passages(docs), ["doc_id", "text_key"], "left").withColumn("copy", F.row_number().over(copies) > 1)
    own_id = F.nullif("doc_id", F.lit(NO_ID))
    kept = joined.select(
        own_id.alias("doc_id"), "full", F.when(F.col("copy"), F.array(own_id)).otherwise(F.col("spans.first_doc_id")).alias("firsts"),
        _without(F.col("full"), F.col("spans"), F.col("copy")).alias("text"),
    )
    return kept.select(
        "doc_id",
        "text",
        (F.length("full") - F.length("text")).cast("long").alias("n_removed"),
        F.when(F.length("full") > F.length("text"), F.array_distinct("firsts")).otherwise(F.array().cast("array<bigint>")).alias("first_doc_ids"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document already holds."""
    return drop_repeated_passages(read_documents(spark, data_dir))
