"""Alignment of two tokenizers over the same documents.

Both tokenizers cut a text into tokens that end at certain byte offsets.  Where both
end a token, the text falls into *groups* that can be translated into each other.  The
common ends are found by galloping: the tokenizer with fewer tokens drives, and each of
its ends is searched in the longer list in steps that double until they pass it, then by
halving the last step.  The ranks found on the way also tell which tokens overlap.

Overlapping tokens are *linked*.  How many documents link a pair of ids tells which
partners belong together, so pairs are counted over the whole corpus and every document
is judged by these counts.  Pairs are counted in *blocks* of documents first: a pair
travels once for each block, not for each document, and no pair is more than a small
share of what travels, however common it is.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.bpe import MAX_REMEMBERED, default_tokenizer, encoder_for
from loglens.llm.staging import read_documents, staged, text_or_empty

PIECE_FILE = "piece_bpe_32k.model"
# Characters of text in a block of documents; a longer text is a block of its own.
BLOCK_CHARS = 2_000_000

_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, block long"
_LINKED = f"{_DOCUMENT}, links binary, pairs array<long>, pair_docs array<int>"


class BytePairs:
    """Ids and token bytes of a byte-level BPE vocabulary; special tokens are plain text.

    Every byte is a token, so the tokens of a text always join to a space and the text.
    """

    def __init__(self, tokenizer_json: str):
        self._encoder = encoder_for(json.dumps(json.loads(tokenizer_json) | {"added_tokens": []}))
        self.token_bytes = self._encoder.token_bytes

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self._encoder.encode(" " + text), dtype="<u4").astype(np.int64)


class Changed(ValueError):
    """A tokenizer has no tokens that join to the text as it is."""


class Pieces:
    """Ids and token bytes of a sentencepiece model that puts a space before the text."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.token_bytes = [
            bytes([int(name[3:5], 16)]) if self._model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self._lengths = np.array([len(t) for t in self.token_bytes])
        # No piece goes on after a word, so the ids of a word are remembered.
        self._by_word = not any(re.search("[^▁]▁", name) for name in names)
        self._words: dict[str, bytes] = {}

    def _exact(self, spaced: str) -> np.ndarray:
        """Ids of a text given with the space before it."""
        # the model has no ids for an empty text, but a space may end a longer one
        ids = self._model.encode(spaced[1:]) if len(spaced) > 1 else [self._model.piece_to_id("▁")]
        if b"".join(map(self.token_bytes.__getitem__, ids)) != spaced.encode("utf-8", "surrogatepass"):
            raise Changed(spaced)
        return np.array(ids, dtype="<u4")

    def _remember(self, words: list[str]) -> None:
        """Encode new words in one piece, in the order of their text: only its last word
        can be all spaces, which would run into a word after it."""
        ids = self._exact("".join(words))
        word_ends = np.cumsum([len(word.encode("utf-8", "surrogatepass")) for word in words])
        cuts = (4 * np.searchsorted(np.cumsum(self._lengths[ids]), word_ends, "right")).tolist()
        packed = ids.tobytes()
        self._words.update(zip(words, map(packed.__getitem__, map(slice, [0, *cuts], cuts))))

    def encode(self, text: str) -> np.ndarray:
        # the model reads its own mark for a space as a space
        if not self._by_word or "▁" in text:
            return self._exact(" " + text).astype(np.int64)
        if len(self._words) >= MAX_REMEMBERED:
            self._words.clear()
        words = re.findall(" +[^ ]*", " " + text)
        new = [word for word in dict.fromkeys(words) if word not in self._words]
        if new:
            self._remember(new)
        ids = b"".join(map(self._words.__getitem__, words))
        for word in new:
            if len(word) >= 64:
                del self._words[word]
        return np.frombuffer(ids, dtype="<u4").astype(np.int64)


def gallop(wanted: np.ndarray, start: np.ndarray, stop: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of ``wanted``, the first position from ``start`` on where the ascending
    ``ends`` reach it, or ``stop``.  All searches advance together."""
    low, high = start.copy(), start.copy()
    step, active = 1, np.arange(len(wanted))
    while len(active):  # ends before ``low`` are too small
        reach = np.minimum(low[active] + step - 1, stop[active] - 1)
        short = (reach >= low[active]) & (ends[reach] < wanted[active])
        high[active] = np.where(short, stop[active], np.maximum(reach, low[active]))
        low[active[short]] = reach[short] + 1
        active, step = active[short], step * 2
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        short = ends[middle] < wanted[active]
        low[active[short]] = middle[short] + 1
        high[active[~short]] = middle[~short]
        active = active[low[active] < high[active]]
    return low


def gallop_in_order(wanted: np.ndarray, start: np.ndarray, stop: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``gallop`` for ascending ``wanted``: every second one is searched first, the others
    go on from where the one before them ended, so most take a step or two."""
    if len(wanted) < 2:
        return gallop(wanted, start, stop, ends)
    found = np.empty_like(start)
    found[::2] = gallop_in_order(wanted[::2], start[::2], stop[::2], ends)
    found[1::2] = gallop(wanted[1::2], np.maximum(start[1::2], found[:-1:2]), stop[1::2], ends)
    return found


def _links(ends: np.ndarray, bounds: np.ndarray, other_ends: np.ndarray, other_bounds: np.ndarray, docs: np.ndarray):
    """Align the tokens of ``docs`` with the other tokenizer's longer lists.

    Ends are byte offsets over all documents in a row; the tokens of document ``d``
    are ``bounds[d]`` to ``bounds[d + 1]``.  Gives the tokens, for each the first and
    last token it overlaps, and whether its end is common.
    """
    counts = np.diff(bounds)[docs]
    token = np.repeat(bounds[docs] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
    start, stop = (np.repeat(b[docs], counts) for b in (other_bounds[:-1], other_bounds[1:]))
    last = gallop_in_order(ends[token], start, stop, other_ends)
    common = other_ends[last] == ends[token]
    first = np.where(token == np.repeat(bounds[docs], counts), start, np.concatenate(([0], (last + common)[:-1])))
    return token, first, last, common


@lru_cache(maxsize=4)
def _decimal(size: int, mark: str) -> np.ndarray:
    return np.array([f"{i}{mark}" for i in range(size)], dtype=object)


def _group_texts(a, b, a_bounds, b_bounds, a_last, b_last, sizes) -> list[str]:
    """For every document ``a1,a2|b1;a3|b2,b3``: the ids of each group."""
    a_before = np.concatenate(([0], np.cumsum(a_last)[:-1]))  # groups closed before each token
    b_before = np.concatenate(([0], np.cumsum(b_last)[:-1]))
    a_closed = np.concatenate(([0], np.flatnonzero(a_last) + 1))  # tokens in the groups so far
    b_closed = np.concatenate(([0], np.flatnonzero(b_last) + 1))
    out = np.empty(len(a) + len(b), dtype=object)
    out[np.arange(len(a)) + b_closed[a_before]] = np.where(a_last, _decimal(sizes[0], "|")[a], _decimal(sizes[0], ",")[a])
    out[np.arange(len(b)) + a_closed[b_before + 1]] = np.where(b_last, _decimal(sizes[1], ";")[b], _decimal(sizes[1], ",")[b])
    bounds = (a_bounds + b_bounds).tolist()
    return ["".join(out[x:y].tolist())[:-1] for x, y in zip(bounds, bounds[1:])]


def _pack(numbers: np.ndarray) -> bytes:
    """Small whole numbers as compressed bytes, all low bytes first, after their count."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(4, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:4], "little")
    planes = pa.decompress(packed[4:], decompressed_size=4 * count, codec="zstd", asbytes=True)
    return np.frombuffer(planes, dtype=np.uint8).reshape(4, count).T.copy().view("<u4").ravel().astype(np.int64)


class Aligner:
    """Aligns blocks of texts between the two tokenizers."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.kinds = BytePairs(tokenizer_json), Pieces(model)
        self.lengths = [np.array([len(t) for t in kind.token_bytes]) for kind in self.kinds]

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers, none if either changes the text."""
        try:
            if text:
                pieces = self.kinds[1].encode(text)
                return self.kinds[0].encode(text), pieces
        except Changed:
            pass
        return (np.zeros(0, dtype=np.int64),) * 2

    def align(self, doc_ids: list, texts: list[str], block: int) -> pd.DataFrame:
        """One row for each text; the first also holds the pairs of the block."""
        encoded = [self._encode(text) for text in texts]
        ids = [np.concatenate([e[side] for e in encoded]) for side in (0, 1)]
        bounds = [np.concatenate(([0], np.cumsum([len(e[side]) for e in encoded]))) for side in (0, 1)]
        ends = [np.cumsum(self.lengths[side][ids[side]]) for side in (0, 1)]
        a_count, b_count = np.diff(bounds[0]), np.diff(bounds[1])

        doc, pair, last = [], [], [np.zeros(len(i), dtype=bool) for i in ids]
        for short, docs in ((0, np.flatnonzero(a_count <= b_count)), (1, np.flatnonzero(a_count > b_count))):
            docs = docs[a_count[docs] > 0]
            if not len(docs):
                continue
            token, low, high, common = _links(ends[short], bounds[short], ends[1 - short], bounds[1 - short], docs)
            last[short][token[common]] = last[1 - short][high[common]] = True
            spread = high - low + 1
            other = np.repeat(low - np.concatenate(([0], np.cumsum(spread)[:-1])), spread) + np.arange(spread.sum())
            pairs = [ids[short][np.repeat(token, spread)], ids[1 - short][other]]
            pair.append(pairs[short] << 32 | pairs[1 - short])
            doc.append(np.repeat(np.repeat(docs, np.diff(bounds[short])[docs]), spread))
        doc, pair = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (doc, pair))

        known, at = np.unique(pair, return_inverse=True)
        held, times = np.unique(doc * max(1, len(known)) + at, return_counts=True)  # each pair once a document
        held_doc, held_pair = np.divmod(held, max(1, len(known)))
        cuts = np.searchsorted(held_doc, np.arange(len(texts) + 1))
        links = [_pack(np.concatenate([np.diff(held_pair[x:y], prepend=0), times[x:y]])) for x, y in zip(cuts, cuts[1:])]
        groups = _group_texts(*ids, *bounds, *last, [len(x) for x in self.lengths])
        rows = pd.DataFrame(
            {
                "doc_id": pd.array(doc_ids, dtype="Int64"),
                "n_a": a_count,
                "n_b": b_count,
                "n_groups": np.diff(np.concatenate(([0], np.cumsum(last[0])))[bounds[0]]),
                "n_links": np.bincount(doc, minlength=len(texts)),
                "groups_sha256": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
                "block": block,
                "links": links,
            }
        )
        rows["pairs"] = [known] + [None] * (len(texts) - 1)
        rows["pair_docs"] = [np.bincount(held_pair, minlength=len(known)).astype(np.int32)] + [None] * (len(texts) - 1)
        return rows


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """One for each Python worker, which remembers words from task to task."""
    return Aligner(tokenizer_json, model)


def _judge(docs: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Best links and the sum of counts of the documents of one block."""
    counts = np.zeros(len(pairs), dtype=np.int64)
    best = np.zeros(len(pairs), dtype=np.int64)
    counts[pairs["at"]], best[pairs["at"]] = pairs["docs"], pairs["best"]
    totals = []
    for packed, n_links in zip(docs["links"], docs["n_links"]):
        if not n_links:
            totals.append((0, 0))
            continue
        numbers = _unpack(packed)
        pair, times = np.cumsum(numbers[: len(numbers) // 2]), numbers[len(numbers) // 2 :]
        totals.append((int(best[pair] @ times), int(counts[pair] @ times)))
    return docs.drop(columns=["links", "block"]).assign(n_best=[t[0] for t in totals], count_sum=[t[1] for t in totals])


def align_documents(docs: DataFrame, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """Alignment of two tokenizations of every text of ``docs(doc_id, text)``.

    ``tokenizer`` is the JSON file of a byte-level BPE tokenizer (A), ``pieces`` a
    sentencepiece model (B); by default both come from the folder TOKENIZER_DIR.  Gives
    for each row doc_id, the numbers of tokens ``n_a`` and ``n_b``, of groups and of
    links, ``groups_sha256``, a digest of the ids of all groups, ``n_best``, the links
    whose pair is held by more documents than any other pair of its A id (or as many),
    and ``count_sum``, those numbers of documents added up over the links.  Null and
    empty texts, and texts that a tokenizer changes, have zeros and an empty digest.
    Repeated rows count as documents of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        model = file.read()
    shared = spark.sparkContext.broadcast((vocabulary, model))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(*shared.value)
        ids, texts, size = [], [], 0
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                if texts and size + len(text) > BLOCK_CHARS:
                    yield aligner.align(ids, texts, block)
                    ids, texts, size, block = [], [], 0, block + 1
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(text)
                size += len(text)
        if texts:
            yield aligner.align(ids, texts, block)

    aligned = staged(docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInPandas(align, _LINKED), "token-links")
    held = aligned.filter("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("at", "held"))
    counts = held.groupBy(F.col("held.pairs").alias("pair")).agg(F.sum("held.pair_docs").alias("docs"))
    counts = staged(counts, "token-pairs")
    # one row for each id of the vocabulary at most
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("docs").alias("highest"))
    judged = counts.join(F.broadcast(highest), F.shiftright("pair", 32) == F.col("a")).select(
        "pair", "docs", (F.col("docs") == F.col("highest")).cast("int").alias("best")
    )
    wanted = held.select("block", "at", F.col("held.pairs").alias("pair")).join(judged, "pair").select(F.col("block").alias("in_block"), "at", "docs", "best")
    result = aligned.drop("pairs", "pair_docs").groupBy("block").cogroup(wanted.groupBy("in_block"))
    names = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return result.applyInPandas(_judge, names)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of every document of a data folder."""
    return align_documents(read_documents(spark, data_dir)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
