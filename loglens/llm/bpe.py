"""Exact byte-pair encoding by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can come last in its
encoding.  An automaton over the vocabulary finds all tokens ending at each
position; the last token of the prefix is the one that is compatible with the last
token of the prefix before it, that is, the two stay side by side when their bytes
are encoded together.  Following these back from the end gives the ids, in time
that grows with the length of the piece and not with the number of merges.

Of many texts at once, the short pieces not met before are encoded side by side: numpy
arrays hold the tokens of all of them and every step does the next merge of each piece.

The vocabulary file is the JSON of a byte-level BPE tokenizer.  It is read once by
the driver and broadcast, a few megabytes whatever the corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.staging import read_documents, text_or_empty

ENCODER_FILE = "byte_bpe_50k.json"
# Pieces and token pairs remembered by a worker; beyond that it starts afresh.
MAX_REMEMBERED = 400_000
# Shorter pieces are encoded side by side, so many at a time.
SHORT_PIECE = 64
TOGETHER = 10_000
# Characters of the texts whose pieces are held at once.
RUN_CHARACTERS = 2_000_000

_NEVER = (1 << 31) - 1


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], ENCODER_FILE)


def _byte_letters() -> dict[str, int]:
    """Printable letters that byte-level vocabularies write for the 256 bytes.

    Printable Latin-1 characters stand for themselves, the others for the code
    points from 256 on, in order.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=3)
def _splitter(top: int) -> re.Pattern:
    """The byte-level split pattern for texts without characters above ``top``."""

    def ranges(kind: str) -> str:
        found, start = [], None
        for code in range(top + 2):
            inside = code <= top and unicodedata.category(chr(code))[0] == kind
            if inside and start is None:
                start = code
            elif not inside and start is not None:
                found.append(f"\\U{start:08x}-\\U{code - 1:08x}")
                start = None
        return "".join(found)

    letters, numbers = ranges("L"), ranges("N")
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(
        rf"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{space}{letters}{numbers}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _highest(text: str) -> int:
    """The smallest of three limits that no character of ``text`` exceeds; patterns
    for fewer characters are faster."""
    try:
        text.encode("latin-1")
        return 0xFF
    except UnicodeEncodeError:
        return 0xFFFF if len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text) else sys.maxunicode


class Remembered(dict):
    """Ids of pieces seen again lately; a missing piece is encoded.

    Pieces seen once wait apart for their return, so that the many rare ones do not
    push out those that come back.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.once: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.once.pop(piece, None)
        if ids is not None:
            if len(self) >= MAX_REMEMBERED * 3 // 4:
                self.clear()
            self[piece] = ids
            return ids
        ids = self.encode(piece)
        if len(piece) < SHORT_PIECE:
            if len(self.once) >= MAX_REMEMBERED // 4:
                self.once.clear()
            self.once[piece] = ids
        return ids


class _Fitting(dict):
    """Whether the tokens of a pair stay side by side; a missing pair is worked out."""

    def __init__(self, side_by_side):
        super().__init__()
        self.side_by_side = side_by_side

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        fits = self[pair] = self.side_by_side(*pair)
        return fits


class Encoder:
    """Encoder and decoder for one vocabulary, with a memory of recent pieces."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = _byte_letters()
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.specials.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.specials.items():
            self.token_bytes[i] = token.encode()
        self._special_split = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None

        # rank of each merge by its pair; the parts of each merged token
        by_bytes = {self.token_bytes[i]: i for i in vocab.values()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for n, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self.rank[pair] = n
            self.parts.setdefault(vocab[left + right], (*pair, n))
        self._right: dict[int, list] = {}
        self._left: dict[int, list] = {}
        self._fits = _Fitting(self._side_by_side)
        self._pieces = Remembered(self._encode_piece)
        self._forget_numbered()

        # The merges sorted by pair, for ``_encode_together``.  No UTF-8 text holds byte 255,
        # which stands for the end of a piece there.
        self._end = size
        self._byte_tokens = np.full(256, size, dtype=np.int64)
        for i in vocab.values():
            if len(self.token_bytes[i]) == 1 and self.token_bytes[i] != b"\xff":
                self._byte_tokens[self.token_bytes[i][0]] = i
        merges = sorted((left * (size + 1) + right, n) for (left, right), n in self.rank.items())
        self._pairs = np.array([*(pair for pair, _ in merges), np.iinfo(np.int64).max], dtype=np.int64)
        self._pair_ranks = np.array([*(n for _, n in merges), _NEVER], dtype=np.int32)
        self._byte_ranks = self._ranks(np.repeat(self._byte_tokens, 256), np.tile(self._byte_tokens, 256))
        self._merged = np.zeros(len(spec["model"]["merges"]), dtype=np.int64)
        for (left, right), n in self.rank.items():
            self._merged[n] = by_bytes[self.token_bytes[left] + self.token_bytes[right]]

        self.automaton = ahocorasick.Automaton()
        stable: set[int] = set()
        for i in sorted(vocab.values(), key=lambda i: len(self.token_bytes[i])):
            if self._encodes_to_itself(i, stable):
                stable.add(i)
                self.automaton.add_word(self.token_bytes[i].decode("latin-1"), (i, len(self.token_bytes[i])))
        self.automaton.make_automaton()

    def _encodes_to_itself(self, token: int, stable: set[int]) -> bool:
        if token not in self.parts:
            return len(self.token_bytes[token]) == 1
        left, right, rank = self.parts[token]
        return left in stable and right in stable and self._side_by_side(left, right, rank)

    def _edge(self, token: int, side: int, known: dict[int, list]) -> list:
        """Tokens that stand at one end of ``token`` while it is being merged, each
        with the rank of the merge that takes it in."""
        if token not in known:
            chain, at, until = [], token, _NEVER
            while True:
                chain.append((at, until))
                if at not in self.parts:
                    break
                until, at = self.parts[at][2], self.parts[at][side]
            known[token] = chain
        return known[token]

    def _side_by_side(self, left: int, right: int, before: int = _NEVER) -> bool:
        """Whether no merge across the border comes before ``before`` and before
        both neighbours are taken in; of equal merges the leftmost comes first."""
        for x, x_until in self._edge(left, 1, self._right):
            for y, y_until in self._edge(right, 0, self._left):
                rank = self.rank.get((x, y), _NEVER)
                if rank < before and rank < x_until and rank <= y_until:
                    return False
        return True

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        last, fits, found = [-1], self._fits, -1  # one token ends at each place
        for end, (token, length) in self.automaton.iter(data):
            if end != found and (length > end or fits[last[end + 1 - length], token]):
                last.append(token)
                found = end
        ids, at = [], len(data)
        while at:
            ids.append(last[at])
            at -= len(self.token_bytes[last[at]])
        ids.reverse()
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the merges of tokens with their right neighbours."""
        pairs = left * (self._end + 1) + right
        nearest = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[nearest] == pairs, self._pair_ranks[nearest], np.int32(_NEVER))

    def _encode_together(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces one after the other, and how many each piece has.  A step does
        one merge in every piece that has any left: the one of lowest rank, of equal ones
        the leftmost."""
        octets = np.frombuffer("".join(pieces).encode("utf-8", "surrogatepass"), dtype=np.uint8)
        characters = np.append(np.flatnonzero(octets & 0xC0 != 0x80), len(octets))
        octets = np.insert(octets, characters[np.cumsum([*map(len, pieces)])], 0xFF).astype(np.int64)
        tokens = self._byte_tokens[octets]
        ends = tokens == self._end
        owner = (np.cumsum(ends) - ends).astype(np.int32)
        ranks = np.append(self._byte_ranks[octets[:-1] * 256 + octets[1:]], np.int32(_NEVER))
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(tokens)))
            going = lowest < _NEVER
            done.append((owner[~going], tokens[~going]))
            owner, tokens, ranks, lowest = owner[going], tokens[going], ranks[going], lowest[going]
            at = np.flatnonzero(ranks == lowest)
            at = at[np.diff(owner[at], prepend=-1) > 0]
            tokens[at] = self._merged[ranks[at]]
            stay = np.ones(len(tokens), dtype=bool)
            stay[at + 1] = False
            owner, tokens, ranks = owner[stay], tokens[stay], ranks[stay]
            at -= np.arange(len(at))  # every merge before took one place away
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = self._ranks(tokens[changed], tokens[changed + 1])
        owner, tokens = map(np.concatenate, zip(*done))
        tokens = tokens[np.argsort(owner, kind="stable")]
        ends = tokens == self._end
        return tokens[~ends].astype("<u4"), np.diff(np.flatnonzero(ends), prepend=-1) - 1

    def _forget_numbered(self) -> None:
        """Start afresh with the pieces of ``encode_all``: each has a number, under which
        ``_firsts`` and ``_sizes`` tell where its ids stand in ``_ids``."""
        self._numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self._ids = np.empty(0, dtype="<u4")
        self._firsts = self._sizes = np.empty(0, dtype=np.int64)

    def _encode_numbered(self, pieces: list[str]) -> None:
        """Keep the ids of ``pieces``, which have the next numbers."""
        long = np.array([len(piece) >= SHORT_PIECE for piece in pieces], dtype=bool)
        short = [piece for piece in pieces if len(piece) < SHORT_PIECE]
        found = [self._encode_together(short[at : at + TOGETHER]) for at in range(0, len(short), TOGETHER)]
        for n in np.flatnonzero(long):
            ids = np.frombuffer(self._encode_piece(pieces[n]), dtype="<u4")
            found.append((ids, np.array([len(ids)])))
        if found:
            ids, sizes = map(np.concatenate, zip(*found))
            numbers = np.argsort(np.argsort(long, kind="stable"))  # the short ones came first
            self._firsts = np.append(self._firsts, (len(self._ids) + np.cumsum(sizes) - sizes)[numbers])
            self._sizes = np.append(self._sizes, sizes[numbers])
            self._ids = np.append(self._ids, ids)

    def _encode_run(self, texts: list[str]) -> list[bytes]:
        if max(len(self._numbers), len(self._ids) // 8) > MAX_REMEMBERED:
            self._forget_numbered()
        known, numbers = len(self._numbers), []
        for text in texts:
            special = self._special_split and self._special_split.search(text)
            pieces = [] if special else _splitter(_highest(text)).findall(text)
            numbers.append(np.fromiter(map(self._numbers.__getitem__, pieces), dtype=np.int64, count=len(pieces)))
        new = [*islice(reversed(self._numbers), len(self._numbers) - known)]
        self._encode_numbered(new[::-1])

        # Put the ids of the pieces where the pieces stand in the texts.
        ends, numbers = np.cumsum([0, *map(len, numbers)]), np.concatenate(numbers)
        sizes = self._sizes[numbers]
        places = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._firsts[numbers] - places[:-1], sizes) + np.arange(places[-1])]
        cuts = places[ends]
        return [
            ids[start:end].tobytes() if end > start else self.encode(text)
            for text, start, end in zip(texts, cuts[:-1], cuts[1:])
        ]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """What ``encode`` gives for each text, faster where many pieces are new."""
        found, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= RUN_CHARACTERS or end == len(texts):
                found += self._encode_run(texts[start:end])
                start, size = end, 0
        return found

    def _encode_ordinary(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, _splitter(_highest(text)).findall(text)))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers.  The strings of
        special tokens become those tokens."""
        if self._special_split is None:
            return self._encode_ordinary(text)
        out = []
        for part in self._special_split.split(text):
            if part in self.specials:
                out.append(self.specials[part].to_bytes(4, "little"))
            elif part:
                out.append(self._encode_ordinary(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        parts = map(self.token_bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
        return b"".join(parts).decode("utf-8", "replace")


_loaded: dict[str, Encoder] = {}


def encoder_for(tokenizer_json: str) -> Encoder:
    """One encoder for each vocabulary and Python worker."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = Encoder(tokenizer_json)
    return _loaded[key]


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the tokenizer file at ``path``, or else the default one."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_column(spark: SparkSession, text: Column, tokenizer: str | None = None) -> Column:
    """Token ids of ``text`` as binary, four little-endian bytes each; null gives null."""
    shared = share_tokenizer(spark, tokenizer)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_for(shared.value)
        for texts in batches:
            yield texts.map(encoder.encode, na_action="ignore")

    return encode(text)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with its texts as token ids: doc_id, ids, n_tokens and decoded, the
    text that the ids give back.  A null or empty text has no tokens."""
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(shared.value)
        for texts in batches:
            ids = [encoder.encode(text) for text in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(i) for i in ids]}, dtype=object)

    return docs.select("doc_id", both(text_or_empty()).alias("both")).select(
        "doc_id",
        "both.ids",
        (F.octet_length("both.ids") / 4).cast("long").alias("n_tokens"),
        "both.decoded",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of tokens, digest of its ids and of the decoded text."""
    encoded = encode_documents(read_documents(spark, data_dir))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
