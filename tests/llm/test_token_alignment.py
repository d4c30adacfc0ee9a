"""Token alignment against the tokenizer libraries and all pairs of tokens.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from loglens.llm import token_alignment
from loglens.llm.bpe import default_tokenizer

SCHEMA = "doc_id long, text string, n_a string, pairs long"


def tokens(text):
    """Ids and byte ranges of both tokenizers, from their libraries."""
    encoder = Tokenizer.from_file(default_tokenizer())
    encoder.encode_special_tokens = True
    letters = {chr(b): b for b in range(33, 127)} | {chr(b): b for b in [*range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in letters)}
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.PIECE_FILE))
    a = [(i, bytes(letters[c] for c in encoder.id_to_token(i))) for i in encoder.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
    whole = (" " + text).encode()
    if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
        return [], []
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
    return tuple([(i, end - len(t), end) for (i, t), end in zip(side, e)] for side, e in zip((a, b), ends))


def brute_force(rows):
    documents, held = [], Counter()
    for doc_id, text, *_ in rows:
        a, b = tokens(text or "")
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        held.update(set(links))
        common = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = []
        for start, end in zip([0, *common], common):
            sides = (",".join(str(i) for i, low, high in side if start <= low and high <= end) for side in (a, b))
            groups.append("|".join(sides))
        documents.append((doc_id, len(a), len(b), len(common), links, ";".join(groups)))
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    return [
        (d, a, b, g, len(links), sum(held[x] == highest[x[0]] for x in links), sum(held[x] for x in links),
         hashlib.sha256(text.encode()).hexdigest() if text else "")
        for d, a, b, g, links, text in documents
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["the", "Übergröße", "tokenization", "réseau", "zz9", "don't", "  ", "\n", "niño", "😀", "x\ty", "中文字", "unbelievably", "\x00"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(40)]
    texts += [None, "", " ", "   ", "a", "<|endoftext|> <s> </s>", "a mark ▁ of the model", "\n\n", " lead", "trail  ", "x" * 300, "é" * 50]
    made = [(i, t, "n", i) for i, t in enumerate(texts)]
    return [*made, made[3], (None, "the réseau", None, None)]


@pytest.mark.parametrize("block_chars", [300, 4_000_000])
def test_alignment_matches_all_pairs(spark, rows, monkeypatch, block_chars):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", block_chars)
    found = token_alignment.align_documents(spark.createDataFrame(rows, SCHEMA).repartition(3))
    fields = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.select(fields).collect()), key=str) == sorted(brute_force(rows), key=str)


def test_gallop_finds_first_end_that_reaches():
    rng = np.random.default_rng(4)
    for _ in range(50):
        ends = np.unique(rng.integers(0, 500, rng.integers(1, 200)))
        wanted = rng.integers(0, ends[-1] + 1, 40)
        start = np.zeros(40, dtype=np.int64)
        found = token_alignment.gallop(wanted, start, start + len(ends), ends)
        assert found.tolist() == np.searchsorted(ends, wanted).tolist()
        in_order = token_alignment.gallop_in_order(np.sort(wanted), start, start + len(ends), ends)
        assert in_order.tolist() == np.sort(found).tolist()


def test_no_documents(spark):
    assert token_alignment.align_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_single_space_may_end_a_text(spark):
    texts = ["one word ", "one word", "ends in a line \n ", "x  y "]
    rows = list(enumerate(texts))
    found = token_alignment.align_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    fields = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert all(row.n_b > 0 for row in found)
    assert sorted(tuple(row[f] for f in fields) for row in found) == brute_force(rows)


def test_words_longer_than_the_memory_keeps():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.PIECE_FILE), "rb") as file:
        pieces = token_alignment.Pieces(file.read())
    for text in ["é" * 90 + " new " + "中文" * 50 + " new ", " ", "new ", "中文" * 50]:
        assert pieces.encode(text).tolist() == [i for i, *_ in tokens(text)[1]]
