"""Which pieces of text the encoder remembers."""

from __future__ import annotations

import random
from itertools import chain

import numpy as np
import pytest
from tokenizers import Tokenizer

from loglens.llm import bpe


@pytest.fixture
def encoder():
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        return bpe.Encoder(file.read())


def test_rare_pieces_do_not_push_out_those_that_return(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED", 40)
    encoded = []
    pieces = bpe.Remembered(lambda piece: encoded.append(piece) or piece.encode())
    for n in range(500):
        assert [pieces[piece] for piece in ("the", "the", f"rare{n}")] == [b"the", b"the", f"rare{n}".encode()]
        assert len(pieces) + len(pieces.once) <= 40
    assert encoded.count("the") == 1


def test_texts_encoded_together_share_their_pieces(encoder, monkeypatch):
    """Pieces that come back in later texts are not encoded again."""
    asked, together = [], encoder._encode_together
    monkeypatch.setattr(encoder, "_encode_together", lambda pieces: asked.append(pieces) or together(pieces))
    for n in range(20):
        encoder.encode_all([f"the same words{n}", "", "the same"])
    assert sorted(chain(*asked)) == sorted(["the", " same", " words", *map(str, range(20))])


@pytest.mark.parametrize("remembered", [20, 400_000])
def test_encoding_together_equals_the_tokenizers_library(encoder, monkeypatch, remembered):
    """Made-up texts with short and long pieces, special tokens and several alphabets."""
    monkeypatch.setattr(bpe, "MAX_REMEMBERED", remembered)
    monkeypatch.setattr(bpe, "RUN_CHARACTERS", 3_000)
    monkeypatch.setattr(bpe, "TOGETHER", 50)
    tokenizer, rng = Tokenizer.from_file(bpe.default_tokenizer()), random.Random(5)
    parts = ["the", " other", "'ll", " ", "  \n", "é", "中文", "٣²Ⅷ", "😀", "\0", "<|endoftext|>", "!!..--", "x" * 70, "ананас" * 15]
    texts = ["", *("".join(rng.choices(parts, weights=[9] * 10 + [1] + [9] * 3, k=rng.randint(0, 30))) for _ in range(600))]
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
