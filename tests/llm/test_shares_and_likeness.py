"""Shares of sources and likeness of fingerprints, against plain computations on made-up rows."""

from __future__ import annotations

import random

import pytest

from loglens.llm import fingerprints, mixing


def shares(sizes: dict) -> dict:
    """Share the total by weight; fix sources above their cap there and share the rest anew."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    fixed: dict = {}
    while True:
        free = [name for name in names if name not in fixed]
        left, weight = sum(sizes.values()) - sum(fixed.values()), sum(weights[name] for name in free)
        targets = {name: left * weights[name] / weight for name in free}
        above = {name: 3.0 * sizes[name] for name in free if targets[name] > 3 * sizes[name]}
        if not above:
            return fixed | targets
        fixed |= above


def test_targets_share_all_words_by_weight_below_the_caps(spark):
    rng = random.Random(21)
    for n in (1, 2, 5, 12):
        sizes = {name: int(10 ** rng.uniform(0, 6)) for name in [None, *"abcdefghijk"][:n]}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in mixing.source_targets(table).collect()}
        assert found == pytest.approx(shares(sizes))


def test_likeness_of_short_texts_is_the_exact_share_of_common_shingles(spark):
    """Texts of so few words have all their shingles in the fingerprint."""
    rng = random.Random(22)
    base = "one two three four five six seven eight nine ten eleven twelve".split()
    texts = {doc_id: " ".join(base[: rng.randint(1, 12)] + rng.choices("xyz", k=rng.randint(0, 4))) for doc_id in range(0, 90, 3)}
    texts |= {90: "", 93: " ".join(base), 96: " ".join(base)}

    def likeness(a: str, b: str) -> float:
        x, y = ({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in (a.split(), b.split()))
        return len(x & y) / len(x | y)

    order = sorted(texts, reverse=True)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, following in zip(order, [*order[1:], order[0]]):
        text, third, row = texts[doc_id], len(texts[doc_id]) // 3, rows[doc_id]
        edited = text[: len(text) - third] + texts[following][:third]
        assert (row.n_chars, row.edited_text) == (len(text), edited)
        assert row.near_edited == pytest.approx(likeness(text, edited))
        assert row.near_next == pytest.approx(likeness(text, texts[following]))
