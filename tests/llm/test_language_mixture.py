"""Language mixtures on made-up languages, and held-out accuracy on a data folder."""

from __future__ import annotations

import random

import numpy as np
import pytest

from loglens.llm import language_mixture as lm

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["stra", "eng", "irz", "ough"], "cc": ["ñeo", "ция", "öss", "éau"]}
SCHEMA = "doc_id long, text string, lang string, lang_pred string, score double"


def words(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, lang, 30), lang, "x", 1.0) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    return spark.createDataFrame([*rows, (900, None, "aa", "x", 1.0), (901, words(rng, "aa", 9), None, "x", 1.0)], SCHEMA)


@pytest.fixture(scope="module")
def model(docs):
    return lm.learn_languages(docs)


def test_counts_cover_all_labelled_documents(docs, model):
    assert model.languages == ["aa", "bb", "cc"]
    for i, lang in enumerate(model.languages):
        counts = np.full(lm.BUCKETS, lm.UNSEEN)
        for row in docs.collect():
            if row.lang == lang and row.text:
                for word in row.text.lower().split():
                    hashed, first, _ = lm.trigrams([word])
                    assert len(hashed) == len(word) and first.tolist() == [0]
                    np.add.at(counts, hashed, 1)
        assert np.allclose(model.log_likelihood[:, i], np.log(counts / counts.sum()), atol=1e-4)


def test_fit_matches_expectation_maximisation_written_out():
    rng = np.random.default_rng(1)
    likelihood, words_in = rng.random((9, 3)), np.array([4, 5])
    shares, score = lm._fit(likelihood, np.array([0, 4]), words_in, np.ones((2, 3)))
    for doc, rows in enumerate((likelihood[:4], likelihood[4:])):
        mix = [1 / 3] * 3
        for _ in range(lm.ROUNDS):
            parts = [[p * m / sum(q * n for q, n in zip(row, mix)) for p, m in zip(row, mix)] for row in rows]
            mix = [sum(column) / len(rows) for column in zip(*parts)]
        assert np.allclose(shares[doc], mix)
        assert np.isclose(score[doc], sum(np.log(row @ np.array(mix)) for row in rows))


def test_mixed_texts_show_their_languages_and_plain_ones_a_single_one(model):
    rng = random.Random(8)
    plain = [words(rng, lang, n) for lang in SYLLABLES for n in (1, 5, 60, 3000)]
    mixed = words(rng, "aa", 60) + ". " + words(rng, "bb", 40)
    shares = lm.mixtures([*plain, mixed, "", "12 %$ 3"], model)
    assert ((shares > 0).sum(1) == [1] * 12 + [2, 0, 0]).all()
    assert shares[:12].argmax(1).tolist() == [0] * 4 + [1] * 4 + [2] * 4
    assert np.allclose(shares[12], [0.6, 0.4, 0], atol=0.02)


def test_slices_do_not_change_results(model, monkeypatch):
    rng = random.Random(9)
    texts = [words(rng, rng.choice(list(SYLLABLES)), rng.randint(0, 40)) for _ in range(50)]
    whole = lm.mixtures(texts, model)
    monkeypatch.setattr(lm, "SLICE_CHARS", 100)
    assert np.allclose(lm.mixtures(texts, model), whole)


def test_odd_rows(spark, docs, model):
    odd = [(1, None, None, None, None), (2, "", "aa", None, None), (3, "!! 7", None, None, None), (None, "kalo mitu", None, None, None)]
    odd += [odd[3], (5, "strairz " * 200_000, None, None, None)]
    rows = lm.add_languages(spark.createDataFrame(odd, SCHEMA), model).collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "aa", "aa", "bb"]
    assert [r.lang_score for r in rows] == [0, 0, 0, 1, 1, 1]
    assert [r.lang_shares for r in rows] == [{}, {}, {}, {"aa": 1}, {"aa": 1}, {"bb": 1}]
    nothing = lm.learn_languages(docs.filter("lang is null"))
    assert {r.lang_pred for r in lm.add_languages(docs, nothing).collect()} == {"und"}
    assert lm.add_languages(docs.limit(0), model).count() == 0


def test_held_out_documents_of_a_folder(spark, sf001):
    found = lm.predicted_languages(spark, sf001)
    rows = found.join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert 200 < len(held) < 300
    assert sum(r.lang_pred == r.lang for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)
