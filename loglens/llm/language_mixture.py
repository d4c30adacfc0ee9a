"""Languages of a document, as a mixture.

A text may hold more than one language: quotations, boilerplate, product names.  Each
word is given a likelihood in every known language from the letter trigrams it is made
of, and expectation-maximisation finds the shares of the languages that explain the
words of the document best.  Every further language makes the fit a little better by
chance, so it has to pay a penalty: the set with the best penalised likelihood stays,
and the language with the largest share is the document's own.

The trigrams of each language are counted over all labelled documents.  They are hashed,
so the model takes half a megabyte for each language, whatever the corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.staging import read_documents

UNKNOWN = "und"
BUCKETS = 1 << 16
# Added to each count, so that a new trigram speaks against a language but not for ever.
UNSEEN = 0.1
ROUNDS = 12
# Characters handled at once; a longer text is handled alone.
SLICE_CHARS = 1_000_000


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter trigrams of all words, the first trigram of each word, and the
    text that each word is in.  A word begins and ends with a gap."""
    joined = " " + " ".join(texts).lower() + " "
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    hashed = (codes[at - 1] * 0x9E3779B1 + codes[at]) * 0x85EBCA77 + codes[at + 1]
    hashed = (hashed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
    first = np.flatnonzero(~letter[at - 1])
    ends = np.cumsum([len(text.lower()) + 1 for text in texts])
    return hashed.astype(np.int64), first, np.searchsorted(ends, at[first] - 1, side="right")


def _slices(texts: list[str]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > SLICE_CHARS:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


@dataclass
class LanguageModel:
    """Languages and the log-likelihood of each hashed trigram in them."""

    languages: list[str]
    log_likelihood: np.ndarray  # (bucket, language)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count the trigrams of every language over all ``docs(text, lang)``.

    Rows with a null text or language are left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for lang, total in counts.items():
                used = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})
            counts.clear()

        for batch in batches:
            for lang, group in batch.groupby("lang"):
                texts = group["text"].tolist()
                total = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for part in _slices(texts):
                    total += np.bincount(trigrams(texts[part])[0], minlength=BUCKETS)
                if len(counts) > 100:
                    yield from rows()
        yield from rows()

    labelled = docs.select("text", "lang").filter("text is not null and lang is not null")
    counted = labelled.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    total = np.full((BUCKETS, len(languages)), UNSEEN)
    total[counted["bucket"], np.searchsorted(languages, counted["lang"]) if languages else []] += counted["n"]
    return LanguageModel(languages, np.log(total / total.sum(0)).astype(np.float32))


def _fit(likelihood: np.ndarray, starts: np.ndarray, words: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages in each document, and its log-likelihood.

    ``likelihood`` has a row for each word; the words of a document follow each other.
    """
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        belongs = likelihood * np.repeat(shares, words, axis=0)
        belongs /= belongs.sum(1, keepdims=True)
        shares = np.add.reduceat(belongs, starts, axis=0) / words[:, None]
    each = np.log((likelihood * np.repeat(shares, words, axis=0)).sum(1))
    return shares, np.add.reduceat(each, starts)


def mixtures(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Shares of the model's languages in each text; all zero where it has no letter."""
    result = np.zeros((len(texts), len(model.languages)))
    if not model.languages:
        return result
    for part in _slices(texts):
        hashed, first, text = trigrams(texts[part])
        if not len(first):
            continue
        logs = np.add.reduceat(model.log_likelihood[hashed], first, axis=0).astype(np.float64)
        # A word can't speak against a language without limit, or one typing error decides.
        likelihood = np.exp(np.maximum(logs - logs.max(1, keepdims=True), -20))
        docs, starts, words = np.unique(text, return_index=True, return_counts=True)
        result[part.start + docs] = _choose(likelihood, starts, words)
    return result


def _choose(likelihood: np.ndarray, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Add one language after the other while the penalised likelihood grows."""
    count = likelihood.shape[1]
    order = np.argsort(-_fit(likelihood, starts, words, np.ones((len(words), count)))[0], axis=1, kind="stable")
    # The best single language comes first, others by their share in the full mixture.
    alone = np.add.reduceat(np.log(likelihood), starts, axis=0)
    best = alone.argmax(1)
    rest = order[order != best[:, None]].reshape(len(words), count - 1)
    order = np.column_stack([best, rest])

    each = np.arange(len(words))
    allowed = np.zeros((len(words), count))
    allowed[each, best] = 1
    shares, score = allowed.copy(), alone[each, best]
    growing = each
    for size in range(1, count):
        allowed[growing, order[growing, size]] = 1
        rows = np.repeat(np.isin(each, growing), words)
        own = words[growing]
        tried, fit = _fit(likelihood[rows], np.concatenate(([0], np.cumsum(own)[:-1])), own, allowed[growing])
        fit = fit - 0.5 * size * np.log(own + 1)
        better = fit > score[growing]
        growing = growing[better]
        if not len(growing):
            break
        shares[growing], score[growing] = tried[better], fit[better]
    return shares


def add_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_shares``.

    ``lang_score`` is the share of the predicted language, ``lang_shares`` maps every
    language found in the text to its share.  Null texts and texts without a letter,
    and all texts if the model knows no language, are ``und`` with score 0 and no
    shares.  Only ``text`` is read; columns of these three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, shares map<string, double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for texts in batches:
            found = mixtures(texts.fillna("").tolist(), shared.value)
            score = found.max(1, initial=0)
            best = found.argmax(1) if found.shape[1] else np.zeros(len(found), dtype=int)
            shares = [{names[i]: float(row[i]) for i in np.flatnonzero(row > 0)} for row in found]
            yield pd.DataFrame({"lang": names[np.where(score > 0, best, -1)], "score": np.minimum(score, 1.0), "shares": shares})

    named = {"lang_pred": "lang", "lang_score": "score", "lang_shares": "shares"}
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in named]
    return docs.select(*kept, predict(F.col("text").cast("string")).alias("_found")).select(
        *kept, *[F.col(f"_found.{field}").alias(name) for name, field in named.items()]
    )


def held_out() -> Column:
    """Whether a document is kept out of training: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read_documents(spark, data_dir)
    model = learn_languages(docs.filter(~held_out()))
    return add_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_shares"
    )
