"""Toxicity scores from a learned lexicon, matched with misspellings.

The lexicon holds words and stems that mark the documents labelled toxic.  A trie
of its terms is intersected with Levenshtein automata: a word is read letter by
letter while the states track every trie node reachable within the allowed edits,
so one pass over a word finds all terms it may be a spelling of.  States are built
on first use and shared by all words.

Hits are weighed in their context: a window around each hit sums the hits near it,
and hits between quotation marks count separately, since reports quote abuse
without being abusive.  A logistic regression on these context scores gives the
final score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.staging import read_documents, staged, text_or_empty
from loglens.sources.tables import table_path

# Labelled documents that the lexicon and the regression learn from, at most.
SAMPLE_ROWS = 20_000
WINDOW_WORDS = 25
# A term is a beginning of words with so many letters, or a whole shorter word.
STEM_LETTERS = range(4, 13)
# A term's share of the toxic documents over its share of the clean ones, at least.
TIMES_AS_OFTEN = 4

_WORD = re.compile(r"\w+")
_WORD_OR_QUOTE = re.compile(r'\w+|["“”«»„]|\n')
# Letters of scripts without spaces: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
_REMEMBERED = 300_000


def _tokens(text: str, pattern: re.Pattern = _WORD) -> list[str]:
    """Words of ``text``; in scripts without spaces one may begin at every letter."""
    found = pattern.findall(text)
    if text.isascii() or not _UNSPACED.search(text):
        return found
    longest = STEM_LETTERS[-1]
    return [
        part
        for token in found
        for part in ([token[i : i + longest] for i in range(len(token))] if _UNSPACED.search(token) else [token])
    ]


def _stems(word: str) -> list[str]:
    """The terms that ``word`` may hold: its beginnings, short ones only where words have no spaces."""
    if _UNSPACED.match(word):
        return [word[:n] for n in range(2, STEM_LETTERS[-1] + 1) if n <= len(word)]
    if len(word) < STEM_LETTERS[0]:
        return [word] if len(word) > 1 else []
    return [word[:n] for n in STEM_LETTERS if n <= len(word)]


def _is_whole_word(term: str) -> bool:
    return len(term) < STEM_LETTERS[0] and not _UNSPACED.match(term)


def _allowed_edits(length: int) -> int:
    return 0 if length < 5 else 1 if length < 9 else 2


class TermMatcher:
    """Finds the lexicon term that a word begins with, give or take some edits."""

    def __init__(self, terms: list[str], ordinary: frozenset[str] = frozenset()):
        self.children: list[dict[str, int]] = [{}]
        self.budget = [0]
        self.ends = [-1]
        self.whole_words = frozenset(filter(_is_whole_word, terms))
        for term in terms:
            if term in self.whole_words:
                continue
            node, edits = 0, _allowed_edits(len(term))
            self.budget[0] = max(self.budget[0], edits)
            for letter in term:
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.budget.append(0)
                    self.ends.append(-1)
                self.budget[node] = max(self.budget[node], edits)
            self.ends[node] = edits
        self.ordinary = ordinary
        self._reset()

    def _reset(self) -> None:
        self._ids: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._next: list[dict[str, int]] = []
        self._edits: list[int] = []
        self._words: dict[str, int] = {}
        self._state(self._closed({0: 0}))

    def _closed(self, reached: dict[int, int]) -> frozenset:
        """Add the nodes reached by leaving out letters of a term."""
        waiting = list(reached)
        while waiting:
            node = waiting.pop()
            edits = reached[node] + 1
            for child in self.children[node].values():
                if edits <= self.budget[child] and edits < reached.get(child, 9):
                    reached[child] = edits
                    waiting.append(child)
        return frozenset(reached.items())

    def _state(self, reached: frozenset) -> int:
        if reached not in self._ids:
            self._ids[reached] = len(self._sets)
            self._sets.append(reached)
            self._next.append({})
            self._edits.append(min((e for node, e in reached if e <= self.ends[node]), default=9))
        return self._ids[reached]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self._sets[state]:
            moves = [(child, edits + (own != letter)) for own, child in self.children[node].items()]
            for at, cost in [*moves, (node, edits + 1)]:
                if cost <= self.budget[at] and cost < reached.get(at, 9):
                    reached[at] = cost
        self._next[state][letter] = found = self._state(self._closed(reached)) if reached else -1
        return found

    def edits(self, word: str) -> int:
        """Fewest edits that make a beginning of ``word`` a term; 9 for none."""
        if word in self.whole_words:
            return 0
        known = self._words.get(word)
        if known is not None:
            return known
        if len(self._words) >= _REMEMBERED or len(self._sets) >= _REMEMBERED:
            self._reset()
        state, best = 0, 9
        for letter in word:
            following = self._next[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                break
            best = min(best, self._edits[state])
        if 0 < best < 9 and word in self.ordinary:
            best = 9
        self._words[word] = best
        return best

    def context_scores(self, text: str) -> tuple[float, float, float, float, float]:
        """Densest window of hits, all hits, quoted hits, supported and lone misspellings.

        Quoted hits count apart from the others.  A misspelled hit is supported when
        another hit stands in the window around it, and else counts as a lone one.
        Text is quoted between two marks on one line; a mark that the line does not close
        quotes nothing.
        """
        text = text.lower()
        found = {w: e for w in set(_tokens(text)) if (e := self.edits(w)) < 9}
        if not found:
            return 0.0, 0.0, 0.0, 0.0, 0.0
        at, quoted, hits = 0, 0, []
        since_mark = None  # hits after an opening mark, until the line closes it
        for token in [*_tokens(text, _WORD_OR_QUOTE), "\n"]:
            if token == "\n":
                hits += since_mark or []
                since_mark = None
            elif len(token) == 1 and not token.isalnum() and token != "_":
                if since_mark is None:
                    since_mark = []
                else:
                    quoted += sum(is_exact for _, is_exact in since_mark)
                    since_mark = None
            else:
                at += 1
                if token in found:
                    (hits if since_mark is None else since_mark).append((at, found[token] == 0))
        exact = [place for place, is_exact in hits if is_exact]
        densest, first = 0, 0
        for i, place in enumerate(exact):
            while exact[first] < place - WINDOW_WORDS:
                first += 1
            densest = max(densest, i - first + 1)
        places = [-math.inf, *(place for place, _ in hits), math.inf]
        supported = sum(
            not is_exact and min(place - places[i], places[i + 2] - place) <= WINDOW_WORDS
            for i, (place, is_exact) in enumerate(hits)
        )
        lone = len(hits) - len(exact) - supported
        return float(densest), float(len(exact)), float(quoted), float(supported), float(lone)


@dataclass
class ToxicityModel:
    """Lexicon, ordinary words that only resemble a term, and regression weights."""

    terms: list[str] = field(default_factory=list)
    ordinary: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.array([-2.0, 1.0, 1.0, 0.0, 0.0, 0.0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents as (text, toxic), chosen by a hash of the id."""
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per stem: clean and toxic documents holding it."""
    clean: Counter = Counter()
    toxic_docs: Counter = Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            held = {stem for w in set(_tokens(text.lower())) for stem in _stems(w)}
            (toxic_docs if toxic else clean).update(held)
    stems = list(toxic_docs.keys() | clean.keys())
    for at in range(0, len(stems), 50_000):
        part = stems[at : at + 50_000]
        yield pd.DataFrame({"stem": part, "toxic": [toxic_docs[s] for s in part], "clean": [clean[s] for s in part]})


def _stem_contexts(toxic_docs: DataFrame, stems: frozenset[str]) -> DataFrame:
    """stem, contexts: the different pairs of words that stand around each of ``stems``."""

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for text in batch["text"]:
                words = _tokens(text.lower())
                for previous, word, following in zip(["", *words], words, [*words[1:], ""]):
                    for stem in stems.intersection(_stems(word)):
                        found.add((stem, f"{previous} {following}"))
            yield pd.DataFrame(list(found), columns=["stem", "context"])

    pairs = toxic_docs.select("text").mapInPandas(contexts, "stem string, context string")
    return pairs.groupBy("stem").agg(F.countDistinct("context").alias("contexts"))


def learn_terms(sample: DataFrame) -> list[str]:
    """Stems that occur in toxic documents far more than chance allows.

    A stem counts when its share of the toxic documents is ``TIMES_AS_OFTEN`` its share
    of the clean ones, and so clearly that no stem of the sample would do so by chance.
    Toxic documents count only as far as the stem stands between different words in
    them, so copies of one toxic text teach nothing.  Their number is bounded by the
    size of the sample.
    """
    sizes = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not sizes.toxic or sizes.toxic == sizes.n:
        return []
    share = sizes.toxic / sizes.n
    counted = staged(
        sample.mapInPandas(_stem_counts, "stem string, toxic long, clean long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "stems",
    )
    tested = max(counted.count(), 1)

    def marks_toxic(k: str) -> Column:
        holders = F.col(k) + F.col("clean")
        rate = F.col(k) / holders
        clean_part = F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - share))).otherwise(0.0)
        more_often = F.col(k) * (1 - share) >= TIMES_AS_OFTEN * F.col("clean") * share
        return more_often & (holders * (rate * F.log(rate / share) + clean_part) > math.log(tested) + 2)

    likely = counted.filter("toxic > 0").filter(marks_toxic("toxic"))
    contexts = _stem_contexts(sample.filter("toxic = 1"), frozenset(r.stem for r in likely.select("stem").collect()))
    rows = (
        likely.join(contexts, "stem")
        .withColumn("k", F.least("contexts", "toxic"))
        .filter(marks_toxic("k"))
        .collect()
    )
    strong = {r.stem: r.k for r in rows}
    longer: dict[str, list[str]] = {}
    for stem in strong:
        longer.setdefault(stem[:-1], []).append(stem)
    terms: set[str] = set()
    beginnings: set[str] = set()  # of all terms
    for stem in sorted(strong, key=lambda s: (len(s), s)):
        if _is_whole_word(stem) or not terms.isdisjoint(_stems(stem)):
            continue
        # The longest form that occurs in nearly all the same places.
        while same := [s for s in longer.get(stem, []) if strong[s] >= 0.9 * strong[stem]]:
            stem = max(same, key=lambda s: (strong[s], s))
        if stem not in beginnings and terms.isdisjoint(_stems(stem)):
            terms.add(stem)
            beginnings.update(stem[:n] for n in range(1, len(stem) + 1))
    return sorted(terms.union(filter(_is_whole_word, strong)))


def _fit(scores: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge penalty."""
    x = np.column_stack([np.ones(len(scores)), np.log1p(scores)])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn lexicon and weights from ``labels(doc_id, toxic)``.

    Without labels of both kinds the model has no terms and calls nothing toxic.
    """
    sample = staged(labelled_sample(docs, labels, sample_rows), "labelled")
    terms = learn_terms(sample)
    if not terms:
        return ToxicityModel()

    def near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = TermMatcher(terms)
        for batch in batches:
            rows = {(half, w) for half, text in zip(batch["half"], batch["text"]) for w in set(_tokens(text.lower())) if 0 < matcher.edits(w) < 9}
            yield pd.DataFrame(sorted(rows), columns=["half", "word"])

    halves = sample.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))
    near = halves.filter("toxic = 0").select("half", "text").mapInPandas(near_words, "half long, word string").distinct().collect()
    ordinary = [frozenset(r.word for r in near if r.half == half) for half in (0, 1)]

    # Each half is scored with what is ordinary in the other one, as new texts are.
    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matchers = [TermMatcher(terms, ordinary[1]), TermMatcher(terms, ordinary[0])]
        for batch in batches:
            rows = [matchers[half].context_scores(text) for half, text in zip(batch["half"], batch["text"])]
            yield pd.DataFrame(rows, columns=list("abcde")).assign(toxic=batch["toxic"].to_numpy())

    table = halves.mapInPandas(scores, "a double, b double, c double, d double, e double, toxic long").toPandas()
    table = table.sort_values(list(table.columns))  # equal weights whatever the order of tasks
    return ToxicityModel(terms, ordinary[0] | ordinary[1], _fit(table[list("abcde")].to_numpy(), table["toxic"].to_numpy()))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with columns ``toxicity`` (0 to 1) and ``toxic_hits``.

    A null text counts as empty; a text without hits has the score of clean texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("toxicity double, toxic_hits double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        matcher = TermMatcher(known.terms, known.ordinary)
        for texts in batches:
            rows = np.array([matcher.context_scores(text) for text in texts], dtype=float).reshape(-1, 5)
            logit = known.weights[0] + np.log1p(rows) @ known.weights[1:]
            yield pd.DataFrame({"toxicity": 1 / (1 + np.exp(-np.clip(logit, -30, 30))), "toxic_hits": rows[:, 1] + rows[:, 2]})

    return docs.withColumn("_scored", score(text_or_empty())).select(
        *[F.col(f"`{name}`") for name in docs.columns], "_scored.toxicity", "_scored.toxic_hits"
    )


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_on_folder(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Learn from the labels of a data folder, leaving a fifth of the documents out."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~_held_out())
    return train(read_documents(spark, data_dir), labels)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document, and whether its label was held out of training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = score_documents(docs, train_on_folder(spark, data_dir))
    return scored.select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_hits",
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` scored below 0.5, with their columns unchanged."""
    return score_documents(docs, model).filter("toxicity < 0.5").select(*[F.col(f"`{name}`") for name in docs.columns])
