"""Disguised insults.  "grumbo" is an insult made up for the tests, as are all texts."""

from __future__ import annotations

import random

from loglens.llm import toxicity
from tests.llm.test_toxic_terms import text


def test_a_single_misspelled_insult_can_make_a_text_toxic(spark):
    rng = random.Random(7)
    disguised = lambda: "gr" + rng.choice("klmnpqstvwxyz") + "mbo"
    rows = [(i, text(rng, "grumbo" if i % 8 else disguised()), 1) for i in range(200)]
    rows += [(i, text(rng), 0) for i in range(200, 1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic long")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert toxicity.TermMatcher(model.terms).context_scores("you grzmbo") == (0.0, 0.0, 0.0, 0.0, 1.0)
    posts = spark.createDataFrame([("you grzmbo",), ("you there",)], "text string")
    assert [r.toxicity >= 0.5 for r in toxicity.score_documents(posts, model).collect()] == [True, False]


def test_a_lone_quotation_mark_quotes_nothing():
    matcher = toxicity.TermMatcher(["grumbo"])  # an insult made up for the test
    assert matcher.context_scores('the 5" pipe, you grumbo') == (1.0, 1.0, 0.0, 0.0, 0.0)
    assert matcher.context_scores('"you grumbo\nsaid "no"') == (1.0, 1.0, 0.0, 0.0, 0.0)
    assert matcher.context_scores('"grumbo" is a word, "you grumbo" an insult, grumbo') == (1.0, 1.0, 2.0, 0.0, 0.0)
