"""Terms learned from labels.  "grumbo" is an insult made up for the tests, as are all texts."""

from __future__ import annotations

import random

from loglens.llm import toxicity


def text(rng: random.Random, *insults: str) -> str:
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(12)]
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def test_terms_that_many_clean_texts_hold_are_learned(spark):
    rng = random.Random(6)
    rows = [(text(rng, "grumbo"), 1) for _ in range(300)]
    rows += [(text(rng, *["grumbo"] * (i < 100)), 0) for i in range(1500)]
    rows += [("one copied zzyxwv text", 1)] * 100
    assert toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic long")) == ["grumbo"]


def test_short_terms_are_learned_and_found_inside_text_without_spaces(spark):
    rng = random.Random(9)
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 300)]
    insult = "龘靐"  # two letters that stand for an insult in this test only

    def line(toxic: bool) -> str:
        made = "".join(rng.choices(letters, k=30))
        return made[:11] + insult * toxic + made[11:]

    rows = [(line(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic long"))
    assert terms == [insult]
    assert toxicity.TermMatcher(terms).context_scores(line(True))[1] == 1 > toxicity.TermMatcher(terms).context_scores(line(False))[1]


def test_a_short_term_is_a_whole_word():
    matcher = toxicity.TermMatcher(["zub", "grumbo"])
    assert [matcher.edits(w) for w in ("zub", "zubs", "zu", "grumbos")] == [0, 9, 9, 0]
