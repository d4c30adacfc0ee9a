"""Repeated passages without whole sentences.  All texts are made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

from loglens.llm import substring_dedup
from loglens.storage import shared_root


def test_fifty_words_are_found_inside_any_sentences():
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]
    for end in [None, *range(0, 50, 3)] * 5:
        passage = words(50)
        if end is not None:
            passage[end] += "."
        texts = [" ".join([*words(rng.randint(0, 30)), *passage, *words(rng.randint(0, 30))]) for _ in range(2)]
        first, second = ({run for run, _, _ in substring_dedup.passage_runs(text)} for text in texts)
        assert first & second


def test_a_repeated_part_of_a_long_sentence_is_removed(spark):
    rng = random.Random(10)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(4, 7))) for _ in range(n))
    shared = words(60)
    texts = [f"{words(20)} {shared} {words(20)}" for _ in range(2)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in substring_dedup.drop_repeated_passages(table).collect()}
    assert kept[0] == texts[0]
    assert len(set(kept[1].split()) & set(shared.split())) <= 2 * substring_dedup.CUT_WINDOW
    assert set(texts[1].split()) - set(shared.split()) <= set(kept[1].split())


def test_rows_with_one_doc_id_keep_a_passage_only_once(spark):
    """Different texts and equal rows with one id, rows without id, and another column named like an inner one."""
    rng = random.Random(11)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(4, 7))) for _ in range(n)) + ". "
    shared = "".join(words(12) for _ in range(5))
    other = "".join(words(12) for _ in range(5))
    rows = [(3, words(9) + shared + words(9), 1) for _ in range(3)] + [(5, other, 2)] * 3 + [(None, words(9) + other, 3), (None, None, 4)]
    found = substring_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, run int")).collect()
    assert len(found) == len(rows)
    assert sum(shared.strip() in r.text for r in found if r.doc_id == 3) == 1
    assert sum(len(r.text) < 150 for r in found if r.doc_id == 3) == 2
    assert sorted(r.text.strip() for r in found if r.doc_id == 5) == ["", "", other.strip()]
    assert all(other.strip() not in r.text for r in found if r.doc_id is None)


def test_frequent_and_rare_passages_stay_in_their_first_place_only(spark):
    """One passage in every text, many in two texts, and one twice in a text."""
    rng = random.Random(12)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(5, 8))) for _ in range(n)) + ". "
    passage = lambda: "".join(words(12) for _ in range(5))
    everywhere, twice, pairs = passage(), passage(), [passage() for _ in range(200)]
    texts = [words(9) + everywhere + words(9) + pairs[i % 200] + words(9) for i in range(400)]
    texts[7] += twice + words(9) + twice
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = {r.doc_id: r for r in substring_dedup.drop_repeated_passages(table).collect()}
    assert [i for i in found if everywhere.strip() in found[i].text] == [0]
    assert all((pairs[i % 200].strip() in found[i].text) == (i < 200) for i in found)
    assert found[7].text.count(twice.strip()) == 1
    assert all(set(found[i].first_doc_ids) == {0, i - 200} for i in range(201, 400))


def test_hashes_of_runs_are_not_kept_on_disk(spark):
    """They take most of the space of the corpus again and are of no use once the passages are known."""
    folder = Path(shared_root(spark).removeprefix("file:")) / "loglens/staged"
    before = set(folder.glob("runs-*"))
    table = spark.createDataFrame([(1, "A made-up text. " * 20), (2, "A made-up text. " * 20)], "doc_id long, text string")
    assert substring_dedup.drop_repeated_passages(table).count() == 2
    assert set(folder.glob("runs-*")) == before
