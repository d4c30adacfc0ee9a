"""Repeated lines of which some fill much of the table and others occur a few times.

All lines are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

from loglens.llm import line_dedup


def test_frequent_and_rare_lines_stay_in_the_largest_document_only(spark):
    rng = random.Random(12)
    rare = [f"this line number {n} has a few copies" for n in range(300)]
    texts = {}
    for doc_id in range(600):
        lines = [f"only document {doc_id} says {n} like this" for n in range(6)] + rng.sample(rare, 2)
        lines += ["every document ends with this line"] * (1 + doc_id % 2)
        texts[doc_id] = "\n".join(rng.sample(lines, len(lines)))
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            holders[line].add(doc_id)
    expected = {
        (doc_id, "\n".join(x for x in text.split("\n") if len(holders[x]) < 3 or max(holders[x]) == doc_id))
        for doc_id, text in texts.items()
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    assert {(r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()} == expected
    assert {len(found) for line, found in holders.items() if line in rare} >= {2, 3, 4}


def test_lines_are_shuffled_once_by_ranges_of_their_hash(spark):
    docs = spark.createDataFrame([(1, "a line of more than twenty letters")], "doc_id long, text string")
    lines = line_dedup.line_occurrences(docs, 20)
    plan = line_dedup.repeated_occurrences(lines, 3)._jdf.queryExecution().executedPlan().toString()
    above_ranges = plan[: plan.index("rangepartitioning(h1")]
    assert "Window" in above_ranges and "hashpartitioning" not in above_ranges
