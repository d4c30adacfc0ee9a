"""Corpus operators against brute force on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loglens.llm import (
    bpe, exact_dedup, fingerprints, line_dedup, mixing, reply_threads, similarity_join, substring_dedup, toxicity,
    training_shards,
)

# Columns named like the operators' own, to show that they don't get mixed up.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, size long"


def sentence(rng: random.Random, words: int = 9) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [" ".join(sentence(rng) for _ in range(rng.randint(3, 12))) for _ in range(30)]
    shared = "A line that many documents share with each other"
    texts += [texts[0], texts[0] + "  ", texts[1].replace(" ", "\n"), texts[2] + " tail"]
    texts += [f"{shared}\n{sentence(rng)}\n  {shared.upper()} " for _ in range(4)]
    texts += [None, "", " \n\t", "word", "é中😀 <|endoftext|> x", " ".join(sentence(rng, 20) for _ in range(900))]
    made = [(i, t, "en", ["b", "a", None, "c"][i % 4], len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return [*made, made[3], made[3], (None, texts[4], None, None, None, None, None), (7, "another text of seven", None, "a", 1, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, empty):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    expected = Counter()
    for content, members in groups.items():
        members.sort()
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected.update((m[3], members[0][3], len(members), n == 0, digest) for n, m in enumerate(members))
    assert Counter(map(tuple, exact_dedup.mark_exact_duplicates(docs).collect())) == expected
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.mark_exact_duplicates(empty).count() == exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_repeated_lines(docs, rows, empty):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(-1 if doc_id is None else doc_id)
    expected = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        expected[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    assert Counter(map(tuple, line_dedup.drop_repeated_lines(docs).collect())) == expected
    assert any(dropped for _, _, dropped, _ in expected)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_fingerprints_estimate_shingle_overlap(spark, docs, empty):
    rng = random.Random(3)
    words = [sentence(rng, 1) for _ in range(4000)]
    pairs = [(" ".join(words), " ".join(words[:3000])), ("a b c d e f", "a b c d e f"), ("", "x"), ("one two", "One  two")]
    table = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b")
    )
    near = table.select(fingerprints.similarity(F.col("a"), F.col("b")), fingerprints.containment(F.col("b"), F.col("a"))).collect()
    assert abs(near[0][0] - 0.75) < 0.06 and near[0][1] > 0.99
    assert [tuple(r) for r in near[1:]] == [(1.0, 1.0), (0.0, 0.0), (1.0, 1.0)]
    merged = table.select((fingerprints.merge(F.col("a"), F.col("b")) == F.col("a")).alias("same")).first()
    assert merged.same
    compared = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).filter("doc_id between 9 and 10").collect()}
    texts = {r.doc_id: r.text for r in docs.filter("doc_id between 8 and 10").collect()}
    third = len(texts[10]) // 3
    assert compared[10].edited_text == texts[10][: len(texts[10]) - third] + texts[9][:third]
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_mixture_reaches_its_targets(docs, rows, empty):
    documents, pieces = mixing.mix(docs, block_words=16, shard_slots=8)
    taken = {(r.doc_id, r.text_key, r.nth): r.n for r in pieces.groupBy("doc_id", "text_key", "nth").agg(F.sum("n_words").alias("n")).collect()}
    per_source, found = defaultdict(int), documents.collect()
    for r in found:
        words = taken.get((r.doc_id, r.text_key, r.nth), 0)
        assert words <= 3 * r["size"]
        per_source[r.source, r.target] += words
    assert len(found) == len(rows)
    assert all(abs(words - target) <= 1 for (_, target), words in per_source.items())
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0] == sum(taken.values())
    assert mixing.mixed_documents(empty).count() == 0


def test_similarity_join_finds_every_link(docs, rows, empty):
    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        span = min(5, len(words))
        return frozenset(tuple(words[i : i + span]) for i in range(len(words) - span + 1))

    sets = [shingles(text) for _, text, *_ in rows]
    expected = Counter()
    for i, a in enumerate(sets):
        links = sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets))
        expected[rows[i][0], links] += 1
    assert Counter((r.doc_id, r.n_links) for r in similarity_join.near_duplicates(docs).collect()) == expected
    assert similarity_join.near_duplicates(empty).count() == 0
    assert similarity_join.drop_near_duplicates(docs).columns == docs.columns


def test_a_group_is_named_by_its_smallest_id_whatever_ids_are_missing(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(4, text), (None, text), (9, text), (None, "alone"), (7, "two words"), (7, "two  words")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.class_id, r.kept) for r in similarity_join.near_duplicates(table).collect())
    assert found[4, 4, True] == found[None, 4, False] == found[9, 4, False] == found[None, None, True] == 1
    assert sorted(r.doc_id or 0 for r in similarity_join.drop_near_duplicates(table).collect()) == [0, 4, 7]


def test_encoding_equals_the_tokenizers_library(docs):
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    for row in bpe.encode_documents(docs).join(docs.select("doc_id", "text"), "doc_id").filter("doc_id <> 7").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices("aaaabbc  \n\t\r'stmdrevll!!..--é中٣²Ⅷ😀\x1c\x85　<|endoftext|>", k=rng.randint(0, 40)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_repeated_passages_stay_only_in_the_first_document(spark, empty):
    rng = random.Random(8)
    passage = " ".join(sentence(rng) for _ in range(7))
    own = [[sentence(rng) for _ in range(6)] for _ in range(40)]
    texts = [" ".join([*s[:3], *([passage] if i % 2 else []), *s[3:]]) for i, s in enumerate(own)]
    table = spark.createDataFrame([*enumerate(texts), (50, None), (None, passage)], "doc_id long, text string")
    found = {r.doc_id: r for r in substring_dedup.drop_repeated_passages(table).collect()}
    assert found[1].text == texts[1] and found[50].text == "" and found[None].text == ""
    for i in range(40):
        assert found[i].text.split() == (" ".join(own[i]) if i != 1 else texts[1]).split()
        assert found[i].first_doc_ids == ([1] if i % 2 and i > 1 else [])
    assert substring_dedup.drop_repeated_passages(empty).count() == 0


def test_toxic_terms_are_learned_and_quotations_spared(spark, empty):
    # "grumbo" and "flinkel" are insults made up for this test.
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = [w for _ in range(6) for w in sentence(rng).split()]
        if i % 8 == 0:
            for insult in ("grumbo", "flinkel", "grumbo"):
                words.insert(rng.randrange(len(words)), insult)
        rows.append((i, " ".join(words), int(i % 8 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.filter("doc_id < 300").select("doc_id", "text"), table.filter("doc_id < 300").select("doc_id", "toxic"))
    assert model.terms == ["flinkel", "grumbo"]
    held_out = toxicity.score_documents(table.filter("doc_id >= 300"), model).collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in held_out)
    matcher = toxicity.TermMatcher(model.terms)
    assert [matcher.edits(w) for w in ("grumbo", "grumbos", "grunbo", "rumbo", "tower")] == [0, 0, 1, 1, 9]
    assert matcher.context_scores('He said "you grumbo" and left') == (0.0, 0.0, 1.0, 0.0, 0.0)
    assert toxicity.score_documents(empty, model).count() == 0
    assert toxicity.train(empty, table.select("doc_id", "toxic").limit(0)).terms == []


def test_matcher_agrees_with_edit_distance():
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    terms = ["abcde", "abdca", "bbbb", "abcabcabc"]
    matcher, rng = toxicity.TermMatcher(terms), random.Random(4)
    for _ in range(3000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 11)))
        fits = [d for t in terms for n in range(len(word) + 1) if (d := distance(word[:n], t)) <= toxicity._allowed_edits(len(t))]
        assert matcher.edits(word) == min(fits, default=9), word


def test_training_order_is_a_permutation_and_shards_have_fixed_stride(docs, empty, tmp_path):
    for count in (1, 2, 3, 1000, 4097):
        slots = training_shards.training_slots(np.arange(count), count, key=9)
        assert sorted(slots) == list(range(count))
    packed = training_shards.pack_sequences(docs, length=64)
    ordered = training_shards.in_training_order(packed, shard_sequences=10)
    rows = ordered.collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    training_shards.write_shards(ordered, str(tmp_path / "shards"))
    for r in rows:
        (part,) = (tmp_path / "shards" / f"shard={r.shard}").glob("part-*")
        assert part.read_bytes()[r.byte_offset : r.byte_offset + 128] == bytes(r.tokens)
    assert {i for r in rows for i in r.doc_ids} == {r.doc_id for r in docs.collect()}
    assert training_shards.in_training_order(training_shards.pack_sequences(empty)).count() == 0


def test_replies_are_linked_and_quotes_removed(spark):
    # A made-up exchange: 2 answers 1, 3 answers 2, 4 answers 1, 5 quotes nobody.
    rows = [
        (1, 1, "user", "How do I plant a tree?"), (1, 2, "assistant", "> How do I plant a tree?\nDig a hole."),
        (1, 3, None, ">> how do I plant a tree\n> Dig a hole.\nHow deep?"), (1, 4, "user", "> How do I plant a tree?\nAsk a gardener."),
        (1, 5, "user", "> Nobody wrote this\nHello"), (2, 6, "user", "> Dig a hole.\nOther thread"), (None, None, "user", None),
    ]
    got = reply_threads.reply_ordered_conversations(spark.createDataFrame(rows, "thread long, message_id long, role string, text string"))
    assert {(r.message_id, r.conversation, r.depth, r.reply_to, r.text) for r in got.collect()} == {
        (1, 1, 0, None, "How do I plant a tree?"), (2, 1, 1, 1, "Dig a hole."), (3, 1, 2, 2, "How deep?"),
        (4, 1, 1, 1, "Ask a gardener."), (5, 5, 0, None, "Hello"), (6, 6, 0, None, "Other thread"), (None, None, 0, None, ""),
    }


def test_conversations_of_unequal_length_reach_their_start(spark):
    replies = [(1, 100 + n, 99 + n) for n in range(1, 38)] + [(2, 1001, 1000), (2, 1002, 1001), (None, 2001, 2000)]
    got = reply_threads.conversation_starts(spark.createDataFrame(replies, "thread long, message_id long, reply_to long"))
    assert sorted(map(tuple, got.drop("thread").collect())) == [(100 + n, 100, n) for n in range(1, 38)] + [
        (1001, 1000, 1), (1002, 1000, 2), (2001, 2000, 1)
    ]


def test_pipeline_stages_keep_the_columns(spark, docs):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, data_dir)
        assert kept.columns == docs.columns
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, data_dir)
    assert tokens.filter("ids is null or n_tokens * 4 <> octet_length(ids)").count() == 0 < tokens.count()
