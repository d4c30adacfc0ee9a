"""Vector codes against a plain version in exact whole numbers.

All vectors are made up for the tests.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from loglens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long"


def brute_force(rows):
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    numbers = [[math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in kept]
    step = len(numbers[0]) // 4
    parts = [[x[p * step : (p + 1) * step] for x in numbers] for p in range(4)]
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0], kept[i][1]))[:256]
    books = [[parts[p][i] for i in first] for p in range(4)]

    def distance(x, y):
        return sum((a - b) ** 2 for a, b in zip(x, y))

    def nearest(p):
        return [min((distance(x, entry), k) for k, entry in enumerate(books[p])) for x in parts[p]]

    for _ in range(4):
        for p in range(4):
            groups = {}
            for x, (_, k) in zip(parts[p], nearest(p)):
                groups.setdefault(k, []).append(x)
            for k, members in groups.items():
                books[p][k] = [sum(column) // len(members) for column in zip(*members)]
    final = [nearest(p) for p in range(4)]
    coded = [
        (r[0], "".join(f"{final[p][i][1]:02x}" for p in range(4)), sum(final[p][i][0] for p in range(4)), r[2])
        for i, r in enumerate(kept)
    ]
    return sorted(coded, key=str), books


def vectors(seed, n, width=8, spread=0.2):
    rng = random.Random(seed)
    centers = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(12)]
    return [(i, [x + rng.gauss(0, spread) for x in rng.choice(centers)], rng.choice([None, 1, 2]), "x", 1) for i in range(n)]


@pytest.mark.parametrize("odd", [False, True])
def test_codes_match_plain_version(spark, odd):
    rows = vectors(3, 420)
    if odd:
        rows += [rows[0], rows[0], (900, None, 1, None, None), (901, [0.5] * 7 + [None], 1, None, None)]
        rows += [(902, [float("nan")] * 8, 2, None, None), (903, [float("inf")] + [0.0] * 7, None, None, None)]
        rows += [(904, [3000.0, -9000.25] * 4, None, None, None), (2, [0.0] * 8, 1, None, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    codes, books = vector_codes.learn_codes(df, carry=["label"])
    found = sorted(((r.vec_id, bytes(r.code).hex(), r.error, r.label) for r in codes.collect()), key=str)
    expected, expected_books = brute_force(rows)
    assert found == expected
    assert books.tolist() == expected_books


def test_bounds_spare_comparisons_without_changing_results():
    rng = np.random.default_rng(1)
    centers = rng.integers(-900, 900, (40, 6))
    x = (centers[rng.integers(0, 40, 3000)] + rng.integers(-40, 40, (3000, 6))).astype("<i4")
    history, state, compared = [x[:64].astype(np.int64)], np.zeros(len(x), dtype=vector_codes.STATE), []
    for _ in range(8):
        compared.append(vector_codes.assign(x, history, state))
        exact = ((x[:, None].astype(np.int64) - history[-1]) ** 2).sum(2)
        assert (state["code"] == exact.argmin(1)).all()
        means = [x[state["code"] == k].sum(0) // max(1, (state["code"] == k).sum()) for k in range(64)]
        history.append(np.where(np.bincount(state["code"], minlength=64)[:, None] > 0, means, history[-1]))
    assert compared[0] == 3000 and compared[-1] < 1500


def test_few_short_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0, 3.0], 5, "", 0), (None, [], 5, "", 0), (4, [1.0, 2.0, 3.0], 5, "", 0)], SCHEMA)
    codes, books = vector_codes.learn_codes(few)
    assert {(r.vec_id, bytes(r.code).hex(), r.error) for r in codes.collect()} == {(1, "00000000", 0), (4, "00000000", 0), (None, "02020200", 0)}
    assert books.shape == (4, 3, 1)
    codes, _ = vector_codes.learn_codes(few.filter("vec_id > 9"))
    assert codes.count() == 0


def test_embeddings_of_a_folder(spark, tmp_path):
    rows = vectors(8, 300)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = vector_codes.compressed_embeddings(spark, str(tmp_path)).collect()
    expected, books = brute_force(rows)
    assert sorted(((r.vec_id, r.code, r.error) for r in found), key=str) == [e[:3] for e in expected]
    totals = {}
    for _, _, error, label in expected:
        totals[label] = totals.get(label, 0) + error
    labels = {r[0]: r[2] for r in rows}
    assert all(r.label_error == totals[labels[r.vec_id]] for r in found)
    assert {r.codebooks_sha256 for r in found} == {vector_codes.codebook_digest(np.array(books))}
