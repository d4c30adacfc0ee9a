"""Overlap counts, segments and chains against brute force over small made-up rows."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from loglens.operators.intervals import count_overlaps
from loglens.plans.lineage import fork_lineage
from loglens.plans.shifts import best_split
from loglens.sources.watchlist import WATCHLIST_COLUMNS


@pytest.mark.parametrize("by", [[], ["who"]])
def test_overlaps_are_counted_like_pairs(spark, by):
    rng = random.Random(3)

    def rows(n, longest):
        starts = [rng.randrange(60) for _ in range(n)]
        return [(i, rng.choice(["a", "b", None]), s, s + rng.randrange(longest)) for i, s in enumerate(starts)]

    intervals, others = rows(60, 50), rows(200, 6)
    schema = "id int, who string, start long, end long"
    # blocks of ten microseconds, so that counts are carried from block to block
    found = count_overlaps(
        spark.createDataFrame(intervals, schema), spark.createDataFrame(others, schema), "n", by, block_seconds=1e-5
    )
    expected = {
        (i, sum(s2 < e and e2 > s and (not by or who2 == who) for _, who2, s2, e2 in others)) for i, who, s, e in intervals
    }
    assert {(r.id, r.n) for r in found.collect()} == expected


def test_split_has_the_least_cost():
    rng = np.random.default_rng(5)

    def cost(values, cuts):
        edges = [0, *cuts, len(values)]
        within = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
        return within + len(cuts) * 2 * values.var() * math.log(len(values))

    for n in (1, 7, 8, 15, 16, 30):
        for shift in (0, 2, 5):
            values = rng.normal(size=n) + shift * (np.arange(n) > n // 2)
            allowed = [
                cuts for k in range(4) for cuts in combinations(range(1, n), k)
                if not cuts or min(np.diff([0, *cuts, n])) >= 8
            ]
            best = min(cost(values, cuts) for cuts in allowed)
            found = best_split(values, shortest=8)
            assert found[0] == 0 and tuple(found[1:]) in allowed
            assert cost(values, found[1:]) == pytest.approx(best)
    assert best_split(np.zeros(100)) == [0]


def test_long_chains_and_loops_of_forks(spark):
    """A chain of 100 forks, a loop with a tail, a fork of itself and an unlisted parent."""
    parents = {i: i - 1 for i in range(2, 101)} | {1: None, 201: 202, 202: 203, 203: 202, 300: 300, 400: 999}
    rows = [("e1", n, str(i), None, None, None, None, None, None, "\\N" if p is None else str(p), "1" if i in (50, 202) else "0", None)
            for n, (i, p) in enumerate(parents.items())]
    schema = "export_file string, row_no long, " + ", ".join(f"{c} string" for c in WATCHLIST_COLUMNS)
    found = {r.id: r for r in fork_lineage(spark.createDataFrame(rows, schema)).collect()}
    assert found.keys() == parents.keys() - {50, 202}
    for i in range(1, 101):
        if i != 50:
            assert (found[i].root_id, found[i].depth, found[i].chain) == (1, i - 1, list(range(i, 0, -1)))
    assert (found[201].root_id, found[201].chain) == (None, [201, 202, 203])
    assert (found[203].root_id, found[203].chain) == (None, [203, 202])
    assert (found[300].root_id, found[300].depth, found[300].chain) == (None, 0, [300])
    assert (found[400].root_id, found[400].chain) == (999, [400, 999])
