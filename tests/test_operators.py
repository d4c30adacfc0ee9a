"""Operators checked against brute-force computations on small random inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from loglens.operators.components import connected_components
from loglens.operators.sequences import longest_runs, sessionize

T0 = dt.datetime(2026, 3, 9, 23, 0, 0)


def _events(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["7", "7", "7", "10", "11"])  # one hot key
        # Gaps around the 30 minute limit, repeated times and hour boundaries.
        ts = T0 + dt.timedelta(seconds=rnd.choice([0, 1, 1799, 1800, 1801, 3600, 7200]) * rnd.randint(0, 30))
        rows.append((key, ts, f"f{rnd.randint(0, 2)}", i, rnd.random() < 0.6))
    return rows


def _brute_sessions(rows, gap):
    out = {}
    for key in {r[0] for r in rows}:
        ts = sorted(r[1] for r in rows if r[0] == key)
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if (t - last).total_seconds() > gap:
                out[(key, start)] = (last, n)
                start, n = t, 0
            last, n = t, n + 1
        out[(key, start)] = (last, n)
    return out


def test_sessionize_matches_brute_force(spark):
    for seed in range(3):
        rows = _events(seed)
        df = spark.createDataFrame(rows, "k string, ts timestamp, f string, i long, flag boolean")
        got = {(r.k, r.session_start): (r.session_end, r.n_lines) for r in sessionize(df, "k", "ts", 1800).collect()}
        assert got == _brute_sessions(rows, 1800)


def _brute_runs(rows):
    out = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2], r[3]))
        best, best_start, cur, cur_start = 0, None, 0, None
        for r in seq:
            if r[4]:
                if cur == 0:
                    cur_start = r
                cur += 1
                if cur > best:
                    best, best_start = cur, cur_start
            else:
                cur = 0
        out[key] = (best, best_start[1] if best_start else None)
    return out


def test_longest_runs_match_brute_force(spark):
    for seed in range(3):
        rows = _events(seed)
        df = spark.createDataFrame(rows, "k string, ts timestamp, f string, i long, flag boolean")
        got = {
            r.k: (r.longest, r.run_start.ts if r.run_start else None)
            for r in longest_runs(df, "k", ["ts", "f", "i"], "flag").collect()
        }
        assert got == _brute_runs(rows)


def _brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    return {n: min(m for m in nodes if comp[m] == comp[n]) for n in nodes}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = list(range(1, 120))
    # A long chain, random links, self links and links to unknown ids.
    edges = [(i, i + 1) for i in range(1, 40)] + [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(40)]
    edges += [(5, 5), (7, 1000)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "id long")
    edf = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(ndf, edf).collect()}
    assert got == _brute_components(nodes, edges)


def test_previous_value_matches_brute_force(spark):
    from loglens.operators.sequences import with_previous

    rows = [(k, ts, f, i, "a" if flag else "b") for k, ts, f, i, flag in _events(9)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, f string, i long, v string")
    got = {(r.k, r.i): r.previous for r in with_previous(df, "k", ["ts", "f", "i"], "v").collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        prev = None
        for r in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2], r[3])):
            expected[(key, r[3])] = prev
            prev = r[4]
    assert got == expected


def test_checked_join_same_rows_either_way(spark):
    from loglens.operators.joins import join_checked

    big = spark.createDataFrame([(i % 7, i) for i in range(200)], "k long, v long")
    small = spark.createDataFrame([(k, f"n{k}") for k in range(5)], "k long, name string")
    broadcast = join_checked(big, small, "k", "left_semi", max_rows=10)
    shuffled = join_checked(big, small, "k", "left_semi", max_rows=2)
    assert "Broadcast" in broadcast._jdf.queryExecution().executedPlan().toString()
    assert sorted(broadcast.collect()) == sorted(shuffled.collect()) == sorted(big.filter("k < 5").collect())


def test_long_adverse_chain_is_one_component(spark):
    # 1 - n - (n-1) - ... - 2: the smallest label would travel one step a round.
    n = 500
    path = [1, *range(n, 1, -1)]
    edges = spark.createDataFrame(list(zip(path, path[1:])), "src bigint, dst bigint")
    nodes = spark.range(1, n + 2).select("id")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {i: 1 for i in range(1, n + 1)} | {n + 1: n + 1}
