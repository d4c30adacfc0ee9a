"""Connected components of an undirected graph with DataFrame joins.

Alternates two steps until the edges stop changing.  In the *large star* every
node connects its larger neighbours to the smallest node it knows; in the *small
star* it connects its smaller neighbours and itself to the smallest of them.  Both
keep components intact and bring their members closer to the smallest one, so even
a long chain ends as a star within a few rounds.  Each round's edges are written to
the shared checkpoint folder, which cuts the lineage and lets a lost executor
recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.storage import cut_lineage


def _star(neighbours: DataFrame) -> DataFrame:
    """Add to each row ``(u, v)`` the smallest of u and all its v, as ``m``."""
    least = neighbours.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("c"), F.least("u", "m").alias("m"))
    return neighbours.join(least, F.col("u") == F.col("c")).select("u", "v", "m")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _star(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` lead from the larger to the smaller node."""
    stars = _star(edges)
    return stars.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        stars.select("u", F.col("m").alias("v"))
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(
            F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("bit_xor(xxhash64(v, u, 1))")
        ).first()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(id)``, ``edges(src, dst)`` -> ``(id, component)``, component being
    the smallest id in the node's component.  Edges to unknown ids are ignored."""
    ids = nodes.select("id").distinct()
    known = edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )
    current = cut_lineage(
        known.filter("src <> dst")
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )
    before = _fingerprint(current)
    while True:
        current = cut_lineage(_small_star(_large_star(current).distinct()).filter("u <> v").distinct())
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("u").alias("id"), F.col("v").alias("root"))
    return ids.join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("component"))
