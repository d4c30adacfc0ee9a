"""Chains of forks from watched repositories to their originals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.plans.watchlist import watchlist_state
from loglens.sources.watchlist import MISSING_MARKER
from loglens.storage import cut_lineage


def fork_lineage(watchlist: DataFrame) -> DataFrame:
    """Per current watched repository: its chain of parents, the original and the depth.

    Deleted repositories have no row of their own but still link their forks to their
    parents.  Chains that come back to a repository they hold have no original.

    Every repository first knows its parent.  In each round all chains are extended by the
    chain of the repository they lead to, so they double in length, and a chain of a
    thousand forks takes ten joins.
    """
    parent = F.when(F.col("forked_from_text") != MISSING_MARKER, F.col("forked_from_text").try_cast("bigint"))
    chains = cut_lineage(watchlist_state(watchlist).select(
        "id", "deleted", F.array("id").alias("chain"), parent.alias("next"), F.lit(False).alias("loops")
    ))
    while not chains.filter("next IS NOT NULL").isEmpty():
        onward = chains.select(
            F.col("id").alias("next"), F.col("chain").alias("more"), F.col("next").alias("after"), F.col("loops").alias("more_loops")
        )
        # Where the chain meets itself: the first repository ahead that it already holds.
        met = F.array_position(F.transform("more", lambda x: F.array_contains("chain", x)), True)
        joined = chains.filter("next IS NOT NULL").join(onward, "next", "left").withColumn("met", met)
        unlisted = F.col("more").isNull()
        extended = joined.select(
            "id", "deleted",
            F.when(unlisted, F.array_append("chain", F.col("next")))
            .when(F.col("met") > 0, F.concat("chain", F.slice("more", F.lit(1), F.greatest(F.col("met") - 1, F.lit(0)).cast("int"))))
            .otherwise(F.concat("chain", "more")).alias("chain"),
            F.when(F.col("met") == 0, F.col("after")).alias("next"),
            F.coalesce(F.col("more_loops") | (F.col("met") > 0), F.lit(False)).alias("loops"),
        )
        chains = cut_lineage(chains.filter("next IS NULL").unionByName(extended))
    return chains.filter(~F.col("deleted")).select(
        "id", F.when(~F.col("loops"), F.element_at("chain", -1)).alias("root_id"),
        (F.size("chain") - 1).cast("bigint").alias("depth"), "chain",
    )
