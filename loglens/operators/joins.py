"""Joins that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a join side is broadcast (a few MB for the narrow sides
# joined here); larger sides use a shuffle join, whose skewed partitions
# adaptive execution splits.
BROADCAST_MAX_ROWS = 200_000


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when it has at most
    ``max_rows`` rows.

    The count runs once, reading at most ``max_rows + 1`` rows of ``small``, so
    the check stays cheap however large ``small`` turns out to be.
    """
    bounded = small.limit(max_rows + 1).count() <= max_rows
    return big.join(F.broadcast(small) if bounded else small, on, how)
