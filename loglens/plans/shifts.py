"""Lasting changes in how much each client logs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.plans.timeline import client_hours
from loglens.storage import cut_lineage

SHORTEST = 24  # hours


def best_split(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """First positions of the segments that ``values`` fall into.

    The split has the least sum of squared distances from the mean of each segment, every
    segment after the first costing twice the variance times the logarithm of the length;
    of equal splits one with the fewest segments.  Found by dynamic programming over the
    last segment's start.
    """
    n = len(values)
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values, values**2))
    penalty = 2 * values.var() * np.log(n)
    slack = 1e-9 * (1 + squares[-1])  # sums of equal splits differ by rounding
    cost, count, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = -penalty
    for end in range(shortest if n >= 2 * shortest else n, n + 1):
        starts = np.arange(0, max(end - shortest, 0) + 1)
        within = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + within + penalty
        close = np.flatnonzero(total <= total.min() + slack)
        pick = close[count[close].argmin()]
        cost[end], count[end], start[end] = total[pick], count[pick] + 1, pick
    found = [int(start[n])]
    while found[-1]:
        found.append(int(start[found[-1]]))
    return found[::-1]


def client_volume_shifts(lines: DataFrame) -> DataFrame:
    """Per client, stretches of time with a steady number of lines an hour.

    Every hour of the log counts, with zero lines where a client is silent.  The client's
    mean for each hour of the day is taken off first, so that its daily rhythm makes no
    shift.  A client comes as one row an hour at most, whatever it logs.
    """
    hours = cut_lineage(client_hours(lines))
    first, last = hours.agg(F.min("bucket"), F.max("bucket")).first()

    def segments(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(last - first + 1)
        timed = group[group["bucket"].notna()]
        counts[timed["bucket"].to_numpy(dtype=np.int64) - first] = timed["y"]
        hour_of_day = np.arange(first, last + 1) % 24
        usual = np.bincount(hour_of_day, counts, 24) / np.maximum(np.bincount(hour_of_day, minlength=24), 1)
        starts = best_split(counts - usual[hour_of_day])
        ends = [*starts[1:], len(counts)]
        return pd.DataFrame({
            "client_id": group["client_id"].iloc[0],
            "segment_start": pd.to_datetime((first + np.array(starts)) * 3600, unit="s", utc=True),
            "segment_end": pd.to_datetime((first + np.array(ends)) * 3600, unit="s", utc=True),
            "mean_per_hour": [counts[s:e].mean() for s, e in zip(starts, ends)],
        })

    schema = "client_id string, segment_start timestamp, segment_end timestamp, mean_per_hour double"
    if first is None:
        return lines.sparkSession.createDataFrame([], schema)
    return hours.filter(F.col("client_id").isNotNull()).groupBy("client_id").applyInPandas(segments, schema)
