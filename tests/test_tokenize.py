"""The fast tokenizer equals the one-pass regular-expression definition."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from loglens.functions.text import _regex_fields, tokenize

PIECES = [" -- ", ".rb: ", ", fetcher-", ", ", ",", " ", "-", "--", ".", "rb", ":", "fetcher", "x", "7", "\u0001"]


def test_fast_tokenizer_matches_regex(spark):
    rnd = random.Random(11)
    texts = ["", "a", ", ", ".rb: -- x", "x, fetcher--- y", "x, fetcher-.rb: y", "x -- -- y"]
    texts += ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(1, 12))) for _ in range(5000)]
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    bad = df.filter(~F.coalesce(tokenize(F.col("raw")) == _regex_fields(F.col("raw")), F.lit(False)))
    assert bad.count() == 0, bad.limit(5).collect()
