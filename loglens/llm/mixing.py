"""Mix sources to target weights in fixed-length blocks of words.

The words of a source, document after document, are cut into blocks of fixed
length.  The mixture is a sequence of slots dealt over output shards: every shard
draws how many of its slots go to each source (a multinomial draw), and a source's
slots, numbered across the shards, are mapped to its blocks by a pseudorandom
permutation of the block numbers, repeated for every further pass over the source.
Joining slots and blocks by number gives the pieces of documents in the mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.staging import SPACE, WORD, read_documents, staged, text_key, text_or_empty

MOST_REPEATS = 3


def source_targets(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    ``sizes(source, source_size)`` has one row per source.  Sources in code-point
    order, null last, weigh 1, 2, 3, 1, 2, 3, ... and share the total size; no
    target exceeds ``most_repeats`` times its source's size, and what a capped
    source leaves is shared by weight among the others.

    Capped sources are those with the smallest cap per weight, so one pass over
    the sources in that order finds where capping ends.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weighed = sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn(
        "cap", F.col("source_size").cast("double") * most_repeats
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    shares = weighed.select(
        "*",
        (
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        ).alias("per_weight"),
    )
    # The first source that isn't capped sets the rate for all after it.
    free = F.min(F.when(F.col("per_weight") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "per_weight")))
    rate = free.over(Window.partitionBy())["per_weight"]
    return shares.withColumn("rate", rate).select(
        "source",
        "source_size",
        F.least(F.col("cap"), F.coalesce(F.col("rate") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def _permuted(index: Column, size: Column, *key: Column, rounds: int = 16) -> Column:
    """Image of ``index`` under a keyed permutation of 0 .. size-1.

    Swap-or-not shuffle: every round pairs each index with its mirror image about
    a keyed point and swaps the pair on the flip of a keyed coin.
    """

    def swap(x: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(turn, *key), size) + size - x, size)
        return F.when(F.xxhash64(F.greatest(x, mirror), turn, *key) % 2 == 0, x).otherwise(mirror)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap)


def word_spans(docs: DataFrame, buckets: int = 4096) -> DataFrame:
    """Place of each document among its source's words.

    Returns doc_id, text_key, nth (0, 1, .. for rows repeated with one doc_id and
    text), source, size and first_word, the words of its source before it.  A
    source's documents are ordered by a hash bucket and then by doc_id, so that a
    source with most of the rows is summed by many tasks.
    """
    text = text_or_empty()
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_key(text).alias("text_key"),
        F.col("source").cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
    ).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(buckets)))
    rows = staged(rows, "sizes")
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("source", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
        .select(F.col("source").alias("s"), F.col("bucket").alias("b"), "bucket_start")
    )
    inside = Window.partitionBy("source", "bucket").orderBy("doc_id", "text_key")
    placed = rows.select(
        "*",
        F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("in_bucket"),
        (F.row_number().over(Window.partitionBy("source", "bucket", "doc_id", "text_key").orderBy("size")) - 1).alias("nth"),
    )
    return placed.join(starts, placed.source.eqNullSafe(starts.s) & (placed.bucket == starts.b)).select(
        "doc_id", "text_key", "nth", "source", "size", (F.col("bucket_start") + F.col("in_bucket")).alias("first_word")
    )


def draw_slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """Slots of the mixture: source, shard, slot, pass, block, n_words.

    Full passes over a source use all its blocks; the last pass takes as many full
    blocks as the target still needs and cuts the last one, so a source's words add
    up to its rounded target.  Every shard draws how many of its slots go to each
    source, with the sources' shares as probabilities; slots that the draws leave
    short of a source's target form a closing shard, the one with the largest number.
    """
    plan = (
        targets.filter("source_size > 0")
        .withColumn("full", F.expr(f"source_size div {block_words}"))
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("want", F.round("target").cast("long"))
        .withColumn("passes", F.expr("want div source_size"))
        .withColumn("rest", F.expr("want % source_size"))
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
    )
    upto = Window.orderBy(F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, 0)
    shares = (
        plan.withColumn("upper", F.sum("slots").over(upto))
        .withColumn("lower", F.col("upper") - F.col("slots"))
        .withColumn("all", F.sum("slots").over(Window.partitionBy()))
        .withColumn("shards", F.ceil(F.col("all") / shard_slots))
    )
    # Few rows stand for very many slots: a fixed number of tasks, which adaptive
    # execution does not merge for the size of their input.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = shares.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), "shards"))).repartition(
        tasks, "source", "shard"
    )
    # Every slot of a shard draws a point of the sources' joint share on its own; a
    # source counts the points that fall into its part.
    held = F.least(F.lit(shard_slots), F.col("all") - F.col("shard") * shard_slots)

    def falls_here(slot: Column) -> Column:
        point = F.pmod(F.xxhash64(F.lit(seed), F.col("shard"), slot), F.col("all"))
        return (point >= F.col("lower")) & (point < F.col("upper"))

    drawn = F.size(F.filter(F.sequence(F.lit(1).cast("long"), held), falls_here))
    so_far = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counted = dealt.withColumn(
        "n", F.when(F.col("shard") < F.col("shards"), drawn).otherwise(F.col("slots")).cast("long")
    ).withColumn("start", F.coalesce(F.sum("n").over(so_far), F.lit(0).cast("long")))
    numbered = (
        counted.withColumn("stop", F.least(F.col("start") + F.col("n"), "slots"))
        .filter("stop > start")
        .repartition(tasks, "source", "shard")
        .withColumn("slot", F.explode(F.sequence("start", F.col("stop") - 1)))
        .withColumn("pass", F.expr("slot div blocks"))
        .withColumn("index", F.expr("slot % blocks"))
    )
    last_pass = F.col("pass") == F.col("passes")
    # A last pass that needs every block takes them in order, the short one last.
    block = (
        F.when(~last_pass, _permuted(F.col("index"), F.col("blocks"), F.lit(seed), F.col("source"), F.col("pass")))
        .when(F.col("rest") > F.col("full") * block_words, F.col("index"))
        .otherwise(_permuted(F.col("index"), F.greatest("full", F.lit(1)), F.lit(seed), F.col("source"), F.col("pass")))
    )
    n_words = F.when(last_pass, F.least(F.lit(block_words), F.col("rest") - F.col("index") * block_words)).otherwise(
        F.lit(block_words)
    )
    return numbered.select("source", "shard", "slot", "pass", block.alias("block"), n_words.cast("long").alias("n_words"))


def mix(
    docs: DataFrame, block_words: int = 256, shard_slots: int = 8192, seed: int = 17, most_repeats: int = MOST_REPEATS
) -> tuple[DataFrame, DataFrame]:
    """Plan the mixture of all ``docs``: ``(documents, pieces)``.

    ``documents`` has one row per input row: doc_id, text_key, nth, source, size,
    source_size, target.  ``pieces`` lists what the mixture takes, in its order:
    shard, slot, pass, doc_id, text_key, nth, from_word (0-based), n_words.  A null
    text has size 0; a document without words is never taken; null is a source of
    its own.  Equal inputs and seeds give equal mixtures.
    """
    spans = staged(word_spans(docs), "spans")
    targets = source_targets(spans.groupBy("source").agg(F.sum("size").alias("source_size")))
    first_block = F.expr(f"first_word div {block_words}")
    last_block = F.expr(f"(first_word + size - 1) div {block_words}")
    parts = (
        spans.filter("size > 0")
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .withColumn("block_start", F.col("block") * block_words)
        .select(
            "doc_id", "text_key", "nth", "first_word", "block_start",
            F.col("source").alias("s"), F.col("block").alias("b"),
            F.greatest("first_word", "block_start").alias("from"),
            F.least(F.col("first_word") + F.col("size"), F.col("block_start") + block_words).alias("to"),
        )
    )
    slots = draw_slots(targets, block_words, shard_slots, seed)
    # The slots grow with the corpus although they come from a few rows, so the join
    # must not take them for a small side.
    pieces = (
        slots.hint("merge").join(parts, slots.source.eqNullSafe(parts.s) & (slots.block == parts.b))
        .withColumn("to", F.least("to", F.col("block_start") + F.col("n_words")))
        .filter(F.col("to") > F.col("from"))
        .select(
            "source", "shard", "slot", "pass", "doc_id", "text_key", "nth",
            (F.col("from") - F.col("first_word")).alias("from_word"),
            (F.col("to") - F.col("from")).alias("n_words"),
        )
    )
    named = targets.select(F.col("source").alias("s"), "source_size", "target")
    documents = spans.join(named, spans.source.eqNullSafe(named.s)).drop("s", "first_word")
    return documents, pieces


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture as rows with the columns of ``docs``.

    A document gives one row for every pass that takes words of it.  A row taken
    whole keeps its text; otherwise the text is the words taken, with the white
    space before them.  Column n_chars, where there is one, follows the text.
    """
    _, pieces = mix(docs, **options)
    taken = pieces.groupBy("doc_id", "text_key", "nth", "pass").agg(
        F.sum("n_words").alias("n_words"), F.array_sort(F.collect_list(F.struct("from_word", "n_words"))).alias("cuts")
    )
    taken = taken.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.col("nth").alias("n"), "n_words", "cuts")
    text = text_or_empty()
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
        F.col("doc_id").cast("long").alias("own_id"),
        text_key(text).alias("own_key"),
    )
    repeats = Window.partitionBy("own_id", "own_key").orderBy("own_id")
    rows = rows.withColumn("own_n", F.row_number().over(repeats) - 1)
    joined = rows.join(
        taken, rows.own_id.eqNullSafe(taken.id) & (rows.own_key == taken.key) & (rows.own_n == taken.n)
    ).withColumn("words", F.regexp_extract_all("row.text", F.lit(f"{SPACE}*{WORD}"), F.lit(0)))
    cut = F.array_join(
        F.flatten(F.transform("cuts", lambda c: F.slice("words", (c["from_word"] + 1).cast("int"), c["n_words"].cast("int")))), ""
    )
    text = F.when(F.size("words") == F.col("n_words"), F.col("row.text")).otherwise(cut)
    with_text = joined.select("row", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return with_text.select(*[new.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mixture takes."""
    documents, pieces = mix(read_documents(spark, data_dir))
    taken = pieces.groupBy("doc_id", "text_key", "nth").agg(F.sum("n_words").alias("taken"))
    taken = taken.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.col("nth").alias("n"), "taken")
    joined = documents.join(
        taken,
        documents.doc_id.eqNullSafe(taken.id) & (documents.text_key == taken.key) & (documents.nth == taken.n),
        "left",
    )
    return joined.select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")
    )
