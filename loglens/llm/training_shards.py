"""Token ids as fixed-length sequences, laid out in shuffled training order.

Texts are encoded, each followed by an end token, and packed into sequences of
equal length.  A keyed Feistel permutation with cycle-walking gives every sequence
its own slot in the training order without sorting random numbers, so the order is
known from the key alone.  Range partitions by slot hold consecutive slots; written
out, every shard has the same number of sequences and every sequence the same
number of bytes, so a reader finds slot s by arithmetic and resumes anywhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loglens.llm.bpe import encoder_for, share_tokenizer
from loglens.llm.staging import read_documents, staged, text_or_empty
from loglens.storage import shared_root

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
END_TOKEN = 50256
WRITE_PASSES = 3
ID_BYTES = 2  # unsigned 16-bit ids hold vocabularies of up to 65,536 tokens


def _keyed(x: np.ndarray, key: int, turn: int) -> np.ndarray:
    x = (x + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) & (2**64 - 1))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def training_slots(index: np.ndarray, count: int, key: int, rounds: int = 6) -> np.ndarray:
    """Slots of sequences ``index`` under a keyed permutation of 0 .. count-1.

    The Feistel network permutes the smallest even number of bits that holds all
    slots; images beyond the last slot are permuted again until they fall inside.
    """
    half = max(1, ((count - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    slots = index.astype(np.uint64)
    outside = np.ones(len(slots), dtype=bool)
    while outside.any():
        left, right = slots[outside] >> np.uint64(half), slots[outside] & mask
        for turn in range(rounds):
            left, right = right, left ^ (_keyed(right, key, turn) & mask)
        slots[outside] = (left << np.uint64(half)) | right
        outside = slots >= np.uint64(count)
    return slots.astype(np.int64)


def pack_sequences(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of ``length`` token ids: sequence (0, 1, ..), n_tokens, tokens, doc_ids.

    Every task packs its own documents one after the other; only the last sequence
    of a task is filled up with end tokens.  ``tokens`` holds little-endian unsigned
    16-bit ids and ``doc_ids`` the documents with tokens in the sequence.  A null text has
    only its end token, a null doc_id stays null; other columns are ignored.  Vocabularies
    of more than 65,536 tokens stop the job.
    """

    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task, made = encoder_for(shared.value), TaskContext.get().partitionId(), 0
        if len(encoder.token_bytes) > 1 << 8 * ID_BYTES:
            raise ValueError(f"{len(encoder.token_bytes)} token ids do not fit in {ID_BYTES} bytes")
        end, left, left_ids = END_TOKEN.to_bytes(4, "little"), np.empty(0, dtype="<u2"), []

        def rows(sequences: list, ids: list) -> pd.DataFrame:
            return pd.DataFrame({"task": task, "nth": range(made, made + len(ids)), "tokens": sequences, "doc_ids": ids})

        for batch in (b.iloc[at : at + 500] for b in batches for at in range(0, len(b), 500)):
            # The stream begins with what the last batch left over.
            encoded = [ids + end for ids in encoder.encode_all(batch["text"].tolist())]
            ends = len(left) + np.cumsum([0, *map(len, encoded)]) // 4
            owners = [None, *[None if pd.isna(doc_id) else int(doc_id) for doc_id in batch["doc_id"]]]
            stream, found = np.concatenate([left, np.frombuffer(b"".join(encoded), dtype="<u4").astype("<u2")]), []
            cuts = np.arange(0, len(stream), length)
            # Part i covers the tokens from ends[i - 1] up to ends[i].
            firsts = np.searchsorted(ends, cuts, side="right")
            lasts = np.searchsorted(ends, np.minimum(cuts + length, len(stream)), side="left")
            for first, last in zip(firsts, lasts):
                found.append((left_ids if first == 0 else []) + owners[max(first, 1) : last + 1])
            full = len(stream) // length
            if full:
                yield rows([stream[n * length : (n + 1) * length].tobytes() for n in range(full)], found[:full])
                made += full
            left, left_ids = stream[full * length :].copy(), found[full] if len(found) > full else []
        if len(left):
            filled = np.append(left, np.full(length - len(left), END_TOKEN, dtype="<u2"))
            yield rows([filled.tobytes()], [left_ids])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    packed = staged(texts.mapInPandas(pack, "task int, nth long, tokens binary, doc_ids array<long>"), "sequences", "zstd")
    # One row for each task that packed.
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = packed.groupBy("task").agg(F.count("*").alias("n")).select(
        "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    return packed.join(F.broadcast(offsets), "task").select(
        (F.col("offset") + F.col("nth")).alias("sequence"), F.lit(length).alias("n_tokens"), "tokens", "doc_ids"
    )


def with_places(sequences: DataFrame, key: int = 1, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Sequences with their place: shard, slot, byte_offset, n_tokens, tokens, doc_ids."""
    count = sequences.count()

    def place(index: pd.Series) -> pd.Series:
        return pd.Series(training_slots(index.to_numpy(), count, key))

    slot: Column = F.pandas_udf(place, LongType())("sequence")
    return (
        sequences.withColumn("slot", slot)
        .withColumn("shard", F.expr(f"slot div {shard_sequences}"))
        .select(
            "shard", "slot", (F.col("slot") % shard_sequences * (F.col("n_tokens") + 1) * ID_BYTES).alias("byte_offset"),
            "n_tokens", "tokens", "doc_ids",
        )
    )


def in_training_order(sequences: DataFrame, key: int = 1, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """The rows of ``with_places``, in order."""
    return with_places(sequences, key, shard_sequences).repartitionByRange("slot").sortWithinPartitions("slot")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard as one binary file below ``path/shard=N``.

    A record is a sequence's tokens followed by one id 0, so records start at
    multiples of ``(length + 1) * 2`` bytes.  A shard is a range of slots known by
    arithmetic, so the ranges need no sample of the rows.  Spark's own writer commits the files,
    so a lost executor's shards are written again and never half.

    Every pass over ``placed`` writes a third of the shards and then lets Spark delete what it
    shuffled for them, so the disks hold shuffled copies of a third of the tokens at most.
    """
    conf, clean_up = placed.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(clean_up)
    conf.set(clean_up, "true")
    try:
        for n in range(WRITE_PASSES):
            (
                placed.filter(F.col("shard") % WRITE_PASSES == n)
                .select("shard", "slot", F.col("tokens").cast("string").alias("value"))
                .repartition("shard")
                .sortWithinPartitions("shard", "slot")
                .select("shard", "value")
                .write.mode("append" if n else "error")
                .partitionBy("shard")
                .option("lineSep", "\0\0")
                .text(path)
            )
    finally:
        conf.set(clean_up, before)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards and list their sequences in training order.

    The shards go to a new folder below the shared checkpoint folder; ``folder`` names
    the one that holds a sequence's shard file and ``byte_offset`` its place there.  The
    tokens travel once, into the files, and are not repeated in the list.
    """
    placed = with_places(pack_sequences(read_documents(spark, data_dir)))
    path = f"{shared_root(spark)}/loglens/shards/{uuid.uuid4().hex}"
    write_shards(placed, path)
    ordered = placed.drop("tokens").repartitionByRange("slot").sortWithinPartitions("slot")
    return ordered.withColumn("folder", F.concat(F.lit(f"{path}/shard="), "shard"))
