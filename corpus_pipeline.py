"""Prepare the documents of a data folder for training, stage by stage.

Toxic documents go, then exact copies, then near copies; what is left is mixed to
the sources' target weights and encoded as token ids.  Every stage takes the rows
its predecessor kept and is stored before the next one starts, so a failure repeats
one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import bpe, exact_dedup, mixing, similarity_join, toxicity
from loglens.llm.staging import read_documents, staged


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity.train_on_folder(spark, data_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return similarity_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every row of the mixture: doc_id, source, n_tokens, ids."""
    ids = bpe.encode_column(spark, F.coalesce("text", F.lit("")))
    return docs.select("doc_id", "source", ids.alias("ids")).select(
        "doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near duplicates", remove_near_copies),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
