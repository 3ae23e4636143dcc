"""Turns the raw documents into tokens for language-model training.

Each stage takes the session, the documents that earlier stages kept and the
folder of tables, and returns documents; the last one returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm import batches, byte_pairs, decontamination, near_copies, private_data, toxicity
from quarry.sources.tables import table_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the texts that a classifier trained on ``labels`` finds toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the texts that repeat items of ``benchmark``."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind."""
    return private_data.mask_private_data(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, packed as little-endian 32-bit integers, and their number."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
    tokens = byte_pairs.with_tokens(docs.select("doc_id", "text", "lang", "source"), rank_file)
    return tokens.drop("text").withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("private data", mask_private_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = batches.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
