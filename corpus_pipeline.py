"""From raw documents to token ids.

Toxic documents go first, then exact copies, near copies and documents that
contain benchmark passages; what is left is encoded. Every stage takes
``(spark, docs, tables_dir)``, works on all that the stage before it kept, and
is written as Parquet, so a lost executor repeats a task and not the pipeline.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitchframe.llm import decontamination, exact_dedup, queries, simhash, toxicity, word_encoding
from pitchframe.session import discard, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, queries.toxicity_machine(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, ids`` of every document left."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_encoding.encode(docs, word_encoding.read_tokenizer(path))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        left = materialize(stage(spark, docs, tables_dir))
        if number:
            discard(docs)
        docs = left
    return docs
