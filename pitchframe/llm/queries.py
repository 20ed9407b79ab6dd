"""One job per corpus operator: ``(spark, tables_dir) -> DataFrame`` over the
whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm import (collocations, decontamination, exact_dedup, language_id, mixing, quality, samples, sharding, simhash,
                            substring_dedup, token_files, toxicity, word_encoding)
from pitchframe.llm.rows import numbered
from pitchframe.session import scratch_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return word_encoding.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    return word_encoding.round_trip_digests(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each text, and how many share it."""
    return exact_dedup.find_copies(_documents(spark, tables_dir))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of the ``benchmark`` table."""
    return decontamination.contamination_report(_documents(spark, tables_dir),
                                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and component of near copies."""
    return simhash.find_near_copies(_documents(spark, tables_dir))


def toxicity_machine(docs: DataFrame, labels: DataFrame) -> toxicity.Machine:
    """Fitted on labelled documents outside the held-out fourth."""
    train = ~samples.in_part(F.col("doc_id"), 4, 2)
    return toxicity.fit(samples.labelled_sample(docs, labels, "toxic", train, toxicity.SAMPLE_ROWS))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the ``labels`` table."""
    docs = _documents(spark, tables_dir)
    scores = toxicity.score(docs, toxicity_machine(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return scores.select("doc_id", samples.in_part(F.col("doc_id"), 4, 2).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from ``lang`` outside the held-out fourth."""
    docs, held_out = _documents(spark, tables_dir), samples.in_part(F.col("doc_id"), 4, 2)
    found = language_id.identify(docs, language_id.fit(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from the ``labels``
    table outside the held-out fifth."""
    docs, held_out = _documents(spark, tables_dir), samples.in_part(F.col("doc_id"), 5, 0)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    rules = quality.fit(samples.labelled_sample(docs, labels, "quality", ~held_out, quality.SAMPLE_ROWS))
    return quality.score(docs, rules).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and report what the files hold."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"), path)
    return token_files.token_checksums(spark, path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 40 shards of nearly equal bytes."""
    placed = sharding.assign_shards(_documents(spark, tables_dir))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat a passage of an earlier one, and
    the digest of what is left without them."""
    return substring_dedup.removal_report(_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of one and a half times the corpus takes every document.
    Sources in order of their names weigh 5, 2, 1, 5, ...; no document is taken
    more than twice."""
    measured = mixing.measure(_documents(spark, tables_dir))
    place = numbered(measured.select("source").distinct(), "source")
    weight = F.element_at(F.array(*map(F.lit, (5, 2, 1))), (F.col("number") % 3 + 1).cast("int"))
    plan = mixing.plan_mix(measured, place.select("source", weight.alias("weight")), share=1.5, most_epochs=2)
    return mixing.mix_report(measured, plan)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words go together most."""
    return collocations.find_collocations(_documents(spark, tables_dir), top=2000)
