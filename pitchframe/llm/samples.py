"""Bounded labelled samples for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bytes of text that a sample has in all, and of its longest text.
SAMPLE_BYTES = 128 << 20
LONGEST_TEXT = 256 << 10


def in_part(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document falls into one of ``parts`` fixed parts, by the CRC-32
    of its id as text. A null id is in none."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, train: Column, rows: int,
                    text_bytes: int = SAMPLE_BYTES, longest: int = LONGEST_TEXT) -> DataFrame:
    """``text, label`` for at most ``rows`` labelled documents that ``train``
    admits, chosen by the hash of their id, with ``text_bytes`` of text in all.

    Texts of more than ``longest`` bytes are left out, as what they teach does not
    grow with them. Repeated rows count once.
    """
    chosen = (labels.where(train & F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(rows))
    digest, size = F.xxhash64(F.coalesce("text", F.lit(""))), F.octet_length(F.coalesce("text", F.lit("")))
    # At most ``rows`` ids and labels are broadcast; an id can have several texts.
    found = (docs.select("doc_id", digest.alias("digest"), size.alias("size")).where(F.col("size") <= longest)
             .join(F.broadcast(chosen), "doc_id").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "digest", "label").limit(rows))
    running = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "digest", "label"))
    within = found.withColumn("running", running).where(F.col("running") <= text_bytes).select("doc_id", "digest", "label")
    return (docs.select("doc_id", "text", digest.alias("digest")).join(F.broadcast(within), ["doc_id", "digest"])
            .dropDuplicates(["doc_id", "digest", "label"]).select("text", "label"))
