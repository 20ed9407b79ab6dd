"""Near-duplicate detection by SimHash and pigeonhole blocks.

A document's fingerprint has 64 bits, each set if most of its word shingles'
hashes set it. Documents link when their fingerprints differ in at most
``MAX_DISTANCE`` bits; linked documents, directly or through others, form a
component.

All steps after the fingerprints work on distinct fingerprints. These are split
into four blocks. Two bits touch at most two blocks, so linked fingerprints agree
in at least two, and they meet in a join on each pair of blocks (32 bits), where
their distance is verified.

A pair of blocks that very many fingerprints share would give quadratically many
candidates. Those fingerprints meet by one-bit neighbours instead: two
fingerprints differ in at most two bits exactly when some value is at most one
bit away from both, and no more than 65 fingerprints can be that near a value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.rows import keep_rows, row_key
from pitchframe.llm.words import LOWER, text_slices
from pitchframe.operators.components import connected_components
from pitchframe.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BLOCKS = [0xFFFF << shift for shift in (0, 16, 32, 48)]
# Fingerprints that share a pair of blocks and are compared pair by pair.
BUCKET = 64
# Shingles whose bits are counted at once.
CHUNK = 1 << 16

_LOWER_CASE = LOWER.tobytes()


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint, unsigned. A text of fewer words than a shingle is
    one shingle; without words the fingerprint is zero."""
    words = text.translate(_LOWER_CASE).split()  # of bytes: splits at ASCII white space
    if not words:
        return 0
    text = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:max(0, len(words) - shingle)])]
    ends, hashed = ends[min(len(words), shingle) - 1:], xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), CHUNK):
        hashes = np.array([hashed(text[a:b], HASH_SEED) for a, b in zip(starts[i:i + CHUNK], ends[i:i + CHUNK])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, bits`` per row; ``bits`` is the fingerprint as a
    signed long and ``text_hash`` Spark's ``xxhash64`` of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
            found = np.array([(xxhash.xxh64_intdigest(t, HASH_SEED), fingerprint(t, shingle)) for t in texts], np.uint64)
            text_hash, bits = found.view(np.int64).T.copy()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(text_hash), pa.array(bits)],
                                             ["doc_id", "text_hash", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text_hash long, bits long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(distinct: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """``a, b``: links that connect all fingerprints of the one-column
    ``distinct`` that differ in at most two bits, directly or through others
    that do."""
    masks = [_signed(a | b) for a, b in combinations(BLOCKS, 2)]
    keys = distinct.toDF("bits").select(
        "bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks])).alias("blocks", "shared"))
    sizes = keys.groupBy("blocks", "shared").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    keys = materialize(keys.join(sizes, ["blocks", "shared"]))
    few = keys.where(F.col("size") <= bucket)
    pairs = (few.select("blocks", "shared", F.col("bits").alias("a"))
             .join(few.select("blocks", "shared", F.col("bits").alias("b")), ["blocks", "shared"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)))
    flips = F.array(*[F.lit(_signed(flip)) for flip in (0, *(1 << i for i in range(64)))])
    near = (keys.where(F.col("size") > bucket).select("bits").distinct()
            .select("bits", F.explode(flips).alias("flip"))
            .groupBy(F.col("bits").bitwiseXOR(F.col("flip"))).agg(F.collect_set("bits").alias("near"))
            .where(F.size("near") > 1)
            .select(F.explode("near").alias("a"), F.array_min("near").alias("b")))
    return pairs.select("a", "b").unionByName(near.where("a <> b")).distinct()


def find_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, bucket: int = BUCKET) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint`` (16 hex digits),
    ``component_id`` (the smallest ``doc_id`` reachable over links, itself
    included), ``text_hash`` and ``first_text``, which tells the component's
    first row from others of the same id.

    Null and empty texts share the fingerprint zero. Null ids count as the
    largest, so a component's id is null only if all its ids are.
    """
    marked = materialize(fingerprints(docs, shingle))
    distinct = materialize(marked.groupBy("bits").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")))
    links = near_links(distinct.select("bits"), bucket)
    grouped = (distinct.join(connected_components(links).withColumnRenamed("node", "bits"), "bits", "left")
               .withColumn("component", F.coalesce("component", "bits")))
    first = grouped.groupBy("component").agg(F.min("first").alias("first"))
    named = grouped.select("bits", "component").join(first, "component")
    return marked.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"),
        "text_hash", F.col("first.text_hash").alias("first_text"))


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each component, that of the smallest id; all
    columns unchanged."""
    found = find_near_copies(docs, shingle)
    kept = found.select(row_key(F.col("component_id"), F.col("first_text"))).distinct()
    return keep_rows(docs, F.xxhash64(F.coalesce("text", F.lit(""))), kept)
