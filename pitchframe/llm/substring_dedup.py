"""Removal of repeated passages by relative Lempel-Ziv parsing.

A window is ``WINDOW`` consecutive words. The words of a window whose sequence
also starts in a document with a smaller id are removed, so that each passage
stays in the first document that has it.

Documents are parsed into phrases that their content decides: neighbouring
windows with the same anchor, the group of ``GRAM`` words with the smallest hash,
form one. A passage so has the same phrases wherever it stands, except at its
ends. All phrases of all documents form the index. A document's factors are
found in two steps:

1. Inside a factor whole phrases match. One lookup settles about 18 windows.
2. At a factor's boundaries an anchor is known but the words around it differ.
   There every window is looked up by itself.

Both steps are aggregates and joins on hashes, so a passage that a large part of
the corpus shares is summed before it is shuffled. Which anchors need the second
step is passed on as a bitmap of fixed size; a bit that is set by chance costs
rows and changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.words import NOT_SPACE, find_words, ranges, sliding, span_hashes, text_bytes, text_slices
from pitchframe.session import materialize

WINDOW = 50
GRAM = 16
# Bits of the bitmap of anchors; 16 MB.
ANCHOR_BITS = 1 << 27
# Bits in one row of Spark's bitmap aggregate.
ROW_BITS = 1 << 15


def parse(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The phrases of texts given as word hashes: anchor, first word, number of
    windows, and text. A text of fewer words than a window has none."""
    none = np.zeros(0, np.int64)
    if len(words) < WINDOW:
        return none.astype(np.uint64), none, none, none
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(len(words) - GRAM + 1)
    anchors = sliding(np.minimum, span_hashes(words, at, at + GRAM), WINDOW - GRAM + 1)
    windows = np.flatnonzero(text[:len(anchors)] == text[WINDOW - 1:])
    new = np.ones(len(windows), bool)
    new[1:] = (np.diff(anchors[windows]) != 0) | (np.diff(text[windows]) != 0)
    begins = np.flatnonzero(new)
    starts = windows[begins]
    return anchors[starts], starts, np.diff(np.append(begins, len(windows))), text[starts]


def _hashed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, NOT_SPACE)
    return span_hashes(data, words.starts, words.ends), words.first


def _rows(batch: pa.RecordBatch, text: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    own = {name: pa.array(batch.column(name).to_numpy()[text]) for name in ("doc_id", "text_hash")}
    own |= {name: pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for name, x in columns.items()}
    return pa.RecordBatch.from_arrays([*own.values()], [*own])


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, first = _hashed(batch.column("text"))
        anchors, starts, counts, text = parse(words, first)
        content = span_hashes(words, starts, starts + counts + WINDOW - 1)
        yield _rows(batch, text, anchor=anchors, content=content, start=(starts - first[text]).astype(np.int32),
                    windows=counts.astype(np.int32))


def _bitmap(anchors: DataFrame) -> np.ndarray:
    """The bits of all anchors, in ``ANCHOR_BITS`` at most."""
    bit = F.pmod("anchor", F.lit(ANCHOR_BITS))
    rows = (anchors.select(F.floor(bit / ROW_BITS).alias("row"), (bit % ROW_BITS).alias("bit"))
            .groupBy("row").agg(F.bitmap_construct_agg("bit")).collect())
    bits = np.zeros((ANCHOR_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row, part in rows:
        bits[row] = np.frombuffer(part, np.uint8)
    return bits.ravel()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, starts, ends``: per document with repeats, where they
    begin and end, counted in words. Spans can overlap. ``text_hash`` is Spark's
    ``xxhash64`` of the text and tells rows of one id apart.

    A null id is neither smaller nor larger than another, so its document keeps
    all words and removes none elsewhere.
    """
    spark = docs.sparkSession
    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    phrases = materialize(known.mapInArrow(
        _phrases, "doc_id long, text_hash long, anchor long, content long, start int, windows int"))
    shared = materialize(phrases.groupBy("anchor").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
        (F.min("content") < F.max("content")).alias("varied")).where("first_id < last_id"))
    inner = (phrases.join(shared.where(~F.col("varied")), "anchor").where("doc_id > first_id")
             .select("doc_id", "text_hash", "start", (F.col("start") + F.col("windows") + (WINDOW - 1)).alias("end")))
    bits = spark.sparkContext.broadcast(_bitmap(shared.where("varied")))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, first = _hashed(batch.column("text"))
            anchors, starts, counts, text = parse(words, first)
            bit = (anchors % np.uint64(ANCHOR_BITS)).astype(np.int64)
            set_ = (bits.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
            at, text = ranges(starts[set_], counts[set_]), np.repeat(text[set_], counts[set_])
            yield _rows(batch, text, window=span_hashes(words, at, at + WINDOW), start=(at - first[text]).astype(np.int32))

    windows = materialize(known.mapInArrow(edges, "doc_id long, text_hash long, window long, start int"))
    seen = (windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
            .where("first_id < last_id").drop("last_id"))
    outer = (windows.join(seen, "window").where("doc_id > first_id")
             .select("doc_id", "text_hash", "start", (F.col("start") + WINDOW).alias("end")))
    return (inner.unionByName(outer).groupBy("doc_id", "text_hash")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
            .select("doc_id", "text_hash", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")))


def _kept_words(column: pa.Array, starts: pa.Array, ends: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Of each text: how many words it has, and those outside the spans."""
    for text, begin, end in zip(column.cast(pa.binary()).fill_null(b""), starts, ends):
        words = text.as_py().split()  # of bytes: splits at ASCII white space
        if not begin.is_valid:
            yield len(words), words
            continue
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, begin.values.to_numpy(), 1)
        np.add.at(depth, end.values.to_numpy(), -1)
        yield len(words), [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0).tolist()]


def _with_spans(docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return texts.join(repeated_spans(docs), ["doc_id", "text_hash"], "left").select("doc_id", "text", "starts", "ends")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of every row, the text without repeated passages and
    with one space between words. Null and empty texts give empty ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [b" ".join(kept).decode() for _, kept in _kept_words(*map(batch.column, ("text", "starts", "ends")))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return _with_spans(docs).mapInArrow(run, "doc_id long, text string")


def removal_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of every row; the digest is that
    of the kept words, joined by one space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [(n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest())
                     for n, kept in _kept_words(*map(batch.column, ("text", "starts", "ends")))]
            n_words, n_removed, digests = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.array(n_removed), pa.array(digests)],
                ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return _with_spans(docs).mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string")
