"""Benchmark decontamination by winnowing.

Words are runs of ASCII letters and digits and non-ASCII characters after
lower-casing A-Z. A window is ``WINDOW`` consecutive words of a benchmark item;
a shorter item is one window. A document word inside an occurrence of any
window is hit.

Of every ``WINDOW`` words, documents and items keep the ``GRAM``-word group with
the smallest hash. A shared window so always shares a fingerprint. Documents
join the benchmark's fingerprints, and each match is extended word by word to
the windows around it.

The benchmark is the smaller side. It is broadcast in blocks of bounded size,
and documents pass every block in turn, so nothing is shuffled and a passage
that many documents contain costs each of them the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.words import (ALPHANUMERIC, LOWER, Words, find_words, ranges, sliding, span_hashes, text_bytes,
                                  text_slices)
from pitchframe.session import materialize

WINDOW = 10
GRAM = 5
# Text of the benchmark that is broadcast at once.
BLOCK_BYTES = 16 << 20
# Blocks that documents pass before the state is written, so that no more
# than so many lie in an executor's memory.
BLOCKS_PER_STAGE = 4
# Fingerprint matches that are extended at once.
MATCHES = 1 << 18


def hashed_words(column: pa.Array) -> tuple[np.ndarray, Words]:
    data, offsets = text_bytes(column)
    data = LOWER[data]
    words = find_words(data, offsets, ALPHANUMERIC)
    return span_hashes(data, words.starts, words.ends), words


def fingerprints(words: np.ndarray, first: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the groups of ``gram`` words that are the
    smallest of some window. No window crosses a text's edge."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(len(words) - gram + 1)
    grams = span_hashes(words, at, at + gram)
    width = window - gram + 1
    lowest = sliding(np.minimum, grams, width)
    lowest[text[:len(lowest)] != text[window - 1:]] = 0
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(grams == sliding(np.maximum, np.concatenate([edge, lowest, edge]), width))
    return chosen, grams[chosen]


class BenchmarkIndex:
    """Fingerprints of one block of the benchmark, with its words."""

    def __init__(self, items: list[str | None], texts: list[str | None]):
        self.items = items
        self.words, words = hashed_words(pa.array(texts, pa.string()))
        counts = np.diff(words.first)
        self.item = np.repeat(np.arange(len(items)), counts)
        at, keys = fingerprints(self.words, words.first, GRAM, WINDOW)
        order = np.argsort(keys, kind="stable")
        self.at, self.keys = at[order], keys[order]
        self.short = {}
        for length in np.unique(counts[(counts > 0) & (counts < WINDOW)]).tolist():
            own = np.flatnonzero(counts == length)
            keys = span_hashes(self.words, words.first[own], words.first[own] + length)
            order = np.argsort(keys, kind="stable")
            self.short[length] = keys[order], own[order]

    def occurrences(self, column: pa.Array) -> tuple[Found, np.ndarray]:
        """The benchmark windows in the texts, words being numbered through all
        texts; and the texts' first words."""
        words, bounds = hashed_words(column)
        first = bounds.first
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        found = Found.none()
        chosen, keys = fingerprints(words, first, GRAM, WINDOW)
        for here, row in _matches(self.keys, keys, chosen):
            there = self.at[row]
            steps = np.arange(GRAM - WINDOW, WINDOW)
            a, b = here[:, None] + steps, there[:, None] + steps
            inside = (a >= 0) & (a < len(words)) & (b >= 0) & (b < len(self.words))
            a, b = np.where(inside, a, 0), np.where(inside, b, 0)
            same = (inside & (words[a] == self.words[b]) & (text[a] == text[here][:, None])
                    & (self.item[b] == self.item[there][:, None]))
            run = np.concatenate([np.zeros((len(here), 1), int), np.cumsum(same, 1)], 1)
            match, step = np.nonzero(run[:, WINDOW:] - run[:, :-WINDOW] == WINDOW)
            found = found.add(here[match] + steps[step], WINDOW, text[here[match]], self.item[there[match]])
        for length, (keys, own) in self.short.items():
            at = np.arange(max(0, len(words) - length + 1))
            at = at[text[at] == text[at + length - 1]]
            for here, row in _matches(keys, span_hashes(words, at, at + length), at):
                found = found.add(here, length, text[here], own[row])
        return found, first


class Found(NamedTuple):
    """Disjoint spans of hit words, and the distinct pairs of a text and an item
    with an occurring window, text * 2 ** 32 + item. However often windows repeat,
    there are no more spans than words."""
    starts: np.ndarray
    ends: np.ndarray
    pairs: np.ndarray

    @classmethod
    def none(cls) -> Found:
        return cls(*(np.zeros(0, np.int64),) * 3)

    def add(self, starts: np.ndarray, length: int, text: np.ndarray, item: np.ndarray) -> Found:
        pairs = np.unique(np.concatenate([self.pairs, np.unique(text << 32 | item)]))
        # Only overlapping spans are joined: neighbours can belong to different texts.
        own = np.unique(starts)
        starts, ends = np.concatenate([self.starts, own]), np.concatenate([self.ends, own + length])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], np.maximum.accumulate(ends[order])
        begins = np.flatnonzero(np.concatenate([[True], starts[1:] >= ends[:-1]])[:len(starts)])
        return Found(starts[begins], ends[np.append(begins[1:], len(starts)) - 1] if len(begins) else ends, pairs)


def _matches(keys: np.ndarray, wanted: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a position in ``at`` and a row of the sorted ``keys`` with the
    wanted key, about ``MATCHES`` at once."""
    low, count = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
    count -= low
    ends = np.cumsum(count)
    cuts = np.searchsorted(ends, np.arange(MATCHES, ends[-1:].sum(), MATCHES))
    for part in np.split(np.arange(len(at)), cuts):
        if count[part].any():
            yield np.repeat(at[part], count[part]), ranges(low[part], count[part])


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[BenchmarkIndex]:
    """The benchmark's indexes, one block after the other."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-size // block_bytes))
    for block in range(count):
        rows = (benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block)
                .select(F.col("item_id").cast("string"), "text").collect())
        if rows or not block:
            yield BenchmarkIndex([r[0] for r in rows], [r[1] for r in rows])


def _union(spans: list[int], starts: list[int], ends: list[int]) -> list[int]:
    """Disjoint spans, flattened to start, end, start, end, ..."""
    merged: list[int] = []
    for start, end in sorted([*zip(spans[::2], spans[1::2]), *zip(starts, ends)]):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += start, end
    return merged


def _by_text(text: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each text number in a sorted array, and where its entries begin and end."""
    edges = np.flatnonzero(np.diff(text, prepend=-1, append=-1)).tolist()
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(text[a]), a, b


def find_benchmark_windows(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_words, spans, items`` for every row of ``docs``: the hit
    words as disjoint spans (start, end, start, end, ...), and the sorted ids,
    as strings, of the items with an occurring window.

    Null and empty texts have no words and no hits. Items without words have no
    window; an item without an id marks words but is not listed.
    """
    spark = docs.sparkSession
    schema = "doc_id long, text string, n_words long, spans array<long>, items array<string>"
    state = docs.selectExpr("doc_id", "text", "0L n_words", "array(0L) spans", "array('') items")
    state = state.withColumns({"spans": F.expr("slice(spans, 1, 0)"), "items": F.expr("slice(items, 1, 0)")})

    def against(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                found, first = index.value.occurrences(batch.column("text"))
                spans, listed = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                for i, a, b in _by_text(np.searchsorted(first, found.starts, "right") - 1):
                    spans[i] = _union(spans[i], (found.starts[a:b] - first[i]).tolist(), (found.ends[a:b] - first[i]).tolist())
                for i, a, b in _by_text(found.pairs >> 32):
                    items = {index.value.items[x & 0xFFFFFFFF] for x in found.pairs[a:b].tolist()}
                    listed[i] = sorted({*listed[i], *items} - {None})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.array(np.diff(first)),
                     pa.array(spans, pa.list_(pa.int64())), pa.array(listed, pa.list_(pa.string()))],
                    ["doc_id", "text", "n_words", "spans", "items"])
        return run

    indexes = _blocks(benchmark, block_bytes)
    for number, index in enumerate(indexes, 1):
        state = state.mapInArrow(against(spark.sparkContext.broadcast(index)), schema)
        if number % BLOCKS_PER_STAGE == 0:
            state = materialize(state)
    return state.drop("text")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a benchmark window),
    ``n_items``, the SHA-256 of the comma-joined item ids, and whether any word
    is hit."""
    hits = find_benchmark_windows(docs, benchmark)
    n_hit = F.expr("aggregate(spans, 0L, (total, x) -> x - total)")  # end - start + end - ... of sorted spans
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.size("spans") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the rows that contain a benchmark window."""
    def clean(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[index.value.occurrences(batch.column("text"))[0].pairs >> 32] = False
                yield batch.filter(pa.array(keep))
        return run

    for number, index in enumerate(_blocks(benchmark, block_bytes), 1):
        docs = docs.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(index)), docs.schema)
        if number % BLOCKS_PER_STAGE == 0:
            docs = materialize(docs)
    return docs
