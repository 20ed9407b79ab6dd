"""BPE encoding and decoding through a table of distinct words.

A word's token ids do not depend on its neighbours, so each distinct word is
encoded once, and the ids are joined back to the text by word position. The
table belongs to the Python worker that fills it and has a fixed bound. Words
never leave their task, so encoding needs no shuffle, and a word that makes up
a large share of the corpus costs one lookup a batch.

Decoding joins ids with the vocabulary's pieces.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchframe.llm.words import NOT_SPACE, find_words, ranges, span_hashes, text_bytes, text_slices

# Distinct words a worker keeps (about 30 bytes each); a fuller table restarts.
TABLE_WORDS = 4_000_000
# Words per call of the tokenizer, which bounds its intermediate objects.
ENCODE_WORDS = 20_000
# Text that is encoded at once: large slices repeat more words.
ENCODE_BYTES = 4 << 20

Cuts = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
_workers: dict[tuple[str, str], WordTable] = {}


def read_tokenizer(path: str) -> str:
    """A tokenizer file's JSON. It travels with the job, so executors need not
    have the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(spec: str):
    """The tokenizer with truncation and padding off, one thread per task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def space_separated(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words for tokenizers that drop white space."""
    return find_words(data, offsets, NOT_SPACE)


class WordTable:
    """Token ids by word hash, filled on demand."""

    def __init__(self, spec: str, cut: Cuts, limit: int = TABLE_WORDS):
        self.tokenizer, self.cut, self.limit = load_tokenizer(spec), cut, limit
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _add(self, keys: np.ndarray, words: list[str]) -> None:
        found = [e.ids for i in range(0, len(words), ENCODE_WORDS)
                 for e in self.tokenizer.encode_batch_fast(words[i:i + ENCODE_WORDS], add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        new = np.fromiter((i for ids in found for i in ids), np.uint32, int(counts.sum()))
        if self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(self.used + 2 * len(new), np.uint32)])
        self.ids[self.used:self.used + len(new)] = new
        at = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, at, self.used + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, at, counts)
        self.keys = np.insert(self.keys, at, keys)
        self.used += len(new)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and where each text's ids begin and end."""
        data, offsets = text_bytes(column)
        starts, ends, first = self.cut(data, offsets)
        keys, where, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.limit:
            self.clear()
        missing = ~np.isin(keys, self.keys, assume_unique=True)
        if missing.any():
            raw = data.tobytes()
            self._add(keys[missing], [raw[a:b].decode() for a, b in
                                      zip(starts[where[missing]].tolist(), ends[where[missing]].tolist())])
        row = np.searchsorted(self.keys, keys)[back]
        counts = self.counts[row]
        return self.ids[ranges(self.starts[row], counts)], np.concatenate([[0], np.cumsum(counts)])[first]


def word_table(spec: str, cut: Cuts = space_separated) -> WordTable:
    """This worker's table for a tokenizer, kept from task to task."""
    key = (hashlib.sha256(spec.encode()).hexdigest(), cut.__name__)
    if key not in _workers:
        _workers[key] = WordTable(spec, cut)
    return _workers[key]


def decoder(spec: str) -> Callable[[np.ndarray], str]:
    """Ids to text, special tokens included. A tokenizer without a decoder
    of its own puts a space between pieces: a plain id-to-piece join."""
    tokenizer = load_tokenizer(spec)
    if json.loads(spec).get("decoder"):
        return lambda ids: tokenizer.decode(ids.tolist(), skip_special_tokens=False)
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = np.empty(max(vocabulary.values()) + 1, object)
    pieces[list(vocabulary.values())] = list(vocabulary)
    return lambda ids: " ".join(pieces[ids].tolist())


def encode(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text. Null and empty
    texts have an empty list. ``spec`` comes from :func:`read_tokenizer`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(spec)
        for batch in text_slices(batches, max_bytes=ENCODE_BYTES):
            ids, offsets = table.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, spec: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids decode to an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = decoder(spec)
        for batch in batches:
            lists = batch.column("ids").fill_null([])
            texts = pa.array([text(ids.values.to_numpy()) for ids in lists], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, spec: str) -> DataFrame:
    """One row per document: ``n_tokens``, and the SHA-256 of its ids (little-
    endian unsigned 32-bit) and of the text they decode to. Two encodings of a
    corpus can so be compared without storing either."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, text = word_table(spec), decoder(spec)
        for batch in text_slices(batches, max_bytes=ENCODE_BYTES):
            ids, offsets = table.encode(batch.column("text"))
            ids, edges = ids.astype("<u4"), offsets.tolist()
            parts = [ids[a:b] for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)),
                 pa.array([hashlib.sha256(part).hexdigest() for part in parts], pa.string()),
                 pa.array([hashlib.sha256(text(part).encode()).hexdigest() for part in parts], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
