"""Exact deduplication by Grace hashing.

Texts are equal when they are identical after lower-casing A-Z; null counts as
empty. The work has three steps, and no step holds a group of copies whole:

1. Each input partition keeps one representative per distinct text, so a text
   that makes up a third of the corpus leaves a partition once. Its other rows
   travel without their text.
2. Representatives are partitioned by the hash of their text. A partition that
   outgrows its memory bound is split again into spill files, by further bits
   of the hash, until each bucket fits an open-addressing table that compares
   complete content. Spill files are scratch of one task and go with it.
3. Every row finds its group through its own partition's representative, which
   no more than that partition's rows share.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.rows import keep_rows, row_key
from pitchframe.llm.words import LOWER, text_slices
from pitchframe.session import materialize

# What one task holds in memory: distinct texts, and so much for every entry of
# the table, repeated or not.
MEMORY_BYTES = 192 << 20
ENTRY_BYTES = 600
# Hash bits that each level of partitioning uses up.
LEVEL_BITS = 4
OUTPUT_ROWS = 10_000

_LOWER_CASE = LOWER.tobytes()
_ROUTED = pa.schema([("route", pa.int64()), ("representative", pa.int64()), ("row", pa.int64()),
                     ("doc_id", pa.int64()), ("last_id", pa.int64()), ("last_row", pa.int64()),
                     ("copies", pa.int64()), ("content", pa.binary())])
_GROUPED = pa.schema([("representative", pa.int64()), ("doc_id", pa.int64()), ("row", pa.int64()),
                      ("keep_id", pa.int64()), ("keep_row", pa.int64()), ("group_size", pa.int64()),
                      ("text_sha256", pa.string())])


class Entry(NamedTuple):
    """A representative: the row that stands for ``copies`` equal rows, and
    which of those has the largest (doc_id, row)."""
    hash: int
    row: int
    doc_id: int | None
    last: tuple[bool, int, int]
    copies: int
    content: bytes


class ContentTable:
    """Open addressing with linear probing. A slot matches only when the
    complete content does."""

    def __init__(self):
        self.slots: list[int] = [-1] * 1024
        self.hashes: list[int] = []
        self.contents: list[bytes] = []
        self.size = 0

    def _slot(self, key: int, content: bytes) -> int:
        at, mask = key & (len(self.slots) - 1), len(self.slots) - 1
        while (i := self.slots[at]) >= 0 and not (self.hashes[i] == key and self.contents[i] == content):
            at = (at + 1) & mask
        return at

    def number(self, key: int, content: bytes) -> int:
        """The content's number, from 0 in order of first appearance."""
        at = self._slot(key, content)
        if self.slots[at] < 0:
            self.slots[at] = len(self.contents)
            self.hashes.append(key)
            self.contents.append(content)
            self.size += len(content)
            if 2 * len(self.contents) > len(self.slots):
                self.slots = [-1] * (2 * len(self.slots))
                for i, (h, c) in enumerate(zip(self.hashes, self.contents)):
                    self.slots[self._slot(h, c)] = i
            return len(self.contents) - 1
        return self.slots[at]


def grace_groups(entries: Iterable[Entry], memory: int = MEMORY_BYTES, level: int = 0) -> Iterator[list[Entry]]:
    """The entries in groups of equal content. What outgrows ``memory`` bytes
    is partitioned to spill files and grouped from there."""
    table, groups, entries = ContentTable(), [], iter(entries)
    for count, entry in enumerate(entries, 1):
        number = table.number(entry.hash, entry.content)
        if number == len(groups):
            groups.append([])
        groups[number].append(entry._replace(content=table.contents[number]))
        if table.size + count * ENTRY_BYTES > memory and len(groups) > 1 and level * LEVEL_BITS < 64:
            break
    else:
        yield from groups
        return
    files = [tempfile.TemporaryFile() for _ in range(1 << LEVEL_BITS)]
    for source in (*groups, entries):
        for entry in source:
            # The top bits, as the table uses the low ones.
            digit = entry.hash >> (64 - LEVEL_BITS * (level + 1)) & ((1 << LEVEL_BITS) - 1)
            pickle.dump(tuple(entry), files[digit])
    del table, groups
    for file in files:
        with file:
            file.seek(0)
            yield from grace_groups(_spilled(file), memory, level + 1)


def _spilled(file) -> Iterator[Entry]:
    while True:
        try:
            yield Entry(*pickle.load(file))
        except EOFError:
            return


def _rank(doc_id: int | None, row: int) -> tuple[bool, int, int]:
    return doc_id is not None, doc_id or 0, row


def _batches(rows: Iterator[tuple], schema: pa.Schema, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row[-1]) if isinstance(row[-1], bytes) else 0
        if len(part) == OUTPUT_ROWS or size > max_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def _representatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with content per distinct text of the partition, as far as
    memory reaches; the other rows name the row that stands for them."""
    def rows() -> Iterator[tuple]:
        table, found = ContentTable(), []
        for batch in text_slices(batches):
            for doc_id, text, row in zip(batch.column("doc_id").to_pylist(),
                                         batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist(),
                                         batch.column("row").to_pylist()):
                content = text.translate(_LOWER_CASE)
                number = table.number(key := xxhash.xxh64_intdigest(content), content)
                if number == len(found):
                    found.append([key, row, doc_id, _rank(doc_id, row), 1])
                    continue
                first = found[number]
                first[3], first[4] = max(first[3], _rank(doc_id, row)), first[4] + 1
                yield row, first[1], row, doc_id, None, None, None, None
            if table.size + len(found) * ENTRY_BYTES > MEMORY_BYTES:
                yield from flush(table, found)
                table, found = ContentTable(), []
        yield from flush(table, found)

    def flush(table: ContentTable, found: list) -> Iterator[tuple]:
        for (key, row, doc_id, (known, last_id, last_row), copies), content in zip(found, table.contents):
            yield key - (1 << 63), row, row, doc_id, last_id if known else None, last_row, copies, content

    return _batches(rows(), _ROUTED)


def _grouped(memory: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others: list[pa.RecordBatch] = []

        def entries() -> Iterator[Entry]:
            for batch in batches:
                full = batch.column("content").is_valid()
                rest = batch.filter(pc.invert(full))
                if rest.num_rows:
                    nothing = pa.nulls(rest.num_rows, pa.int64())
                    others.append(pa.RecordBatch.from_arrays(
                        [rest.column("representative"), rest.column("doc_id"), rest.column("row"), nothing, nothing,
                         nothing, pa.nulls(rest.num_rows, pa.string())], schema=_GROUPED))
                for r in batch.filter(full).to_pylist():
                    yield Entry(r["route"] + (1 << 63), r["row"], r["doc_id"],
                                (r["last_id"] is not None, r["last_id"] or 0, r["last_row"]), r["copies"], r["content"])

        def rows() -> Iterator[tuple]:
            for group in grace_groups(entries(), memory):
                known, keep_id, keep_row = max(entry.last for entry in group)
                size, digest = sum(entry.copies for entry in group), hashlib.sha256(group[0].content).hexdigest()
                for entry in group:
                    yield entry.row, entry.doc_id, entry.row, keep_id if known else None, keep_row, size, digest

        for batch in _batches(rows(), _GROUPED):
            yield from others
            others.clear()
            yield batch
        yield from others

    return run


def find_copies(docs: DataFrame, memory: int = MEMORY_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept,
    text_sha256``.

    Of equal texts the row with the largest ``doc_id`` stays; a null id is the
    smallest, and of rows that repeat an id exactly one stays. ``group_size``
    counts all rows with the text. The digest is that of the normalised text.
    """
    numbered = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    routed = numbered.mapInArrow(
        _representatives, "route long, representative long, row long, doc_id long, last_id long, last_row long, "
                          "copies long, content binary")
    grouped = materialize(routed.repartition("route").mapInArrow(
        _grouped(memory), "representative long, doc_id long, row long, keep_id long, keep_row long, group_size long, "
                          "text_sha256 string"))
    groups = grouped.where(F.col("text_sha256").isNotNull())
    others = (grouped.where(F.col("text_sha256").isNull()).select("representative", "doc_id", "row")
              .join(groups.drop("doc_id", "row"), "representative"))
    return groups.unionByName(others).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, all columns unchanged."""
    digest = F.sha2(F.encode(F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                         "abcdefghijklmnopqrstuvwxyz"), "UTF-8"), 256)
    kept = find_copies(docs).where("kept").select(row_key(F.col("doc_id"), F.col("text_sha256")))
    return keep_rows(docs, digest, kept)
