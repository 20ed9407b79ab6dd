"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an
Arrow column. Work per byte is a few vector operations and no Python loop."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Text that is worked on at once; temporary arrays take about 50 times as much.
SLICE_BYTES = 1 << 20

# Byte classes. Every byte of a non-ASCII character counts as part of a word.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
# A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

# A polynomial modulo 2**64 has known collisions among spans of 1,024 values and
# more, whatever its base. From this length on spans are hashed one by one.
LONG_SPAN = 512
# Any odd base works: it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """``starts`` and ``ends`` are byte positions of each word; document i has
    the words ``first[i]`` to ``first[i + 1]``."""
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, so that memory
    stays bounded; a longer text gets a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(lengths(batch.column(column)))
        begin = 0
        while begin < batch.num_rows:
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def lengths(column: pa.Array) -> np.ndarray:
    """Bytes of each text; null has none."""
    return np.diff(text_bytes(column)[1])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text begins and ends.
    Null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Longest runs of ``inside`` bytes that do not cross a document's edge."""
    member = inside[data]
    before, after = np.zeros_like(member), np.zeros_like(member)
    before[1:], after[:-1] = member[:-1], member[1:]
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(member & ~before)
    return Words(starts, np.flatnonzero(member & ~after) + 1, np.searchsorted(starts, offsets))


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _table(name: str, base: int, size: int) -> np.ndarray:
    if len(_powers[name]) < size:
        steps = np.full(max(size, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:size]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``values[start:end]``: equal spans, equal hashes.
    A polynomial modulo 2**64 over running sums, so a short span's cost does not
    depend on its length; long spans are hashed by XXH64."""
    size = len(values)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _table("up", _BASE, size), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _table("down", pow(_BASE, -1, 1 << 64), size + 1)[starts])
    for i in np.flatnonzero(ends - starts >= LONG_SPAN).tolist():
        hashes[i] = xxhash.xxh64_intdigest(values[starts[i]:ends[i]].tobytes())
    return hashes


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of every ``width`` consecutive values, in log2(width) steps."""
    size, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:size], values[width - span:width - span + size])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All indexes start, start + 1, ... of each range, one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))
