"""A context-mixing range coder for blocks of token ids.

The probability of an id mixes three predictions: the id that last followed the
two ids before it, the id that last followed the one before it, and the
frequencies of all ids so far. The shares of the first two are learned from how
often predictions of the same confidence came true.

A block is cut into lanes that are coded side by side, one id of each at a time,
and share the model. All work is vectorised over the lanes. Every block starts
from an empty model and carries a checksum, so blocks are read independently.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# Ids per lane: fewer give more lanes, faster coding and a few more bytes.
LANE_IDS = 512
LANES = 4096
# Probabilities are fractions of TOTAL. Each id keeps at least FLOOR of the
# frequencies, and these at least LEAST of the mixture, so nothing rounds to zero.
BITS = 24
TOTAL, FLOOR, LEAST = 1 << BITS, 16, 1 << (BITS - 4)
PAIR_BITS = 18
TRUST_BITS = 2
TRUST = (1 << TRUST_BITS) - 1
HEADER = struct.Struct("<4sIIII")
MAGIC = b"TOK1"

_WORD, _BITS = np.uint64(32), np.uint64(BITS)
_LOW = np.uint64(0xFFFFFFFF)


class Model:
    """Predictions for the next id of every lane. Coder and decoder call
    :meth:`predict` and :meth:`learn` in turn and so hold equal models."""

    def __init__(self, lanes: int, vocabulary: int):
        self.counts, self.step, self.recent = np.zeros(vocabulary, np.int64), 0, []
        self.last = self.earlier = np.zeros(lanes, np.int32)
        # Each context's guess and, in the lowest bits, how far it is trusted.
        self.known = np.zeros(vocabulary, np.int32), np.zeros(1 << PAIR_BITS, np.int32)
        cells = 2 << 2 * TRUST_BITS
        self.seen, self.hits = np.full(cells, 2.0), np.full((2, cells), 0.2)
        self._frequencies()

    def _update(self) -> None:
        """Take in the ids since the last update."""
        ids, cell, one, two = map(np.concatenate, zip(*self.recent))
        self.recent = []
        self.counts += np.bincount(ids, minlength=len(self.counts))
        self.seen += np.bincount(cell, minlength=len(self.seen))
        self.hits[1] += np.bincount(cell[two], minlength=len(self.seen))
        self.hits[0] += np.bincount(cell[one & ~two], minlength=len(self.seen))
        self._frequencies()

    def _frequencies(self) -> None:
        free = TOTAL - FLOOR * len(self.counts)
        share = FLOOR + (self.counts + 1) * free // (self.counts.sum() + len(self.counts))
        share[np.argmax(share)] += TOTAL - share.sum()
        self.sums = np.concatenate([[0], np.cumsum(share)]).astype(np.uint64)
        self.shares = (self.hits / self.seen * (TOTAL - LEAST - 2)).astype(np.uint64) + np.uint64(1)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per lane: the guess from two ids and its share, the guess from one id
        and its share."""
        pair = self.last * np.int32(0x9E37) + self.earlier * np.int32(0x3C6F35)
        self.at = self.last, pair >> 3 & ((1 << PAIR_BITS) - 1)
        self.held = [known.take(at) for known, at in zip(self.known, self.at)]
        one, two = self.guesses = [held >> TRUST_BITS for held in self.held]
        trust = [held & TRUST for held in self.held]
        self.cell = (trust[1] << TRUST_BITS | trust[0]) << 1 | (one == two)
        return two, self.shares[1].take(self.cell), one, self.shares[0].take(self.cell)

    def place(self, ids: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and share of ids that no guess named, in what guesses leave."""
        rest = TOTAL - used
        begin = self.sums[ids] * rest >> _BITS
        return used + begin, (self.sums[ids + 1] * rest >> _BITS) - begin

    def find(self, part: np.ndarray, used: np.ndarray) -> np.ndarray:
        """The ids whose share begins at or before ``part``. Numbers are below
        2**49, so the division in floating point rounds down exactly."""
        last = ((part + 1 << _BITS) - 1).astype(np.float64) / (TOTAL - used).astype(np.float64)
        return np.searchsorted(self.sums, last.astype(np.uint64), "right") - 1

    def learn(self, ids: np.ndarray) -> None:
        one, two = (guess == ids for guess in self.guesses)
        new = ids << TRUST_BITS
        for known, at, held, hit in zip(self.known, self.at, self.held, (one, two)):
            # A hit adds trust; a miss takes some, or puts the new id in place.
            known[at] = np.where(hit, np.minimum(held + 1, held | TRUST), np.where(held & TRUST, held - 1, new))
        self.last, self.earlier = ids, self.last
        self.step += 1
        self.recent.append((ids, self.cell, one, two))
        if self.step & (self.step - 1) == 0 or self.step % 32 == 0:
            self._update()


def _narrow(low: np.ndarray, span: np.ndarray, begin: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Narrow each lane's interval to its id's part of it. Returns the lanes whose
    interval became too small and so pass on their upper 32 bits."""
    span >>= _BITS
    low += begin * span
    span *= share
    lanes = np.flatnonzero(span <= _LOW)
    # An interval across a 32-bit boundary is cut there, so no carry can follow.
    start, size = low[lanes], span[lanes]
    span[lanes] = np.where((start ^ (start + size)) >> _WORD > 0, (~start + 1) & _LOW, size) << _WORD
    return lanes


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """The block's bytes. Ids are below ``vocabulary``."""
    lanes = max(1, min(LANES, len(ids) // LANE_IDS))
    steps = -(-len(ids) // lanes)
    header = HEADER.pack(MAGIC, len(ids), lanes, vocabulary, zlib.crc32(ids.astype("<u4")))
    columns = np.zeros(lanes * steps, np.int32)
    columns[:len(ids)] = ids
    model = Model(lanes, vocabulary)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    words, owners = [], []
    for now in np.ascontiguousarray(columns.reshape(lanes, steps).T):
        two, share_two, one, share_one = model.predict()
        is_two = now == two
        begin, share = np.where(is_two, 0, share_two), np.where(is_two, share_two, share_one)
        other = np.flatnonzero(~is_two & (now != one))
        used = share_two[other] + share_one[other]
        begin[other], share[other] = model.place(now[other], used)
        full = _narrow(low, span, begin, share)
        words.append(low[full] >> _WORD)
        owners.append(full)
        low[full] <<= _WORD
        model.learn(now)
    words += [low >> _WORD, low & _LOW]
    owners += [np.arange(lanes)] * 2
    owners, words = np.concatenate(owners), np.concatenate(words)
    sizes = np.bincount(owners, minlength=lanes).astype("<u4")
    return header + sizes.tobytes() + words[np.argsort(owners, kind="stable")].astype("<u4").tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; an error if its bytes were changed."""
    magic, count, lanes, vocabulary, checksum = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    sizes = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    words = np.append(np.frombuffer(block, "<u4", offset=HEADER.size + 4 * lanes), 0).astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    if sizes.sum() != len(words) - 1:
        raise ValueError("a block of token ids is cut short")
    code = words[at] << _WORD | words[at + 1]
    at += 2
    steps = -(-count // lanes)
    model, found = Model(lanes, vocabulary), np.zeros((steps, lanes), np.int32)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    for step in range(steps):
        two, share_two, one, share_one = model.predict()
        part = (code - low) // (span >> _BITS)
        is_two = part < share_two
        begin, share = np.where(is_two, 0, share_two), np.where(is_two, share_two, share_one)
        now = np.where(is_two, two, one)
        other = np.flatnonzero(part >= share_two + share_one)
        used = share_two[other] + share_one[other]
        now[other] = model.find(np.minimum(part[other], TOTAL - 1) - used, used)
        begin[other], share[other] = model.place(now[other], used)
        full = _narrow(low, span, begin, share)
        low[full] <<= _WORD
        code[full] = code[full] << _WORD | words[np.minimum(at[full], len(words) - 1)]
        at[full] += 1
        found[step] = now
        model.learn(now)
    ids = found.T.ravel()[:count]
    if zlib.crc32(ids.astype("<u4")) != checksum:
        raise ValueError("a block of token ids does not match its checksum")
    return ids
