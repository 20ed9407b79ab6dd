"""Phrase collocation mining by multikey quicksort of suffixes.

Texts are cut into pieces at punctuation and line ends, and pieces into words.
Every word begins a suffix: itself and up to ``LONGEST - 1`` words after it in
its piece. In sorted order suffixes with the same first words lie together, so
the size of such a group is how often the phrase occurs.

Suffixes are routed by language and leading word. A leading word that begins
very many of them is routed by its first two words instead, and so on; such words
are found in a bounded sample, and a missed one costs memory but no result.
Equal suffixes of a task leave it as one with a count. Each group is then sorted
word by word: a three-way partition around a pivot makes groups with a smaller,
the same and a larger word, and the middle one goes on with the next word. Groups
that hold fewer occurrences than a phrase needs are abandoned at once.

A phrase's parts occur as often as the phrase at least, so the frequent phrases
have all counts that scores need.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.llm.words import LOWER, find_words, ranges, text_bytes, text_slices
from pitchframe.session import materialize

LONGEST = 3
LEAST_COUNT = 10
UNKNOWN = "und"
# A phrase goes if a longer one with its words has this share of its occurrences.
ABSORBED_PERCENT = 50
SCORE_UNIT = 1_000_000

# Parts of a language that are ranked by themselves first.
RANKED_PARTS = 256

SPACE, LINE = 0x20, 0x0A
IN_PIECE = np.ones(256, bool)
IN_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = False
IN_WORD = IN_PIECE.copy()
IN_WORD[[0x20, 0x09]] = False

# Text that is worked on at once, and suffixes that are sorted at once.
TEXT_BYTES = 2 << 20
SUFFIXES = 1 << 19
# Sampled text in which very frequent leading words are looked for.
SAMPLE_BYTES = 32 << 20
# Phrases that begin more than this part of a partition's share of suffixes.
FREQUENT_PART = 0.25

ROUTED = pa.schema([("lang", pa.string()), ("head", pa.string()), ("tails", pa.string()), ("counts", pa.list_(pa.int64()))])
COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])


class Suffixes(NamedTuple):
    """Distinct suffixes in the order of their words' codes. ``codes`` has a row
    per word position, 0 where the suffix has ended; ``begin`` is where each
    suffix's words begin in ``data``, which has a space after every word."""
    data: np.ndarray
    words: pa.Array
    codes: np.ndarray
    begin: np.ndarray
    counts: np.ndarray


def _encoded(data: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Codes from 1 of the words between neighbouring positions, and the words."""
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin) - 1,
                                             [None, pa.py_buffer(begin.astype(np.int64)), pa.py_buffer(data)])
    found = found.dictionary_encode()
    return found.indices.to_numpy() + 1, found.dictionary


def local_suffixes(texts: pa.Array, longest: int) -> Iterator[Suffixes]:
    """The suffixes of all texts, in parts whose codes fit one 64-bit key."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, offsets, IN_WORD)
    sizes = words.ends - words.starts
    # A piece ends before the next word if a separator or a text's edge lies between.
    breaks = np.concatenate([[0], np.cumsum(~IN_PIECE[data])])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    piece = np.cumsum(np.concatenate([[0], (breaks[words.starts[1:]] > breaks[words.ends[:-1]])
                                      | (text[1:] != text[:-1])])[:len(sizes)])
    spaced = ranges(words.starts, sizes + 1)
    begin = np.concatenate([[0], np.cumsum(sizes + 1)])
    spaced[begin[1:] - 1] = len(data)
    data = np.append(data, np.uint8(SPACE))[spaced]
    most = 1 << 62 // longest
    for first in range(0, len(sizes), most - longest):
        end = min(len(sizes), first + most - longest)
        after = min(len(sizes), end + longest - 1)
        code, names = _encoded(data, begin[first:after + 1])
        codes = np.zeros((longest, end - first), np.int64)
        key = np.zeros(end - first, np.int64)
        for k in range(longest):
            size = min(end, after - k) - first
            codes[k, :size] = np.where(piece[first:first + size] == piece[first + k:first + k + size], code[k:k + size], 0)
            key = key * (len(names) + 1) + codes[k]
        order = np.argsort(key)
        edges = np.flatnonzero(np.diff(key[order], prepend=-1))
        one = order[edges]
        yield Suffixes(data, names, codes[:, one], begin[first + one], np.diff(edges, append=len(order)))


def _known(names: pa.Array, phrases: list[str]) -> list[list[int]]:
    """Codes of those phrases whose words are all among ``names``."""
    split = [phrase.split(" ") for phrase in phrases]
    wanted = pa.array([(word + " ").encode() for words in split for word in words], pa.large_binary())
    codes = iter(pc.fill_null(pc.index_in(wanted, names), -1).to_pylist())
    found = [[next(codes) + 1 for _ in words] for words in split]
    return [codes for codes in found if 0 not in codes]


def routed_suffixes(lang: str, texts: pa.Array, frequent: list[str], longest: int) -> Iterator[pa.RecordBatch]:
    """Suffixes grouped by the words that route them: ``head`` is the shortest
    beginning that is not frequent, ``tails`` has a line with the other words of
    each suffix. Frequent beginnings, the empty one included, come with their
    whole count and no words."""
    for s in local_suffixes(texts, longest):
        count = s.codes.shape[1]
        head, open_ = np.zeros(count, np.int64), np.ones(count, bool)
        size = (s.codes > 0).sum(0)
        known = _known(s.words, frequent)
        heads, counts = [("", int(s.counts.sum()))], []
        for k in range(1, longest + 1):
            hot = np.zeros(count, bool)
            for codes in (c for c in known if len(c) == k):
                own = slice(0, count)
                for row, code in zip(s.codes, codes):  # suffixes are sorted, so equal beginnings are one range
                    a, b = np.searchsorted(row[own], [code, code + 1]) + own.start
                    own = slice(int(a), int(b))
                if own.start < own.stop:
                    hot[own] = True
                    heads.append((" ".join(s.words[c - 1].as_py().decode()[:-1] for c in codes), int(s.counts[own].sum())))
            head[open_ & ~hot & (size >= k)] = k
            open_ &= hot
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(heads)), pa.array([h for h, _ in heads]),
                                          pa.array(["\n"] * len(heads)), pa.array([[n] for _, n in heads], pa.list_(pa.int64()))],
                                         schema=ROUTED)
        yield _grouped_by_head(lang, s, head, size)


def _grouped_by_head(lang: str, s: Suffixes, head: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    own = np.flatnonzero(head)
    head, size, codes, begin = head[own], size[own], s.codes[:, own], s.begin[own]
    changed = np.ones(len(own), bool)
    changed[1:] = (head[1:] != head[:-1]) | ((codes[:, 1:] != codes[:, :-1])
                                             & (np.arange(len(codes))[:, None] < head[1:])).any(0)
    group = np.flatnonzero(changed)
    widths = np.concatenate([[0], np.array([len(w) for w in s.words.to_pylist()], np.int64)])[codes]
    upto = np.concatenate([np.zeros((1, len(own)), np.int64), np.cumsum(widths, 0)])
    at = np.arange(len(own))
    head_bytes, all_bytes = upto[head, at], upto[size, at]
    text = s.data[ranges(begin[group], head_bytes[group] - 1)]
    edges = np.concatenate([[0], np.cumsum(head_bytes[group] - 1)])
    # Each tail ends with a line feed, taken from behind the data.
    lines = ranges(begin + head_bytes, all_bytes - head_bytes + 1)
    ends = np.cumsum(all_bytes - head_bytes + 1)
    lines[ends - 1] = len(s.data)
    tails = np.append(s.data, np.uint8(LINE))[lines]
    cuts = np.append(group, len(own))
    return pa.RecordBatch.from_arrays(
        [pa.array([lang]).take(pa.array(np.zeros(len(group), np.int32))), _strings(text, edges),
         _strings(tails, np.concatenate([[0], ends])[cuts]),
         pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(s.counts[own]))], schema=ROUTED)


def _strings(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data))


def multikey_quicksort(codes: np.ndarray, counts: np.ndarray, groups: np.ndarray, depth: np.ndarray,
                       least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Beginnings that ``least`` suffixes or more share: one suffix that has it,
    its number of words and its count.

    ``groups`` has the edges of groups of suffixes that already share their first
    ``depth`` words. All groups are partitioned side by side.
    """
    random = np.random.default_rng(7)
    pointers, begin, size = np.arange(len(counts)), groups[:-1], np.diff(groups)
    found = []
    while len(begin):
        group = np.repeat(np.arange(len(begin)), size)
        word = codes[depth[group], pointers]
        pivot = word[begin + (random.random(len(begin)) * size).astype(np.int64)]
        # Three parts of each group: smaller, equal and larger words.
        part = 3 * group + np.sign(word - pivot[group]) + 1
        parts = np.bincount(part, minlength=3 * len(begin))
        order = np.argsort(part, kind="stable")
        total = np.bincount(part, counts[pointers], 3 * len(begin)).astype(np.int64)
        depth = np.repeat(depth, 3)
        depth[1::3] += 1
        goes_on = total >= least
        goes_on[1::3] &= pivot > 0
        equal = np.flatnonzero(goes_on[1::3]) * 3 + 1
        edges = np.cumsum(parts) - parts
        found.append((pointers[order[edges[equal]]], depth[equal], total[equal]))
        goes_on &= depth < len(codes)
        pointers = pointers[order[np.repeat(goes_on, parts)]]
        size, depth = parts[goes_on], depth[goes_on]
        begin = np.cumsum(size) - size
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def _count_group(rows: pa.Table, least: int, longest: int) -> pa.RecordBatch:
    """Frequent phrases among complete groups of routed suffixes."""
    lang, heads = (rows.column(c).combine_chunks().dictionary_encode() for c in ("lang", "head"))
    counts = pc.list_flatten(rows.column("counts")).to_numpy()
    lines = pc.list_value_length(rows.column("counts")).to_numpy()
    key = lang.indices.to_numpy().astype(np.int64) * len(heads.dictionary) + heads.indices.to_numpy()
    row = np.repeat(np.arange(len(key)), lines)
    data, _ = text_bytes(rows.column("tails").combine_chunks())
    ends_line = data == LINE
    line = np.cumsum(ends_line)[data == SPACE]  # of each word
    begin = np.concatenate([[0], np.flatnonzero(data[~ends_line] == SPACE) + 1])
    code, names = _encoded(data[~ends_line], begin)
    place = np.arange(len(line)) - np.searchsorted(line, line)
    codes = np.zeros((longest, len(counts)), np.int32)
    codes[place, line] = code
    groups = np.append(np.flatnonzero(np.diff(key[row], prepend=-1)), len(row))
    # Heads are complete: their own count is that of the group.
    total = np.add.reduceat(counts, groups[:-1])
    empty = np.array([not h for h in heads.dictionary.to_pylist()])[heads.indices.to_numpy()][row[groups[:-1]]]
    keep = (total >= least) | empty
    inside = np.repeat(keep, np.diff(groups))
    at = np.flatnonzero(inside)
    sizes = np.diff(groups)[keep]
    pointer, depth, n = multikey_quicksort(codes[:, at], counts[at], np.concatenate([[0], np.cumsum(sizes)]),
                                           np.zeros(len(sizes), np.int64), least)
    pointer = np.concatenate([groups[:-1][keep], at[pointer]])
    depth, n = np.concatenate([np.zeros(len(sizes), np.int64), depth]), np.concatenate([total[keep], n])
    head = heads.take(pa.array(row[pointer])).cast(pa.string()).to_pylist()
    tails = [b"".join(names[c - 1].as_py() for c in codes[:d, p]).decode()[:-1]
             for p, d in zip(pointer.tolist(), depth.tolist())]
    phrases = [f"{a} {b}" if b else a for a, b in zip(head, tails)]
    return pa.RecordBatch.from_arrays(
        [lang.take(pa.array(row[pointer])).cast(pa.string()), pa.array(phrases, pa.string()),
         pa.array([p.count(" ") + 1 if p else 0 for p in phrases], pa.int32()), pa.array(n, pa.int64())], schema=COUNTED)


def _frequent_beginnings(docs: DataFrame, partitions: int, longest: int) -> dict[str, list[str]]:
    """By language, beginnings of suffixes that would fill a good part of a
    partition. At most ``partitions / FREQUENT_PART`` of each length reach the driver."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part = F.pmod(F.xxhash64("text"), F.lit(max(1, total // SAMPLE_BYTES))) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            for s in local_suffixes(texts, longest):
                groups = np.array([0, s.codes.shape[1]])
                # What a slice has once or twice is not frequent.
                pointer, depth, n = multikey_quicksort(s.codes, s.counts, groups, np.zeros(1, np.int64),
                                                       max(2, int(s.counts.sum() * FREQUENT_PART / partitions / 8)))
                own = depth < longest
                phrases = [" ".join(s.words[c - 1].as_py().decode()[:-1] for c in s.codes[:d, p])
                           for p, d in zip(pointer[own].tolist(), depth[own].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (len(phrases) + 1)), pa.array([*phrases, ""]),
                     pa.array([p.count(" ") + 1 for p in phrases] + [0], pa.int32()),
                     pa.array([*n[own].tolist(), int(s.counts.sum())], pa.int64())], schema=COUNTED)

    counts = materialize(docs.where(part).mapInArrow(count, _ddl(COUNTED)).groupBy("lang", "phrase", "words")
                         .agg(F.sum("n").alias("n")))
    words = counts.where("words = 0").agg(F.sum("n")).first()[0] or 0
    frequent: dict[str, list[str]] = {}
    for lang, phrase in (counts.where((F.col("words") > 0) & (F.col("n") > words * FREQUENT_PART / partitions))
                         .select("lang", "phrase").collect()):
        frequent.setdefault(lang, []).append(phrase)
    return frequent


def _ddl(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.int32(): "int", pa.int64(): "long", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in text_slices(batches, max_bytes=TEXT_BYTES):
        for lang in batch.column("lang").unique().to_pylist():
            yield lang, batch.filter(pc.equal(batch.column("lang"), lang)).column("text")


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """``lang, phrase, words, n`` for every phrase of up to ``longest`` words that
    occurs ``least`` times or more, words joined by a space. The phrase without
    words has the number of all words. Null texts have none; a null language
    counts as ``und``."""
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = _frequent_beginnings(docs, partitions, longest)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            yield from routed_suffixes(lang, texts, frequent.get(lang, []), longest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, suffixes = [], 0
        for batch in batches:
            waiting.append(batch)
            suffixes += len(batch.column("counts").flatten())
            if suffixes >= SUFFIXES:
                rows = pa.Table.from_batches(waiting)
                # The last group may go on in the next batch.
                last = [pc.equal(rows.column(c), rows.column(c)[-1]) for c in ("lang", "head")]
                end = pc.index(pc.and_(*last), True).as_py()
                if end:
                    yield _count_group(rows.slice(0, end), least, longest)
                waiting = rows.slice(end).to_batches()
                suffixes = len(pc.list_flatten(rows.slice(end).column("counts")))
        if suffixes:
            yield _count_group(pa.Table.from_batches(waiting), least, longest)

    return (docs.mapInArrow(route, _ddl(ROUTED)).repartition("lang", "head").sortWithinPartitions("lang", "head")
            .mapInArrow(count, _ddl(COUNTED)))


def find_collocations(docs: DataFrame, top: int, least: int = LEAST_COUNT, longest: int = LONGEST,
                      absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language whose words go together most:
    ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of ``a`` occurrences, cut in two parts with ``l`` and ``r``, scores a
    million times a * a / (l * r), rounded down; its lowest cut counts, the first of
    equal ones. A phrase whose words lie inside a longer one goes if that has at
    least ``absorbed_percent`` of its occurrences. ``n`` is the number of all words
    of the language. Equal scores are ordered by occurrences, then by phrase.
    """
    counts = materialize(count_phrases(docs, least, longest))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    parts = counts.where("words > 0").select("lang", "phrase", "n")
    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', cut - words)")))
    cuts = (cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"])
            .join(parts.toDF("lang", "rest", "r"), ["lang", "rest"]))
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    exact = F.call_function("div", F.lit(SCORE_UNIT).cast("decimal(7,0)") * (a * a), l * r)
    scored = (cuts.groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("lowest"))
              .select("lang", "phrase", "a", "lowest.score", "lowest.l", "lowest.r"))
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.col("words") - size + 1),
            lambda first: F.array_join(F.slice(F.split("phrase", " "), first, size), " "))))
    longer = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True))))
    # The best of every part of a language are ranked once more, so no task sorts all its phrases.
    order = (F.desc("score"), F.desc("a"), "phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    best = kept.withColumn("part", part)
    for groups in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        best = best.withColumn("rank", rank).where(F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                                           "score")
