"""Language identification by cross-parsing entropy.

Each language is a sample of labelled text with its suffix automaton. A text is
parsed from left to right into the longest phrases that occur in the sample. The
fewer phrases, normalised by the text's length and the logarithm of the sample's,
the closer the language; the estimate tends to the cross-entropy of the text.

The automaton's transitions are compiled to a table that says, for a state and a
symbol, where the parse goes on and whether a phrase begins. Many text windows
are parsed side by side, one symbol of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.llm.words import text_slices

# Symbols of sample text per language, the documents it is taken from, and the
# excerpts from each and their characters, at most. With the line end after it an
# excerpt takes up 100 symbols, so the sample has two of every document.
SAMPLE_SYMBOLS = 20_000
SAMPLE_DOCUMENTS = 100
EXCERPTS = 10
EXCERPT = 99
# Tables with more entries than this keep only the transitions that exist.
TABLE_ENTRIES = 1 << 23
# A phrase does not cross a window's edge, so windows can be parsed in parallel.
WINDOW = 256
UNKNOWN = "und"
OTHER, SPACE = 1, 0


class Table(NamedTuple):
    """Where the parse goes on. A negative entry begins a phrase; its complement
    is the next state. ``entries`` has one for each state and symbol, or is None:
    then ``targets`` belong to the sorted ``keys``, state * width + symbol, and
    any other pair begins a phrase as in ``begins``."""
    begins: np.ndarray
    keys: np.ndarray
    targets: np.ndarray
    entries: np.ndarray | None

    def following(self, state: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        if self.entries is not None:
            return self.entries.take(state * len(self.begins) + symbols)
        wanted = state.astype(np.int64) * len(self.begins) + symbols
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.targets[at], self.begins[symbols])


class Languages(NamedTuple):
    """``symbols`` maps a character code to its symbol."""
    names: list[str]
    symbols: np.ndarray
    tables: list[Table]
    scales: np.ndarray


def suffix_automaton(symbols: list[int], alphabet: int) -> tuple[list[dict[int, int]], int]:
    """Each state's transitions in the automaton of all substrings, and the
    alphabet's size; state 0 is the empty substring."""
    steps, link, length = [{}], [-1], [0]
    last = 0
    for symbol in symbols:
        state, at = len(steps), last
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(steps)
                steps.append(steps[target].copy())
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return steps, alphabet


def parse_table(automaton: tuple[list[dict[int, int]], int], most_entries: int = TABLE_ENTRIES) -> Table:
    """Where the parse goes on. Past a missing transition a new phrase begins with
    the same symbol. One that the sample lacks is a phrase by itself and leads
    back to state 0, from where every symbol begins a phrase."""
    steps, width = automaton
    begins = np.array([~steps[0].get(symbol, 0) for symbol in range(width)], np.int32)
    pairs = sorted((state * width + symbol, target) for state, row in enumerate(steps) if state
                   for symbol, target in row.items())
    # The last key is larger than any that is looked up.
    keys = np.array([key for key, _ in pairs] + [len(steps) * width], np.int64)
    targets = np.array([target for _, target in pairs] + [0], np.int32)
    if len(steps) * width > most_entries:
        return Table(begins, keys, targets, None)
    entries = np.tile(begins, len(steps))
    entries[keys[:-1]] = targets[:-1]
    return Table(begins, keys[:0], targets[:0], entries)


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all texts in one array, and each text's length."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.fromiter(map(len, texts), np.int64, len(texts))


def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def fit_languages(samples: dict[str, str], sample_symbols: int = SAMPLE_SYMBOLS) -> Languages:
    """Automata of up to ``sample_symbols`` symbols of each language's text. All
    letters of the samples are told apart; any others share a symbol."""
    names = sorted(name for name, text in samples.items() if any(map(str.isalpha, text)))
    letters = sorted({c for name in names for c in samples[name].lower() if c.isalpha()})
    symbols = np.where(_letters(), OTHER, SPACE).astype(np.int32)
    symbols[[ord(letter) for letter in letters]] = np.arange(len(letters)) + OTHER + 1
    tables, scales = [], []
    for name in names:
        text = _spaced(symbols[_codes([samples[name].lower()])[0]])[0][:sample_symbols]
        tables.append(parse_table(suffix_automaton(text.tolist(), len(letters) + 2)))
        scales.append(np.log2(len(text) + 1))
    return Languages(names, symbols, tables, np.array(scales))


def _spaced(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols with each run of other characters as one space, and which stay."""
    stays = np.ones(len(symbols), bool)
    stays[1:] = (symbols[1:] != SPACE) | (symbols[:-1] != SPACE)
    return symbols[stays], stays


def phrases(table: Table, windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Phrases in each row of ``windows``. Rows are sorted by size, longest
    first, so at each step those that still have symbols come first."""
    state, count = np.zeros(len(windows), np.int32), np.zeros(len(windows), np.int32)
    left = np.searchsorted(-sizes, -np.arange(windows.shape[1]), "left")
    columns = np.ascontiguousarray(windows.T)
    for column, active in zip(columns, left.tolist()):
        if not active:
            break
        following = table.following(state[:active], column[:active])
        begun = following >> 31  # -1 where a phrase begins, else 0
        count[:active] -= begun
        state[:active] = following ^ begun
    return count


def cross_entropies(languages: Languages, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bits per symbol of each text against each language, and whether the text
    has a letter."""
    codes, sizes = _codes([text.lower() + "\n" for text in texts])
    symbols, stays = _spaced(languages.symbols[codes])
    text = np.repeat(np.arange(len(texts)), sizes)[stays]
    sizes = np.bincount(text, minlength=len(texts))
    has_letter = np.bincount(text, symbols != SPACE, len(texts)) > 0
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.repeat(np.cumsum(sizes) - sizes, counts) + number * WINDOW
    length = np.minimum(WINDOW, np.repeat(sizes, counts) - number * WINDOW)
    order = np.argsort(-length, kind="stable")
    begin, length, owner = begin[order], length[order], owner[order]
    padded = np.concatenate([symbols, np.zeros(WINDOW, np.int32)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[begin]
    found = [np.bincount(owner, phrases(table, windows, length), len(texts)) for table in languages.tables]
    return np.stack(found, 1) * languages.scales / np.maximum(sizes, 1)[:, None], has_letter


def fit(docs: DataFrame, train: Column) -> Languages:
    """Fit on ``text`` and ``lang`` of documents that ``train`` admits. Per
    language at most ``SAMPLE_DOCUMENTS`` documents, chosen by the hash of their
    id, reach the driver, as excerpts spread evenly over each text. Every document
    gives one excerpt before any gives its next, and they begin at different ones,
    so the sample has all documents and all parts of a text."""
    labelled = docs.where(train & F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("lang", "doc_id").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= SAMPLE_DOCUMENTS))
    excerpts = F.expr(f"transform(sequence(0, {EXCERPTS - 1}), i -> substring(text, "
                      f"1 + i * greatest({EXCERPT}, int(length(text) div {EXCERPTS})), {EXCERPT}))")
    rows = (labelled.join(F.broadcast(chosen), ["lang", "doc_id"])
            .select("lang", "place", excerpts.alias("excerpts")).collect())
    rows = [(lang, place, [text for text in texts if text]) for lang, place, texts in sorted(rows)]
    samples: dict[str, list[str]] = {}
    for turn in range(EXCERPTS):
        for lang, place, texts in rows:
            if turn < len(texts):
                samples.setdefault(lang, []).append(texts[(place + turn) % len(texts)])
    return fit_languages({lang: "\n".join(texts) for lang, texts in samples.items()})


def identify(docs: DataFrame, languages: Languages) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, by its whole text.

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter,
    or if no language was learned. Otherwise the score is the best language's
    share of certainty, one half or less if two are equally close; ties go to
    the first name in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.names, UNKNOWN], object)
        for batch in text_slices(batches):
            texts = batch.column("text").fill_null("").to_pylist()
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if len(names) > 1:
                bits, has_letter = cross_entropies(shared.value, texts)
                best = np.where(has_letter, bits.argmin(1), best)
                # Softmax of the entropies, sharpened so that a tenth of a bit counts.
                weights = np.exp2(10 * (bits.min(1, keepdims=True) - bits))
                score = np.where(has_letter, 1 / weights.sum(1), 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()),
                                              pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
