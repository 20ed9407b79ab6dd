"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its words and the stems (first bytes) of its longer
words, each present or absent. Besides a weight per term the machine learns a
short vector per term; the product of two vectors is the weight of a pair. It so
learns pairs such as an insult with the mention of a group, where either alone
is harmless, and generalises to pairs that never met in training.

The machine is fitted on a bounded sample of labelled documents; only hashed
terms of those reach the driver. It learns every term that goes with the labels,
alone or in a pair. For this all pairs of the sample are counted, spread over the
executors. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitchframe.llm.words import (ALPHANUMERIC, LOWER, find_words, mix, ranges, span_hashes, text_bytes,
                                  text_slices)

HASH_BITS = 20
STEM_BYTES = 5
# Labelled documents the machine is fitted on, at most.
SAMPLE_ROWS = 20_000
# A term is learned if its documents' labels differ from the rest by so many
# standard deviations, or those of a pair that it is in from what its two terms
# suggest. Billions of pairs are compared, so chance reaches further there.
DEVIATIONS = 3
PAIR_DEVIATIONS = 8
# Tasks that share the counting of pairs.
PAIR_TASKS = 48
FACTORS = 4
STEPS = 300
THRESHOLD = 0.3
# Share of toxic documents to assume before seeing a label.
RARE = 0.1


class Machine(NamedTuple):
    """``index`` maps a hashed term to its row in ``weights`` and ``factors``;
    the last row, all zeros, is for terms without a weight."""
    index: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, text: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
        """Probability of each of ``count`` texts, given (text, hashed term) pairs."""
        row = self.index[terms]
        known = row < len(self.weights) - 1
        pairs = np.unique(text[known] * len(self.weights) + row[known])
        return _sigmoid(_margins(self, *np.divmod(pairs, len(self.weights)), count)[0])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _margins(machine: Machine, text: np.ndarray, row: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Margins and, per text, the sum of its terms' factors."""
    factors = machine.factors[row]
    sums = np.stack([np.bincount(text, f, count) for f in factors.T], 1)
    linear = np.bincount(text, machine.weights[row] - (factors ** 2).sum(1) / 2, count)
    return machine.bias + linear + (sums ** 2).sum(1) / 2, sums


def hashed_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hashed term) pairs, repeats included. Null has none."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    words = find_words(data, offsets, ALPHANUMERIC)
    text = np.repeat(np.arange(len(column)), np.diff(words.first))
    long = words.ends - words.starts > STEM_BYTES
    stems = span_hashes(data, words.starts[long], words.starts[long] + STEM_BYTES)
    hashes = np.concatenate([span_hashes(data, words.starts, words.ends), mix(stems + np.uint64(1))])
    return np.concatenate([text, text[long]]), (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def fit_machine(index: np.ndarray, text: np.ndarray, terms: np.ndarray, labels: np.ndarray, steps: int = STEPS,
                rate: float = 0.05, penalty: float = 1e-6) -> Machine:
    """Logistic factorization machine over the terms that ``index`` knows, by
    gradient steps with per-weight rates. Without such terms it returns the
    smoothed base rate."""
    count, row = len(labels), index[terms]
    # Without any label a document counts as harmless.
    share = (labels.sum() + RARE) / (count + 1)
    values = np.zeros((int(index.max()) + 1, 1 + FACTORS))
    values[:-1, 1:] = np.random.default_rng(7).normal(0, 0.05, (len(values) - 1, FACTORS))
    bias, mean, spread = np.log(share / (1 - share)), np.zeros_like(values), np.zeros_like(values)
    bias_mean = bias_spread = 0.0
    for step in range(1, steps + 1):
        machine = Machine(index, bias, values[:, 0], values[:, 1:])
        margins, sums = _margins(machine, text, row, count)
        error = (_sigmoid(margins) - labels) / max(1, count)
        own = error[text]
        gradient = np.stack([np.bincount(row, own, len(values)), *(
            np.bincount(row, own * (sums[text, f] - machine.factors[row, f]), len(values)) for f in range(FACTORS))], 1)
        gradient = gradient + penalty * values
        gradient[-1] = 0
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        values = values - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        bias_mean, bias_spread = 0.9 * bias_mean + 0.1 * error.sum(), 0.99 * bias_spread + 0.01 * error.sum() ** 2
        bias -= rate * (bias_mean / (1 - 0.9 ** step)) / (np.sqrt(bias_spread / (1 - 0.99 ** step)) + 1e-8)
    return Machine(index, float(bias), values[:, 0], values[:, 1:])


class Sample(NamedTuple):
    """Documents as lists of terms. Terms are numbered by how many documents have
    them, rarest first, and ascend in each list; document i has those from
    ``edges[i]`` to ``edges[i + 1]``."""
    edges: np.ndarray
    terms: np.ndarray
    labels: np.ndarray


def _deviations(ones: np.ndarray, count: np.ndarray, share: np.ndarray | float) -> np.ndarray:
    """How far ``ones`` of ``count`` labels are from the expected share. One is
    added to the variance, as few documents say little."""
    return np.abs(ones - share * count) / np.sqrt(share * (1 - share) * count + 1)


def pair_deviations(sample: Sample, part: int, parts: int) -> np.ndarray:
    """For every term the most deviations of a pair that it is in, over the pairs
    whose rarer term is in this part. A pair is expected to multiply the odds of
    its two terms, as if each acted alone."""
    edges, terms, labels = sample
    count = np.bincount(terms)
    base = (labels.sum() + 1) / (len(labels) + 2)
    toxic = np.repeat(labels > 0, np.diff(edges))
    share = (np.bincount(terms[toxic], minlength=len(count)) + base) / (count + 1)
    odds = share / (1 - share)
    most = np.zeros(len(count))
    places = np.flatnonzero(terms % parts == part)
    places = places[np.argsort(terms[places], kind="stable")]
    ends = edges[np.searchsorted(edges, places, "right")]
    for at in np.split(np.arange(len(places)), np.flatnonzero(np.diff(terms[places])) + 1):
        if not len(at):
            continue
        term, begin, sizes, ones = terms[places[at[0]]], places[at] + 1, ends[at] - places[at] - 1, toxic[places[at]]
        both = np.bincount(terms[ranges(begin, sizes)], minlength=len(count))
        both_toxic = np.bincount(terms[ranges(begin[ones], sizes[ones])], minlength=len(count))
        # Fewer documents cannot deviate so far.
        other = np.flatnonzero(both >= PAIR_DEVIATIONS)
        expected = odds[term] * odds[other] * (1 - base) / base
        found = _deviations(both_toxic[other], both[other], expected / (1 + expected))
        most[other] = np.maximum(most[other], found)
        most[term] = max(most[term], found.max(initial=0))
    return most


def telling_terms(spark: SparkSession, edges: np.ndarray, terms: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """An index of the hashed terms that go with the labels, alone or in a pair."""
    toxic = np.repeat(labels > 0, np.diff(edges))
    count = np.bincount(terms, minlength=1 << HASH_BITS)
    ones = np.bincount(terms[toxic], minlength=1 << HASH_BITS)
    telling = _deviations(ones, count, (labels.sum() + 1) / (len(labels) + 2)) >= DEVIATIONS
    # Rarer terms are in no pair that deviates far enough.
    common = np.flatnonzero(count >= PAIR_DEVIATIONS)
    common = common[np.argsort(count[common], kind="stable")]
    if len(common):
        shared = spark.sparkContext.broadcast(_numbered(edges, terms, labels, common))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in batch.column("id").to_pylist():
                    most = pair_deviations(shared.value, part, PAIR_TASKS)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.flatnonzero(most >= PAIR_DEVIATIONS), pa.int32())], ["term"])

        found = spark.range(0, PAIR_TASKS, 1, PAIR_TASKS).mapInArrow(search, "term int").distinct().toArrow()
        telling[common[found.column("term").to_numpy()]] = True
        shared.destroy()
    index = np.full(1 << HASH_BITS, telling.sum(), np.int32)
    index[telling] = np.arange(telling.sum())
    return index


def _numbered(edges: np.ndarray, terms: np.ndarray, labels: np.ndarray, common: np.ndarray) -> Sample:
    number = np.full(1 << HASH_BITS, -1, np.int32)
    number[common] = np.arange(len(common))
    lists = [np.sort(x[x >= 0]) for x in (number[terms[a:b]] for a, b in zip(edges[:-1], edges[1:]))]
    return Sample(np.cumsum([0, *map(len, lists)]), np.concatenate(lists), labels)


def fit(sample: DataFrame) -> Machine:
    """Fit on ``text, label`` rows with labels 0 and 1. The sample has to be
    bounded (:func:`pitchframe.llm.samples.labelled_sample`)."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield _term_lists(batch.column("label"), *hashed_terms(batch.column("text")))

    rows = sample.selectExpr("text", "cast(label as double) label").mapInArrow(
        mark, "label double, terms array<int>").toArrow()
    labels, lists = rows.column("label").to_numpy(), rows.column("terms")
    edges = np.cumsum([0, *(n for chunk in lists.chunks for n in chunk.value_lengths().to_pylist())])
    terms = np.concatenate([np.zeros(0, np.int32), *(chunk.flatten().to_numpy() for chunk in lists.chunks)])
    del rows, lists
    index = telling_terms(sample.sparkSession, edges, terms, labels)
    known = np.flatnonzero(index[terms] < index.max())
    return fit_machine(index, np.searchsorted(edges, known, "right") - 1, terms[known], labels)


def _term_lists(labels: pa.Array, text: np.ndarray, terms: np.ndarray) -> pa.RecordBatch:
    text, terms = np.divmod(np.unique(text << HASH_BITS | terms), 1 << HASH_BITS)
    edges = np.searchsorted(text, np.arange(len(labels) + 1))
    lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(terms, pa.int32()))
    return pa.RecordBatch.from_arrays([labels, lists], ["label", "terms"])


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id, score`` for every row: the probability that its whole text is
    toxic. Texts without a known term, null and empty ones too, get the base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = shared.value.scores(*hashed_terms(batch.column("text")), batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, machine: Machine, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns
    unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = shared.value.scores(*hashed_terms(batch.column("text")), batch.num_rows)
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)
