"""Quality scores from a sparse ensemble of rules.

Each text is described by a few statistics: shares of kinds of characters, word
lengths, repetition. A random forest is grown on a bounded labelled sample, and
every path of its trees becomes a rule, a conjunction of thresholds. A logistic
regression with an L1 penalty weighs the rules and drops most of them. What is
left is compiled to one Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.words import NOT_SPACE, find_words, span_hashes, text_bytes, text_slices
from pitchframe.session import materialize

# Labelled documents that the forest and the weights are fitted on, at most.
SAMPLE_ROWS = 20_000
TREES = 20
DEPTH = 3
PENALTY = 0.001
THRESHOLD = 0.3


def _bytes(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


# Kinds of bytes whose share of the text is a statistic.
KINDS = {
    "upper": _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digits": _bytes("0123456789"),
    "stops": _bytes(".,;:?"),
    "bangs": _bytes("!"),
    "bars": _bytes("|"),
    "symbols": _bytes("#$%&*+/<=>@[\\]^_`{}~"),
    "lines": _bytes("\n"),
    "foreign": np.arange(256) >= 0x80,
}
STATISTICS = [*KINDS, "size", "word_length", "distinct_words"]


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float


class Rules(NamedTuple):
    """A text's margin is ``bias`` plus the weights of the rules that hold."""
    bias: float
    weights: dict[frozenset[Condition], float]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row per text, one column per statistic. All are 0 for an empty text."""
    data, offsets = text_bytes(column)
    size = np.diff(offsets)
    found = []
    for kind in KINDS.values():
        sums = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        found.append(np.diff(sums[offsets]) / np.maximum(size, 1))
    words = find_words(data, offsets, NOT_SPACE)
    count = np.diff(words.first)
    text = np.repeat(np.arange(len(column)), count)
    hashes = span_hashes(data, words.starts, words.ends)
    order = np.lexsort((hashes, text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text[order]) > 0) | (hashes[order][1:] != hashes[order][:-1])
    found += [np.log2(size + 1), np.bincount(text, words.ends - words.starts, len(column)) / np.maximum(count, 1),
              np.bincount(text[order][new], minlength=len(column)) / np.maximum(count, 1)]
    return np.stack(found, 1)


def with_statistics(texts: DataFrame, keep: str) -> DataFrame:
    """The long column ``keep`` and the statistics of ``text`` as doubles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            columns = map(pa.array, text_statistics(batch.column("text")).T.astype(np.float64).copy())
            yield pa.RecordBatch.from_arrays([batch.column(keep), *columns], [keep, *STATISTICS])

    schema = ", ".join([f"{keep} long", *(f"{name} double" for name in STATISTICS)])
    return texts.select(F.col(keep).cast("long").alias(keep), "text").mapInArrow(run, schema)


def tree_paths(forest) -> list[frozenset[Condition]]:
    """Every path from a root to a node below it, once each."""
    paths: dict[frozenset[Condition], None] = {}

    def walk(node, path: frozenset[Condition]) -> None:
        if path:
            paths[path] = None
        if node.getClass().getSimpleName() == "InternalNode":
            name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
            walk(node.leftChild(), path | {Condition(name, False, threshold)})
            walk(node.rightChild(), path | {Condition(name, True, threshold)})

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), frozenset())
    return list(paths)


def holds(rule: frozenset[Condition]) -> Column:
    """The rule as a condition on the statistics' columns."""
    return reduce(Column.__and__, [F.col(c.statistic) > c.threshold if c.above else F.col(c.statistic) <= c.threshold
                                   for c in sorted(rule)])


def fit(sample: DataFrame) -> Rules:
    """Fit on ``text, label`` rows with labels 0 and 1. The sample has to be
    bounded (:func:`pitchframe.llm.samples.labelled_sample`). A sample that
    lacks one of the labels gives the smoothed base rate and no rules."""
    rows = materialize(with_statistics(sample, "label"))
    count, ones = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < ones < count:
        return Rules(float(np.log((ones + 1) / (count - ones + 1))), {})
    assembled = VectorAssembler(inputCols=STATISTICS, outputCol="statistics").transform(rows)
    forest = RandomForestClassifier(featuresCol="statistics", labelCol="label", numTrees=TREES, maxDepth=DEPTH,
                                    seed=7).fit(assembled)
    rules = tree_paths(forest)
    if not rules:
        return Rules(float(np.log((ones + 1) / (count - ones + 1))), {})
    names = [f"rule{i}" for i in range(len(rules))]
    marked = rows.select("label", *[holds(rule).cast("double").alias(name) for name, rule in zip(names, rules)])
    model = LogisticRegression(featuresCol="rules", labelCol="label", elasticNetParam=1.0, regParam=PENALTY,
                               standardization=False, maxIter=50).fit(
        VectorAssembler(inputCols=names, outputCol="rules").transform(marked))
    weights = zip(rules, model.coefficients.toArray().tolist())
    return Rules(model.intercept, {rule: weight for rule, weight in weights if weight})


def compiled(rules: Rules) -> Column:
    """The probability of label 1 as an expression on the statistics' columns."""
    margin = reduce(Column.__add__, [F.when(holds(rule), weight).otherwise(0.0)
                                     for rule, weight in rules.weights.items()], F.lit(rules.bias))
    return 1 / (1 + F.exp(-margin))


def score(docs: DataFrame, rules: Rules) -> DataFrame:
    """``doc_id, score`` for every row: the probability that its whole text is
    of good quality. Null counts as empty."""
    return with_statistics(docs, "doc_id").select("doc_id", compiled(rules).alias("score"))
