"""The toxicity machine learns pairs, and scores odd rows. All texts are made up."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchframe.llm import samples, toxicity


def made_up(count, seed):
    """An insult is toxic only next to a group, a group only next to an insult."""
    pick = random.Random(seed)
    rows = []
    for i in range(count):
        insult, group = pick.random() < 0.5, pick.random() < 0.5
        words = [f"w{pick.randrange(300)}" for _ in range(30)]
        words += [pick.choice(["Badword", "nastyword"])] * insult + [pick.choice(["grouplings", "othersfolk"])] * group
        pick.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    return rows


@pytest.fixture(scope="module")
def machine(spark):
    return toxicity.fit(spark.createDataFrame(made_up(1500, 1), "doc_id long, text string, label int"))


def test_held_out_pairs(spark, machine):
    rows = made_up(600, 2)
    scores = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, score int"), machine)
    found = {r.doc_id: r.score >= toxicity.THRESHOLD for r in scores.collect()}
    assert sum(found[i] == bool(label) for i, _, label in rows) > 0.97 * len(rows)


def test_rare_pair_of_harmless_terms(spark):
    """One row in twenty is toxic, mostly by a curse. Two words that each stand in
    a thousand harmless rows are toxic together, in 60 rows. All rows are made up."""
    pick = random.Random(3)

    def row(*words):
        return " ".join([f"w{pick.randrange(2000)}" for _ in range(20)] + [*words])

    rows = ([(row("snarl", "folk"), 1) for _ in range(60)] + [(row("curse"), 1) for _ in range(940)]
            + [(row(word), 0) for word in ("snarl", "folk") for _ in range(1000)] + [(row(), 0) for _ in range(17_000)])
    machine = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    new = [(i, row(*words)) for i, words in enumerate([("snarl", "folk"), ("snarl",), ("folk",), ()] * 50)]
    scores = toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), machine).collect()
    found = {r.doc_id for r in scores if r.score >= toxicity.THRESHOLD}
    assert len({i for i in found if i % 4 == 0}) >= 45
    assert len({i for i in found if i % 4}) <= 5


def test_odd_rows_and_filter(spark, machine):
    toxic = "badword grouplings"
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, toxic, "c"), (4, toxic + " é" * 50_000, None),
                                  (5, "w1 w2", "d"), (5, "w1 w2", "d")], "doc_id long, text string, score string")
    scores = toxicity.score(docs, machine).collect()
    assert len(scores) == 6 and all(0 <= r.score <= 1 for r in scores)
    left = toxicity.drop_toxic(docs, machine)
    assert left.schema == docs.schema
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 5, 5]


@pytest.mark.parametrize("rows", [[], [("one text", 1)], [(None, 0), ("b", 0)]])
def test_samples_that_teach_nothing(spark, rows):
    machine = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    docs = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    assert 0 < toxicity.score(docs, machine).first().score < 1


def test_sample_is_bounded_and_leaves_out_held_out_rows(spark):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(400)] + [(None, "none")], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), F.lit("x").alias("text"))
    held_out = samples.in_part(F.col("doc_id"), 4, 2)
    everything = samples.labelled_sample(docs, labels, "toxic", ~held_out, 1000)
    assert everything.count() == labels.where(~held_out & F.col("toxic").isNotNull()).count()
    assert samples.labelled_sample(docs, labels, "toxic", ~held_out, 50).count() == 50


def test_sample_is_bounded_by_text(spark):
    """Repeated rows count once; long texts and what exceeds the bytes are left out."""
    docs = spark.createDataFrame([(i, "x" * (9000 if i % 10 == 0 else 100)) for i in range(100)] * 2, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, toxic int")
    rows = samples.labelled_sample(docs, labels, "toxic", F.lit(True), 1000, text_bytes=5000, longest=1000).collect()
    assert [len(r.text) for r in rows] == [100] * 50


def test_scores_equal_the_sum_over_pairs():
    """Every term's weight, every pair's product of factors, added up one by one."""
    random = np.random.default_rng(4)
    index = np.full(1 << toxicity.HASH_BITS, 6, np.int32)
    index[[10, 20, 30, 40, 50, 60]] = range(6)
    machine = toxicity.Machine(index, -0.5, np.append(random.normal(size=6), 0),
                               np.vstack([random.normal(size=(6, toxicity.FACTORS)), np.zeros(toxicity.FACTORS)]))
    texts = [[10, 20, 99], [], [30, 30, 60, 40, 10], [99]]
    found = machine.scores(np.repeat(np.arange(4), [len(t) for t in texts]), np.array(sum(texts, []), np.int64), 4)
    for score, terms in zip(found, texts):
        rows = sorted({index[t] for t in terms} - {6})
        margin = machine.bias + sum(machine.weights[r] for r in rows) + sum(
            machine.factors[a] @ machine.factors[b] for a, b in itertools.combinations(rows, 2))
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_pair_search_equals_all_pairs():
    """Made-up documents; each part of the search against a loop over all pairs."""
    pick = random.Random(6)
    docs = [sorted(pick.sample(range(12), pick.randrange(2, 7))) for _ in range(400)]
    labels = np.array([float(3 in d and 7 in d or pick.random() < 0.1) for d in docs])
    order = sorted(range(12), key=lambda t: sum(t in d for d in docs))
    docs = [sorted(order.index(t) for t in d) for d in docs]
    sample = toxicity.Sample(np.cumsum([0, *map(len, docs)]), np.array(sum(docs, [])), labels)
    found = np.max([toxicity.pair_deviations(sample, part, 5) for part in range(5)], axis=0)
    base = (labels.sum() + 1) / (len(docs) + 2)
    most = [0.0] * 12
    for a, b in itertools.combinations(range(12), 2):
        both = [label for d, label in zip(docs, labels) if a in d and b in d]
        odds = (1 - base) / base
        for t in (a, b):
            own = [label for d, label in zip(docs, labels) if t in d]
            share = (sum(own) + base) / (len(own) + 1)
            odds *= share / (1 - share)
        share = odds / (1 + odds)
        if len(both) >= toxicity.PAIR_DEVIATIONS:
            deviations = abs(sum(both) - share * len(both)) / math.sqrt(share * (1 - share) * len(both) + 1)
            most[a], most[b] = max(most[a], deviations), max(most[b], deviations)
    assert found == pytest.approx(most)
