"""Quality rules: statistics against plain Python, and held-out accuracy on
made-up good and bad texts."""

import math
import random
import re

import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from pitchframe.llm import quality


def made_up(count, seed):
    """Bad texts shout or are full of bars and symbols."""
    pick = random.Random(seed)
    rows = []
    for i in range(count):
        words = [f"{pick.choice('abcdefg')}{'xyz'[:pick.randrange(1, 4)]}" for _ in range(pick.randrange(20, 80))]
        bad = pick.random() < 0.4
        style = pick.randrange(2)
        text = " ".join(words).upper() if bad and style else (" | " if bad else " ").join(words)
        rows.append((i, text + ".", int(not bad)))
    return rows


@pytest.fixture(scope="module")
def rules(spark):
    return quality.fit(spark.createDataFrame(made_up(600, 1), "doc_id long, text string, label int"))


def test_statistics():
    texts = ["Ab ab AB 1!\n|", None, "", "É é é"]
    found = [dict(zip(quality.STATISTICS, row)) for row in quality.text_statistics(pa.array(texts)).tolist()]
    assert found[0]["upper"] == 3 / 13 and found[0]["digits"] == found[0]["bars"] == found[0]["lines"] == 1 / 13
    assert found[0]["distinct_words"] == 1 and found[0]["word_length"] == 9 / 5
    assert set(found[1].values()) == set(found[2].values()) == {0}
    assert found[3]["foreign"] == 6 / 8 and found[3]["distinct_words"] == 2 / 3


def test_held_out_texts_by_few_rules(spark, rules):
    rows = made_up(400, 2)
    found = {r.doc_id: r.score >= 0.5 for r in quality.score(
        spark.createDataFrame(rows, "doc_id long, text string, upper string"), rules).collect()}
    assert sum(found[i] == bool(label) for i, _, label in rows) > 0.98 * len(rows)
    assert 0 < len(rules.weights) < quality.TREES * 4


def test_odd_rows(spark, rules):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (4, "A" * 300_000)], "doc_id long, text string")
    found = quality.score(docs, rules).collect()
    assert len(found) == 4 and all(0 <= r.score <= 1 for r in found)
    assert quality.score(docs.limit(0), rules).count() == 0


@pytest.mark.parametrize("rows", [[], [("a", 1)], [("a", 0), (None, 0)], [("same", 0), ("same", 1)]])
def test_samples_that_teach_nothing(spark, rows):
    rules = quality.fit(spark.createDataFrame(rows, "text string, label int"))
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert 0 < quality.score(docs, rules).first().score < 1


def test_compiled_rules_equal_a_plain_check(spark, rules):
    """Every text's score from its statistics, rule by rule, in plain Python."""
    rows = [(i, text) for i, text, _ in made_up(60, 3)] + [(60, None), (61, "| |")]
    table = [dict(zip(quality.STATISTICS, row)) for row in quality.text_statistics(pa.array([t for _, t in rows])).tolist()]
    for r in quality.score(spark.createDataFrame(rows, "doc_id long, text string"), rules).collect():
        margin = rules.bias + sum(weight for rule, weight in rules.weights.items() if all(
            (table[r.doc_id][c.statistic] > c.threshold) == c.above for c in rule))
        assert r.score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_paths_are_those_of_the_trees(spark):
    """The rules of a small forest against the text that Spark prints of its trees."""
    rows = quality.with_statistics(spark.createDataFrame(made_up(200, 4), "doc_id long, text string, label int"), "label")
    assembled = VectorAssembler(inputCols=quality.STATISTICS, outputCol="statistics").transform(rows)
    forest = RandomForestClassifier(featuresCol="statistics", labelCol="label", numTrees=3, maxDepth=2, seed=1).fit(assembled)
    printed, path = set(), []
    for line in forest.toDebugString.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (.*)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, quality.Condition(
                quality.STATISTICS[int(found[3])], found[4] == ">", float(found[5])))]
            printed.add(frozenset(c for _, c in path))
        elif "Tree" in line:
            path = []
    assert printed and set(quality.tree_paths(forest)) == printed
