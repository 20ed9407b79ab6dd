"""Phrase counts and scores, compared with a plain version."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchframe.llm import collocations, queries

SCHEMA = "doc_id long, text string, lang string"


def plain_counts(rows, longest):
    counts = Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ()] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, longest + 1)
                          for i in range(len(words) - k + 1))
    return counts


def plain_collocations(rows, least=10, longest=3, top=2000):
    counts = plain_counts(rows, longest)
    found = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or a < least:
            continue
        cuts = [(10**6 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        longer = [n for (other, words), n in counts.items() if other == lang and len(words) > len(phrase) and n >= least
                  and any(words[i:i + len(phrase)] == phrase for i in range(len(words)))]
        if not any(100 * n >= 50 * a for n in longer):
            found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]],
                                               counts[lang, phrase[k:]]))
    return sorted((lang, rank, phrase.decode(), -a, l, r, counts[lang, ()], -score) for lang, own in found.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1))


def texts():
    """Made-up texts over a few words, so that phrases repeat; with odd white
    space, separators, case, empty pieces and letters beyond ASCII."""
    random.seed(5)
    words = ["the", "The", "of", "new", "york", "city", "Élan", "élan", "naïve", "\x00", " ", "a-b", "\U0001f600", "x" * 3000]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "?!", " ; "]
    made = [("".join(random.choice(words[:4 + i % 11]) + random.choice(gaps) for _ in range(random.randrange(60))),
             random.choice(["en", "en", "en", "de", None, "und"])) for i in range(150)]
    return made + [(None, "en"), ("", None), (" .. ", "fr"), ("new york city " * 700, "en"), ("copy me now. " * 40, "de")]


@pytest.mark.parametrize("part", [0.25, 1e-4])
def test_equals_plain_version(spark, tmp_path, monkeypatch, part):
    """With a tiny ``part`` all leading words are routed by the words after them."""
    monkeypatch.setattr(collocations, "FREQUENT_PART", part)
    monkeypatch.setattr(collocations, "SUFFIXES", 300)
    monkeypatch.setattr(collocations, "TEXT_BYTES", 5000)
    rows = texts()
    (spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA).selectExpr("*", "'x' phrase", "1 n")
     .write.parquet(str(tmp_path / "documents.parquet")))
    found = queries.phrase_collocations(spark, str(tmp_path))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows)


def test_longer_phrases_and_a_short_list(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)
    found = collocations.find_collocations(docs, top=7, least=4, longest=5)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 4, 5, 7)


def test_scores_beyond_64_bits(spark, monkeypatch):
    """Made-up counts: products of billions pass 64 bits."""
    a, l, r = 4_000_000_007, 9_000_000_001, 5_000_000_003
    counts = spark.createDataFrame([("en", "", 0, 10**12), ("en", "x", 1, l), ("en", "y", 1, r), ("en", "x y", 2, a)],
                                   "lang string, phrase string, words int, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    assert collocations.find_collocations(counts, 10).first()["score"] == 10**6 * a * a // (l * r)


def test_no_documents(spark):
    assert collocations.find_collocations(spark.createDataFrame([], SCHEMA), 10).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(*[st.integers(1, 4)] * 3, st.integers(1, 5)), min_size=1, max_size=60), st.integers(1, 12))
def test_quicksort_counts_every_beginning(suffixes, least):
    table = np.array(suffixes).T
    pointer, depth, count = collocations.multikey_quicksort(table[:3], table[3], np.array([0, len(suffixes)]),
                                                            np.zeros(1, np.int64), least)
    want = Counter()
    for *words, n in suffixes:
        want.update({tuple(words[:k]): n for k in (1, 2, 3)})
    found = {tuple(table[:d, p].tolist()): n for p, d, n in zip(pointer, depth, count)}
    assert len(found) == len(pointer) and found == {k: n for k, n in want.items() if n >= least}
