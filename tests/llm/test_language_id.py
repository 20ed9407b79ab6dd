"""Cross-parsing against a plain longest-match parse, and held-out accuracy."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from pitchframe.llm import language_id, samples


def slow_phrases(sample, text):
    count, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        count, at = count + 1, at + size
    return count


def test_phrases_are_longest_matches():
    pick = random.Random(6)
    for _ in range(20):
        sample = "".join(pick.choice("abc") for _ in range(80))
        texts = ["".join(pick.choice("abcd") for _ in range(pick.randrange(1, 60))) for _ in range(30)]
        texts.sort(key=len, reverse=True)
        table = language_id.parse_table(language_id.suffix_automaton([ord(c) - 97 for c in sample], 4))
        windows = np.zeros((30, 60), np.int32)
        for row, text in zip(windows, texts):
            row[:len(text)] = [ord(c) - 97 for c in text]
        found = language_id.phrases(table, windows, np.array([len(t) for t in texts]))
        assert found.tolist() == [slow_phrases(sample, t) for t in texts]


def test_all_letters_are_told_apart():
    """Two made-up languages of 300 letters each, and one beyond the Basic
    Multilingual Plane; small and large tables agree."""
    pick = random.Random(4)
    first, second, third = ([chr(start + i) for i in range(300)] for start in (0x4E00, 0x5E00, 0x20000))
    text = {name: "".join(letters) * 10 for name, letters in
            (("a", first), ("b", second), ("c", third))}
    languages = language_id.fit_languages(text)
    new = ["".join(letters[200:240]) for letters in (first, second, third)] + ["\U0002F800", "\U0001F600"]
    bits, has_letter = language_id.cross_entropies(languages, new)
    assert bits[:3].argmin(1).tolist() == [0, 1, 2]
    assert has_letter.tolist() == [True] * 4 + [False]
    automaton = language_id.suffix_automaton([ord(c) - 0x4E00 for c in text["a"]], 301)
    windows = np.array([pick.choices(range(301), k=60) for _ in range(20)], np.int32)
    found = [language_id.phrases(language_id.parse_table(automaton, most), windows, np.full(20, 60)).tolist()
             for most in (0, 1 << 30)]
    assert found[0] == found[1]


def test_sample_has_all_parts_of_all_documents(spark, monkeypatch):
    """Made-up texts that begin with the same 1,000 characters of a licence; each
    goes on with a letter of its own."""
    letters = [chr(0x4E00 + i) for i in range(100)]
    docs = spark.createDataFrame([(i, "licence " * 125 + letter * 9000, "en") for i, letter in enumerate(letters)],
                                 "doc_id long, text string, lang string")
    monkeypatch.setattr(language_id, "fit_languages", lambda samples: samples)
    sample = language_id.fit(docs, F.lit(True))["en"][:language_id.SAMPLE_SYMBOLS]
    assert {*letters} <= {*sample}
    assert sample.count("licence") < len(sample) / 8 / 2


def test_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = samples.in_part(F.col("doc_id"), 4, 2)
    languages = language_id.fit(docs, ~held_out)
    rows = docs.where(held_out & F.col("lang").isNotNull()).select("doc_id", "lang").join(
        language_id.identify(docs, languages), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


def test_odd_rows(spark):
    # Made-up sentences.
    languages = language_id.fit_languages({"en": "the cat and the dog went to the house " * 5,
                                           "de": "der hund und die katze gehen nach hause " * 5, "none": "123"})
    assert languages.names == ["de", "en"]
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "12 !?", "c"), (4, "The dog and the cat", "d"),
                                  (5, "die katze und der hund", "e"), (5, "漢字 𝒳", "f"), (None, "the house", "g"),
                                  (7, "the dog " * 50_000, "h")], "doc_id long, text string, lang_pred string")
    found = {(r.doc_id, r.lang_pred): r.score for r in language_id.identify(docs, languages).collect()}
    assert {*found} >= {(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (None, "en"), (7, "en")}
    assert len(found) in (7, 8) and all(0 <= s <= 1 for s in found.values())


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "en")], "doc_id long, text string, lang string")
    languages = language_id.fit(docs, F.lit(True))
    assert [r.lang_pred for r in language_id.identify(docs, languages).collect()] == ["und", "und"]
    assert language_id.identify(docs.limit(0), languages).count() == 0
