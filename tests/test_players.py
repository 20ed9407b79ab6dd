"""Misspelled names against a comparison of all pairs, on a made-up register."""

from __future__ import annotations

import pytest

from pitchframe.operators import players


def errors(a, b):
    """0 if equal, 1 if one typing error apart, else None."""
    if a == b:
        return 0
    letters = {*a, *b}
    edits = {a[:i] + a[i + 1:] for i in range(len(a))}
    edits |= {a[:i] + c + a[i + k:] for i in range(len(a) + 1) for k in (0, 1) for c in letters}
    edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return 1 if b in edits else None


@pytest.mark.parametrize("typed", [["ann lee", "an lee", "nan lee", "ann  lee", "élan o'hara", "élan ohara", "", "zz", "lee ann", None,
                                    "\U0001f600x y", "x\U0001f600 y", "aab b", "aba b"]])
def test_misspelled_names_equal_all_pairs(spark, typed):
    entries = [("1", "Ann", "LEE"), ("2", " ann ", "Lee\t"), ("3", "Anne", "Lee"), ("4", "Élan", "O'Hara"), ("5", None, "Lee"),
               ("6", "Na", "Lee"), ("7", "\U0001f600X", "y"), ("8", "aba", "b"), ("9", "", "z")]
    register = spark.createDataFrame([(k, i, f, l) for i, (k, f, l) in enumerate(entries)],
                                     "key_person string, key_mlbam long, name_first string, name_last string")
    found = players.match_misspelled(spark.createDataFrame([(t,) for t in typed], "typed_name string"), register)
    names = {k: f"{f.strip().lower()} {l.strip().lower()}" for k, f, l in entries if f is not None}
    want = [(t, k, n, int(k) - 1, e) for t in typed if t is not None for k, n in names.items() if (e := errors(t, n)) is not None]
    assert sorted(map(tuple, found.collect())) == sorted(want)
