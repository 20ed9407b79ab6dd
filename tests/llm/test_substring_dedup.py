"""Repeated passages against a dictionary of every window."""

import hashlib
import random
import re

from pitchframe.llm import substring_dedup


def expected(rows):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc_id, _), own in zip(rows, words):
        for i in range(len(own) - 49) if doc_id is not None else ():
            window = tuple(own[i:i + 50])
            first[window] = min(doc_id, first.get(window, doc_id))
    for (doc_id, _), own in zip(rows, words):
        gone = set()
        for i in range(len(own) - 49) if doc_id is not None else ():
            if first[tuple(own[i:i + 50])] < doc_id:
                gone.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        yield str(doc_id), len(own), len(gone), kept


def test_passages_of_all_lengths(spark):
    pick = random.Random(9)
    def prose(size):
        return [f"{pick.choice('aBcé')}{pick.randrange(300)}" for _ in range(size)]
    passages = [prose(n) for n in (30, 49, 50, 51, 70, 120, 400)]
    rows = []
    for i in range(120):
        words = prose(pick.randrange(90))
        for _ in range(pick.randrange(3)):
            passage = pick.choice(passages)
            begin = pick.randrange(len(passage) // 3)
            words += passage[begin:] + prose(pick.choice([0, 0, 1, 60]))
        rows.append((i * 31 % 127, pick.choice([" ", "\n", "  "]).join(words)))
    rows += [(200, None), (201, ""), (202, "a " * 700), (203, "a " * 900), (204, "b a " * 300), (205, "a b " * 300),
             (None, rows[5][1]), (rows[7][0], rows[7][1]), (rows[8][0], " ".join(passages[-1])), (300, rows[9][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_words string")
    found = sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256)
                   for r in substring_dedup.removal_report(docs.repartition(5)).collect())
    texts = list(expected(rows))
    assert found == sorted((i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in texts)
    assert sum(gone for _, _, gone, _ in texts) > 5000
    left = sorted((str(r.doc_id), r.text) for r in substring_dedup.remove_repeats(docs).collect())
    assert left == sorted((i, kept) for i, _, _, kept in texts)


def test_empty_table(spark):
    assert substring_dedup.removal_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
