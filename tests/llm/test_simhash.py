"""SimHash components against a comparison of all pairs."""

import random
import re

import pytest
import xxhash

from pitchframe.llm import simhash


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values):
    component = {v: v for v in values}
    for _ in values:
        before = dict(component)
        for a in values:
            component[a] = min(component[b] for b in values if (a ^ b).bit_count() <= 2)
        if component == before:
            return component
    return component


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    base = [" ".join(pick.choice("one two Three fôur five six seven".split()) + str(pick.randrange(9))
                     for _ in range(size)) for size in (1, 2, 3, 4, 40, 200, 200, 200)]
    texts = [None, "", " \n", " ", *base, *(t.upper() for t in base)]
    for text in base[4:] * 12:
        words = text.split()
        words[pick.randrange(len(words))] = "changed"
        texts.append("  ".join(words))
    return [(i * 7 % 211, t) for i, t in enumerate(texts)] + [(None, "one"), (None, base[5])]


@pytest.mark.parametrize("bucket", [64, 1])
def test_components(spark, rows, bucket):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id long")
    found = simhash.find_near_copies(docs, bucket=bucket).collect()
    assert len(found) == len(rows)
    marks = [(i, brute_fingerprint(t)) for i, t in rows]
    component = brute_components(sorted({f for _, f in marks}))
    smallest = {}
    for i, f in marks:
        smallest.setdefault(component[f], []).append(i)
    smallest = {c: min((i for i in ids if i is not None), default=None) for c, ids in smallest.items()}
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in found), key=str) == sorted(
        ((i, f"{f:016x}", smallest[component[f]]) for i, f in marks), key=str)
    left = simhash.drop_near_copies(docs)
    assert left.schema == docs.schema
    assert sorted((r.doc_id for r in left.collect()), key=str) == sorted(smallest.values(), key=str)


def test_near_fingerprints_in_full_buckets(spark):
    pick = random.Random(4)
    centre = pick.getrandbits(64)
    values = {centre ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(5))) for _ in range(300)}
    component = brute_components(sorted(values))
    signed = {simhash._signed(v): v for v in values}
    frame = spark.createDataFrame([(v,) for v in signed], "bits long")
    for bucket in (2, 1000):
        links = simhash.near_links(frame, bucket)
        found = {r.node: r.component for r in simhash.connected_components(links).collect()}
        groups = {}
        for value in signed:
            groups.setdefault(found.get(value, value), set()).add(component[signed[value]])
        assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(component.values()))


def test_empty_table(spark):
    assert simhash.find_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
