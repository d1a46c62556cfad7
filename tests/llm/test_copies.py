"""Exact and near copies against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from lakestrata.llm import fingerprints, near_copies
from tests.llm.rows import ODD, documents, prose


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_fingerprints_combine():
    data = np.random.default_rng(1).integers(0, 256, 30_000).astype(np.uint8)
    prime, base = fingerprints.FIELDS[0]
    one = lambda part: fingerprints.fingerprint(part, ((prime, base),))
    for cut in (0, 1, 4096, 12_345, 30_000):
        assert fingerprints.combine(one(data[:cut]), one(data[cut:]), len(data) - cut, prime, base) == one(data)
    assert one(data[:0]) != one(np.zeros(1, np.uint8))


def test_equal_texts_are_grouped(spark):
    texts = [*ODD, *ODD, "ÀB c", "Àb C", "àb c", "long " * 20_000, "LONG " * 20_000, "long " * 20_000 + "x"]
    for fields in (fingerprints.FIELDS, ((7, 3),)):  # with the second, most fingerprints collide
        found = {r.doc_id: r for r in fingerprints.exact_groups(documents(spark, texts), fields).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            same = [j for j, other in enumerate(texts) if _lower(other) == _lower(text)]
            digest = hashlib.sha256(_lower(text).encode()).hexdigest()
            assert tuple(found[i]) == (i, max(same), len(same), i == max(same), digest)


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["a b", "A B", None, "c"])
    twice = docs.unionByName(docs)
    kept = fingerprints.without_copies(twice)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    assert fingerprints.without_copies(docs.limit(0)).isEmpty()
    assert near_copies.near_groups(docs.limit(0)).isEmpty()
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert near_copies.near_groups(nameless).count() == fingerprints.exact_groups(nameless).count() == 4


def test_different_texts_stay_whatever_their_ids(spark):
    rows = [(None, "a"), (None, "A"), (None, "b"), (None, None), (5, "c"), (5, "d"), (9, "D"), (5, "e"), (5, "e"), (5, "E")]
    kept = fingerprints.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(_lower(r.text) for r in kept) == ["", "a", "b", "c", "d", "e"]
    assert (9, "D") in kept


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _changed(text, seed, edits):
    words, r = text.split(), random.Random(seed)
    for _ in range(edits):
        words[r.randrange(len(words))] = f"new{r.random()}"
    return " ".join(words)


def _compare_with_brute_force(spark, texts):
    parent = list(range(len(texts)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = [_shingles(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and common >= 0.8 * (len(sets[i]) + len(sets[j]) - common):
                parent[find(i)] = find(j)
    groups = {}
    for i in range(len(texts)):
        groups.setdefault(find(i), []).append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    found = {r.doc_id: tuple(r)[1:] for r in near_copies.near_groups(documents(spark, texts)).collect()}
    assert found == expected


def test_near_copies_match_brute_force(spark):
    """A family of mutual near copies, a chain, pairs about the limit and a shared passage."""
    texts = [_changed(prose(1, 300), s, 3) for s in range(40)]
    chain = prose(2, 200).split()
    texts += [" ".join(chain[i * 9:] + prose(3, i * 9).split()) for i in range(8)]
    texts += [_changed(prose(4 + s % 10, 150), s, s // 10) for s in range(60)]
    texts += [prose(90, 120) + " " + prose(100 + s, 60) for s in range(30)]
    texts += [*ODD, *ODD]
    _compare_with_brute_force(spark, texts)


def test_texts_that_repeat_a_passage_are_near_copies(spark):
    """Pairs of similarity 0.83, of which one text repeats what the other lacks up to 100 times."""
    texts = []
    for s in range(30):
        shared = prose(1000 + s, 504)
        texts += [shared, " ".join([shared, *[prose(2000 + s, 100)] * (5, 20, 100)[s % 3]])]
    _compare_with_brute_force(spark, texts)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 7)
    test_near_copies_match_brute_force(spark)


def test_signatures_estimate_the_probability_jaccard_similarity():
    r = np.random.default_rng(5)
    a = {int(k): float(w) for k, w in zip(range(300), r.uniform(0.5, 5, 300))}
    b = {int(k): float(w) for k, w in zip(range(100, 400), r.uniform(0.5, 5, 300))}
    exact = sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a | b) for i in a.keys() & b.keys())
    text = np.repeat([0, 1], 300)
    elements = near_copies.mix(np.array([*a, *b], np.uint64) + np.uint64(99))
    found = near_copies.signatures(text, elements, np.array([*a.values(), *b.values()]), 2, 8000)
    assert abs((found[0] == found[1]).mean() - exact) < 0.02
