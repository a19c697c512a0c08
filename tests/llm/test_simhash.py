"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from cohortkit.llm import simhash


def brute_print(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_documents_match_brute_force(docs):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=4)) for _ in range(80)]
    long = [" ".join(rng.choices(vocabulary, k=400)) for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "one two", "one two three", *long, *long[:4]]
    for text in long:  # near copies: one word of 400 differs
        words = text.split(" ")
        words[rng.randrange(400)] = "other"
        texts.append(" ".join(words))
    prints = [brute_print(t) for t in texts]
    expected = brute_groups(prints)
    assert len(set(expected)) < len(set(prints))  # some different fingerprints are linked
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs(texts)).collect()}
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == expected


def test_empty_table(docs):
    assert simhash.near_duplicates(docs([])).collect() == []


def test_every_close_pair_shares_a_key():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**64, 400, dtype=np.uint64)
    errors = simhash.golay_errors()
    for _ in range(20):
        flips = np.uint64(1) << rng.integers(0, 64, (400, 2), dtype=np.uint64)
        b = a ^ flips[:, 0] ^ flips[:, 1]
        keys = [set() for _ in range(800)]
        for values, shift in ((a, 0), (b, 400)):
            for k, i in zip(*map(np.ndarray.tolist, simhash.fuzzy_keys(values, errors))):
                keys[i + shift].add(k)
        assert all(keys[i] & keys[i + 400] for i in range(400))


def test_crowds_are_linked_like_pairs(spark):
    """Thousands of fingerprints around a few centres share keys; all links must be found."""
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**64, 3, dtype=np.uint64)
    low = np.uint64(1) << rng.integers(0, 12, (900, 4), dtype=np.uint64)
    prints = np.unique(np.bitwise_xor.reduce(low, axis=1) ^ np.repeat(centres, 300))
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    links = {(place[r.a], place[r.b]) for r in simhash.close_prints(frame).collect()}
    group = list(range(len(prints)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for a, b in links:
        group[max(root(a), root(b))] = min(root(a), root(b))
    assert [root(i) for i in range(len(prints))] == brute_groups([int(p) for p in prints])
