"""Packed sequences: complete, gapless, and few."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from cohortkit.llm.packing import cut_documents, pack, plan_places
from tokenizers import Tokenizer


def test_plan_fills_sequences_without_gaps():
    rng = random.Random(2)
    counts = Counter(min(100, 1 + int(rng.expovariate(0.03))) for _ in range(5000))
    used = defaultdict(list)
    for length, first, last, sequence, offset in plan_places(counts, 100):
        for i in range(last - first + 1):
            used[sequence + i].append((offset, length))
        counts[length] -= last - first + 1
    assert not any(counts.values())
    total = 0
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
        total += at
    assert len(used) <= total / 100 * 1.01 + 1


def test_documents_come_back(docs, vocabulary):
    rng = random.Random(3)
    made = [None, "", "a", "a", *["word " * rng.randint(1, 300) for _ in range(60)]]
    library = Tokenizer.from_file(vocabulary)
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 0] for t in made]
    rows = pack(cut_documents(docs(made), vocabulary, size=128), size=128).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, whole in enumerate(ids):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(len(pieces)))
        assert all(p.length == 128 for p in pieces[1:]) and sum(p.length for p in pieces) == len(whole)
        at = 0
        for p in pieces:
            assert p.start == at
            at += p.length
            assert p.ids_crc32 == crc32(np.array(whole[p.start:at], "<u4").tobytes())
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128


def test_empty_table(docs, vocabulary):
    assert pack(cut_documents(docs([]), vocabulary)).collect() == []
