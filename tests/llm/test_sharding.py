"""The lookup table and the placement of rows."""

from __future__ import annotations

from collections import Counter

import pytest
from cohortkit.llm.sharding import lookup_table, place

NAMES = [f"shard-{i}" for i in range(9)]


def test_slots_are_shared_evenly():
    counts = Counter(lookup_table(NAMES, 1009))
    assert sum(counts.values()) == 1009 and max(counts.values()) - min(counts.values()) <= 1


def test_removing_a_shard_moves_few_other_slots():
    before, after = lookup_table(NAMES, 10007), lookup_table(NAMES[:-1], 10007)
    kept = [(a, b) for a, b in zip(before, after) if a != 8]
    assert sum(a != b for a, b in kept) < 0.1 * len(kept)


@pytest.mark.parametrize("shards, slots", [([], 7), (["a", "a"], 7), (["a"], 8)])
def test_bad_tables_are_refused(shards, slots):
    with pytest.raises(ValueError):
        lookup_table(shards, slots)


def test_placement(docs):
    frame = docs([None, "", "a", "a"] * 500)
    rows = place(frame, NAMES, ["doc_id"], 1009).collect()
    table = lookup_table(NAMES, 1009)
    assert len(rows) == 2000 and all(r.shard == NAMES[table[r.slot]] for r in rows)
    assert len({r.shard for r in rows}) == 9
    by_text = place(frame, NAMES, ["text"], 1009).collect()
    assert len({(r.text, r.shard) for r in by_text}) == 3
    assert place(docs([]), NAMES, ["doc_id"]).count() == 0
