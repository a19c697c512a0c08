"""Repeated passages against comparing all strings of 100 bytes."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from cohortkit.llm import repeats, suffixes


def brute_removed(texts):
    seen, gone = set(), []
    for text in texts:
        raw = (text or "").encode()
        out = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                out[i:i + 100] = True
            seen.add(raw[i:i + 100])
        gone.append(out)
    return gone


def test_maximal_repeats():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choices("ab", k=rng.randint(1, 25)))
        expected = set()
        for length in range(2, len(text)):
            for part in {text[i:i + length] for i in range(len(text) - length + 1)}:
                at = [i for i in range(len(text) - length + 1) if text.startswith(part, i)]
                left = {text[i - 1] if i else i - 1 for i in at}
                right = {text[i + length] if i + length < len(text) else "end" for i in at}
                if len(at) > 1 and len(left) > 1 and len(right) > 1:
                    expected.add((length, tuple(at)))
        found = {(n, tuple(sorted(at.tolist()))) for n, _, at in
                 suffixes.maximal_repeats(np.frombuffer(text.encode(), np.uint8).astype(np.int64), 2)}
        assert found == expected, text


def made_texts():
    rng = random.Random(8)
    say = lambda n: "".join(rng.choices("abcdé fgh\n", k=n))
    passages = [say(n) for n in (60, 95, 99, 101, 130, 250, 900)]
    texts = [None, "", "short", "short", "x" * 350, "ab" * 120, "x" * 120, say(100),
             "the same line again and again\n" * 40]
    for _ in range(60):
        texts.append("".join(rng.choice([say(rng.randint(0, 120)), rng.choice(passages)]) for _ in range(6)))
    texts += texts[7:12]
    for text in texts[8:30]:  # near copies
        at = rng.randrange(len(text))
        texts.append(text[:at] + "#" + text[at + 1:])
    return texts


@pytest.mark.parametrize("crowd", [2, 1000, 20_000, 2_000_000])
def test_matches_brute_force(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = made_texts()
    rows = {r.doc_id: r for r in repeats.cut_repeats(docs(texts).repartition(5)).collect()}
    assert len(rows) == len(texts)
    for i, gone in enumerate(brute_removed(texts)):
        raw = np.frombuffer((texts[i] or "").encode(), np.uint8)
        kept = raw[~gone].tobytes()
        edges = np.diff(np.r_[0, gone, 0].astype(int))
        assert rows[i].n_removed == gone.sum(), i
        assert (rows[i].n_bytes, rows[i].n_spans) == (len(raw), (edges == 1).sum())
        assert rows[i].kept_sha256 == sha256(kept).hexdigest()
        assert rows[i].slot == 7
        if texts[i] is None:
            assert rows[i].text is None
        else:
            assert rows[i].text.encode().decode() and True if kept else True
            assert len(rows[i].text.encode()) >= len(kept)


def test_suffix_arrays_do_not_grow_with_the_length_of_passages(monkeypatch):
    sizes = []
    search = suffixes.suffix_array
    monkeypatch.setattr(suffixes, "suffix_array", lambda text: sizes.append(len(text)) or search(text))
    raw = random.Random(4).randbytes(9000)
    slices = [(5, 10, raw), (3, 0, raw[2000:8000]), (9, 7, b"-" + raw[:4000])]
    found = [x.tolist() for x in repeats.repeated_parts(slices)]
    assert found == [[5, 9], [2010, 8], [8010, 4008]]
    assert max(sizes) < 20


def test_different_strings_with_one_hash(monkeypatch):
    hashes, calls = repeats.gram_hashes, []

    def poor_at_first(text, size):
        calls.append(size)
        return hashes(text, size) & np.uint64(7 if len(calls) == 1 else 2**64 - 1)

    monkeypatch.setattr(repeats, "gram_hashes", poor_at_first)
    raw = random.Random(4).randbytes(900)
    assert [x.tolist() for x in repeats.repeated_parts([(1, 0, raw), (2, 0, raw[300:500])])] == [[2], [0], [200]]
    assert len(calls) == 2


def test_empty_table(docs):
    assert repeats.cut_repeats(docs([])).collect() == []


def test_repeated_and_missing_keys(spark):
    text = "".join(random.Random(3).choices("abcdefgh ", k=300))
    rows = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (2, text, "b"), (None, text, "c")],
                                 "doc_id int, text string, n_bytes string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in repeats.cut_repeats(rows).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 300)]


def test_different_texts_with_one_key(spark):
    """Each row loses what occurs before it, and nothing else."""
    say = lambda seed, n: "".join(random.Random(seed).choices("abcdefgh ", k=n))
    texts = [(1, say(1, 400)), (1, say(2, 300)), (2, say(1, 200) + say(3, 200)), (0, say(3, 150)), (2, say(4, 600))]
    found = {r.text: (r.doc_id, r.n_bytes, r.n_removed) for r in repeats.cut_repeats(
        spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    assert found == {say(1, 400): (1, 400, 0), say(2, 300): (1, 300, 0), say(3, 200)[150:]: (2, 400, 350),
                     say(3, 150): (0, 150, 0), say(4, 600): (2, 600, 0)}


def test_texts_are_moved_once(docs, capsys):
    """The join that compares texts and the one that cuts them share one shuffle."""
    cut = repeats.cut_repeats(docs(made_texts()))
    cut.collect()
    cut.explain()
    assert "ReusedExchange" in capsys.readouterr().out
