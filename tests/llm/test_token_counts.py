"""Token counts against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
from cohortkit.llm import bpe
from cohortkit.llm.token_counts import count_tokens
from tokenizers import Tokenizer

PIECES = ["a", "b", "é", "  ", " ", "\n", "\t", "'s", "'ll", "1", "²", "一", "🎉", "<|endoftext|>", "!",
          "\x1c", "\x85", "\xa0", "aaa", "the", "The", "\x00", "_", "ſ", "\r\n"]


def texts(n):
    rng = random.Random(1)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 25))) for _ in range(n)]


def test_ids_equal_the_library(vocabulary):
    made = [*texts(5000), "abcab" * 4000, " " * 3000, "x"]
    encoder = bpe.Encoder(bpe.MergeTable(vocabulary))
    expected = Tokenizer.from_file(vocabulary).encode_batch(made, add_special_tokens=False)
    found = encoder.encode(made[:2000]) + encoder.encode(made[2000:])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [e.ids for e in expected]


def test_only_new_words_are_merged(vocabulary, monkeypatch):
    merged = []
    merge_all = bpe.merge_all
    monkeypatch.setattr(bpe, "merge_all", lambda table, text, ends: merged.append(text) or merge_all(table, text, ends))
    encoder = bpe.Encoder(bpe.MergeTable(vocabulary))
    made = ["One line.\n\nAnother  line", "line. line  line"]  # wide spaces do not make a text a case of its own
    first = encoder.encode(made)
    assert len(b"".join(merged)) < len("".join(made))
    merged.clear()
    assert encoder.encode([f"{made[0]} line", *made])[1:] == first
    assert merged == []


def test_counts(docs, vocabulary):
    made = [None, "", "same text", "same text", *texts(200), "word " * 1100]
    expected = Tokenizer.from_file(vocabulary).encode_batch([t or "" for t in made], add_special_tokens=False)
    rows = {r.doc_id: r for r in count_tokens(docs(made), vocabulary).collect()}
    assert [rows[i].n_tokens for i in range(len(made))] == [len(e.ids) for e in expected]
    assert [rows[i].n_bytes for i in range(len(made))] == [len((t or "").encode()) for t in made]
    assert [i for i in rows if rows[i].over_limit] == [len(made) - 1]


def test_empty_table(docs, vocabulary):
    assert count_tokens(docs([]), vocabulary).count() == 0
