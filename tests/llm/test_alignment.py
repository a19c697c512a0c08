"""Aligned tokens against a plain comparison of all token pairs; texts are made up for the test."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortkit.llm import alignment
from cohortkit.llm.alignment import PieceEncoder, add_scores, align_tokens, planes
from cohortkit.llm.bpe import byte_letters


@pytest.fixture(scope="session")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ends(tokens):
    return np.cumsum([len(t) for t in tokens]).tolist()


def by_definition(texts, vocabulary, model):
    a_model, b_model, letters = Tokenizer.from_file(vocabulary), sentencepiece.SentencePieceProcessor(model_file=model), byte_letters()
    a_model.encode_special_tokens = True
    docs = []
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[1:-1], 16)]) if b_model.is_byte(i)
                   else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            docs.append(None)
            continue
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        links = [(i, j) for i, x, m in zip(a, [0, *a_ends], a_ends) for j, y, n in zip(b, [0, *b_ends], b_ends) if x < n and y < m]
        groups = sorted(set(a_ends) & set(b_ends))
        written = [",".join(str(i) for i, e in zip(a, a_ends) if low < e <= high) + "|" + ",".join(
            str(i) for i, e in zip(b, b_ends) if low < e <= high) for low, high in zip([0, *groups], groups)]
        docs.append((len(a), len(b), len(groups), links, sha256(";".join(written).encode()).hexdigest()))
    counts = Counter(p for d in docs if d for p in d[3])
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    return [(0,) * 6 + ("",) if d is None else (*d[:3], len(d[3]), sum(counts[p] == highest[p[1]] for p in d[3]),
                                                sum(counts[p] for p in d[3]), d[4]) for d in docs]


def test_equals_the_definition(spark, docs, vocabulary, model, monkeypatch):
    rng = np.random.default_rng(5)
    words = ["the", "naïve", "漢字", "token", "<|endoftext|>", "<s>", "\n", "  ", "a" * 30, "😀", "x=1;", "\t", "unbelievable", "\x00"]
    texts = [None, "", " ", "a", "▁", "holds ▁ too", "end ", " start"] + [
        rng.choice([" ", "", "\n"]).join(rng.choice(words, rng.integers(1, 40))) for _ in range(200)]
    expected = by_definition(texts, vocabulary, model)
    monkeypatch.setattr(alignment, "CHUNK", 1500)
    found = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs(texts).repartition(3), vocabulary, model).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_planes_hold_every_link():
    rng = np.random.default_rng(6)
    pairs, slots = rng.zipf(1.3, 20_000) % 50, rng.integers(0, 300, 20_000)
    held = planes(pairs, slots, 300)
    assert any(held["dense"]) and not all(held["dense"]) and max(held["plane"]) > 1
    links, documents = Counter(), Counter()
    for p, n, d in zip(held["pair"], held["links"], held["documents"]):
        links[p] += n
        documents[p] += d
    assert links == Counter(pairs.tolist())
    assert documents == Counter(p for p, _ in set(zip(pairs.tolist(), slots.tolist())))
    scored = pa.RecordBatch.from_pydict({c: held[c] for c in ("plane", "dense", "bits")} | {
        "best": held["pair"] % 2 == 0, "count": held["pair"].astype(np.int64)})
    best, total = add_scores(scored, 300)
    assert best.tolist() == np.bincount(slots[pairs % 2 == 0], minlength=300).tolist()
    assert total.tolist() == np.bincount(slots, pairs, 300).astype(int).tolist()


def test_no_piece_reaches_into_the_next_word(model):
    with open(model, "rb") as file:
        encoder = PieceEncoder(file.read())
    assert all(b" " not in piece.lstrip(b" ") for piece in encoder.pieces)


def test_odd_tables(spark, docs, vocabulary, model):
    assert align_tokens(docs([]), vocabulary, model).collect() == []
    same = spark.createDataFrame([(None, "one two")] * 2, "doc_id long, text string")
    found = [tuple(r) for r in align_tokens(same, vocabulary, model).collect()]
    assert found[0] == found[1] and found[0][:7] == (None, 2, 2, 2, 2, 2, 4)
