"""The network's gradient, exact counts, and accuracy on held-out documents."""

from __future__ import annotations

import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from cohortkit.llm import language_model, recurrent
from cohortkit.llm.language_model import score_documents


def random_network(classes, slots, seed=1):
    network = recurrent.Network(classes, slots)
    network.flat = np.random.default_rng(seed).normal(0, 0.4, len(network.flat)).astype(np.float32)
    return network


def word_by_word(network, words, slots):
    """Natural log-probability of a text, one word after the other."""
    by_class, by_state, out, bias, word_out, word_bias = [x.astype(float) for x in network.parts(network.flat)]
    state, seen, total, size = np.zeros(recurrent.HIDDEN), len(bias), 0.0, recurrent.HIDDEN
    for word in words:
        given, kept = by_class[seen], state @ by_state
        keep, read = np.split(1 / (1 + np.exp(-(given + kept)[:2 * size])), 2)
        state = keep * state + (1 - keep) * np.tanh(given[2 * size:] + read * kept[2 * size:])
        seen, slot = divmod(int(word), slots)
        for scores, chosen in ((state @ out + bias, seen), (state @ word_out[seen] + word_bias[seen], slot)):
            total += scores[chosen] - np.log(np.exp(scores).sum())
    return total


def test_gradient():
    rng = np.random.default_rng(2)
    steps = recurrent.Steps([rng.integers(0, 15, n) for n in (4, 3, 7, 1, 2)], 5, 3, 3)
    network = random_network(5, 3)
    network.flat = network.flat.astype(np.float64)

    def loss():
        trace = network.run(steps, 0, len(steps), np.zeros((3, recurrent.HIDDEN)))
        order, edges = network.grouped(steps.classes)
        states, classes = np.concatenate([x[-1] for x in trace])[order], steps.classes[order]
        return -(recurrent.log_share(network.class_scores(states), classes)
                 + recurrent.log_share(network.word_scores(states, classes, edges), steps.slots[order])).mean(), trace

    slope = network.gradient(steps, loss()[1], 0)
    for i in rng.choice(len(network.flat), 120, replace=False):
        kept = network.flat[i]
        network.flat[i] = kept + 1e-5
        up = loss()[0]
        network.flat[i] = kept - 1e-5
        down = loss()[0]
        network.flat[i] = kept
        assert slope[i] == pytest.approx((up - down) / 2e-5, abs=1e-6)


def test_scores_of_all_classes_in_portions(monkeypatch):
    rng = np.random.default_rng(7)
    steps = recurrent.Steps([rng.integers(0, 15, n) for n in (40, 3, 17, 1, 22)], 5, 3, 3)
    network, found = random_network(5, 3), []
    for rows in (4, 1000):
        monkeypatch.setattr(recurrent, "ROWS", rows)
        trace = network.run(steps, 0, len(steps), np.zeros((3, recurrent.HIDDEN), np.float32))
        found.append((network.gradient(steps, trace, 0), network.score(steps, 5)))
    assert found[0][0] == pytest.approx(found[1][0], abs=1e-6)
    assert found[0][1] == pytest.approx(found[1][1], rel=1e-5)


def test_lanes_give_the_scores_of_single_words():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 15, n) for n in (140, 3, 17, 1, 22)]
    network = random_network(5, 3)
    together = network.score(recurrent.Steps(texts, 5, 3, 2), 5)
    assert together == pytest.approx([word_by_word(network, t, 3) for t in texts], rel=1e-4)


def test_a_long_text_takes_no_room_in_other_lanes():
    steps = recurrent.Steps([np.zeros(300_000, np.int32), *[np.zeros(50, np.int32)] * 1000], 5, 3, 256)
    assert len(steps) == 300_000
    assert len(steps.classes) == len(steps.owner) == 350_000


def test_words_and_endings_of_many_texts_at_once():
    rng = random.Random(8)
    pieces = ["a", "B", "É", "ß", "一", "ing", ".", "$$$", "'", "-", " ", "  ", "\n", "\t\x0b", "\x1c", "\xa0", "\x00"]
    texts = [None, "", " ", "...", *["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(3000)], "x ."]
    words, numbers, starts = language_model.read_words(pa.array(["cut off", *texts]).slice(1))
    found = [words[i].as_py() for i in numbers]
    assert [found[i:j] for i, j in zip(starts, starts[1:])] == [language_model.words_of(t) for t in texts]
    assert len(set(words.to_pylist())) == len(words)
    endings = list(map(language_model.ending, words.to_pylist()))
    pairs = set(zip(endings, language_model.ending_numbers(words).tolist()))
    assert len(pairs) == len(set(endings)) == len({number for _, number in pairs})

    known = sorted(set(endings))[:100]
    codes = language_model.Outputs(known, {b"...": 77}).of(words)
    classes = {e: (i + 1) * language_model.SLOTS for i, e in enumerate(known)}
    assert codes.tolist() == [77 if w == b"..." else classes.get(e, 0) for w, e in zip(words.to_pylist(), endings)]


def test_score_is_the_product_over_words(docs, monkeypatch):
    trained = []

    def shaken(training, endings, listed, first):
        noise = np.random.default_rng(4).normal(0, 0.1, len(first)).astype(np.float32)
        trained[:] = [endings, listed, first + noise]
        return trained[2]

    monkeypatch.setattr(language_model, "train", shaken)
    monkeypatch.setattr(language_model, "SLOTS", 4)  # so that words of one ending share an output
    monkeypatch.setattr(language_model, "COMMON", 30)
    rng = random.Random(6)
    texts = [" ".join(f"{rng.choice('abcdefgh')}{rng.choice('xy')}ing" for _ in range(40)) for _ in range(30)]
    texts += ["never seen", "", None, "axing"]
    rows = {r.doc_id: r.score for r in score_documents(docs(texts)).collect()}
    endings, listed, weights = trained
    network = recurrent.Network(language_model.CLASSES, 4, weights)
    words = [language_model.words_of(t) for t in texts]
    counts = Counter(w for i, found in enumerate(words) if crc32(str(i).encode()) % 5 != 1 for w in found)
    of_class = lambda w: endings.index(language_model.ending(w)) + 1 if language_model.ending(w) in endings else 0
    for i, found in enumerate(words):
        expected = word_by_word(network, [listed.get(w, of_class(w) * 4) for w in found], 4) / np.log(10)
        for w in found:
            if w not in listed:
                others = [k for x, k in counts.items() if x not in listed and of_class(x) == of_class(w)]
                expected += log10((counts[w] + 0.5) / (sum(others) + 0.5 * (len(others) + 1)))
        assert rows[i] == pytest.approx(expected, rel=1e-4), texts[i]


def test_scores(docs):
    rng = random.Random(5)
    languages = [[("".join(rng.choices(letters, k=4))) for _ in range(60)] for letters in ("abcde", "vwxyz")]
    texts = [None, "", "Word", *[" ".join(rng.choices(languages[i % 2], k=80)).title() for i in range(3000)]]
    rows = {r.doc_id: r for r in score_documents(docs(texts).coalesce(1)).collect()}
    assert len(rows) == len(texts)
    held = {i for i in rows if crc32(str(i).encode()) % 5 == 1}
    words = [[*(t or "").lower().split(), ""] for t in texts]
    counts = Counter(w for i, found in enumerate(words) if i not in held for w in found)
    n, v = sum(counts.values()), len(counts)
    for i, found in enumerate(words):
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].train_tokens) == (i in held, len(found), n)
        assert rows[i].n_known == sum(counts[w] > 0 for w in found)
        assert rows[i].base_score == pytest.approx(sum(log10((counts[w] + .5) / (n + .5 * (v + 1))) for w in found))
    better = [rows[i].score - rows[i].base_score for i in held if rows[i].n_tokens > 50]
    assert np.mean(better) > 0.15 * 80  # the language of a text halves the choice of words: 0.3 for each
    assert score_documents(docs([])).collect() == []


def test_null_and_repeated_keys(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 1)  # so nearly all words are joined
    rows = [(None, "a b c"), (None, "a a"), (3, "b c d e"), (3, "b"), (4, "c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_documents(frame).collect()
    words = [(k, [*t.split(), ""]) for k, t in rows]
    held = {k for k, _ in rows if k and crc32(str(k).encode()) % 5 == 1}
    counts = Counter(w for k, ws in words if k not in held for w in ws)
    n, v = sum(counts.values()), len(counts)
    expected = sorted((str(k), len(ws), sum(counts[w] > 0 for w in ws),
                       round(sum(log10((counts[w] + .5) / (n + .5 * (v + 1))) for w in ws), 6)) for k, ws in words)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
