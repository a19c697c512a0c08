"""Text counts against a plain version, and the promise about good documents."""

from __future__ import annotations

import random
import re
from math import comb

import pytest
from cohortkit.llm import quality


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_counts_match_plain_version():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "b", "é ", " ", "\n", "\t", "#", "|", "\x0b", "\xa0", "a b a b "], k=rng.randint(0, 30)))
        assert quality.text_counts(text)[:5] == plain_counts(text)


def test_binomial_tail():
    assert quality.at_most(3, 40, 0.1) == pytest.approx(sum(comb(40, i) * 0.1**i * 0.9**(40 - i) for i in range(4)))


def made_documents(n):
    rng = random.Random(2)
    clean = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60))
    texts = [clean() + (" #$%" * 40 if i % 5 == 0 else "") for i in range(n)]
    return texts, [int(i % 5 > 0) for i in range(n)]


def test_poor_texts_go_and_good_ones_stay(spark):
    texts, good = made_documents(3000)
    frame = spark.createDataFrame(
        [(i, t, "en" if i % 3 else None, "x") for i, t in enumerate(texts)]
        + [(-1, None, "en", "x"), (-2, "few words", "en", "x"), (-3, "a b c " * 40, "en", "x"), (-4, texts[1], "rare", "x")],
        "doc_id long, text string, lang string, kept string")
    labels = spark.createDataFrame([(i, q) for i, q in enumerate(good)] + [(1, None), (10**9, 0)],
                                   "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.quality_verdicts(frame, labels).collect()}
    assert len(rows) == 3004
    assert [rows[i].kept for i in range(3000)] == [q == 1 for q in good]
    assert [rows[-i].base_failed for i in (1, 2, 3, 4)] == [True, True, True, False]
    assert rows[-4].kept


def test_without_proof_nothing_is_rejected(spark):
    texts, good = made_documents(100)
    frame = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame(list(enumerate(good)), "doc_id long, quality int")
    assert all(r.kept for r in quality.quality_verdicts(frame, labels).collect())
    assert all(r.kept for r in quality.quality_verdicts(frame, labels.limit(0)).collect())
    assert quality.quality_verdicts(frame.limit(0), labels).collect() == []


def test_all_labels_of_a_small_stratum_are_its_holdout(spark):
    texts, good = made_documents(2240)  # 448 good ones in each of four strata; 437 are needed
    frame = spark.createDataFrame([(i, t, str(i // 560)) for i, t in enumerate(texts)],
                                  "doc_id long, text string, lang string")
    labels = spark.createDataFrame(list(enumerate(good)), "doc_id long, quality int")
    assert all(r.kept == good[r.doc_id] for r in quality.quality_verdicts(frame, labels).collect())
