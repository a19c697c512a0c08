"""Personal data: strict patterns against plain regular expressions, the trees on held-out examples.

All names, addresses and numbers are made up for the test.
"""

from __future__ import annotations

import random
import re

import numpy as np

from cohortkit.llm.boosting import BoostedTrees
from cohortkit.llm.personal_data import KINDS, Span, features, find_personal_data, joined, luhn, made_up_example, strict_spans, trained_judge

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def by_patterns(text):
    def right(kind, found):
        digits = re.sub(r"[^0-9]", "", found)
        return (kind == 0 or kind == 1 and all(int(p) <= 255 for p in found.split("."))
                or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15)

    return sorted(Span(m.start(), kind, m.end()) for kind, pattern in enumerate(PATTERNS)
                  for m in re.finditer(pattern, text) if right(kind, m[0]))


def test_strict_spans_equal_the_patterns():
    rng = random.Random(3)
    parts = ["a@b.c", "x@y", "@", ".", "1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "+1 (017) 555-7713", "+49", "é", " ", "-", "0" * 20, "12"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) if rng.random() < 0.6 else rng.choice("a1.@+- ()é") for _ in range(rng.randint(0, 14)))
        assert strict_spans(text) == by_patterns(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 150_000, "a@" * 150_000, "1 " * 150_000, "(" * 300_000, ":" * 300_000):
        strict = strict_spans(text)
        assert isinstance(trained_judge().chosen(text, strict), list)


def test_trees_on_held_out_examples():
    judge, rng = trained_judge(), random.Random(1234)
    made = [made_up_example(rng) for _ in range(3000)]
    odds = judge.trees.log_odds(np.array([features(text, span) for text, span, _ in made]))
    told = np.array([real for *_, real in made])
    good = odds >= judge.least[[span.kind for _, span, _ in made]]
    assert told[good].mean() > 0.95 and good[told].mean() > 0.85


def test_trees_learn_a_rule_of_two_features():
    rows = np.random.default_rng(0).integers(0, 100, (2000, 3))
    yes = ((rows[:, 0] > 50) ^ (rows[:, 2] > 20)).astype(float)
    trees = BoostedTrees(rows[:1500], yes[:1500])
    assert ((trees.log_odds(rows[1500:]) > 0) == yes[1500:]).mean() > 0.97


def test_documents(spark, docs):
    texts = [None, "", "Nothing here, version 3.1 of 2019-01-02.", "Write to ann@site.org or bob (at) site.org, call (415) 555-0101.",
             "Server 10.0.0.1, card 4111 1111 1111 1111, phone +1 415 555 0101."]
    found = {r.doc_id: r for r in find_personal_data(docs(texts)).collect()}
    for i, text in enumerate(texts):
        r, strict = found[i], by_patterns(text or "")
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s.kind == k for s in strict) for k in range(4)]
        assert r.base == joined(strict) and set(filter(None, r.base.split(","))) <= set(r.spans.split(","))
    assert [found[i].spans for i in range(3)] == ["", "", ""]
    added = {texts[3][int(a):int(b)] for k, a, b in (s.split(":") for s in found[3].spans.split(","))}
    assert added == {"ann@site.org", "bob (at) site.org", "(415) 555-0101"}


def test_odd_tables(spark, docs):
    assert find_personal_data(docs([])).collect() == []
    same = spark.createDataFrame([(None, "a@b.cc")] * 2, "doc_id long, text string")
    assert [(r.doc_id, r.spans) for r in find_personal_data(same).collect()] == [(None, "email:0:6")] * 2
