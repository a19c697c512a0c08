"""Shared passages against comparing all windows."""

from __future__ import annotations

import random
import re

from cohortkit.llm.decontamination import contamination


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items, window=10):
    found, hit, by = plain_words(text), set(), set()
    for name, item in items:
        wanted = plain_words(item)
        size = min(window, len(wanted))
        parts = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
        for i in range(len(found) - size + 1):
            if tuple(found[i:i + size]) in parts:
                hit.update(range(i, i + size))
                by.add(name)
    return len(found), len(hit), sorted(str(b) for b in by if b is not None)


def test_matches_brute_force(spark, docs):
    rng = random.Random(4)
    vocabulary = ["a", "b", "É", "é", "c3", "Zz", "ß", "x_y"]
    say = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, say(rng.randint(10, 40))) for i in range(12)]
    items += [(20, "only Three words"), (21, "seven"), (22, ""), (23, None), (None, say(15)), items[0], (0, say(12))]
    texts = [None, "", "one", "Seven!", "so only three-words here", *[say(rng.randint(1, 60)) for _ in range(40)]]
    for _, item in items[:12]:
        tokens = item.split(" ")
        cut = rng.randint(0, len(tokens) // 2)
        texts += [say(20) + item + say(5), say(5) + " ".join(tokens[cut:]).upper() + " " + say(9), item + item]
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc int")
    rows = {r.doc_id: r for r in contamination(docs(texts), bench).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert (rows[i].n_words, rows[i].n_hit, sorted(rows[i].item_ids)) == plain_hits(text, items), text
        assert rows[i].contaminated == (rows[i].n_hit > 0)


def test_empty_tables(spark, docs):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in contamination(docs(["a b"]), bench).collect()] == [0]
    assert contamination(docs([]), bench).collect() == []


def test_null_and_repeated_keys(spark):
    passage = "one two three four five six seven eight nine ten"
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = [(None, passage), (None, "5 clean"), (None, None), (5, "so " + passage), (5, "clean"), (5, "clean"), (6, passage)]
    found = contamination(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit) for r in found) == [
        ("5", 1, 0), ("5", 1, 0), ("5", 11, 10), ("6", 10, 10), ("None", 0, 0), ("None", 2, 0), ("None", 10, 10)]


def test_overlapping_passages_and_all_lengths(spark, docs):
    """Items of every length up to 14 words, which repeat themselves and overlap in the documents."""
    rng = random.Random(8)
    say = lambda n: " ".join(rng.choice("ab") for _ in range(n))
    items = [(n, say(n)) for n in range(5, 15)] + [(100 + n, say(n)) for n in range(8, 15)]
    texts = [say(rng.randint(3, 80)) for _ in range(40)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for r in contamination(docs(texts), bench).collect():
        assert (r.n_words, r.n_hit, sorted(r.item_ids)) == plain_hits(texts[r.doc_id], items)
