"""Fill-in-the-middle examples against a plain cut with a regular expression; texts are made up for the test."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from cohortkit.llm.infilling import BLOCK, BlockTree, fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(text, name):
    """The same by its definition."""
    units = UNIT.findall(text)
    n = len(units)
    h = [int(sha256(f"42:{name}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", text, None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_every_cut_of_a_long_text():
    rng = np.random.default_rng(1)
    text = "".join(rng.choice(list("aé漢😀 \n\t \x1c"), 5 * BLOCK))
    for text in (text, text + "  ", "x" * 3 * BLOCK + " y", " " * 2 * BLOCK, "é"):
        units = UNIT.findall(text)
        tree = BlockTree(text.encode())
        assert tree.units == len(units)
        for k in {0, 1, len(units) // 2, len(units) - 1, len(units), *rng.integers(0, len(units) + 1, 200).tolist()}:
            before = "".join(units[:k])
            assert tree.after(k) == (len(before.encode()), len(before))


def test_rows(spark, docs):
    rng = np.random.default_rng(2)
    texts = [None, "", " ", "one", "with <P> inside", "ends with <", "S> starts so", " two  words \n"] + [
        "".join(rng.choice(list("abé \n<>SPM"), rng.integers(1, 60))) for _ in range(300)]
    made = fill_in_middle(docs(texts)).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len({r.form for r in made}) == 3
    for r in made:
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == plain(text, r.doc_id) and r.back == text


def test_odd_tables(spark, docs):
    same = spark.createDataFrame([(None, "a b c d")] * 2 + [(5, "a b c d")] * 2, "doc_id long, text string")
    found = [tuple(r)[1:] for r in fill_in_middle(same).orderBy("doc_id").collect()]
    assert found[0] == found[1] and found[2] == found[3] == plain("a b c d", 5)
    assert fill_in_middle(docs([])).collect() == []
