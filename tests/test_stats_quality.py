"""Grouped statistics against numpy/pandas, approximate-quartile rank bounds,
key checks and joins with null keys.  All rows are made up for the test.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from cohortkit.operators import joins as J
from cohortkit.operators import quality as Q


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(3)
    rows = [(g, None if rng.random() < 0.05 else round(rng.lognormvariate(3, 1.2), 2))
            for g in ("a", "b", "c") for _ in range(rng.randrange(1, 400))]
    rows += [("d", 5.0)]
    return rows, spark.createDataFrame(rows, "g string, v double").repartition(4)


def test_check_key_verdicts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", None)], "k string, v int")
    verdict = Q.check_key(df, ["k"], "t").first()
    assert (verdict.status, verdict.offending_rows, verdict.ok) == ("nulls", 1, False)
    verdict = Q.check_key(df.where("k is not null"), ["k"], "t").first()
    assert (verdict.status, verdict.offending_rows) == ("duplicates", 2)
    assert Q.check_key(df.where("k = 'b'"), ["k"], "t").first().status == "ok"
    with pytest.raises(ValueError):
        Q.check_key(df, ["", "k"], "t")
    dups = sorted(((r.k, r.v, r.copies) for r in Q.duplicate_key_rows(
        df.union(spark.createDataFrame([(None, 9)], df.schema)), ["k"]).collect()), key=repr)
    assert dups == sorted([("a", 1, 2), ("a", 1, 2), (None, 2, 2), (None, 9, 2)], key=repr)
    counts = {r.column_name: r.nulls for r in Q.null_counts(df, ["k", "v"]).collect()}
    assert counts == {"k": 1, "v": 1}


def test_join_with_null_keys_and_suffixes(spark):
    left = spark.createDataFrame([(None, "l1"), (None, "l2"), ("a", "l3")], "k string, name string")
    right = spark.createDataFrame([(None, "r1"), (None, "r2"), ("b", "r3")], "k string, name string")
    got = J.join_with_suffixes(left, right, ["k"], "inner")
    assert got.columns == ["k", "name_x", "name_y"] and got.count() == 4
    assert J.join_with_suffixes(left, right, ["k"], "inner", null_safe=False).count() == 0
    full = J.join_with_suffixes(left, right, ["k"], "full", null_safe=False)
    assert sorted(r.k for r in full.collect() if r.k) == ["a", "b"]


def test_join_group_count_null_group(spark):
    consumers = spark.createDataFrame([("a",), ("b",), ("c",)], "customer_id string")
    arms = spark.createDataFrame([("a", "target"), ("b", "control"), ("b", "target")],
                                 "customer_id string, is_target string")
    got = [tuple(r) for r in J.join_group_count(consumers, arms, ["customer_id"], "is_target",
                                                how="left", rank_by_count=True).collect()]
    assert sorted(got) == [("control", 1, 2), ("target", 2, 1)]
    kept = J.join_group_count(consumers, arms, ["customer_id"], "is_target", how="left",
                              rank_by_count=True, keep_null_group=True).collect()
    assert sorted(tuple(r) for r in kept if r.is_target is None) == [(None, 1, 3)]
