"""Global positions, exact samples and the previous-time
operator, each checked against a brute-force computation in Python.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from cohortkit.operators.ordering import first_rows, previous_time, sample_exact, with_position


def _events(n: int = 400, seed: int = 7):
    rng = random.Random(seed)
    base = dt.datetime(2019, 1, 1)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randrange(20)}"
        t = None if rng.random() < 0.08 else base + dt.timedelta(minutes=rng.randrange(5000))
        rows.append((key, f"o{rng.randrange(150):03d}", rng.choice(["control", "target", None]),
                     rng.choice([1.0, 2.0, None]), t))
    rows += rows[:30]  # exact repeats
    return rows


def _brute_prev(rows, null_times):
    def sort_key(r):
        return (r[4] is None, r[4] or dt.datetime.min, *[(v is None, v if v is not None else "")
                                                        for v in (r[1], r[2], r[3])])
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    out = Counter()
    for group in by_key.values():
        group.sort(key=sort_key)
        latest = None
        for i, r in enumerate(group):
            if r[4] is None and null_times == "last_non_null":
                prev = latest
            else:
                prev = group[i - 1][4] if i > 0 else None
            if r[4] is not None:
                latest = r[4]
            out[(*r, prev)] += 1
    return out


def _check_prev(spark, null_times, rows):
    df = spark.createDataFrame(rows, "k string, id string, arm string, amount double, t timestamp")
    got = previous_time(df, "k", "t", ["id", "arm", "amount"], out="prev",
                        null_times=null_times)
    got = Counter(tuple(r) for r in got.select("k", "id", "arm", "amount", "t", "prev").collect())
    assert got == _brute_prev(rows, null_times)


def test_previous_time(spark):
    _check_prev(spark, "preceding", _events())


def test_previous_time_last_non_null(spark):
    _check_prev(spark, "last_non_null", _events())


def test_previous_time_after_a_burst(spark):
    hour = dt.datetime(2019, 1, 1, 12)
    rows = [("k", f"o{i}", None, 1.0, hour + dt.timedelta(seconds=i // 2)) for i in range(500)]
    rows.append(("k", "late", None, 1.0, hour + dt.timedelta(days=365)))
    _check_prev(spark, "preceding", rows)


def test_position_is_a_total_order(spark):
    rows = [(f"c{i % 13}", i % 7, None if i % 11 == 0 else i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "a string, b int, c int").repartition(5)
    got = with_position(df, [F.col("a").desc(), F.col("c").asc_nulls_last(), F.col("b")])
    got = sorted(got.collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, 301))
    expected = sorted(rows, key=lambda r: r[1])
    expected.sort(key=lambda r: (r[2] is None, r[2] or 0))
    expected.sort(key=lambda r: r[0], reverse=True)
    assert [(r.a, r.b, r.c) for r in got] == expected


def test_exact_sample(spark):
    rows = [(i % 40, f"v{i % 9}") for i in range(500)] + [(999, "hot")] * 300
    df = spark.createDataFrame(rows, "a int, b string").repartition(6)
    first = Counter(tuple(r) for r in sample_exact(df, 120, seed=42).collect())
    again = Counter(tuple(r) for r in sample_exact(df.repartition(3), 120, seed=42).collect())
    assert sum(first.values()) == 120
    assert first == again
    population = Counter(rows)
    assert all(population[k] >= v for k, v in first.items())
    assert sum(Counter(tuple(r) for r in sample_exact(df, 10_000).collect()).values()) == 800
    other = Counter(tuple(r) for r in sample_exact(df, 120, seed=7).collect())
    assert other != first


def test_first_rows(spark):
    rows = [(f"f{i % 4}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "f string, n int").repartition(7)
    got = [tuple(r) for r in first_rows(df, [F.col("f"), F.col("n")], 60).collect()]
    assert sorted(got) == sorted(rows)[:60]
    assert first_rows(df, [F.col("f")], 1_000).count() == 200


def test_exact_sample_of_copies_only(spark):
    df = spark.createDataFrame([(1, "same")] * 500 + [(2, "other")] * 3, "a int, b string")
    got = Counter(tuple(r) for r in sample_exact(df, 50).collect())
    assert sum(got.values()) == 50 and set(got) <= {(1, "same"), (2, "other")}


def test_join_orders_with_frequent_customers(spark):
    from cohortkit.plans.audience import join_orders

    # Made-up ids: "h" and "u" order most, "u" is not in the register, "c0" is listed twice there.
    orders = spark.createDataFrame(
        [(f"o{i}", ["h", "u", "h", "u", f"c{i % 4}"][i % 5], "m", "2019-01-01T00:00:00.000Z", float(i))
         for i in range(200)] + [("x", None, "m", None, 1.0)],
        "order_id string, customer_id string, merchant_id string, order_created_at string, "
        "order_total_amount double")
    consumers = spark.createDataFrame(
        [("h", True, None), ("c0", True, None), ("c0", False, None), ("c1", None, None),
         ("c2", True, None)], "customer_id string, active boolean, created_at timestamp")
    assignments = spark.createDataFrame(
        [("h", "target"), ("h", "control"), ("u", "target"), ("c0", "control"), (None, "target")],
        "customer_id string, is_target string")
    found = Counter(r.customer_id for r in join_orders(orders, consumers, assignments).collect())
    assert found == {"h": 80 * 2, "c0": 10 * 2, "c1": 10, "c2": 10}
