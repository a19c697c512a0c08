"""A 14-order hand-checkable case with known answers for every derived value.

All ids, times and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import cohorts as C
from cohortkit.plans import experiment as X
from cohortkit.plans import metrics as M
from cohortkit.plans.audience import build_audience, join_orders

CONSUMERS = [(c, c != "c", dt.datetime(2018, 1, 1)) for c in "abcdefg"]
ASSIGNMENTS = [("a", "target"), ("b", "target"), ("f", "target"), (None, "target"),
               ("c", "control"), ("d", "control"), ("g", "control"), ("z", "control")]
ORDERS = [
    ("1", "a", "2018-12-01T23:00:00.000Z", 10.0),
    ("2", "a", "2018-12-02T01:00:00.000Z", 30.0),
    ("3", "a", "2019-01-05T12:00:00.000Z", 50.0),
    ("4", "b", "2018-12-10T10:00:00.000Z", 20.0),
    ("5", "b", "2019-01-10T10:00:00.000Z", 30.0),
    ("6", "b", "2019-01-10T10:00:00.000Z", 40.0),
    ("7", "c", "2018-12-15T08:00:00.000Z", 0.0),
    ("8", "c", "2019-01-15T07:59:59.000Z", 20.0),
    ("9", "d", "2018-12-20T20:00:00.000Z", 15.0),
    ("10", "d", "2019-01-20T20:00:00.000Z", 40.0),
    ("11", "e", "2018-12-25T12:00:00.000Z", 25.0),
    ("12", "f", "2019-01-03T09:00:00.000Z", 60.0),
    ("13", "g", "2018-12-31T23:59:59.000Z", 35.0),
    ("14", "x", "2019-01-04T10:00:00.000Z", 99.0),
]


@pytest.fixture(scope="module")
def inputs(spark):
    consumers = spark.createDataFrame(CONSUMERS, "customer_id string, active boolean, created_at timestamp")
    assignments = spark.createDataFrame(ASSIGNMENTS, "customer_id string, is_target string")
    orders = spark.createDataFrame(
        [(o, c, f"m{o}", t, a) for o, c, t, a in ORDERS],
        "order_id string, customer_id string, merchant_id string, order_created_at string, "
        "order_total_amount double")
    return orders, consumers, assignments


def test_counts(inputs):
    orders, consumers, assignments = inputs
    assert build_audience(consumers, assignments).count() == 8
    assert join_orders(orders, consumers, assignments).count() == 13
    table = M.customer_month_table(orders, consumers, assignments)
    assert table.count() == 11
    assert table.where(F.col("is_target").isNotNull()).count() == 10


def test_day_gaps(inputs):
    orders, consumers, assignments = inputs
    rows = M.enrich_orders(orders, consumers, assignments).select("order_total_amount", "diff_days").collect()
    got = Counter((r.order_total_amount, r.diff_days) for r in rows)
    assert got == Counter([(10.0, None), (30.0, 0), (50.0, 34), (20.0, None), (30.0, 31),
                           (40.0, 0), (0.0, None), (20.0, 30), (15.0, None), (40.0, 31),
                           (25.0, None), (60.0, None), (35.0, None)])


def test_monthly_mix(inputs):
    mix = {(r.order_created_month, r.is_target, r.active): r.share_pct
           for r in M.monthly_mix(*inputs).collect()}
    assert mix == {(12, "control", False): 16.67, (12, "control", True): 33.33,
                   (12, "target", True): 50.0, (1, "control", False): 16.67,
                   (1, "control", True): 16.67, (1, "target", True): 66.67}


def test_migration_and_frequency(inputs):
    table = M.customer_month_table(*inputs)
    matrix = {(r.in_start, r.in_next, r.is_target): r.customers
              for r in C.migration_matrix(table).collect()}
    assert matrix == {(0, 1, "target"): 1, (1, 0, "control"): 1, (1, 1, "control"): 2,
                      (1, 1, "target"): 2}
    cm = M.customer_months(*inputs)
    freq = {(r.is_target, r.next_orders, r.start_orders): r.customers
            for r in C.cohort_frequency(cm).collect()}
    assert freq == {("control", 0, 1): 1, ("control", 1, 1): 2, ("target", 1, 2): 1,
                    ("target", 2, 1): 1}


def test_readout(inputs):
    cm = M.customer_months(*inputs)
    row = {r.metric: r for r in X.readout(X.test_population(cm)).collect()}["month_amount"]
    assert row.status == "ok"
    assert row.mean_control == pytest.approx(30.0) and row.mean_target == pytest.approx(60.0)
    assert row.lift == pytest.approx(1.0)
    assert row.t == pytest.approx(2.121320, abs=1e-6)
    assert row.df == pytest.approx(2.0)
    t = row.t
    assert row.p_value == pytest.approx(0.5 - t / (2 * (2 + t * t) ** 0.5), abs=1e-9)
    assert row.significant is False


def test_zero_ticket(inputs):
    cm = M.customer_months(*inputs)
    assert [r.customer_id for r in cm.where(F.col("avg_ticket") == 0).select("customer_id")
            .distinct().collect()] == ["c"]


def test_missing_arm_and_zero_control(spark):
    cm = spark.createDataFrame(
        [("a", "target", 12, 1, 5.0, 5.0), ("a", "target", 1, 1, 5.0, 5.0),
         ("b", "target", 12, 1, 3.0, 3.0), ("b", "target", 1, 1, 7.0, 7.0)],
        "customer_id string, is_target string, order_created_month int, month_orders bigint, "
        "month_amount double, avg_ticket double")
    row = X.readout(X.test_population(cm)).where("metric = 'month_amount'").first()
    assert row.status == "missing_arm" and row.lift is None and row.p_value is None
    zero = cm.union(spark.createDataFrame(
        [("c", "control", 12, 1, 0.0, 0.0), ("c", "control", 1, 1, 0.0, 0.0)], cm.schema))
    row = X.lift(X.test_population(zero), "month_amount").first()
    assert row.status == "ok" and row.mean_control == 0.0 and row.lift is None


def test_swapping_arms_mirrors_p(inputs):
    cm = M.customer_months(*inputs)
    swapped = cm.withColumn("is_target", F.when(F.col("is_target") == "target", "control")
                            .otherwise("target"))
    p = X.welch_test(X.test_population(cm), "month_amount").first().p_value
    q = X.welch_test(X.test_population(swapped), "month_amount").first().p_value
    assert p + q == pytest.approx(1.0, abs=1e-9)


def test_repeated_cell_is_an_error(spark):
    cm = spark.createDataFrame(
        [("a", "target", 12, 1), ("a", "target", 12, 2), ("a", "target", 1, 1)],
        "customer_id string, is_target string, order_created_month int, month_orders bigint")
    with pytest.raises(Exception, match="repeated customer-month"):
        C.pivot_month_orders(cm).collect()


def test_equal_months_rejected(inputs):
    with pytest.raises(ValueError):
        C.migration_matrix(M.customer_month_table(*inputs), 12, 12)
