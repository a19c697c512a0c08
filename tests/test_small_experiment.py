"""Jobs over an experiment of four consumers, made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortkit.jobs import analysis


@pytest.fixture()
def root(spark, scratch_dir):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")

    # d has no arm; x is no consumer; one assignment has lost its id.
    save("consumers", [("a", "pt-br", dt.datetime(2018, 11, 5), True), ("b", " PT-BR", dt.datetime(2018, 11, 20), True),
                       ("c", "en", dt.datetime(2018, 12, 1), False), ("d", "en", dt.datetime(2018, 12, 2), True)],
         "customer_id string, language string, created_at timestamp, active boolean")
    save("assignments", [("a", "control"), ("b", "target"), ("c", "target"), ("x", "target"), (None, "control")],
         "customer_id string, is_target string")
    save("delivery_orders", [
        ("o1", "a", "m1", "2018-12-10T12:00:00.000Z", 10.0, "IOS"), ("o2", "a", "m2", "2019-01-05T12:00:00.000Z", 20.0, "IOS"),
        ("o3", "b", "m1", "2018-12-11T12:00:00.000Z", 30.0, "WEB"), ("o4", "c", "m1", "2018-12-12T12:00:00.000Z", 0.0, "IOS"),
        ("o5", "c", "m1", "2018-12-20T12:00:00.000Z", 0.0, "IOS"), ("o6", "d", "m1", "2018-12-13T12:00:00.000Z", 7.0, "IOS"),
        ("o7", None, "m1", "2018-12-13T12:00:00.000Z", 7.0, "IOS"), ("o8", "b", "m2", "2019-01-07T12:00:00.000Z", 40.0, "IOS")],
         "order_id string, customer_id string, merchant_id string, order_created_at string, "
         "order_total_amount double, origin_platform string")
    return scratch_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_arm_balance(spark, root):
    assert rows(analysis.arm_balance(spark, root)) == [
        (1, 1, 1, 0.5, 0.5, 0, 0.0),
        (12, 1, 2, pytest.approx(1 / 3), pytest.approx(2 / 3), 1, pytest.approx(1.0))]


def test_arm_balance_by_signup_month_and_language(spark, root):
    even, target_only = (1, 1, 0.5, 0.5, 0, 0.0), (0, 1, 0.0, 1.0, 1, None)
    assert rows(analysis.arm_balance_by_signup_month(spark, root)) == [
        (dt.date(2018, 11, 1), *even), (dt.date(2018, 12, 1), *target_only)]
    assert rows(analysis.arm_balance_by_language(spark, root)) == [("en", *target_only), ("pt-br", *even)]


def test_merchant_concentration(spark, root):
    assert rows(analysis.merchant_concentration(spark, root)) == [
        ("control", "m1", 1, 10.0, 0.5, pytest.approx(1 / 3)), ("control", "m2", 1, 20.0, 0.5, pytest.approx(2 / 3)),
        ("target", "m1", 3, 30.0, 0.75, pytest.approx(3 / 7)), ("target", "m2", 1, 40.0, 0.25, pytest.approx(4 / 7))]


def test_retention(spark, root):
    assert rows(analysis.retention_by_signup_month(spark, root)) == [
        (dt.date(2018, 11, 1), "control", 1, 1, 1, 1.0), (dt.date(2018, 11, 1), "target", 1, 1, 1, 1.0),
        (dt.date(2018, 12, 1), "target", 1, 1, 0, 0.0)]


def test_readout_by_platform(spark, root):
    """Only a ordered on one platform in both months."""
    found = {(r.origin_platform, r.metric): r for r in analysis.ab_readout_by_platform(spark, root).collect()}
    assert set(found) == {("IOS", "month_amount"), ("IOS", "month_orders")}
    for r in found.values():
        assert (r.status, r.n_control, r.n_target, r.lift, r.p_value) == ("missing_arm", 1, 0, None, None)


def test_audience_summary(spark, root):
    assert analysis.audience_summary(spark, root).first().asDict() == {
        "consumers": 4, "assignments": 5, "audience_rows": 5, "joined_orders": 7, "unassigned_orders": 1,
        "customer_months": 5, "customers": 3, "zero_ticket_customers": 1}
