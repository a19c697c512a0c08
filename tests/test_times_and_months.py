"""Order times, the month after the start month, missing amounts and CSV exports.

All rows are made up for the test.
"""

from __future__ import annotations

from cohortkit.functions.scalars import parse_utc_timestamp
from cohortkit.plans.cohorts import cohort_frequency
from cohortkit.plans.metrics import order_month_totals
from cohortkit.sources.tables import write_csv
from pyspark.sql import functions as F


def test_times_without_a_zone_are_utc(spark):
    texts = ["2018-12-31T23:30:00.000Z", "2018-12-31 23:30:00", "2018-12-31T23:30", "2018-12-31T20:30:00-03:00",
             "2018-12-31", "12:30", "soon", "", None]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
            F.unix_seconds(parse_utc_timestamp("t")).alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    late = 1546299000
    assert [r.s for r in rows] == [late, late, late, late, late - 84_600, None, None, None, None]


def test_november_is_followed_by_december(spark):
    months = spark.createDataFrame([("a", " target", 11, 2), ("a", " target", 12, 3), ("a", " target", 1, 9)],
                                   "customer_id string, is_target string, order_created_month int, month_orders bigint")
    assert [tuple(r) for r in cohort_frequency(months, start=11).collect()] == [(" target", 3, 2, 1)]
    assert [tuple(r) for r in cohort_frequency(months).collect()] == [(" target", 9, 3, 1)]


def test_amounts_that_are_no_number_do_not_count(spark):
    orders = spark.createDataFrame([("a", "2019-01-01T00:00:00Z", float("nan")), ("a", "2019-01-01T00:00:00Z", 2.0)],
                                   "customer_id string, order_created_at string, order_total_amount double")
    row = order_month_totals(orders).first()
    assert (row["_rows"], float(row["_amount_sum"]), row["_amount_n"]) == (2, 2.0, 1)


def test_csv_keeps_spaces(spark, tmp_path):
    path = write_csv(spark.createDataFrame([(" target", 1)], "arm string, n int").coalesce(1), str(tmp_path / "out"))
    assert [r.value for r in spark.read.text(path).collect()] == ["arm,n", " target,1"]
