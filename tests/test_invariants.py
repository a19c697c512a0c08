"""Invariants over the regular and the irregular tables: splits that must be
exact, row counts that must be preserved, and results that must not depend on
how the data is partitioned."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortkit.jobs import analysis
from cohortkit.plans import cohorts as C
from cohortkit.plans import metrics as M
from cohortkit.plans.audience import join_orders
from cohortkit.sources.tables import ORDER_FIELDS, read_table


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_known_and_unknown_split_the_orders(spark, root):
    everything = _bag(read_table(spark, root, "delivery_orders", ORDER_FIELDS))
    known = _bag(analysis.orders_known_customers(spark, root))
    unknown = _bag(analysis.orders_unknown_customers(spark, root))
    assert known + unknown == everything


def test_cohort_and_newcomers_split_the_joined_orders(spark, root):
    cohort = _bag(analysis.cohort_orders(spark, root))
    newcomers = _bag(analysis.newcomer_orders(spark, root))
    joined = join_orders(*analysis._inputs(spark, root))
    assert sum(cohort.values()) + sum(newcomers.values()) == joined.count()
    assert not set(r[0] for r in cohort) & set(r[0] for r in newcomers)


def test_enrichment_keeps_every_joined_row(spark, root):
    inputs = analysis._inputs(spark, root)
    assert M.enrich_orders(*inputs).count() == join_orders(*inputs).count()
    table = M.customer_month_table(*inputs)
    keyed = table.where(F.col("is_target").isNotNull() & F.col("order_created_month").isNotNull())
    assert keyed.agg(F.sum("month_orders")).first()[0] == join_orders(*inputs).where(
        F.col("is_target").isNotNull() & F.try_to_timestamp("order_created_at").isNotNull()).count()


def test_migration_covers_customers_with_an_arm(spark, root):
    table = M.customer_month_table(*analysis._inputs(spark, root))
    total = C.migration_matrix(table).groupBy("is_target").agg(F.sum("customers").alias("n"))
    expected = (table.where(F.col("is_target").isNotNull()).groupBy("is_target")
                .agg(F.count_distinct("customer_id").alias("n")))
    assert _bag(total) == _bag(expected)


def test_cohort_stats_and_newcomer_stats_split_the_groups(spark, root):
    cm = M.customer_months(*analysis._inputs(spark, root))
    inside = C.cohort_rows(cm).count()
    outside = C.cohort_rows(cm, inside=False).count()
    assert inside + outside == cm.count()


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((_bag(analysis.experiment_readout(spark, root)),
                            _bag(analysis.customer_month_metrics(spark, root)),
                            _bag(analysis.boxplot_stats(spark, root))))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            keys = analysis.enrich_orders(spark, root).select("order_key", "order_created_month")
            results.append((_bag(analysis.customer_month_metrics(spark, root)), _bag(keys)))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_audience_weights_equal_the_joined_product(spark, root):
    from cohortkit.plans.audience import audience_weights, consumer_arms

    consumers = read_table(spark, root, "consumers", ["customer_id", "active", "created_at"])
    assignments = read_table(spark, root, "assignments", ["customer_id", "is_target"])
    product = consumer_arms(consumers, assignments)
    for by in (("is_target",), ("is_target", "active")):
        expected = product.groupBy("customer_id", *by).agg(F.count(F.lit(1)).alias("weight"))
        got = audience_weights(consumers, assignments, by=by)
        assert _bag(got.select("customer_id", *by, "weight")) == _bag(expected)
