"""Checks on the physical plans: the analysis stays in the JVM, scans read
only the columns a job needs, and filters reach the Parquet reader."""

from __future__ import annotations

import contextlib
import io

import pytest

from cohortkit.jobs import analysis


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

ANALYSIS_JOBS = ["ab_welch_spend", "ab_lift_frequency", "cohort_january_metrics", "arm_balance",
                 "migration_matrix", "presence_flags", "pivot_month_orders", "monthly_mix",
                 "zero_ticket_customers", "spend_stats_approx", "merchant_concentration",
                 "ab_readout_by_platform", "retention_by_signup_month", "orders_known_customers"]


@pytest.mark.parametrize("name", ANALYSIS_JOBS)
def test_no_python_in_analysis_plans(spark, sf001, name):
    plan = _plan(getattr(analysis, name)(spark, sf001))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_orders_scan_reads_only_what_it_needs(spark, sf001):
    plan = _plan(analysis.ab_welch_spend(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    orders = [s for s in schemas if "order_total_amount" in s]
    assert orders and all("items" not in s and "cpf" not in s and "merchant_id" not in s
                          for s in orders)


def test_welch_plan_scans_the_orders_once(spark, sf001):
    plan = _plan(analysis.ab_welch_spend(spark, sf001))
    scans = [line for line in plan.splitlines()
             if line.startswith("Location") and "delivery_orders.parquet" in line]
    assert len(scans) == 1


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(analysis.orders_known_customers(spark, sf001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("IsNotNull(customer_id)" in line for line in pushed)
