"""Jobs that judge the experiment over everyone assigned, check the assignment
itself, and follow customers over time.

They take a session and the folder of the stored tables, like the jobs of
:mod:`cohortkit.jobs.analysis`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.config import run_dir
from cohortkit.plans import assigned as A
from cohortkit.plans import customers as CU
from cohortkit.plans.audience import ARM, KEY
from cohortkit.sources.tables import read_table, write_parquet

ORDER_COLUMNS = [KEY, "order_created_at", "order_total_amount"]


def _consumers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "consumers", [KEY])


def _assignments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "assignments", [KEY, ARM])


def _orders(spark: SparkSession, root: str, *more: str) -> DataFrame:
    return read_table(spark, root, "delivery_orders", [*ORDER_COLUMNS, *more])


def _population(spark: SparkSession, root: str) -> DataFrame:
    return A.one_arm_customers(_consumers(spark, root), _assignments(spark, root))


def experiment_itt_readout(spark: SparkSession, root: str) -> DataFrame:
    """Did the target arm do better over everyone assigned?  Ordering rate,
    orders, spend and ticket, each with an interval for the difference."""
    return A.itt_readout(A.customer_totals(_population(spark, root), _orders(spark, root)))


def experiment_rank_test(spark: SparkSession, root: str) -> DataFrame:
    """Do target customers usually order and spend more, or do a few heavy
    buyers make the difference?  A rank test over everyone assigned."""
    return A.rank_test(A.customer_totals(_population(spark, root), _orders(spark, root)))


def experiment_daily_curve(spark: SparkSession, root: str) -> DataFrame:
    """How the result builds up day by day: customers won, spend per assigned
    customer, and the lift so far."""
    return A.daily_curve(_population(spark, root), _orders(spark, root))


def experiment_validity_report(spark: SparkSession, root: str) -> DataFrame:
    """Can the experiment be trusted?  Customers in both arms, lost or unknown
    ids, unassigned consumers, and a test of the split."""
    return A.validity_report(_consumers(spark, root), _assignments(spark, root))


def january_lift_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Does the January spend gap between the arms of the December customers
    come from more orders, more dishes per order, or dearer dishes?"""
    return A.lift_drivers(_population(spark, root), _orders(spark, root, "items"))


def reorder_curve(spark: SparkSession, root: str) -> DataFrame:
    """How soon do customers order again?  Share of each arm back within so
    many days of the first order."""
    return A.reorder_curve(_population(spark, root), _orders(spark, root, "order_id"))


def customer_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month and arm: new, retained and reactivated customers,
    and those who stay for the following month."""
    return CU.lifecycle(_orders(spark, root), _consumers(spark, root), _assignments(spark, root))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores from 1 to 5 for recency, frequency and spend of every ordering
    customer, to choose whom a campaign should address."""
    activity = write_parquet(CU.customer_activity(_orders(spark, root), _consumers(spark, root)),
                             f"{run_dir(spark, 'customer_rfm_scores')}/activity")
    return CU.activity_scores(activity)
