"""Key checks and join summaries over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import quality as Q
from cohortkit.operators import joins as J
from cohortkit.plans.audience import CONSUMER_COLUMNS
from cohortkit.plans.etl import ORDER_KEY
from cohortkit.sources.tables import read_table

ASSIGNMENT_KEYS = ["customer_id", "is_target"]


def _assignments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "assignments", ASSIGNMENT_KEYS)


def key_check_report(spark: SparkSession, root: str) -> DataFrame:
    """NOT NULL and UNIQUE verdicts for the keys the ingest checks."""
    consumers = read_table(spark, root, "consumers")
    assignments = _assignments(spark, root)
    orders = read_table(spark, root, "delivery_orders",
                        ["customer_id", "merchant_id", "order_id", "order_created_at"])
    known = orders.join(consumers.select("customer_id"), "customer_id", "left_semi")
    feed = read_table(spark, root, "order_feed", ["file_name", "line_no"])
    checks = [
        Q.check_key(consumers, ["customer_id", "active", "created_at"], "consumers"),
        Q.check_key(assignments, ["customer_id", "is_target"], "assignments"),
        Q.check_key(assignments, ["customer_id"], "assignments"),
        Q.check_key(known, ["customer_id", "merchant_id", "order_id", "order_created_at"],
                    "delivery_orders"),
        Q.check_key(orders, ["order_id"], "delivery_orders"),
        Q.check_key(feed, ["file_name", "line_no"], "order_feed"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select(*Q.CHECK_COLUMNS)


def key_check_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every row that keeps the keys of consumers, assignments or known
    consumers' orders from being complete and unique, with the reason."""
    consumers = read_table(spark, root, "consumers", CONSUMER_COLUMNS)
    orders = read_table(spark, root, "delivery_orders", ORDER_KEY)
    known = orders.join(consumers.select("customer_id"), "customer_id", "left_semi")
    parts = [Q.failing_rows(table, cols).select(F.lit(name).alias("table_name"), "problem", *cols)
             for name, table, cols in (("consumers", consumers, CONSUMER_COLUMNS),
                                       ("assignments", _assignments(spark, root), ASSIGNMENT_KEYS),
                                       ("delivery_orders", known, ORDER_KEY))]
    every = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return every.select("table_name", "problem", "customer_id", "is_target", "active", "created_at", "merchant_id",
                        "order_id", "order_created_at")


def null_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Assignment rows whose id or arm label is missing."""
    return Q.null_key_rows(_assignments(spark, root), ASSIGNMENT_KEYS)


def null_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per key column of the assignments."""
    return Q.null_counts(_assignments(spark, root), ASSIGNMENT_KEYS)


def duplicate_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every assignment row whose customer id occurs more than once."""
    return Q.duplicate_key_rows(_assignments(spark, root), ["customer_id"])


def join_orders_consumers_left(spark: SparkSession, root: str) -> DataFrame:
    """Orders left-joined to consumers on customer id, clashing names suffixed."""
    orders = read_table(spark, root, "delivery_orders",
                        ["order_id", "customer_id", "customer_name", "order_total_amount"])
    consumers = read_table(spark, root, "consumers", ["customer_id", "customer_name", "active"])
    return J.join_with_suffixes(orders, consumers, ["customer_id"], "left")


def join_group_count(spark: SparkSession, root: str) -> DataFrame:
    """Assignments joined to consumers, rows per arm, numbered by arm."""
    consumers = read_table(spark, root, "consumers", ["customer_id"])
    return J.join_group_count(_assignments(spark, root), consumers, ["customer_id"], "is_target",
                            how="inner").select("is_target", "count", "position")


def join_group_count_ranked(spark: SparkSession, root: str,
                            keep_null_group: bool = False) -> DataFrame:
    """Consumers left-joined to assignments, rows per arm, largest first."""
    consumers = read_table(spark, root, "consumers", ["customer_id"])
    return J.join_group_count(consumers, _assignments(spark, root), ["customer_id"], "is_target",
                            how="left", keep_null_group=keep_null_group,
                            rank_by_count=True).select("is_target", "count", "position")
