"""The experiment audience and the arm-labelled orders.

Audience: assignment rows with a customer id, full-outer-joined to the
consumer register on the exact id.  Every matching pair is a row, so a
customer listed twice on either side appears once per pair.

Joined orders: every order of a registered consumer, once per audience row of
that consumer (so repeated register or assignment rows repeat the order).
The arm is the assignment label, null for consumers without an assignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "customer_id"
ARM = "is_target"
CONSUMER_COLUMNS = [KEY, "active", "created_at"]
AUDIENCE_COLUMNS = [KEY, ARM, "active", "created_at"]


def assigned(assignments: DataFrame) -> DataFrame:
    """Assignment rows with a customer id (rows lost in export are dropped)."""
    return assignments.where(F.col(KEY).isNotNull()).select(KEY, ARM)


def build_audience(consumers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Full outer join of assigned customers and consumers on ``customer_id``."""
    return (assigned(assignments)
            .join(consumers.select(*CONSUMER_COLUMNS), KEY, "full")
            .select(*AUDIENCE_COLUMNS))


def consumer_arms(consumers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Audience rows that have a consumer side: consumers left-joined to arms.

    These are the only audience rows an order can join to, since an order
    must name a registered consumer.
    """
    return (consumers.select(*CONSUMER_COLUMNS)
            .join(assigned(assignments), KEY, "left")
            .select(*AUDIENCE_COLUMNS))


def join_orders(orders: DataFrame, consumers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Arm-labelled orders at row grain.

    One customer may hold a large share of all orders, but each has only a few
    audience rows.  All customers take the same join, which adaptive execution
    broadcasts when the measured audience is small, and otherwise cuts where a
    customer's orders fill a partition.
    """
    return orders.where(F.col(KEY).isNotNull()).join(consumer_arms(consumers, assignments), KEY)


def audience_weights(consumers: DataFrame, assignments: DataFrame,
                     by: tuple[str, ...] = (ARM,)) -> DataFrame:
    """How many audience rows each (customer, ``by``...) combination has.

    Joining order aggregates to these weights gives exactly what joining
    every order row to the audience and aggregating would give, without
    moving the order rows: a customer's sum over joined orders is the
    customer's own sum times the weight.

    Each side is counted before the join: a customer with ``n`` register rows
    and ``m`` assignment rows of an arm has weight ``n * m`` for that arm
    (``n`` when unassigned), so repeated rows on both sides never form their
    product.  ``by`` may name the arm and consumer columns such as ``active``.
    """
    consumer_by = [c for c in by if c != ARM]
    register = (consumers.select(KEY, *consumer_by)
                .groupBy(KEY, *consumer_by).agg(F.count(F.lit(1)).alias("_n")))
    arms = assigned(assignments).groupBy(KEY, ARM).agg(F.count(F.lit(1)).alias("_m"))
    pairs = register.join(arms, KEY, "left").select(
        KEY, *consumer_by, ARM, (F.col("_n") * F.coalesce(F.col("_m"), F.lit(1))).alias("weight"))
    if ARM in by:
        return pairs.select(KEY, *by, "weight")
    return pairs.groupBy(KEY, *by).agg(F.sum("weight").alias("weight"))
