"""Merchant concentration: does a handful of restaurant chains carry an arm?

Merchants are heavily skewed (a few chains take a large share of orders), so
orders are first counted per (customer, merchant) with map-side partial
aggregation, joined to the audience weights, and only then grouped by
(arm, merchant).  The arm totals are a separate aggregate with one row per
arm label, joined back instead of a window over all merchants of an arm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.scalars import money
from cohortkit.plans.audience import ARM, KEY, audience_weights

MERCHANT = "merchant_id"
AMOUNT = "order_total_amount"


def merchant_concentration(orders: DataFrame, consumers: DataFrame,
                           assignments: DataFrame) -> DataFrame:
    """Per (arm, merchant): joined orders, exact spend, and their shares of
    the arm's joined orders and spend.  Rows with a null arm or merchant are
    left out of both the cells and the arm totals."""
    per_pair = (orders.where(F.col(KEY).isNotNull() & F.col(MERCHANT).isNotNull())
                .groupBy(KEY, MERCHANT)
                .agg(F.count(F.lit(1)).alias("_rows"), F.sum(money(AMOUNT)).alias("_spend")))
    weights = audience_weights(consumers, assignments).where(F.col(ARM).isNotNull())
    cells = (per_pair.join(weights, KEY)
             .groupBy(ARM, MERCHANT)
             .agg(F.sum(F.col("_rows") * F.col("weight")).alias("orders"),
                  F.sum(F.col("_spend") * F.col("weight").cast("decimal(10,0)")).alias("_spend")))
    totals = cells.groupBy(ARM).agg(F.sum("orders").alias("_arm_orders"),
                                    F.sum("_spend").alias("_arm_spend"))
    spend = F.coalesce(F.col("_spend"), F.lit(0).cast("decimal(38,6)"))
    return (cells.join(totals, ARM)
            .select(ARM, MERCHANT, "orders",
                    spend.cast("double").alias("spend"),
                    F.try_divide(F.col("orders").cast("double"),
                                 F.col("_arm_orders").cast("double")).alias("order_share"),
                    F.try_divide(spend.cast("double"),
                                 F.col("_arm_spend").cast("double")).alias("spend_share")))
