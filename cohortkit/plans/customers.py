"""What each customer is like over time: life-cycle by calendar month, and scores for campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.scalars import elapsed_days, money, parse_utc_timestamp, utc_period_month
from cohortkit.operators.stats import values_at_ranks
from cohortkit.plans.audience import ARM, KEY, assigned
from cohortkit.plans.metrics import AMOUNT, TIME_TEXT

TOP_SCORE = 5
# The values to score by, each with the sign that makes greater better.
MEASURES = {"recency": ("recency_days", -1), "frequency": ("orders", 1), "spend": ("spend", 1)}


def lifecycle(orders: DataFrame, consumers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per calendar month and arm: the active customers, by whether they are
    new, retained from the month before or reactivated, and how many stay for
    the next month.

    Customers with several arm labels count in each.  In the latest month of
    all nobody can be known to stay, so these columns are null.
    """
    months = (orders.select(KEY, utc_period_month(parse_utc_timestamp(TIME_TEXT)).alias("month"))
              .where(F.col(KEY).isNotNull() & F.col("month").isNotNull()).distinct()
              .join(consumers.select(KEY), KEY, "left_semi"))
    own = Window.partitionBy(KEY).orderBy("month")  # a row for each month
    before, after = F.lag("month").over(own), F.lead("month").over(own)
    flagged = months.select(
        KEY, "month", before.isNull().alias("_new"),
        F.coalesce(before == F.add_months("month", -1), F.lit(False)).alias("_retained"),
        F.coalesce(after == F.add_months("month", 1), F.lit(False)).alias("_stayed"))
    arms = assigned(assignments).where(F.col(ARM).isNotNull()).distinct()
    counts = (flagged.join(arms, KEY, "left").groupBy("month", ARM)
              .agg(F.count(F.lit(1)).alias("active"), F.count_if("_new").alias("new_customers"),
                   F.count_if("_retained").alias("retained"), F.count_if("_stayed").alias("stayed")))
    # A few rows a month; customers without an arm only tell which month is the latest.
    known = F.col("month") < F.max("month").over(Window.partitionBy())
    return (counts.withColumn("stayed", F.when(known, F.col("stayed"))).where(F.col(ARM).isNotNull())
            .select("month", ARM, "active", "new_customers", "retained",
                    (F.col("active") - F.col("new_customers") - F.col("retained")).alias("reactivated"), "stayed",
                    (F.col("stayed") / F.col("active")).alias("stay_rate")))


def customer_activity(orders: DataFrame, consumers: DataFrame) -> DataFrame:
    """Per registered customer with orders at a readable time: whole days from
    the last one to the latest of all orders, their number, and the spend."""
    own = (orders.select(KEY, parse_utc_timestamp(TIME_TEXT).alias("time"), AMOUNT)
           .where(F.col(KEY).isNotNull() & F.col("time").isNotNull())
           .groupBy(KEY).agg(F.max("time").alias("last"), F.count(F.lit(1)).alias("orders"), F.sum(money(AMOUNT)).alias("spend"))
           .join(consumers.select(KEY), KEY, "left_semi"))
    latest = own.agg(F.max("last").alias("latest")).withColumn("_one", F.lit(1))  # one row
    return own.withColumn("_one", F.lit(1)).join(F.broadcast(latest), "_one").select(
        KEY, elapsed_days("last", "latest").alias("recency_days"), "orders",
        F.coalesce(F.round("spend", 2).cast("double"), F.lit(0.0)).alias("spend"))


def activity_scores(activity: DataFrame) -> DataFrame:
    """Add a score from 1 to 5 for recency, frequency and spend to each row.

    A score is one more than the fifths of all customers who are strictly
    worse, so equal values score alike and 5 is best.  Four cutoffs per
    measure decide it: the values of the customers at the ends of the first
    four fifths, from the worst up.  ``activity`` is read more than once.
    """
    long = activity.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), (F.col(column) * F.lit(sign)).cast("double").alias("value"))
        for name, (column, sign) in MEASURES.items()])))
    steps = range(1, TOP_SCORE)
    # The k-th score needs at least k/5 of all n to be worse, so the value must exceed that at rank ceil(k*n/5) - 1.
    ranks = {str(k): (lambda n, k=k: F.floor((n * k + TOP_SCORE - 1) / TOP_SCORE).cast("bigint") - 1) for k in steps}
    cutoffs = {r["measure"]: [r[str(k)] for k in steps]  # three rows
               for r in values_at_ranks(long, ["measure"], "value", ranks).collect()}

    def score(name: str):
        column, sign = MEASURES[name]
        value = (F.col(column) * F.lit(sign)).cast("double")
        return sum(((value > F.lit(c)).cast("int") for c in cutoffs.get(name, [])), F.lit(1)).alias(f"{name}_score")

    return activity.select("*", *map(score, MEASURES))
