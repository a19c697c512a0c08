"""Cohorts: who ordered in the start month, and what they did next.

The default cohort is the December customers followed into January
(``start=12``, then the month after it); both months are parameters.  Cohort membership
is either a flag computed by a window over each customer's customer-months,
or a one-column table on the right of semi and anti joins for order-level
rows; never a collected id list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.scalars import utc_period_month
from cohortkit.plans.audience import ARM, KEY
from cohortkit.plans.metrics import MONTH


def cohort_ids(rows: DataFrame, start: int = 12) -> DataFrame:
    """Distinct customer ids with a row in month ``start``."""
    return rows.where(F.col(MONTH) == F.lit(start)).select(KEY).distinct()


def with_cohort_flag(cm: DataFrame, start: int = 12, name: str = "in_cohort",
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Mark the customer-months of customers with a row in month ``start``
    (within the same ``by`` segment, if given).

    A window over each customer's customer-months (a dozen rows per arm at
    most, whatever the customer's order volume) replaces a second scan and a
    semi join.
    """
    has_start = F.max(F.when(F.col(MONTH) == F.lit(start), F.lit(True)).otherwise(F.lit(False)))
    return cm.withColumn(name, has_start.over(Window.partitionBy(KEY, *by)))


def cohort_rows(cm: DataFrame, start: int = 12, inside: bool = True,
                by: tuple[str, ...] = ()) -> DataFrame:
    """The customer-months of the cohort (or, with ``inside=False``, of
    everyone else): together the two split ``cm``."""
    flagged = with_cohort_flag(cm, start, "_in_cohort", by)
    cond = F.col("_in_cohort") if inside else ~F.col("_in_cohort")
    return flagged.where(cond).drop("_in_cohort")


def in_cohort(rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rows of customers in ``cohort`` (semi join: a row is never repeated)."""
    return rows.join(cohort, KEY, "left_semi")


def _month_after(start: int, next_: int | None) -> int:
    """``next_``, or the month after ``start`` when it is not given."""
    if start == next_:
        raise ValueError("the start and next months must differ")
    return next_ if next_ is not None else start % 12 + 1


def presence_flags(table: DataFrame, start: int = 12, next_: int | None = None) -> DataFrame:
    """Per (customer, arm) with a non-null arm: 1 if it has a row in the start
    month, 1 if it has one in the next month, else 0.  Rows of other months
    or with a null month still make the pair exist (giving 0 and 0)."""
    next_ = _month_after(start, next_)
    m = F.col(MONTH)
    return (table.where(F.col(ARM).isNotNull())
            .groupBy(KEY, ARM)
            .agg(F.max(F.when(m == F.lit(start), 1).otherwise(0)).cast("int").alias("in_start"),
                 F.max(F.when(m == F.lit(next_), 1).otherwise(0)).cast("int").alias("in_next")))


def migration_matrix(table: DataFrame, start: int = 12, next_: int | None = None) -> DataFrame:
    """Customers per arm in each presence cell: (1,1) retained, (1,0) lapsed,
    (0,1) new and (0,0) seen only in other months.  Empty cells are absent;
    a customer listed in both arms counts in each."""
    flags = presence_flags(table, start, next_)
    return (flags.groupBy("in_start", "in_next", ARM)
            .agg(F.count(F.lit(1)).alias("customers")))


def pivot_month_orders(cm: DataFrame, start: int = 12, next_: int | None = None) -> DataFrame:
    """Per cohort (customer, arm) with a customer-month in the start or next
    month: ``start_orders`` and ``next_orders``, 0 for a missing month.

    Long to wide with the two month values given explicitly; a repeated
    (customer, arm, month) cell is an error.
    """
    next_ = _month_after(start, next_)
    m = F.col(MONTH)
    two = cohort_rows(cm.where(m.isin(start, next_)), start)
    wide = two.groupBy(KEY, ARM).agg(
        F.sum(F.when(m == F.lit(start), F.col("month_orders"))).alias("_s"),
        F.sum(F.when(m == F.lit(next_), F.col("month_orders"))).alias("_n"),
        F.count(F.when(m == F.lit(start), 1)).alias("_cs"),
        F.count(F.when(m == F.lit(next_), 1)).alias("_cn"))
    dup = (F.col("_cs") > 1) | (F.col("_cn") > 1)
    checked = F.when(dup, F.raise_error(F.lit("repeated customer-month cell"))).otherwise(F.lit(0))
    return wide.select(
        KEY, ARM,
        (F.coalesce(F.col("_s"), F.lit(0)) + checked).cast("bigint").alias("start_orders"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("next_orders"))


def cohort_frequency(cm: DataFrame, start: int = 12, next_: int | None = None) -> DataFrame:
    """Cohort customers per arm and pair of order counts (next, start)."""
    return (pivot_month_orders(cm, start, next_)
            .groupBy(ARM, "next_orders", "start_orders")
            .agg(F.count(F.lit(1)).alias("customers"))
            .select(ARM, "next_orders", "start_orders", "customers"))


def retention_by_signup_month(table: DataFrame, consumer_arms: DataFrame,
                              start: int = 12, next_: int | None = None) -> DataFrame:
    """Per (sign-up month, arm): consumers, those who ordered in the start
    month, those of them who came back in the next month, and the rate.

    ``consumer_arms`` holds the audience rows with a consumer side
    (customer_id, is_target, created_at); the sign-up month is the UTC month
    of ``created_at`` (first day, year included; null when unknown).  A
    consumer listed with two sign-up times counts in both months.
    """
    next_ = _month_after(start, next_)
    signups = (consumer_arms.where(F.col(ARM).isNotNull())
               .select(KEY, ARM, utc_period_month("created_at").alias("signup_month"))
               .distinct())
    flags = presence_flags(table, start, next_)
    joined = signups.join(flags, [KEY, ARM], "left")
    came = F.col("in_start") == F.lit(1)
    stayed = came & (F.col("in_next") == F.lit(1))
    return (joined.groupBy("signup_month", ARM)
            .agg(F.count_distinct(KEY).alias("consumers"),
                 F.count_distinct(F.when(came, F.col(KEY))).alias("start_customers"),
                 F.count_distinct(F.when(stayed, F.col(KEY))).alias("retained"))
            .withColumn("retention_rate",
                        F.try_divide(F.col("retained").cast("double"),
                                     F.col("start_customers").cast("double"))))
