"""Per-customer order metrics: the customer-month table, enrichment, gaps, mix.

The metrics are sums and counts over a customer's joined orders in a month,
so they are computed from a pre-aggregate of the *orders* per
(customer, month), joined to the audience weights (audience rows per
customer and arm).  A customer who holds a large share of all orders then
contributes one row per month to the join instead of all of its orders, and
the map-side partial aggregation collapses it before the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.scalars import (
    elapsed_days, money, order_key, parse_utc_timestamp, percent, utc_month,
)
from cohortkit.operators.ordering import previous_time
from cohortkit.plans.audience import ARM, KEY, audience_weights, consumer_arms

MONTH = "order_created_month"
TIME_TEXT = "order_created_at"
AMOUNT = "order_total_amount"

CUSTOMER_MONTH_COLUMNS = [KEY, ARM, MONTH, "month_orders", "lifetime_orders",
                          "month_amount", "avg_ticket"]


def order_month_totals(orders: DataFrame, month_of=utc_month,
                       by: tuple[str, ...] = ()) -> DataFrame:
    """Orders per (customer, month, ``by``...): rows, exact amount sum and
    amount count.

    ``month_of`` maps the parsed order time to the period key; by default the
    month of year.  Orders whose time is null or unreadable form the null
    month.  ``by`` adds segment columns of the orders (such as the platform).
    Orders without a customer id are left out.
    """
    ts = parse_utc_timestamp(TIME_TEXT)
    return (orders.where(F.col(KEY).isNotNull())
            .select(KEY, month_of(ts).alias(MONTH), F.col(AMOUNT), *by)
            .groupBy(KEY, MONTH, *by)
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.sum(money(AMOUNT)).alias("_amount_sum"),
                 F.count(money(AMOUNT)).alias("_amount_n")))


def customer_month_table(orders: DataFrame, consumers: DataFrame, assignments: DataFrame,
                         with_lifetime: bool = True, month_of=utc_month,
                         by: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct (customer_id, is_target, month) of the joined orders.

    Null arms and null months are kept as their own rows.  When both are set:
    ``month_orders`` counts joined rows, ``month_amount`` sums the non-null
    amounts (0 when there are none) and ``avg_ticket`` is their mean (null
    when there are none); otherwise the three are null.
    ``lifetime_orders`` counts the joined rows with a time for the customer
    and arm (null for a null arm).  Repeated rows count each time.  ``by``
    splits every row further by segment columns of the orders.
    """
    weights = audience_weights(consumers, assignments)
    t = order_month_totals(orders, month_of, by).join(weights, KEY)
    keyed = F.col(ARM).isNotNull() & F.col(MONTH).isNotNull()
    rows = F.col("_rows") * F.col("weight")
    amount = F.col("_amount_sum") * F.col("weight").cast("decimal(10,0)")
    amount_n = F.col("_amount_n") * F.col("weight")
    out = t.select(
        KEY, ARM, MONTH, *by,
        F.when(keyed, rows).alias("month_orders"),
        F.when(keyed, F.coalesce(amount.cast("double"), F.lit(0.0))).alias("month_amount"),
        F.when(keyed, F.try_divide(amount.cast("double"), amount_n.cast("double"))).alias("avg_ticket"),
        F.when(F.col(MONTH).isNotNull(), rows).alias("_timed_rows"))
    if not with_lifetime:
        return out.drop("_timed_rows")
    lifetime = F.sum("_timed_rows").over(Window.partitionBy(KEY, ARM, *by))
    return (out.withColumn("lifetime_orders",
                           F.when(F.col(ARM).isNotNull(), F.coalesce(lifetime, F.lit(0).cast("bigint"))))
            .select(*CUSTOMER_MONTH_COLUMNS[:3], *by, *CUSTOMER_MONTH_COLUMNS[3:]))


def customer_months(orders: DataFrame, consumers: DataFrame, assignments: DataFrame,
                    month_of=utc_month, by: tuple[str, ...] = ()) -> DataFrame:
    """Customer-months with both arm and month set: the analysis grain."""
    return (customer_month_table(orders, consumers, assignments, with_lifetime=False,
                                 month_of=month_of, by=by)
            .where(F.col(ARM).isNotNull() & F.col(MONTH).isNotNull()))


def monthly_mix(orders: DataFrame, consumers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Joined orders per (month, arm, active) cell and its share of the month.

    Cells with any null key are left out everywhere.  ``share_pct`` is the
    percentage of the month's orders, rounded half-to-even to 2 places.
    """
    weights = audience_weights(consumers, assignments, by=(ARM, "active"))
    cells = (order_month_totals(orders).join(weights, KEY)
             .where(F.col(MONTH).isNotNull() & F.col(ARM).isNotNull() & F.col("active").isNotNull())
             .groupBy(MONTH, ARM, "active")
             .agg(F.sum(F.col("_rows") * F.col("weight")).alias("count")))
    # One row per (month, arm label, status): a handful of rows per month.
    total = F.sum("count").over(Window.partitionBy(MONTH))
    return (cells.withColumn("total_month", total)
            .withColumn("share_pct", percent("count", "total_month")))


def enrich_orders(orders: DataFrame, consumers: DataFrame, assignments: DataFrame,
                  metrics: DataFrame | None = None, stage_path: str | None = None) -> DataFrame:
    """Every joined order with eight derived columns, ``order_id`` dropped.

    Adds the month, the order key, the customer-month's spend, ticket and
    order count, the customer-and-arm lifetime count, and the previous order
    time with the whole days since it.  The previous order is taken across
    all of the customer's rows (every arm), ordered by time, order id, arm
    and amount, nulls last (then merchant, status and sign-up time, so that
    ties are broken the same way on every run).

    The month metrics come from ``metrics`` (the customer-month table; built
    from the inputs when not given).  They are attached to the audience, which
    has a few rows for each customer, so the order rows are joined once.  With
    ``stage_path`` the joined rows are stored there once before the
    previous-order step, which reads them several times.
    """
    if metrics is None:
        metrics = customer_month_table(orders, consumers, assignments)
    months = metrics.select(
        F.col(KEY).alias("_k"), F.col(ARM).alias("_a"), F.col(MONTH).alias("_month"),
        "month_amount", "avg_ticket", "month_orders", "lifetime_orders")
    audience = (consumer_arms(consumers, assignments)
                .join(months, (F.col(KEY) == F.col("_k")) & F.col(ARM).eqNullSafe(F.col("_a")))
                .drop(KEY, "_a"))
    timed = (orders.where(F.col(KEY).isNotNull()).withColumn(TIME_TEXT, parse_utc_timestamp(TIME_TEXT))
             .withColumn(MONTH, utc_month(TIME_TEXT)))
    with_metrics = timed.join(audience, (F.col(KEY) == F.col("_k")) & F.col(MONTH).eqNullSafe(F.col("_month"))
                              ).drop("_k", "_month")
    if stage_path is not None:
        with_metrics.write.mode("overwrite").parquet(stage_path)
        with_metrics = with_metrics.sparkSession.read.parquet(stage_path)
    # Rows that tie on time, order id, arm and amount (a consumer listed twice)
    # are ordered further by merchant, status and sign-up time, so the result
    # is the same on every run.
    with_prev = previous_time(with_metrics, KEY, TIME_TEXT,
                              ["order_id", ARM, AMOUNT, "merchant_id", "active", "created_at"],
                              out="prev_order_time", null_times="preceding")
    return with_prev.select(
        KEY, ARM, "active", "created_at", "merchant_id", TIME_TEXT, AMOUNT, MONTH,
        order_key(KEY, TIME_TEXT).alias("order_key"),
        "month_amount", "avg_ticket", "month_orders", "lifetime_orders", "prev_order_time",
        elapsed_days("prev_order_time", TIME_TEXT).alias("diff_days"))


def order_gaps(known_orders: DataFrame, stage_path: str | None = None) -> DataFrame:
    """Each order with the customer's previous order time and the whole days
    since it.  Rows are ordered by time (nulls last) then order id; a row
    with no time gets the customer's latest earlier time and no gap.

    With ``stage_path`` the three input columns are stored there once, since
    the previous-order step reads its input several times.
    """
    timed = known_orders.select(KEY, "order_id", parse_utc_timestamp(TIME_TEXT).alias(TIME_TEXT))
    if stage_path is not None:
        timed.write.mode("overwrite").parquet(stage_path)
        timed = timed.sparkSession.read.parquet(stage_path)
    with_prev = previous_time(timed, KEY, TIME_TEXT, ["order_id"], out="prev_order_time",
                              null_times="last_non_null")
    return with_prev.select(KEY, "order_id", TIME_TEXT, "prev_order_time",
                            elapsed_days("prev_order_time", TIME_TEXT).alias("diff_days"))
