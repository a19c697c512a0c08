"""The experiment over everyone assigned to an arm, whether they ordered or not.

Customers who never ordered count as zeros here, so the comparison does not
depend on who came back.  The population are the registered customers with
exactly one arm label.  Orders are added up per customer before they are
joined, so a customer with very many of them is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.scalars import elapsed_days, money, next_month, parse_utc_timestamp, utc_date, utc_month
from cohortkit.functions.stats import normal_upper_tail
from cohortkit.operators.ordering import with_running_total
from cohortkit.plans.audience import ARM, KEY, assigned
from cohortkit.plans.experiment import CONTROL, TARGET
from cohortkit.plans.metrics import AMOUNT, TIME_TEXT

ARMS = {"control": CONTROL, "target": TARGET}


def one_arm_customers(consumers: DataFrame, assignments: DataFrame) -> DataFrame:
    """(customer_id, is_target) of registered customers whose only label is one of the two arms."""
    labels = (assigned(assignments).where(F.col(ARM).isNotNull())
              .groupBy(KEY).agg(F.min(ARM).alias(ARM), F.max(ARM).alias("_other")))
    return (labels.where((F.col(ARM) == F.col("_other")) & F.col(ARM).isin(*ARMS.values()))
            .select(KEY, ARM).join(consumers.select(KEY), KEY, "left_semi"))


def customer_totals(population: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer of ``population`` with its ``orders``, ``priced`` orders
    (those with an amount) and exact ``spend``; zeros without orders."""
    totals = (orders.where(F.col(KEY).isNotNull()).groupBy(KEY)
              .agg(F.count(F.lit(1)).alias("orders"), F.count(money(AMOUNT)).alias("priced"),
                   F.sum(money(AMOUNT)).alias("spend")))
    return population.join(totals, KEY, "left").select(
        KEY, ARM, *[F.coalesce(c, F.lit(0)).cast(kind).alias(c)
                    for c, kind in (("orders", "bigint"), ("priced", "bigint"), ("spend", "decimal(38,6)"))])


def itt_readout(totals: DataFrame, z: float = 1.96) -> DataFrame:
    """Per metric the arms' means, their difference and lift, and an interval
    of ``z`` standard errors around the difference.

    Metrics are the share of customers who ``ordered``, ``orders`` and
    ``spend`` per customer, and the ``ticket``, which is all spend over all
    priced orders.  The ticket is a ratio of two sums that vary together; its
    variance is that of ``spend - ticket * priced`` per mean priced order,
    worked out from the variances and the covariance of the two.  What lacks
    data is null.
    """
    totals = totals.withColumn("ordered", (F.col("orders") > 0).cast("int"))
    sums = []
    for arm, label in ARMS.items():
        def own(c: str, label: str = label) -> Column:
            return F.when(F.col(ARM) == F.lit(label), F.col(c))

        sums += [F.count(own(KEY)).alias(f"n_{arm}"),
                 F.covar_samp(own("spend").cast("double"), own("priced").cast("double")).alias(f"both_{arm}")]
        for c in ("ordered", "orders", "priced", "spend"):
            sums += [F.sum(own(c)).cast("double").alias(f"{c}_{arm}"),
                     F.var_samp(own(c).cast("double")).alias(f"{c}_var_{arm}")]

    def measured(metric: str) -> Column:
        found = [F.lit(metric).alias("metric")]
        for arm in ARMS:
            def total(name: str, arm: str = arm) -> Column:
                return F.col(f"{name}_{arm}")

            n = total("n")
            if metric == "ticket":
                mean = F.try_divide(total("spend"), total("priced"))
                per_customer = F.try_divide(total("priced"), n)
                spread = total("spend_var") - mean * (F.lit(2.0) * total("both") - mean * total("priced_var"))
                variance = F.try_divide(F.greatest(spread, spread * 0), per_customer * per_customer)
            else:
                mean, variance = F.try_divide(total(metric), n), total(f"{metric}_var")
            found += [n.alias(f"n_{arm}"), mean.alias(f"mean_{arm}"), F.try_divide(variance, n).alias(f"error_{arm}")]
        return F.struct(*found)

    per_metric = totals.agg(*sums).select(F.inline(F.array(*map(measured, ("ordered", "orders", "spend", "ticket")))))
    difference = F.col("mean_target") - F.col("mean_control")
    reach = F.lit(z) * F.sqrt(F.col("error_target") + F.col("error_control"))
    return per_metric.select(
        "metric", "n_control", "n_target", "mean_control", "mean_target", difference.alias("difference"),
        F.when(F.col("mean_control") > 0, difference / F.col("mean_control")).alias("lift"),
        (difference - reach).alias("ci_low"), (difference + reach).alias("ci_high"))


def rank_test(totals: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Mann-Whitney test that target customers order and spend more.

    ``win_share`` is the share of pairs of a target and a control customer in
    which the target's value is greater, ties counting half.  No pair is
    formed: customers are counted by value, and a running total over the
    sorted values tells how many control customers lie below each.  One
    customer's very high value weighs no more than any other.
    """
    by_value = (totals.select(ARM, F.inline(F.array(
        F.struct(F.lit("orders").alias("metric"), F.col("orders").cast("double").alias("value")),
        F.struct(F.lit("spend").alias("metric"), F.round("spend", 2).cast("double").alias("value")))))
        .groupBy("metric", "value")
        .agg(*[F.count_if(F.col(ARM) == F.lit(label)).alias(arm) for arm, label in ARMS.items()]))
    ordered = with_running_total(by_value, [F.col("metric").asc(), F.col("value").asc()], "control", "_up_to")
    # Exact sums: products of counts outgrow a double's digits.
    c, t = (F.col(arm).cast("decimal(19,0)") for arm in ARMS)
    m = c + t
    below = F.col("_up_to").cast("decimal(19,0)") * 2 - c
    sums = ordered.groupBy("metric").agg(
        F.sum("control").alias("n_control"), F.sum("target").alias("n_target"),
        F.min(F.col("_up_to") - F.col("control")).cast("decimal(19,0)").alias("_before"),
        F.sum((t * below).cast("decimal(38,0)")).alias("_wins"),
        F.sum(m.cast("double") * (m * m - 1).cast("double")).alias("_ties"),
        F.count(F.lit(1)).alias("_values"))
    names = totals.sparkSession.createDataFrame([("orders",), ("spend",)], "metric string")
    found = names.join(sums, "metric", "left").select(
        "metric", *[F.coalesce(f"n_{arm}", F.lit(0)).cast("bigint").alias(f"n_{arm}") for arm in ARMS],
        ((F.col("_wins") - F.col("_before") * 2 * F.col("n_target").cast("decimal(19,0)")).cast("double") / 2).alias("_u"),
        "_ties", "_values")
    c, t = (F.col(f"n_{arm}").cast("double") for arm in ARMS)
    n = c + t
    variance = c * t / 12 * (n + 1 - F.try_divide(F.col("_ties"), n * (n - 1)))
    z = F.when((c > 0) & (t > 0) & (F.col("_values") > 1), (F.col("_u") - c * t / 2) / F.sqrt(variance))
    return (found.select("metric", "n_control", "n_target", F.try_divide("_u", c * t).alias("win_share"), z.alias("z"))
            .withColumn("p_value", normal_upper_tail(F.col("z")))
            .withColumn("significant", F.col("p_value") < F.lit(alpha)))


def daily_curve(population: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day up to which orders are counted: customers won and spend per
    assigned customer in each arm, with the target's lift.

    A customer counts from the day of the first order on.  Every date between
    the first order and the last has a row.  Orders without a readable time
    are left out.
    """
    days = (orders.select(KEY, utc_date(parse_utc_timestamp(TIME_TEXT)).alias("day"), AMOUNT)
            .where(F.col(KEY).isNotNull() & F.col("day").isNotNull())
            .groupBy(KEY, "day").agg(F.sum(money(AMOUNT)).alias("spend")))
    # Each customer is new in one row: that of the first day, or the one without a day.
    first = F.row_number().over(Window.partitionBy(KEY).orderBy("day")) == 1
    sums = []
    for arm, label in ARMS.items():
        own = F.col(ARM) == F.lit(label)
        sums += [F.count_if(own & F.col("_first")).alias(f"new_{arm}"), F.sum(F.when(own, F.col("spend"))).alias(f"sum_{arm}")]
    per_day = population.join(days, KEY, "left").withColumn("_first", first).groupBy("day").agg(*sums)
    # From here on there is one row for each day with orders.
    everyone = Window.partitionBy()
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_day = per_day.select("day", *[c for arm in ARMS for c in (
        f"new_{arm}", f"sum_{arm}", F.sum(f"new_{arm}").over(everyone).alias(f"all_{arm}"))]).where("day IS NOT NULL")
    running = per_day.select(
        "day", F.lead("day").over(Window.orderBy("day")).alias("_next"),
        *[F.sum(f"new_{arm}").over(so_far).alias(f"customers_{arm}") for arm in ARMS],
        *[F.when(F.col(f"all_{arm}") > 0,
                 F.coalesce(F.sum(f"sum_{arm}").over(so_far), F.lit(0)).cast("double") / F.col(f"all_{arm}"))
          .alias(f"spend_{arm}") for arm in ARMS])
    until = F.coalesce(F.date_sub("_next", 1), F.col("day"))
    return running.select(
        F.explode(F.sequence("day", until)).alias("day"), "customers_control", "customers_target",
        "spend_control", "spend_target",
        F.when(F.col("spend_control") > 0, F.col("spend_target") / F.col("spend_control") - 1).alias("lift"))


def reorder_curve(population: DataFrame, orders: DataFrame) -> DataFrame:
    """Per arm and day after the first order: the share of customers back by
    then, by the product-limit estimate.

    Customers with one order are at risk until the data end, so those who
    started late do not count as lost.  An order sent repeatedly is one order,
    at its earliest time.
    """
    times = (orders.select(KEY, "order_id", parse_utc_timestamp(TIME_TEXT).alias("time"))
             .where(F.col(KEY).isNotNull() & F.col("time").isNotNull())
             .join(population, KEY).groupBy(KEY, ARM, "order_id").agg(F.min("time").alias("time")))
    rank = F.row_number().over(Window.partitionBy(KEY).orderBy("time", "order_id"))
    starts = (times.withColumn("_rank", rank).where("_rank <= 2")  # cut to two a customer before the shuffle
              .groupBy(KEY, ARM).agg(F.min("time").alias("first"),
                                     F.max(F.when(F.col("_rank") == 2, F.col("time"))).alias("second")))
    end = times.agg(F.max("time").alias("end")).withColumn("_one", F.lit(1))
    waits = starts.withColumn("_one", F.lit(1)).join(F.broadcast(end), "_one").select(
        ARM, elapsed_days("first", F.coalesce("second", "end")).alias("day"), F.col("second").isNotNull().alias("_back"))
    # One row for each arm and number of days.
    per_day = waits.groupBy(ARM, "day").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_back").alias("returned"))
    by_day = Window.partitionBy(ARM).orderBy("day")
    at_risk = F.sum("_n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    still_out = F.sum(F.log1p(-F.col("returned") / F.col("at_risk"))).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # After a day on which all at risk return nobody is left, so it is the last one.
    share = F.when(F.col("returned") == F.col("at_risk"), F.lit(1.0)).otherwise(-F.expm1("_still_out"))
    return (per_day.withColumn("at_risk", at_risk).where("returned > 0").withColumn("_still_out", still_out)
            .select(ARM, "day", "at_risk", "returned", share.alias("share_returned")))


def lift_drivers(population: DataFrame, orders: DataFrame, start: int = 12) -> DataFrame:
    """Where the arms' gap in spend comes from, in the month after ``start``,
    among the customers who ordered in ``start``.

    Spend per customer is orders per customer times units per order times
    amount per unit.  Each driver's ``ratio`` of target to control has a
    ``share`` in the logarithm of the spend ratio, and the shares add up to 1.
    Only orders with an amount and with units count.  Quantities are added up
    within each order's list of dishes, which is not taken apart.
    """
    month = utc_month(parse_utc_timestamp(TIME_TEXT))
    units = F.aggregate("items.quantity", F.lit(0.0), lambda total, q: total + F.coalesce(q, F.lit(0.0)))
    counted = (F.col("_month") == next_month(F.lit(start))) & F.col(AMOUNT).isNotNull() & (F.col("_units") > 0)
    per_customer = (orders.where(F.col(KEY).isNotNull())
                    .select(KEY, AMOUNT, month.alias("_month"), units.alias("_units"))
                    .groupBy(KEY).agg(
                        F.max(F.col("_month") == F.lit(start)).alias("_started"),
                        F.count_if(counted).alias("orders"),
                        F.sum(F.when(counted, F.col("_units"))).alias("units"),
                        F.sum(F.when(counted, money(AMOUNT))).alias("amount"))
                    .where("_started AND orders > 0"))
    sums = []
    for arm, label in ARMS.items():
        own = F.col(ARM) == F.lit(label)
        sums += [F.count_if(own).cast("double").alias(f"customers_{arm}")]
        sums += [F.sum(F.when(own, F.col(c))).cast("double").alias(f"{c}_{arm}") for c in ("orders", "units", "amount")]
    drivers = {"orders_per_customer": ("orders", "customers"), "units_per_order": ("units", "orders"),
               "amount_per_unit": ("amount", "units"), "spend_per_customer": ("amount", "customers")}

    def value(driver: str, arm: str) -> Column:
        part, whole = drivers[driver]
        return F.try_divide(f"{part}_{arm}", f"{whole}_{arm}")

    def ratio(driver: str) -> Column:
        return F.when(value(driver, "control") > 0, value(driver, "target") / value(driver, "control"))

    return per_customer.join(population, KEY).agg(*sums).select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("driver"), value(d, "control").alias("control"), value(d, "target").alias("target"),
                 ratio(d).alias("ratio"), F.try_divide(F.ln(ratio(d)), F.ln(ratio("spend_per_customer"))).alias("share"))
        for d in drivers])))


def validity_report(consumers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Checks of the assignment, one row each: how many of how many are
    affected.

    They are customers in both arms (``both_arms``), labelled ones who are
    not registered (``unknown_customer``), registered ones without a label
    (``unassigned``), assignment rows without an id (``lost_id``), and the gap
    between the arms' sizes (``uneven_split``) with its two-sided p-value
    under an equal split.  Repeated rows change only ``lost_id``.
    """
    labels = (assignments.groupBy(KEY).agg(
        F.min(ARM).alias("_label"), F.max(ARM).alias("_other"), F.count(F.lit(1)).alias("_rows"),
        F.lit(True).alias("_given")))
    registered = consumers.select(F.col(KEY).alias("_id")).where("_id IS NOT NULL").distinct()
    # One row for each customer of either table, and one for all lost ids.
    both = labels.join(registered, F.col(KEY) == F.col("_id"), "full")
    known, labelled = F.col("_id").isNotNull(), F.col(KEY).isNotNull() & F.col("_label").isNotNull()
    several = labelled & (F.col("_label") != F.col("_other"))
    only = known & labelled & ~several
    lost = F.col("_given") & F.col(KEY).isNull()
    counts = both.agg(
        F.count_if(several).alias("both"), F.count_if(labelled).alias("labelled"),
        F.count_if(labelled & ~known).alias("unknown"), F.count_if(known & ~labelled).alias("unassigned"),
        F.count_if(known).alias("known"), F.coalesce(F.sum(F.when(lost, F.col("_rows"))), F.lit(0)).alias("lost"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("given"),
        *[F.count_if(only & (F.col("_label") == F.lit(label))).alias(arm) for arm, label in ARMS.items()])
    gap, size = F.abs(F.col("target") - F.col("control")), F.col("target") + F.col("control")
    checks = {"both_arms": (F.col("both"), F.col("labelled")), "unknown_customer": (F.col("unknown"), F.col("labelled")),
              "unassigned": (F.col("unassigned"), F.col("known")), "lost_id": (F.col("lost"), F.col("given")),
              "uneven_split": (gap, size)}
    p = F.when(size > 0, F.lit(2.0) * normal_upper_tail(F.try_divide(gap.cast("double"), F.sqrt(size.cast("double")))))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), affected.cast("bigint").alias("affected"), total.cast("bigint").alias("total"),
                 F.try_divide(affected.cast("double"), total.cast("double")).alias("share"),
                 (p if name == "uneven_split" else F.lit(None).cast("double")).alias("p_value"))
        for name, (affected, total) in checks.items()])))
