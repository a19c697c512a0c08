"""A/B readout: arm sizes per month, lift and the one-sided Welch test.

The test population defaults to the start-month cohort's customer-months in
the *next* month.  That conditions on an outcome: cohort customers who did not
come back are absent, not zero, which is how the readout is defined.  Every
statistic is one distributed aggregate (counts, exact sums, sample variances
per arm) followed by scalar column expressions on a one-row result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.scalars import money
from cohortkit.functions.stats import welch_columns
from cohortkit.plans.audience import ARM, KEY
from cohortkit.plans.cohorts import cohort_rows
from cohortkit.plans.metrics import MONTH

CONTROL = "control"
TARGET = "target"
METRICS = ("month_amount", "month_orders")

READOUT_COLUMNS = ["metric", "status", "n_control", "n_target", "mean_control", "mean_target",
                   "lift", "t", "df", "p_value", "significant"]


def test_population(cm: DataFrame, start: int = 12, next_: int = 1,
                    control: str = CONTROL, target: str = TARGET,
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Next-month customer-months, in either arm, of start-month customers
    (start-month customers of the same ``by`` segment, if given)."""
    rows = cohort_rows(cm.where(F.col(MONTH).isin(start, next_)), start, by=by)
    return rows.where((F.col(MONTH) == F.lit(next_)) & F.col(ARM).isin(control, target))


def _arm_moments(metric: str, arm_label: str, tag: str) -> dict[str, Column]:
    in_arm = F.col(ARM) == F.lit(arm_label)
    x = F.when(in_arm, F.col(metric))
    return {
        f"rows_{tag}": F.count(F.when(in_arm, F.lit(1))),
        f"n_{tag}": F.count(x),
        f"mean_{tag}": F.sum(money(x)).cast("double") / F.count(x),
        f"var_{tag}": F.var_samp(x),
    }


def arm_moments(population: DataFrame, metrics: tuple[str, ...] = METRICS,
                control: str = CONTROL, target: str = TARGET,
                by: tuple[str, ...] = ()) -> DataFrame:
    """One row per metric (and ``by`` segment) with per-arm rows, n, exact
    mean and sample variance.

    A single aggregate computes every metric at once; each partition
    contributes a partial aggregate, so nothing is gathered in one task.
    """
    aggs = []
    for m in metrics:
        parts = {**_arm_moments(m, control, "c"), **_arm_moments(m, target, "t")}
        aggs += [c.alias(f"{m}__{name}") for name, c in parts.items()]
    wide = population.groupBy(*by).agg(*aggs)
    fields = ["rows_c", "n_c", "mean_c", "var_c", "rows_t", "n_t", "mean_t", "var_t"]
    per_metric = F.array(*[
        F.struct(F.lit(m).alias("metric"), *[F.col(f"{m}__{f}").alias(f) for f in fields])
        for m in metrics])
    return wide.select(*by, F.inline(per_metric))


def _lift(mean_t: Column, mean_c: Column) -> Column:
    return F.when(mean_c > 0, mean_t / mean_c - F.lit(1.0))


def readout(population: DataFrame, metrics: tuple[str, ...] = METRICS, alpha: float = 0.05,
            control: str = CONTROL, target: str = TARGET,
            by: tuple[str, ...] = ()) -> DataFrame:
    """Per metric: status, arm sizes and means, lift, Welch t, df and p-value.

    ``status`` is ``missing_arm`` (statistics null) when an arm has no rows,
    else ``ok``.  lift = mean_target / mean_control - 1, null unless the
    control mean is positive.  t, df, p and the verdict are null when an arm
    has fewer than two values or both variances are zero.
    """
    mom = arm_moments(population, metrics, control, target, by)
    ok = (F.col("rows_c") > 0) & (F.col("rows_t") > 0)
    w = welch_columns(F.col("n_t"), F.col("mean_t"), F.col("var_t"),
                      F.col("n_c"), F.col("mean_c"), F.col("var_c"), alpha)
    return mom.select(
        *by, "metric",
        F.when(ok, F.lit("ok")).otherwise(F.lit("missing_arm")).alias("status"),
        F.col("n_c").alias("n_control"), F.col("n_t").alias("n_target"),
        F.when(ok, F.col("mean_c")).alias("mean_control"),
        F.when(ok, F.col("mean_t")).alias("mean_target"),
        F.when(ok, _lift(F.col("mean_t"), F.col("mean_c"))).alias("lift"),
        *[F.when(ok, w[k]).alias(k) for k in ("t", "df", "p_value", "significant")])


def lift(population: DataFrame, metric: str, **kw) -> DataFrame:
    """Arm means of one metric and the target's relative lift."""
    return readout(population, (metric,), **kw).select(
        "metric", "status", "mean_control", "mean_target", "lift")


def welch_test(population: DataFrame, metric: str, alpha: float = 0.05, **kw) -> DataFrame:
    """One-sided Welch t-test that the target mean exceeds the control mean."""
    mom = arm_moments(population, (metric,), **kw)
    w = welch_columns(F.col("n_t"), F.col("mean_t"), F.col("var_t"),
                      F.col("n_c"), F.col("mean_c"), F.col("var_c"), alpha)
    return mom.select("metric", F.col("n_c").alias("n_control"), F.col("n_t").alias("n_target"),
                      F.col("mean_c").alias("mean_control"), F.col("mean_t").alias("mean_target"),
                      *[w[k].alias(k) for k in ("t", "df", "p_value", "significant")])


def arm_balance(table: DataFrame, control: str = CONTROL, target: str = TARGET,
                period: str = MONTH) -> DataFrame:
    """Per non-null ``period`` value (the order month by default): distinct
    customers in each arm, their shares of the two arms together, the gap and
    the relative gap of the shares.  This is a description of the split; no
    test statistic is computed."""
    m = table.where(F.col(period).isNotNull()).select(KEY, ARM, period).distinct()
    counts = m.groupBy(period).agg(
        F.count(F.when(F.col(ARM) == F.lit(control), 1)).alias("control"),
        F.count(F.when(F.col(ARM) == F.lit(target), 1)).alias("target"))
    both = (F.col("control") + F.col("target")).cast("double")
    cs = F.try_divide(F.col("control").cast("double"), both)
    ts = F.try_divide(F.col("target").cast("double"), both)
    return counts.select(
        period, "control", "target", cs.alias("control_share"), ts.alias("target_share"),
        (F.col("target") - F.col("control")).alias("difference"),
        F.when(F.col("control") > 0, ts / cs - F.lit(1.0)).alias("relative_difference"))


def distinct_customers(table: DataFrame) -> DataFrame:
    """Distinct customers per (month, arm), both non-null."""
    return (table.where(F.col(MONTH).isNotNull() & F.col(ARM).isNotNull())
            .groupBy(MONTH, ARM).agg(F.count_distinct(KEY).alias("customers")))
