"""Jobs over the landed tables: audience, customer-month metrics, cohorts and
the A/B readout.

Every job takes a session and the folder holding ``delivery_orders``,
``consumers`` and ``assignments`` as Parquet, and returns a DataFrame.  Jobs
that hand tables on write them below the folder ``out``, where they replace
those of an earlier run.  Without it they go to a new folder inside the shared
``spark.checkpoint.dir`` (see :mod:`cohortkit.config`).  Jobs continue from the
stored copy, which also cuts the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import output_dir, run_dir
from cohortkit.operators import stats as S
from cohortkit.operators.ordering import sample_exact, with_position
from cohortkit.plans import cohorts as C
from cohortkit.plans import experiment as X
from cohortkit.plans import merchants as MC
from cohortkit.plans import metrics as M
from cohortkit.plans.audience import (
    ARM, CONSUMER_COLUMNS, KEY, build_audience, consumer_arms, join_orders,
)
from cohortkit.functions.scalars import parse_utc_timestamp, utc_month, utc_period_month
from cohortkit.operators.quality import check_key, failing_rows
from cohortkit.sources.tables import ORDER_FIELDS, drop_fields, read_table, write_csv, write_parquet

AUDIENCE_ORDER_COLUMNS = [KEY, ARM, "active", "created_at", "order_id", "merchant_id", "order_created_at",
                          "order_total_amount"]
MONTH = M.MONTH
ORDERS = "delivery_orders"
PLATFORM = "origin_platform"


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ORDERS, ORDER_FIELDS)


def _consumers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "consumers", CONSUMER_COLUMNS)


def _assignments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "assignments", [KEY, ARM])


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _orders(spark, root), _consumers(spark, root), _assignments(spark, root)


def _table(spark: SparkSession, root: str) -> DataFrame:
    """The customer-month table, null arms and months included."""
    return M.customer_month_table(*_inputs(spark, root))


def _cm(spark: SparkSession, root: str) -> DataFrame:
    """Customer-months with arm and month set."""
    return M.customer_months(*_inputs(spark, root))


def known_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose customer id is in the consumer register (semi join: a
    consumer listed twice does not repeat the order)."""
    consumers = read_table(spark, root, "consumers", [KEY])
    return _orders(spark, root).join(consumers, KEY, "left_semi")


def orders_known_customers(spark: SparkSession, root: str) -> DataFrame:
    """Landed orders whose customer is in the consumer register."""
    return known_orders(spark, root).select(*ORDER_FIELDS)


def orders_unknown_customers(spark: SparkSession, root: str) -> DataFrame:
    """Landed orders whose customer is not in the register, null ids included
    (an anti join keeps a row whose key matches nothing, unlike NOT IN)."""
    consumers = read_table(spark, root, "consumers", [KEY])
    return _orders(spark, root).join(consumers, KEY, "left_anti").select(*ORDER_FIELDS)


def retention_by_signup_month(spark: SparkSession, root: str) -> DataFrame:
    """Per sign-up month and arm: consumers, December customers and how many
    of them came back in January."""
    orders, consumers, assignments = _inputs(spark, root)
    table = M.customer_month_table(orders, consumers, assignments, with_lifetime=False)
    return C.retention_by_signup_month(table, consumer_arms(consumers, assignments))


def arm_balance_by_signup_month(spark: SparkSession, root: str) -> DataFrame:
    """How the arms split the consumers of each sign-up month: a check that
    assignment did not depend on how long a customer had been signed up."""
    arms = consumer_arms(_consumers(spark, root), _assignments(spark, root))
    table = arms.select(KEY, ARM, utc_period_month("created_at").alias("signup_month"))
    return X.arm_balance(table, period="signup_month")


def arm_balance_by_language(spark: SparkSession, root: str) -> DataFrame:
    """How the arms split the consumers of each app language, with case and
    surrounding spaces folded (``PT-BR`` and ``pt-br`` are one language)."""
    consumers = read_table(spark, root, "consumers", [KEY, "language", "active", "created_at"])
    arms = consumer_arms(consumers.select(*CONSUMER_COLUMNS), _assignments(spark, root))
    languages = consumers.select(KEY, F.lower(F.trim("language")).alias("language")).distinct()
    table = arms.select(KEY, ARM).join(languages, KEY)
    return X.arm_balance(table, period="language")


def merchant_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Joined orders and spend per arm and merchant, with each merchant's
    share of its arm, to see whether a few chains drive an arm difference."""
    return MC.merchant_concentration(*_inputs(spark, root))


def ab_readout_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """The lift and Welch readout within each origin platform.

    Customer-months, the cohort and the test population are all taken within
    a platform: only that platform's orders count, and a customer belongs to
    a platform's cohort by ordering on that platform in the start month.
    """
    orders = read_table(spark, root, ORDERS, ORDER_FIELDS + [PLATFORM])
    by = (PLATFORM,)
    cm = M.customer_months(orders, _consumers(spark, root), _assignments(spark, root), by=by)
    return X.readout(X.test_population(cm, by=by), by=by).select(PLATFORM, *X.READOUT_COLUMNS)


# ---------------------------------------------------------------- readout


def experiment_readout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Did the start-month cohort's target arm spend and order more in the next
    month than control?  Lift and one-sided Welch test per metric.

    Stores the enriched orders, the customer-month table, the cohort ids and
    the cohort frequency CSV on the way, for the jobs and readers downstream.
    """
    orders, consumers, assignments = _inputs(spark, root)
    out = output_dir(spark, "experiment_readout", out)
    table = write_parquet(M.customer_month_table(orders, consumers, assignments),
                          f"{out}/customer_months")
    write_parquet(M.enrich_orders(orders, consumers, assignments, metrics=table,
                                  stage_path=f"{out}/joined_orders"),
                  f"{out}/enriched_orders")
    cm = table.where(F.col(ARM).isNotNull() & F.col(MONTH).isNotNull())
    write_parquet(C.cohort_ids(cm), f"{out}/cohort_ids")
    write_csv(C.cohort_frequency(cm), f"{out}/cohort_frequency_csv")
    return X.readout(X.test_population(cm)).select(*X.READOUT_COLUMNS)


def ab_lift_spend(spark: SparkSession, root: str) -> DataFrame:
    """Arm means of next-month spend in the cohort and the target's lift."""
    return X.lift(X.test_population(_cm(spark, root)), "month_amount")


def ab_lift_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Arm means of next-month order count in the cohort and the target's lift."""
    return X.lift(X.test_population(_cm(spark, root)), "month_orders")


def ab_welch_spend(spark: SparkSession, root: str) -> DataFrame:
    """One-sided Welch test: does target's next-month spend exceed control's?"""
    return X.welch_test(X.test_population(_cm(spark, root)), "month_amount")


def ab_welch_frequency(spark: SparkSession, root: str) -> DataFrame:
    """One-sided Welch test: does target's next-month order count exceed control's?"""
    return X.welch_test(X.test_population(_cm(spark, root)), "month_orders")


def cohort_january_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The test population: the cohort's next-month customer-months."""
    return X.test_population(_cm(spark, root)).select(
        KEY, ARM, "month_orders", "month_amount", "avg_ticket")


def arm_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per month: customers and share per arm, with absolute and relative gaps."""
    return X.arm_balance(_table(spark, root))


def distinct_customers_month_arm(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per month and arm."""
    return X.distinct_customers(_table(spark, root))


# ------------------------------------------------------- customer months


def customer_month_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The customer-month table, stored as Parquet."""
    out = output_dir(spark, "customer_month_metrics", out)
    return write_parquet(_table(spark, root), f"{out}/customer_months")


def enrich_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every joined order with month, key, month metrics and the day gap since
    the previous order; stored as Parquet together with the monthly mix."""
    orders, consumers, assignments = _inputs(spark, root)
    out = output_dir(spark, "enrich_orders", out)
    write_parquet(M.monthly_mix(orders, consumers, assignments), f"{out}/monthly_mix")
    enriched = M.enrich_orders(orders, consumers, assignments, stage_path=f"{out}/joined_orders")
    return write_parquet(enriched, f"{out}/enriched_orders")


def monthly_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each month's share of joined orders per arm and account status."""
    return M.monthly_mix(*_inputs(spark, root)).select(
        MONTH, ARM, "active", "count", "total_month", "share_pct")


def order_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each known order with the previous order's time and the whole days since."""
    out = run_dir(spark, "order_gaps")
    return M.order_gaps(known_orders(spark, root), stage_path=f"{out}/known_orders")


def sort_enriched_orders(spark: SparkSession, root: str) -> DataFrame:
    """Known orders by customer id descending, then time ascending (nulls
    last), then order id, with the 1-based position in that order."""
    rows = known_orders(spark, root).select(
        KEY, "order_id", parse_utc_timestamp("order_created_at").alias("order_created_at"))
    return with_position(rows, [F.col(KEY).desc_nulls_last(),
                                F.col("order_created_at").asc_nulls_last(),
                                F.col("order_id").asc_nulls_last()])


def zero_ticket_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with a month whose average ticket is exactly zero."""
    return _cm(spark, root).where(F.col("avg_ticket") == F.lit(0.0)).select(KEY).distinct()


def audience_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row load report of input sizes, audience, joined orders and
    customer-months.  Each figure is a distributed count."""
    orders, consumers, assignments = _inputs(spark, root)
    audience = build_audience(consumers, assignments)
    weights = M.audience_weights(consumers, assignments)
    totals = M.order_month_totals(orders).join(weights, KEY)
    cm = M.customer_months(orders, consumers, assignments)
    parts = [
        consumers.agg(F.count(F.lit(1)).alias("consumers")),
        assignments.agg(F.count(F.lit(1)).alias("assignments")),
        audience.agg(F.count(F.lit(1)).alias("audience_rows")),
        totals.agg(F.sum(F.col("_rows") * F.col("weight")).cast("bigint").alias("joined_orders"),
                   F.coalesce(F.sum(F.when(F.col(ARM).isNull(), F.col("_rows") * F.col("weight"))),
                              F.lit(0)).cast("bigint").alias("unassigned_orders")),
        cm.agg(F.count(F.lit(1)).alias("customer_months"),
               F.count_distinct(KEY).alias("customers"),
               F.count_distinct(F.when(F.col("avg_ticket") == 0.0, F.col(KEY)))
               .alias("zero_ticket_customers")),
    ]
    # Each part is a one-row global aggregate; they are put side by side on a
    # constant key.
    row = parts[0].withColumn("_one", F.lit(1))
    for p in parts[1:]:
        row = row.join(p.withColumn("_one", F.lit(1)), "_one")
    return row.select("consumers", "assignments", "audience_rows", "joined_orders",
                      "unassigned_orders", "customer_months", "customers", "zero_ticket_customers")


# ----------------------------------------------------------------- cohorts


def migration_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Customers per arm by presence in the start and next months."""
    return C.migration_matrix(_table(spark, root)).select(
        "in_start", "in_next", ARM, "customers")


def presence_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and arm: ordered in the start month? in the next month?"""
    return C.presence_flags(_table(spark, root)).select(KEY, ARM, "in_start", "in_next")


def pivot_month_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cohort orders per customer and arm, start and next month side by side."""
    return C.pivot_month_orders(_cm(spark, root))


def cohort_frequency(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cohort customers per arm and (next, start) order counts, exported as CSV."""
    out = output_dir(spark, "cohort_frequency", out)
    result = write_parquet(C.cohort_frequency(_cm(spark, root)), f"{out}/cohort_frequency")
    write_csv(result, f"{out}/cohort_frequency_csv")
    return result


def cohort_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct customers with a joined order in the start month, any arm or
    none, stored as the cohort hand-off table."""
    out = output_dir(spark, "cohort_ids", out)
    return write_parquet(_cohort_by_orders(spark, root), f"{out}/cohort_ids")


def _ordering_months(spark: SparkSession, root: str) -> DataFrame:
    """Months with orders of each registered customer, without reading joined orders."""
    orders, consumers, _ = _inputs(spark, root)
    return M.order_month_totals(orders).join(consumers.select(KEY), KEY, "left_semi")


def _cohort_by_orders(spark: SparkSession, root: str) -> DataFrame:
    """Customers with a joined order in month 12 under any arm or none."""
    return C.cohort_ids(_ordering_months(spark, root))


def _newcomers(spark: SparkSession, root: str, cohort: DataFrame) -> DataFrame:
    """The other customers with joined orders."""
    return _ordering_months(spark, root).select(KEY).distinct().join(cohort, KEY, "left_anti")


def _orders_of(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Every joined order of the customers in ``ids``.  The audience is cut to
    them first, so the order rows are joined once."""
    orders, consumers, assignments = _inputs(spark, root)
    return (join_orders(orders, C.in_cohort(consumers, ids), assignments)
            .withColumn(MONTH, utc_month(parse_utc_timestamp("order_created_at"))).select(*OUTPUT_ORDER_COLUMNS))


OUTPUT_ORDER_COLUMNS = [KEY, ARM, "merchant_id", "order_created_at", "order_total_amount", MONTH]


def cohort_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the cohort and newcomer ids, read the cohort ids back and select
    every joined order of the cohort customers."""
    folder = output_dir(spark, "cohort_orders", out)
    cohort = write_parquet(_cohort_by_orders(spark, root), f"{folder}/cohort_ids")
    write_parquet(_newcomers(spark, root, cohort), f"{folder}/newcomer_ids")
    return _orders_of(spark, root, cohort)


def newcomer_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every joined order of customers outside the cohort; the newcomer ids
    are stored."""
    newcomers = write_parquet(_newcomers(spark, root, _cohort_by_orders(spark, root)),
                              f"{output_dir(spark, 'newcomer_orders', out)}/newcomer_ids")
    return _orders_of(spark, root, newcomers)


def cohort_tickets_ranked(spark: SparkSession, root: str) -> DataFrame:
    """The cohort's customer-months from the lowest average ticket up."""
    rows = C.cohort_rows(_cm(spark, root)).select(KEY, ARM, MONTH, "avg_ticket")
    return with_position(rows, [F.col("avg_ticket").asc_nulls_last(), F.col(KEY).asc(),
                                F.col(ARM).asc(), F.col(MONTH).asc()])


# -------------------------------------------------------------- statistics


def _stats(cm: DataFrame) -> DataFrame:
    return S.group_summary(cm, [MONTH, ARM], "month_amount")


def spend_stats_month_arm(spark: SparkSession, root: str) -> DataFrame:
    """Spend statistics per month and arm over all customer-months."""
    return _stats(_cm(spark, root))


def cohort_stats(spark: SparkSession, root: str) -> DataFrame:
    """Spend statistics per month and arm for the cohort."""
    return _stats(C.cohort_rows(_cm(spark, root)))


def newcomer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Spend statistics per month and arm for customers outside the cohort."""
    return _stats(C.cohort_rows(_cm(spark, root), inside=False))


def spend_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate spend quartiles per month and arm, for very large inputs."""
    return S.approx_quartiles(_cm(spark, root), [MONTH, ARM], "month_amount")


def ticket_describe(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of the cohort's average ticket per month and arm."""
    return S.describe(C.cohort_rows(_cm(spark, root)), [MONTH, ARM], "avg_ticket")


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of the customer-month table."""
    return S.table_profile(_table(spark, root))


def boxplot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of monthly spend per month and arm."""
    return S.boxplot_stats(_cm(spark, root), [MONTH, ARM], "month_amount")


def boxplot_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Customer-months whose spend lies beyond their group's whiskers."""
    return S.boxplot_outliers(_cm(spark, root).select(KEY, ARM, MONTH, "month_amount"),
                              [MONTH, ARM], "month_amount").select(KEY, ARM, MONTH, "month_amount")


# ------------------------------------------------------- audience & joins


def audience_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Key-check both inputs, then store their full outer join.

    Stored below ``out``: the ``audience``, the verdicts (``key_checks``) and
    the rows behind them (``consumers_failures``, ``assignments_failures``).
    """
    folder = output_dir(spark, "audience_build", out)
    inputs = {"consumers": (_consumers(spark, root), CONSUMER_COLUMNS), "assignments": (_assignments(spark, root), [KEY])}
    verdicts = [check_key(table, cols, name) for name, (table, cols) in inputs.items()]
    write_parquet(verdicts[0].unionByName(verdicts[1]), f"{folder}/key_checks")
    for name, (table, cols) in inputs.items():
        write_parquet(failing_rows(table, cols), f"{folder}/{name}_failures")
    return write_parquet(build_audience(_consumers(spark, root), _assignments(spark, root)), f"{folder}/audience")


def audience_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every landed order of a known consumer with its arm and status, stored."""
    joined = join_orders(*_inputs(spark, root)).select(*AUDIENCE_ORDER_COLUMNS)
    return write_parquet(joined, f"{output_dir(spark, 'audience_orders', out)}/audience_orders")


def save_study_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the whole study and store every hand-off table below ``out``; a
    second run replaces them.  Returns a list of what was stored."""
    orders, consumers, assignments = _inputs(spark, root)
    folder = output_dir(spark, "save_study_tables", out)
    paths = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        paths[name] = f"{folder}/{name}"
        return write_parquet(df, paths[name])

    store("audience", build_audience(consumers, assignments))
    known = store("orders", orders_known_customers(spark, root))
    store("audience_orders", join_orders(known, consumers, assignments).select(*AUDIENCE_ORDER_COLUMNS))
    months = write_parquet(M.customer_month_table(known, consumers, assignments),
                           f"{run_dir(spark, 'save_study_tables')}/customer_months")
    store("enriched_orders", M.enrich_orders(known, consumers, assignments, metrics=months,
                                             stage_path=f"{run_dir(spark, 'save_study_tables')}/joined_orders"))
    cohort = store("cohort_ids", C.cohort_ids(months))
    store("newcomer_ids", months.select(KEY).distinct().join(cohort, KEY, "left_anti"))
    paths["cohort_frequency"] = write_csv(
        C.cohort_frequency(months.where(F.col(ARM).isNotNull() & F.col(MONTH).isNotNull())), f"{folder}/cohort_frequency")

    def listed(name: str, path: str) -> DataFrame:
        kind = "csv" if name == "cohort_frequency" else "parquet"
        stored = spark.read.csv(path, header=True) if kind == "csv" else spark.read.parquet(path)
        return stored.agg(F.count(F.lit(1)).alias("stored_rows")).select(
            F.lit(name).alias("table_name"), F.lit(kind).alias("format"), F.lit(path).alias("path"), "stored_rows")

    return reduce(DataFrame.union, [listed(*item) for item in paths.items()])


def sample_orders_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exactly min(50,000, rows) seeded random known orders."""
    consumers = read_table(spark, root, "consumers", [KEY])
    population = drop_fields(read_table(spark, root, ORDERS)).join(consumers, KEY, "left_semi")
    return sample_exact(population.select(*ORDER_FIELDS), 50_000, seed=42)

