"""An experiment of a few customers, made up for the test, judged over everyone assigned; results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from cohortkit.jobs import analysis, checks, trial

CONTROL, TARGET = "control", "target"


@pytest.fixture()
def save(spark, scratch_dir):
    def tables(arms, orders, consumers=None):
        """``arms``: (customer, label) rows; ``orders``: (order, customer, time, amount, quantities)."""
        ids = consumers or sorted({c for c, _ in arms if c})
        stored = {
            "consumers": ([(c, True, dt.datetime(2018, 11, 5)) for c in ids], "customer_id string, active boolean, created_at timestamp"),
            "assignments": (arms, "customer_id string, is_target string"),
            "delivery_orders": ([(o, c, "m", t, a, None if q is None else [(x,) for x in q]) for o, c, t, a, q in orders],
                                "order_id string, customer_id string, merchant_id string, order_created_at string, "
                                "order_total_amount double, items array<struct<quantity double>>")}
        for name, (rows, schema) in stored.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir
    return tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


# a and b are control, c and d target; e is in both arms, f in neither, g is not registered.
ARMS = [("a", CONTROL), ("b", CONTROL), ("b", CONTROL), ("c", TARGET), ("d", TARGET), ("e", TARGET), ("e", CONTROL),
        ("f", None), ("g", TARGET), (None, CONTROL)]
IDS = ["a", "b", "b", "c", "d", "e", "f"]
ORDERS = [
    ("o1", "a", "2018-12-30T10:00:00.000Z", 10.0, [1.0]), ("o2", "a", "2019-01-02T09:00:00.000Z", 20.0, [1.0, None, 3.0]),
    ("o3", "c", "2018-12-30T23:59:59.000Z", 30.0, [2.0]), ("o4", "c", "2019-01-02T12:00:00.000Z", None, [1.0]),
    ("o5", "c", "2019-01-03T12:00:00.000Z", 50.0, [5.0]), ("o6", "c", None, 4.0, None),
    ("o7", "e", "2019-01-09T12:00:00.000Z", 99.0, [1.0]), ("o8", None, "2019-01-09T12:00:00.000Z", 99.0, [1.0])]


def test_everyone_assigned(spark, save):
    found = {r.metric: r for r in trial.experiment_itt_readout(spark, save(ARMS, ORDERS, IDS)).collect()}
    assert all((r.n_control, r.n_target) == (2, 2) for r in found.values())
    # Half of either arm ordered: a twice for 30, c four times for 84, three of them with an amount.
    means = {m: (r.mean_control, r.mean_target, r.difference) for m, r in found.items()}
    assert means == {"ordered": (0.5, 0.5, 0.0), "orders": (1.0, 2.0, 1.0), "spend": (15.0, 42.0, 27.0), "ticket": (15.0, 28.0, 13.0)}
    assert found["spend"].lift == pytest.approx(27 / 15)
    # Sample variances 450 and 3528, over two customers each.
    reach = 1.96 * math.sqrt(450 / 2 + 3528 / 2)
    assert (found["spend"].ci_low, found["spend"].ci_high) == (pytest.approx(27 - reach), pytest.approx(27 + reach))
    # Every customer's spend is exactly the ticket times the orders, so it does not vary.
    assert found["ticket"].ci_low == pytest.approx(13.0) == found["ticket"].ci_high


def test_an_empty_arm_has_no_figures(spark, save):
    root = save([("a", CONTROL)], ORDERS[:2])
    for r in trial.experiment_itt_readout(spark, root).collect():
        assert (r.n_control, r.n_target, r.mean_target, r.difference, r.lift, r.ci_low) == (1, 0, None, None, None, None)
    for r in trial.experiment_rank_test(spark, root).collect():
        assert tuple(r)[1:] == (1, 0, None, None, None, None)
    curve = trial.experiment_daily_curve(spark, root).collect()
    assert [(r.customers_target, r.spend_target, r.lift) for r in curve] == [(0, None, None)] * 4


def test_rank_test(spark, save):
    arms = [*[(c, CONTROL) for c in "abc"], *[(c, TARGET) for c in "defg"]]
    spend = {"a": 1, "b": 2, "c": 5, "d": 2, "e": 6, "f": 7}  # g never ordered
    root = save(arms, [(c, c, "2019-01-02T09:00:00.000Z", float(x), None) for c, x in spend.items()])
    found = {r.metric: r for r in trial.experiment_rank_test(spark, root).collect()}
    # Wins: d over a, with half for b; e and f over all three.
    assert found["spend"].win_share == pytest.approx(7.5 / 12)
    z = (7.5 - 6) / math.sqrt(12 / 12 * (8 - 6 / 42))
    assert found["spend"].z == pytest.approx(z)
    assert found["spend"].p_value == pytest.approx(math.erfc(z / math.sqrt(2)) / 2) and found["spend"].significant is False
    # g loses to all three, the others draw.
    assert found["orders"].win_share == pytest.approx(9 * 0.5 / 12)


def test_daily_curve(spark, save):
    day = dt.date
    found = [tuple(r) for r in trial.experiment_daily_curve(spark, save(ARMS, ORDERS, IDS)).orderBy("day").collect()]
    assert found == [(day(2018, 12, 30), 1, 1, 5.0, 15.0, 2.0), (day(2018, 12, 31), 1, 1, 5.0, 15.0, 2.0),
                     (day(2019, 1, 1), 1, 1, 5.0, 15.0, 2.0), (day(2019, 1, 2), 1, 1, 15.0, 15.0, 0.0),
                     (day(2019, 1, 3), 1, 1, 15.0, 40.0, pytest.approx(40 / 15 - 1))]


def test_validity(spark, save):
    found = {r.check_name: tuple(r)[1:] for r in trial.experiment_validity_report(spark, save(ARMS, ORDERS, IDS)).collect()}
    assert found == {"both_arms": (1, 6, pytest.approx(1 / 6), None), "unknown_customer": (1, 6, pytest.approx(1 / 6), None),
                     "unassigned": (1, 6, pytest.approx(1 / 6), None), "lost_id": (1, 10, 0.1, None),
                     "uneven_split": (0, 4, 0.0, 1.0)}


def test_lift_drivers(spark, save):
    found = {r.driver: r for r in trial.january_lift_drivers(spark, save(ARMS, ORDERS, IDS)).collect()}
    # January: a has one order of 4 units for 20; c one with an amount, of 5 units for 50.
    assert {d: (r.control, r.target) for d, r in found.items()} == {
        "orders_per_customer": (1.0, 1.0), "units_per_order": (4.0, 5.0), "amount_per_unit": (5.0, 10.0), "spend_per_customer": (20.0, 50.0)}
    assert found["amount_per_unit"].share == pytest.approx(math.log(2) / math.log(2.5))
    assert sum(r.share for d, r in found.items() if d != "spend_per_customer") == pytest.approx(1.0)


def test_reorder_curve(spark, save):
    def order(name, customer, day, hour="10"):
        return (name, customer, f"2019-01-{day:02}T{hour}:00:00.000Z", 1.0, None)

    orders = [order("o1", "a", 1), order("o1", "a", 5), order("o2", "a", 3, "09"),  # sent twice; back after 1 day and 23 hours
              order("o3", "b", 1), order("o4", "b", 4), order("o5", "b", 5),
              order("o6", "c", 9), order("o7", "d", 8)]  # no second order by the 11th
    arms = [(c, CONTROL) for c in "abcd"] + [("e", TARGET), ("f", TARGET)]
    found = rows(trial.reorder_curve(spark, save(arms, [*orders, order("o8", "e", 11), order("o9", "e", 11)])))
    # Waits: a 1 and b 3 with a second order; c 2 and d 3 without one.
    assert found == [(CONTROL, 1, 4, 1, pytest.approx(0.25)), (CONTROL, 3, 2, 1, pytest.approx(1 - 0.75 * 0.5)), (TARGET, 0, 1, 1, 1.0)]


def test_lifecycle(spark, save):
    def order(customer, month):
        return (customer + month, customer, f"{month}-10T10:00:00.000Z", 1.0, None)

    orders = [order(c, m) for c, m in (("a", "2018-11"), ("a", "2018-12"), ("a", "2018-12"), ("a", "2019-01"), ("b", "2018-11"),
                                       ("b", "2019-01"), ("e", "2018-12"), ("f", "2019-02"))]
    found = rows(trial.customer_lifecycle(spark, save([("a", CONTROL), ("b", CONTROL), ("e", CONTROL), ("e", TARGET), ("f", None)], orders)))
    nov, dec, jan = dt.date(2018, 11, 1), dt.date(2018, 12, 1), dt.date(2019, 1, 1)
    # month, arm, active, new, retained, reactivated, stayed, rate; f shows that January is not the last month.
    assert found == [(nov, CONTROL, 2, 2, 0, 0, 1, 0.5), (dec, CONTROL, 2, 1, 1, 0, 1, 0.5), (dec, TARGET, 1, 1, 0, 0, 0, 0.0),
                     (jan, CONTROL, 2, 0, 1, 1, 0, 0.0)]


def test_scores(spark, save):
    """Ten customers; the five lowest spends are equal, so they share a score."""
    names = "abcdefghij"
    orders = [(f"o{i}", c, f"2019-01-{i + 1:02}T10:00:00.000Z", float(max(i, 4)), None) for i, c in enumerate(names)]
    found = {r.customer_id: tuple(r)[1:] for r in trial.customer_rfm_scores(spark, save([(c, CONTROL) for c in names], orders)).collect()}
    assert found == {c: (9 - i, 1, float(max(i, 4)), 1 + i // 2, 1, 1 if i < 5 else 1 + i // 2) for i, c in enumerate(names)}


def test_no_orders(spark, save):
    root = save(ARMS, [])
    for job in (trial.experiment_daily_curve, trial.reorder_curve, trial.customer_lifecycle, trial.customer_rfm_scores):
        assert job(spark, root).collect() == []
    assert {(r.control, r.ratio, r.share) for r in trial.january_lift_drivers(spark, root).collect()} == {(None, None, None)}


def test_key_failures(spark, save):
    again = [("o1", "a", "2018-12-30T10:00:00.000Z", 11.0, None), ("o9", "zz", None, 1.0, None)]
    found = checks.key_check_failures(spark, save(ARMS, [*ORDERS, *again], IDS)).collect()
    assert sorted(((r.table_name, r.problem, r.customer_id, r.is_target, r.order_id) for r in found), key=repr) == sorted([
        ("consumers", "duplicates", "b", None, None), ("consumers", "duplicates", "b", None, None),
        ("assignments", "duplicates", "b", CONTROL, None), ("assignments", "duplicates", "b", CONTROL, None),
        ("assignments", "nulls", "f", None, None), ("assignments", "nulls", None, CONTROL, None),
        ("delivery_orders", "duplicates", "a", None, "o1"), ("delivery_orders", "duplicates", "a", None, "o1"),
        ("delivery_orders", "nulls", "c", None, "o6")], key=repr)


def test_study_tables_are_replaced(spark, save, scratch_dir):
    root, out = save(ARMS, ORDERS, IDS), f"{scratch_dir}/out"
    first = rows(analysis.save_study_tables(spark, root, out))
    assert rows(analysis.save_study_tables(spark, root, out)) == first
    stored = {name: (kind, n) for name, kind, path, n in first}
    # b is listed twice on both sides: 4 of the 11 audience rows.  a has 2 orders, c 4, and e's one has two arms.
    assert stored == {"audience": ("parquet", 11), "orders": ("parquet", 7), "audience_orders": ("parquet", 8),
                      "enriched_orders": ("parquet", 8), "cohort_ids": ("parquet", 2), "newcomer_ids": ("parquet", 1),
                      "cohort_frequency": ("csv", 2)}
    frequency = spark.read.csv(f"{out}/cohort_frequency", header=True)
    assert rows(frequency) == [(CONTROL, "1", "1", "1"), (TARGET, "2", "1", "1")]


def test_empty_study_tables_keep_their_columns(spark, save, scratch_dir):
    analysis.save_study_tables(spark, save([], [], ["a"]), f"{scratch_dir}/out").collect()
    assert spark.read.parquet(f"{scratch_dir}/out/enriched_orders").columns[-1] == "diff_days"
    assert spark.read.csv(f"{scratch_dir}/out/cohort_frequency", header=True).columns == [
        "is_target", "next_orders", "start_orders", "customers"]


def test_audience_build_stores_the_failing_rows(spark, save, scratch_dir):
    analysis.audience_build(spark, save(ARMS, ORDERS, IDS), f"{scratch_dir}/out")
    failing = spark.read.parquet(f"{scratch_dir}/out/assignments_failures").select("problem", "customer_id", "is_target")
    assert rows(failing) == rows(spark.createDataFrame(
        [("nulls", None, CONTROL), ("duplicates", "b", CONTROL), ("duplicates", "b", CONTROL), ("duplicates", "e", TARGET),
         ("duplicates", "e", CONTROL)], failing.schema))
