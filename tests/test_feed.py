"""Feed lines built in the test: valid, broken, blank, two objects on a line,
quoted amounts and extra keys.  All values are made up for the test.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from cohortkit.jobs import ingest
from cohortkit.jobs.ingest import orders_etl_stream
from cohortkit.plans.etl import matching_orders
from cohortkit.sources import feed as FD
from cohortkit.sources.tables import write_parquet
from cohortkit.streaming.feed_stream import FEED_LINE_SCHEMA, feed_stream, ingest_orders, start_feed_ingest
from cohortkit.streaming.monitor import monitored_days, start_monitor


def _order(i, customer="c1", **extra):
    rec = {"order_id": f"o{i}", "customer_id": customer, "merchant_id": "m1",
           "order_created_at": "2019-01-25T10:00:00.000Z", "order_total_amount": 10.5 + i,
           "cpf": "00000000000", "items": json.dumps([{"name": "x"}]), "order_scheduled": False,
           "delivery_address_external_id": 123}
    rec.update(extra)
    return json.dumps(rec, ensure_ascii=False)


LINES = [
    ("f1.json", 1, _order(1)),
    ("f1.json", 2, _order(2, customer="zz")),
    ("f1.json", 3, _order(3, order_total_amount="12.50", coupon_code="OFF10")),
    ("f1.json", 4, "   "),
    ("f2.json", 1, _order(4, customer="c2")),
    ("f2.json", 2, '{"order_id": "o5", "customer_id": "c1"} {"x": 1}'),
    ("f2.json", 3, '{"order_id": "o6", "custo'),
    ("f3.json", 1, _order(7, customer=None)),
    ("f3.json", 2, _order(8, customer="c2", customer_name="João")),
    ("f3.json", 3, _order(8, customer="c2", customer_name="João")),
    ("f3.json", 4, "[1, 2]"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_lenient(lines):
    rows = {(r.file_name, r.line_no): r for r in FD.parse_lenient(lines).collect()}
    assert sorted(rows) == [("f1.json", 1), ("f1.json", 2), ("f1.json", 3), ("f2.json", 1),
                            ("f3.json", 1), ("f3.json", 2), ("f3.json", 3)]
    r3 = rows[("f1.json", 3)]
    assert r3.order_total_amount is None and r3.coupon_code == "OFF10" and r3.order_id == "o3"
    r1 = rows[("f1.json", 1)]
    assert r1.order_total_amount == 11.5 and r1.order_scheduled is False
    assert r1.delivery_address_external_id == 123 and r1.items == '[{"name": "x"}]'
    assert rows[("f3.json", 2)].customer_name == "João"
    assert rows[("f3.json", 1)].customer_id is None


def test_strict(lines):
    rows, report = FD.parse_strict(lines)
    assert sorted({r.file_name for r in rows.collect()}) == []
    bad = {r.file_name: r.first_bad_line for r in report.collect()}
    assert bad == {"f1.json": 4, "f2.json": 2, "f3.json": 4}
    clean = lines.where("file_name = 'f1.json' and line_no < 4")
    rows, report = FD.parse_strict(clean)
    assert rows.count() == 3 and report.count() == 0


def test_declared_schema_and_counts(lines):
    declared = FD.parse_declared(lines).collect()
    assert len(declared) == 10
    assert sum(1 for r in declared if all(v is None for v in r)) == 3
    counts = FD.feed_row_count(lines).first()
    assert (counts.records, counts.files, counts.blank_lines) == (10, 3, 1)
    ids = Counter(r.customer_id for r in FD.customer_id_field(lines).collect())
    assert ids == Counter({"c1": 2, "zz": 1, "c2": 3, None: 1})


def test_matching_orders(spark, lines):
    consumers = spark.createDataFrame([("c1",), ("c2",), ("c2",)], "customer_id string")
    got = matching_orders(FD.parse_lenient(lines), consumers)
    assert "cpf" not in got.columns and "items" not in got.columns
    assert "coupon_code" in got.columns and "ingestion_date" in got.columns
    assert Counter(r.order_id for r in got.collect()) == Counter({"o1": 1, "o3": 1, "o4": 1, "o8": 2})


def test_stream_restart_adds_nothing_twice(spark, lines, scratch_dir):
    feed_dir = f"{scratch_dir}/feed"
    lines.where("file_name <> 'f3.json'").coalesce(1).write.parquet(f"{feed_dir}/batch=1")
    consumers = spark.createDataFrame([("c1",), ("c2",)], "customer_id string")
    sink, ckpt = f"{scratch_dir}/orders", f"{scratch_dir}/checkpoint"

    def run():
        q = start_feed_ingest(spark, f"{feed_dir}/*", consumers, sink, ckpt)
        q.awaitTermination()
        return Counter(r.order_id for r in spark.read.parquet(sink).collect())

    assert run() == Counter({"o1": 1, "o3": 1, "o4": 1})
    assert run() == Counter({"o1": 1, "o3": 1, "o4": 1})
    lines.where("file_name = 'f3.json'").coalesce(1).write.parquet(f"{feed_dir}/batch=2")
    assert run() == Counter({"o1": 1, "o3": 1, "o4": 1, "o8": 2})
    batch = Counter(r.order_id for r in ingest_orders(lines, consumers).collect())
    assert batch == run()


@pytest.mark.parametrize("single_file", [True, False])
def test_stream_job_goes_on_where_it_ended(spark, lines, scratch_dir, single_file):
    """The feed table may be one file or a folder of part files."""
    root, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    os.makedirs(root)
    spark.createDataFrame([("c1",), ("c2",)], "customer_id string").toPandas().to_parquet(f"{root}/consumers.parquet")
    first = lines.where("file_name <> 'f3.json'")
    if single_file:
        first.toPandas().to_parquet(f"{root}/order_feed.parquet")
    else:
        first.write.parquet(f"{root}/order_feed.parquet")

    def run():
        return Counter(r.order_id for r in orders_etl_stream(spark, root, out).collect())

    assert run() == run() == Counter({"o1": 1, "o3": 1, "o4": 1})
    if not single_file:
        lines.where("file_name = 'f3.json'").write.mode("append").parquet(f"{root}/order_feed.parquet")
        assert run() == run() == Counter({"o1": 1, "o3": 1, "o4": 1, "o8": 2})


def test_pinned_ingestion_date(spark, lines):
    import datetime as dt

    consumers = spark.createDataFrame([("c1",)], "customer_id string")
    got = matching_orders(FD.parse_lenient(lines), consumers, dt.date(2019, 2, 1))
    assert {r.ingestion_date for r in got.collect()} == {dt.date(2019, 2, 1)}


def test_readers_agree_on_what_is_valid(spark):
    good = _order(1)
    broken = ["{'order_id': 'o2', 'customer_id': 'c1'}",  # single quotes
              '{"order_id": "o\x013", "customer_id": "c1"}',  # control character
              good + "] junk", good + "} junk", good + ", {}", good + " {}",
              good + ', "end of line"', good + ', "end of line"], [1',  # the parser's own marker
              "1", "", " "]
    lines = spark.createDataFrame([("f.json", i, x) for i, x in enumerate([" " + good + " ", *broken])],
                                  "file_name string, line_no bigint, line string")
    assert [r.line_no for r in FD.parse_lenient(lines).collect()] == [0]
    assert [r.line_no for r in FD.customer_id_field(lines).collect()] == [0]
    assert [r.bad_lines for r in FD.strict_file_report(lines).collect()] == [len(broken)]
    declared = FD.parse_declared(lines).collect()
    assert len(declared) == len(broken) - 1 and sum(r.order_id is not None for r in declared) == 1


def test_last_value_of_a_repeated_key_holds(spark):
    line = '{"order_id": "o1", "customer_id": "c1", "customer_id": "c2", "items": {"a": 1, "a": 2}}'
    lines = spark.createDataFrame([("f.json", 1, line)], "file_name string, line_no bigint, line string")
    for rows in (FD.parse_lenient(lines), FD.customer_id_field(lines), FD.parse_declared(lines), FD.parse_strict(lines)[0]):
        assert [r.customer_id for r in rows.collect()] == ["c2"]


def test_text_fields_of_other_types(spark):
    line = '{"order_id": 17, "customer_id": true, "merchant_id": [1, "x"], "order_created_at": null, "order_total_amount": "9"}'
    lines = spark.createDataFrame([("f.json", 1, line)], "file_name string, line_no bigint, line string")
    assert tuple(FD.parse_declared(lines).first()) == ("17", "true", '[1,"x"]', None, None)
    assert tuple(FD.parse_lenient(lines).first())[2:7] == (None,) * 5


def test_each_line_is_parsed_once(spark, lines):
    plan = FD.parse_lenient(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def _save(spark, root, feed, consumers, orders=()):
    schema = {"order_feed": "file_name string, line_no bigint, line string", "consumers": "customer_id string",
              "delivery_orders": "order_id string, customer_id string, merchant_id string, order_created_at string, "
                                 "order_total_amount double"}
    for name, rows in (("order_feed", feed), ("consumers", consumers), ("delivery_orders", orders)):
        spark.createDataFrame(list(rows), schema[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")


def test_loads_replace_what_an_earlier_run_stored(spark, scratch_dir):
    feed = [("a.json", 1, _order(1)), ("a.json", 2, _order(2, customer=7)), ("b.json", 1, _order(3)), ("b.json", 2, "{")]
    _save(spark, scratch_dir, feed, [("c1",), ("c1",), ("7",)])
    out = f"{scratch_dir}/out"
    for _ in range(2):
        ingest.orders_load(spark, scratch_dir, f"{out}/all")
        ingest.orders_load_strict(spark, scratch_dir, f"{out}/strict")
    # A customer id given as a number is text only in the strict load.
    assert sorted(r.order_id for r in spark.read.parquet(f"{out}/all/orders").collect()) == ["o1", "o3"]
    assert sorted((r.order_id, r.customer_id) for r in spark.read.parquet(f"{out}/strict/orders").collect()) == [
        ("o1", "c1"), ("o2", "7")]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/strict/rejected_files").collect()] == [("b.json", 2, 1)]
    assert spark.read.parquet(f"{out}/strict/key_check").first().ok
    assert spark.read.parquet(f"{out}/strict/key_failures").count() == 0


def test_other_files_are_not_replaced(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/notes")
    with open(f"{scratch_dir}/notes/plan.txt", "w") as file:
        file.write("made up for the test")
    with pytest.raises(ValueError, match="plan.txt"):
        write_parquet(spark.range(1), f"{scratch_dir}/notes")
    assert os.listdir(f"{scratch_dir}/notes") == ["plan.txt"]


def test_merge_takes_the_last_record_whole(spark, scratch_dir):
    feed = [("b.json", 1, _order(1, merchant_id="old")), ("b.json", 10, _order(1, merchant_id=None, order_total_amount="1")),
            ("a.json", 99, _order(1, merchant_id="older")), ("a.json", 1, _order(5, customer=None)),
            ("a.json", 2, _order(6, order_id=6)), ("a.json", 3, "")]
    time = "2019-01-25T10:00:00.000Z"
    _save(spark, scratch_dir, feed, [], [("o1", "c1", "m0", time, 1.0), ("o2", "c1", "m1", time, 2.0), ("o2", "c1", None, None, 2.0)])
    rows = {r.order_id: tuple(r)[1:] for r in ingest.orders_merge_feed(spark, scratch_dir).collect()}
    assert rows == {"o1": ("c1", None, time, None, "feed", 4), "o2": ("c1", "m1", time, 2.0, "landed", 2),
                    "o5": (None, "m1", time, 15.5, "feed", 1)}


def test_audit_accounts_for_every_line(spark, scratch_dir):
    _save(spark, scratch_dir, LINES, [("c1",), ("c2",)])
    out = f"{scratch_dir}/out"
    rows = {r.file_name: tuple(r)[1:] for r in ingest.feed_load_audit(spark, scratch_dir, out).collect()}
    # lines, blank, invalid, no customer, unknown customer, loaded, repeated, cut off
    assert rows == {"f1.json": (4, 1, 0, 0, 1, 2, 0, False), "f2.json": (3, 0, 2, 0, 0, 1, 0, True),
                    "f3.json": (4, 0, 1, 1, 0, 2, 2, True)}
    assert sorted(map(tuple, spark.read.parquet(f"{out}/rejected_lines").collect())) == [
        ("f1.json", 2, "unknown_customer"), ("f2.json", 2, "invalid"), ("f2.json", 3, "invalid"),
        ("f3.json", 1, "no_customer"), ("f3.json", 4, "invalid")]


def test_monitor_follows_resent_orders(spark, scratch_dir):
    """An order sent again replaces its earlier record whole, in whatever sequence the files land."""
    later = "2019-01-27T10:00:00.000Z"
    batches = [[("b.json", 1, _order(1)), ("b.json", 2, _order(2)), ("b.json", 3, _order(3, customer="c2")), ("b.json", 4, "{")],
               [("a.json", 9, _order(1, order_total_amount=99)),  # older than what is known
                ("c.json", 1, _order(2, order_created_at=later)), ("c.json", 2, _order(3, customer="zz")), ("c.json", 3, _order(4, customer="c3"))],
               [("c.json", 4, _order(2, order_created_at=later, order_total_amount="3")), ("d.json", 1, _order(5))]]
    root, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    spark.createDataFrame([("c1",), ("c2",), ("c3",)], "customer_id string").write.parquet(f"{root}/consumers.parquet")
    spark.createDataFrame([("c1", "control"), ("c2", "target"), ("c3", "target"), ("c3", "control")],
                          "customer_id string, is_target string").write.parquet(f"{root}/assignments.parquet")
    found = []
    for batch in batches:
        spark.createDataFrame(batch, "file_name string, line_no bigint, line string").write.mode("append").parquet(f"{root}/order_feed.parquet")
        found.append(sorted((r.day.day, *tuple(r)[1:]) for r in ingest.experiment_live_monitor(spark, root, out).collect()))
    assert found == [[(25, "control", 1, 2, 24.0), (25, "target", 1, 1, 13.5)],
                     [(25, "control", 1, 1, 11.5), (27, "control", 1, 1, 12.5)],
                     [(25, "control", 1, 2, 27.0), (27, "control", 1, 1, 0.0)]]
    assert sorted((r.day.day, *tuple(r)[1:]) for r in ingest.experiment_live_monitor(spark, root).collect()) == found[-1]


def test_monitor_keeps_orders_without_python(spark, scratch_dir, capsys):
    """An order that changes arms leaves its first one; a Python call for each order would take most of the time."""
    population = spark.createDataFrame([("c1", "control"), ("c2", "target")], "customer_id string, is_target string")
    found = []
    for name, customer in (("a.json", "c1"), ("b.json", "c2"), ("c.json", "c1")):
        spark.createDataFrame([(name, 1, _order(1, customer=customer))], FEED_LINE_SCHEMA).write.mode("append").parquet(f"{scratch_dir}/feed")
        query = start_monitor(feed_stream(spark, f"{scratch_dir}/feed"), population, f"{scratch_dir}/out")
        query.awaitTermination()
        found.append([tuple(r)[1:] for r in monitored_days(spark, f"{scratch_dir}/out").collect()])
    assert found == [[("control", 1, 1, 11.5)], [("target", 1, 1, 11.5)], [("control", 1, 1, 11.5)]]
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan
