"""Ingest jobs: the JSON-lines order feed and the raw landing exports.

``order_feed`` holds the feed's lines as (file_name, line_no, line);
``landing_files`` holds the raw exports as (path, modification_time, length,
content).  Jobs that hand tables on store them below the folder ``out``, where
they replace those of an earlier run, or else below a new folder in the shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import output_dir, run_dir
from cohortkit.operators.quality import check_key, failing_rows
from cohortkit.plans.audience import build_audience
from cohortkit.plans.etl import ORDER_KEY, audit_files, judge_lines, matching_orders, merge_orders
from cohortkit.sources import feed as FD
from cohortkit.sources import landing as LD
from cohortkit.plans.assigned import one_arm_customers
from cohortkit.streaming.feed_stream import feed_stream, start_feed_ingest
from cohortkit.streaming.monitor import monitored_days, start_monitor
from cohortkit.sources.tables import (
    ORDER_FIELDS, read_table, spread_and_count, table_path, write_parquet,
)

ETL_COLUMNS = ["order_id", "customer_id", "merchant_id", "order_created_at",
               "order_total_amount", "coupon_code", "ingestion_date"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_feed", ["file_name", "line_no", "line"])


def _consumer_ids(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "consumers", ["customer_id"])


# ------------------------------------------------------------------- feed


def scan_feed_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Typed order records of every line that is exactly one JSON object."""
    return FD.parse_lenient(_lines(spark, root)).select(*FD.FEED_COLUMNS)


def scan_feed_strict(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of the feed files whose every line is a JSON object; the
    failed files and their first offending line are stored as a report."""
    report = write_parquet(FD.strict_file_report(_lines(spark, root)),
                           f"{run_dir(spark, 'scan_feed_strict')}/rejected_files")
    return FD.parse_accepted(_lines(spark, root), report).select(*FD.FEED_COLUMNS)


def scan_feed_declared_schema(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank lines read against the declared five-field schema, spread over
    200 partitions and counted to force the load."""
    spread, _ = spread_and_count(FD.parse_declared(_lines(spark, root)), 200)
    return spread


def feed_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Records, files and blank lines of the feed: the load check."""
    return FD.feed_row_count(_lines(spark, root))


def feed_field_extract(spark: SparkSession, root: str) -> DataFrame:
    """The customer id of each JSON-object line, as the ingest filter reads it."""
    return FD.customer_id_field(_lines(spark, root))


def orders_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All orders of known consumers from the feed, invalid lines skipped.

    Personal fields are dropped and the date is stamped.  The orders are
    stored as ``orders`` below ``out``; no match gives an empty table, not an
    error.
    """
    matched = matching_orders(FD.parse_lenient(_lines(spark, root)), _consumer_ids(spark, root))
    return write_parquet(matched.select(*ETL_COLUMNS), f"{output_dir(spark, 'orders_load', out)}/orders")


def orders_load_strict(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All orders of known consumers from the feed files without an invalid line.

    Personal fields are dropped and the date is stamped; a customer id given
    as a number is taken as text.  Stores below ``out``: ``orders``,
    ``rejected_files`` with their first offending line, and the key check of
    the orders, as a verdict (``key_check``) and row by row
    (``key_failures``).
    """
    folder = output_dir(spark, "orders_load_strict", out)
    report = write_parquet(FD.strict_file_report(_lines(spark, root)), f"{folder}/rejected_files")
    fields = [(name, FD.AS_TEXT if name == "customer_id" else dtype) for name, dtype in FD.FEED_FIELDS]
    rows = FD.parse_accepted(_lines(spark, root), report, fields)
    matched = write_parquet(matching_orders(rows, _consumer_ids(spark, root)).select(*ETL_COLUMNS),
                            f"{folder}/orders")
    write_parquet(check_key(matched, ORDER_KEY, "orders"), f"{folder}/key_check")
    write_parquet(failing_rows(matched, ORDER_KEY), f"{folder}/key_failures")
    return matched


def orders_merge_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The landed orders brought up to date with the feed: one current record
    for each order, stored as ``orders`` below ``out``."""
    landed = read_table(spark, root, "delivery_orders", ORDER_FIELDS)
    merged = merge_orders(landed, FD.parse_lenient(_lines(spark, root)))
    return write_parquet(merged, f"{output_dir(spark, 'orders_merge_feed', out)}/orders")


def feed_load_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What became of the lines of each feed file.

    The lines that were not loaded are stored with the reason as
    ``rejected_lines`` below ``out``, so that they can be recovered.
    """
    folder = output_dir(spark, "feed_load_audit", out)
    lines = write_parquet(judge_lines(_lines(spark, root), _consumer_ids(spark, root)),
                          f"{run_dir(spark, 'feed_load_audit')}/judged_lines")
    write_parquet(lines.where(~F.col("reason").isin("blank", "loaded"))
                  .select("file_name", "line_no", "reason"), f"{folder}/rejected_lines")
    return audit_files(lines)


# ---------------------------------------------------------------- landing


def _unpacked(spark: SparkSession, root: str, job: str, out: str | None = None) -> tuple[DataFrame, str]:
    """The landing files decompressed once and stored for the job's reads.

    What could not be read is stored below the job's folder, which is
    returned too: ``rejected_exports`` and ``rejected_archives``.
    """
    folder = output_dir(spark, job, out)
    files = read_table(spark, root, "landing_files", ["path", "content"])
    unpacked = write_parquet(LD.unpack_landing(files), f"{run_dir(spark, job)}/unpacked")
    write_parquet(LD.rejected_exports(unpacked), f"{folder}/rejected_exports")
    write_parquet(LD.rejected_archives(unpacked), f"{folder}/rejected_archives")
    return unpacked, folder


def scan_consumer_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed consumer rows of every plain or gzipped consumer export."""
    return LD.read_consumer_exports(_unpacked(spark, root, "scan_consumer_csv", out)[0])


def scan_assignment_archives(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Assignment rows of the archives with exactly one visible member; the
    rejected archives and the members found are stored as a report."""
    return LD.read_assignment_archives(_unpacked(spark, root, "scan_assignment_archives", out)[0])


def scan_landing_auto(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per landing file: the reader chosen by suffix and what it read."""
    return LD.scan_auto(_unpacked(spark, root, "scan_landing_auto", out)[0])


def _landing_audience(unpacked: DataFrame) -> DataFrame:
    consumers = LD.read_consumer_exports(unpacked).select("customer_id", "active", "created_at")
    return build_audience(consumers, LD.read_assignment_archives(unpacked))


def audience_from_landing_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The audience built straight from the raw exports, stored, with the
    files that could not be read reported."""
    unpacked, folder = _unpacked(spark, root, "audience_from_landing_files", out)
    return write_parquet(_landing_audience(unpacked), f"{folder}/audience")


def ingest_from_raw_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole ingest from raw sources into arm-labelled orders.

    Consumers come from the CSV exports, arms from the archives, orders from
    the feed (lenient), kept when their customer is an exported consumer.
    Stores the audience, the filtered orders and the joined orders.
    """
    unpacked, folder = _unpacked(spark, root, "ingest_from_raw_sources", out)
    audience = write_parquet(_landing_audience(unpacked), f"{folder}/audience")
    consumer_ids = LD.read_consumer_exports(unpacked).select("customer_id")
    records = FD.parse_lenient(read_table(spark, root, "order_feed", ["file_name", "line_no", "line"]))
    orders = write_parquet(
        matching_orders(records, consumer_ids).select(
            "order_id", "customer_id", "merchant_id", "order_created_at", "order_total_amount",
            "ingestion_date"),
        f"{folder}/orders")
    # Orders name exported consumers only, so every audience row they meet
    # has a consumer side.
    joined = orders.join(audience, "customer_id")
    return write_parquet(joined.select(
        "customer_id", "is_target", "active", "created_at", "order_id", "merchant_id",
        "order_created_at", "order_total_amount", "ingestion_date"), f"{folder}/joined_orders")



def orders_etl_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the feed as a stream into an appended orders table.

    Runs the streaming query until everything that has landed is processed
    and returns the orders table.  The table and the stream's progress are
    kept below ``out``, by default a new folder.  Another run with the same
    ``out`` goes on where the last one ended and adds no line twice.
    """
    folder = output_dir(spark, "orders_etl_stream", out)
    feed, name = _feed_folder(spark, root)
    query = start_feed_ingest(spark, feed, _consumer_ids(spark, root), f"{folder}/orders", f"{folder}/checkpoint", file_glob=name)
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/orders")


def _feed_folder(spark: SparkSession, root: str) -> tuple[str, str | None]:
    """Where a stream finds the feed: the table's folder, or the one around a
    table that is a single file, with its name."""
    feed = table_path(root, "order_feed")
    name = feed.rsplit("/", 1)[1]
    single = any(f.rsplit("/", 1)[1] == name for f in spark.read.parquet(feed).inputFiles())
    return (root, name) if single else (feed, None)


def experiment_live_monitor(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Customers, orders and spend per day and arm of the running experiment,
    from all feed files that have landed.

    The figures and the stream's progress are kept below ``out``; another run
    with the same folder reads only what has landed since.
    """
    folder = output_dir(spark, "experiment_live_monitor", out)
    population = one_arm_customers(_consumer_ids(spark, root), read_table(spark, root, "assignments", ["customer_id", "is_target"]))
    start_monitor(feed_stream(spark, *_feed_folder(spark, root)), population, folder).awaitTermination()
    return monitored_days(spark, folder)
