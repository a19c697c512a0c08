"""Order-ingest steps: matching, merging with what has landed, and the audit of the feed."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.sources import feed as FD
from cohortkit.sources.tables import ORDER_DENY_LIST, ORDER_FIELDS, drop_fields

ORDER_KEY = ["customer_id", "merchant_id", "order_id", "order_created_at"]


def matching_orders(records: DataFrame, consumer_ids: DataFrame,
                    ingestion_date: datetime.date | None = None) -> DataFrame:
    """Records whose customer id exactly equals a consumer id, without the
    deny-listed fields, stamped with the processing date (or with
    ``ingestion_date`` when a reload must reproduce an earlier run).

    A missing or null id never matches, and a consumer listed twice does not
    repeat the record (semi join).  For a stream the consumer ids are a static
    table and the date is taken per micro-batch.
    """
    matched = records.join(consumer_ids.select("customer_id"), "customer_id", "left_semi")
    stamp = F.lit(ingestion_date) if ingestion_date is not None else F.current_date()
    return drop_fields(matched, ORDER_DENY_LIST).withColumn("ingestion_date", stamp)


def last_records(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``order_id`` with ``columns`` of its last feed record, by
    file name and line number, and the number of its ``records``.

    The last record is taken whole, nulls included, by one aggregate that
    combines within the tasks first, so an order sent very often is no single
    task's work.  Records without an order id are left out.
    """
    place = F.struct("file_name", "line_no")
    return (records.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.max_by(F.struct(*columns), place).alias("_last"), F.count(F.lit(1)).alias("records"))
            .select("order_id", "_last.*", "records"))


def merge_orders(landed: DataFrame, records: DataFrame) -> DataFrame:
    """One current record per order of the landed orders and the feed records.

    An order in the feed takes the values of its last record there, others
    those of one landed row (the greatest, should they differ).  ``source``
    says which; ``records`` counts the rows of both that the order had.
    """
    values = [c for c in ORDER_FIELDS if c != "order_id"]
    both = (landed.select("order_id", F.lit("").alias("file_name"), F.lit(0).cast("bigint").alias("line_no"),
                          F.lit("landed").alias("source"), *values)
            .unionByName(records.where(F.col("order_id").isNotNull())
                         .select("order_id", "file_name", "line_no", F.lit("feed").alias("source"), *values)))
    newest = F.max(F.struct((F.col("source") == F.lit("feed")).alias("_feed"), "file_name", "line_no",
                            "source", *values))
    return (both.groupBy("order_id").agg(newest.alias("_last"), F.count(F.lit(1)).alias("records"))
            .select("order_id", *[F.col(f"_last.{c}").alias(c) for c in [*values, "source"]], "records"))


def judge_lines(lines: DataFrame, consumer_ids: DataFrame) -> DataFrame:
    """Feed lines with their order id and a ``reason``: ``blank``, ``invalid``,
    ``no_customer``, ``unknown_customer`` or, for all others, ``loaded``."""
    fields = FD.typed_fields([("order_id", "string"), ("customer_id", "string")])
    known = consumer_ids.select(F.col("customer_id").alias("_known")).distinct()
    parsed = FD.with_record(lines, keep_others=True).select(
        "file_name", "line_no", FD.is_blank().alias("_blank"), F.col(FD.RECORD).isNotNull().alias("_valid"), *fields)
    reason = (F.when(F.col("_blank"), F.lit("blank")).when(~F.col("_valid"), F.lit("invalid"))
              .when(F.col("customer_id").isNull(), F.lit("no_customer"))
              .when(F.col("_known").isNull(), F.lit("unknown_customer")).otherwise(F.lit("loaded")))
    return (parsed.join(known, F.col("customer_id") == F.col("_known"), "left")
            .select("file_name", "line_no", "order_id", reason.alias("reason")))


def audit_files(judged: DataFrame) -> DataFrame:
    """Per feed file: its lines by what became of them.

    ``repeated`` counts the loaded lines whose order id another loaded line
    has too, in any file.  ``cut_off`` tells that the last line is invalid, as
    after an interrupted write.
    """
    counts = judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("reason") == F.lit(r)).alias(r)
          for r in ("blank", "invalid", "no_customer", "unknown_customer", "loaded")],
        (F.max_by("reason", "line_no") == F.lit("invalid")).alias("cut_off"))
    # Each file's lines of an order are counted before the orders are compared across files.
    loaded = (judged.where((F.col("reason") == F.lit("loaded")) & F.col("order_id").isNotNull())
              .groupBy("file_name", "order_id").agg(F.count(F.lit(1)).alias("_n")))
    often = (loaded.groupBy("order_id").agg(F.sum("_n").alias("_all")).where(F.col("_all") > 1)
             .select("order_id"))
    repeated = (loaded.join(often, "order_id", "left_semi")
                .groupBy("file_name").agg(F.sum("_n").alias("repeated")))
    return (counts.join(repeated, "file_name", "left")
            .select("file_name", "lines", "blank", "invalid", "no_customer", "unknown_customer", "loaded",
                    F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"), "cut_off"))
