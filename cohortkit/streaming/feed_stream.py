"""Continuous order-feed ingest with Structured Streaming.

Feed lines are read as a file stream, parsed leniently (blank and malformed
lines are skipped, never fatal), filtered to known consumers with a
stream-static semi join, stripped of the deny-listed fields, stamped with the
processing date and appended to a Parquet orders table.  Progress lives in the
checkpoint folder: after a stop or an executor loss, a restart resumes from the
last committed batch and the file sink's commit log keeps every line in the
output exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortkit.plans.etl import matching_orders
from cohortkit.sources.feed import parse_lenient

FEED_LINE_SCHEMA = "file_name string, line_no bigint, line string"
STREAM_COLUMNS = ["order_id", "customer_id", "merchant_id", "order_created_at",
                  "order_total_amount", "coupon_code", "ingestion_date"]


def feed_stream(spark: SparkSession, feed_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of feed lines from the Parquet files landing in
    the folder ``feed_dir`` (only those matching ``file_glob`` if given)."""
    reader = spark.readStream.schema(FEED_LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def ingest_orders(lines: DataFrame, consumer_ids: DataFrame) -> DataFrame:
    """Known consumers' orders of a (streaming or batch) frame of feed lines."""
    return matching_orders(parse_lenient(lines), consumer_ids).select(*STREAM_COLUMNS)


def start_feed_ingest(spark: SparkSession, feed_dir: str, consumer_ids: DataFrame,
                      sink_path: str, checkpoint_path: str, file_glob: str | None = None,
                      available_now: bool = True, processing_time: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending known consumers' orders from the feed to ``sink_path``.

    With ``available_now`` the query processes everything that has landed and
    stops; otherwise it runs with the ``processing_time`` trigger until
    stopped.
    """
    orders = ingest_orders(feed_stream(spark, feed_dir, file_glob, max_files_per_trigger),
                           consumer_ids)
    writer = (orders.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(sink_path)
