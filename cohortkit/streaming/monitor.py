"""Follow a running experiment while order files land.

An order may be sent again with other values, in any file and any sequence, so
a stream keeps the last record of every order as state, with each day and arm
that the order has ever counted for.  A batch stores the orders that it touched
once for each of these, without values where the order counts no longer.  Then
it adds up only the days that it touched, and stores their new figures.
Earlier feed files are not read again.

All of it lies below one folder and is written by batch number, so a batch
that is repeated after a failure replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.functions.scalars import money, parse_utc_timestamp, utc_date
from cohortkit.plans.audience import ARM, KEY
from cohortkit.plans.metrics import AMOUNT, TIME_TEXT
from cohortkit.sources import feed as FD

FIGURES = ["customers", "orders", "spend"]


def _last_records(placed: DataFrame) -> DataFrame:
    """The last record of every order, and each day and arm that the order has ever counted for."""
    return placed.groupBy("order_id").agg(
        F.max(F.struct("file_name", "line_no", "day", ARM, KEY, AMOUNT)).alias("last"),
        F.collect_set(F.when(F.col("day").isNotNull() & F.col(ARM).isNotNull(), F.struct("day", ARM))).alias("places"))


def _store_batch(out: str):
    def store(orders: DataFrame, batch: int) -> None:
        spark = orders.sparkSession
        here = F.struct("last.day", f"last.{ARM}") == F.col("place")
        (orders.select("order_id", "last", F.explode("places").alias("place"))
         .select("order_id", "place.*", *[F.when(here, F.col(f"last.{c}")).alias(c) for c in (KEY, AMOUNT)])
         .write.mode("overwrite").partitionBy("day").parquet(f"{out}/orders/batch={batch}"))
        every = spark.read.schema(f"order_id string, {ARM} string, {KEY} string, {AMOUNT} double, batch long, day date").parquet(f"{out}/orders")
        touched = every.where(F.col("batch") == batch).select("day").distinct()
        newest = (every.join(F.broadcast(touched), "day", "left_semi")  # a row for each day at most
                  .groupBy("day", ARM, "order_id").agg(F.max_by(F.struct(KEY, AMOUNT), "batch").alias("now"))
                  .select("day", ARM, "now.*"))
        # A day that has lost its orders gets zeros, which replace its earlier figures.
        (newest.groupBy("day", ARM)
         .agg(F.count_distinct(KEY).alias("customers"), F.count(KEY).alias("orders"),
              F.coalesce(F.sum(money(AMOUNT)).cast("double"), F.lit(0.0)).alias("spend"))
         .write.mode("overwrite").parquet(f"{out}/days/batch={batch}"))
    return store


def start_monitor(lines: DataFrame, population: DataFrame, out: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start to follow a stream of feed ``lines`` for the customers of
    ``population`` (customer_id, is_target), which lists each once.

    Started again with the same ``out``, it goes on where it ended.
    """
    records = FD.parse_lenient(lines, [("order_id", "string"), (KEY, "string"), (TIME_TEXT, "string"), (AMOUNT, "double")])
    placed = (records.where(F.col("order_id").isNotNull()).join(population, KEY, "left")
              .select("order_id", "file_name", "line_no", utc_date(parse_utc_timestamp(TIME_TEXT)).alias("day"), ARM, KEY, AMOUNT))
    writer = (_last_records(placed).writeStream.outputMode("update").foreachBatch(_store_batch(out))
              .option("checkpointLocation", f"{out}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def monitored_days(spark: SparkSession, out: str) -> DataFrame:
    """The figures so far: customers, orders and spend by day and arm."""
    stored = spark.read.schema(f"day date, {ARM} string, customers long, orders long, spend double, batch long").parquet(f"{out}/days")
    return (stored.groupBy("day", ARM).agg(F.max_by(F.struct(*FIGURES), "batch").alias("_now"))
            .select("day", ARM, "_now.*").where("orders > 0"))
