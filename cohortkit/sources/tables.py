"""Readers for the order tables stored as Parquet, and Parquet/CSV writers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The 17 order fields that carry personal data, address, dishes or scheduling
# and are removed on ingest.
ORDER_DENY_LIST = [
    "cpf", "customer_name", "delivery_address_city", "delivery_address_country",
    "delivery_address_district", "delivery_address_external_id",
    "delivery_address_latitude", "delivery_address_longitude", "delivery_address_state",
    "delivery_address_zip_code", "items", "merchant_latitude", "merchant_longitude",
    "merchant_timezone", "order_scheduled", "order_scheduled_date", "origin_platform",
]

# The order fields the analysis keeps.
ORDER_FIELDS = ["order_id", "customer_id", "merchant_id", "order_created_at", "order_total_amount"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``; ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def drop_fields(df: DataFrame, names: list[str] = ORDER_DENY_LIST) -> DataFrame:
    """Remove a deny-list of columns; names the frame lacks are ignored."""
    present = set(df.columns)
    return df.drop(*[n for n in names if n in present])


def _only_stored_rows(spark: SparkSession, path: str) -> None:
    """Refuse to replace a folder that holds anything but files of Spark's writers."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    try:
        found = files.load(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    others = [f for f in found if not f.rsplit("/", 1)[1].startswith("part-")]
    if others:
        raise ValueError(f"{path} holds files that are no stored table, such as {others[0]}")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, replacing an earlier table
    there, and return the stored one (which also cuts the lineage)."""
    _only_stored_rows(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Export ``df`` as CSV with a header line and no index column; spaces
    around a text are kept.  An earlier export at ``path`` is replaced."""
    _only_stored_rows(df.sparkSession, path)
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def spread_and_count(df: DataFrame, partitions: int = 200) -> tuple[DataFrame, int]:
    """Spread freshly read rows over ``partitions`` partitions and count them.

    A gzip file is read by one task, so the repartition gives later stages
    their parallelism; the count forces the load.
    """
    spread = df.repartition(partitions)
    return spread, spread.count()
