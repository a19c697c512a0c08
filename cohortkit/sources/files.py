"""Readers for exports that sit as files on a shared file system.

Plain and gzipped CSV files are read by Spark's CSV reader (a gzip file is one
task, so the result is spread with a repartition); JSON-lines files by the
text reader plus the feed parser, or by the JSON reader against a declared
schema.  Tar archives have no Spark reader: land them as binary files
(``spark.read.format("binaryFile")``) and use :mod:`cohortkit.sources.landing`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources import feed as FD
from cohortkit.sources.landing import NULL_TOKENS


def read_csv_files(spark: SparkSession, path: str | list[str],
                   types: dict[str, str] | None = None) -> DataFrame:
    """CSV files with a header line, plain or gzipped, every field read as
    text first; the null tokens become nulls, then ``types`` casts columns
    (``"timestamp"`` parses ISO-8601, ``"boolean"`` takes True/False)."""
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", True).option("inferSchema", False).csv(path))
    cols = []
    for name in raw.columns:
        c = F.when(F.col(name).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(F.col(name))
        kind = (types or {}).get(name)
        if kind == "timestamp":
            c = F.try_to_timestamp(c)
        elif kind == "boolean":
            c = F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))
        elif kind:
            c = c.try_cast(kind)
        cols.append(c.alias(name))
    return raw.select(*cols)


def read_feed_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """JSON-lines files as (file_name, line): one row per physical line."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))


def read_feed_lenient(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Typed order records of the lines that are exactly one JSON object."""
    return FD.with_record(read_feed_lines(spark, path)).select("file_name", *FD.typed_fields())


def read_feed_declared(spark: SparkSession, path: str | list[str],
                       schema: str = FD.DECLARED_SCHEMA, strict: bool = False) -> DataFrame:
    """JSON-lines files against a declared schema, with no inference pass.
    ``strict`` makes any malformed line fail the read."""
    mode = "FAILFAST" if strict else "PERMISSIVE"
    return spark.read.schema(schema).option("mode", mode).json(path)
