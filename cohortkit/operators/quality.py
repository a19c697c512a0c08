"""Data-quality checks on keys: nulls, duplicates and the NOT NULL + UNIQUE verdict.

Checks return the offending rows or a one-row verdict as DataFrames; nothing
is printed or collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ["table_name", "key_columns", "ok", "status", "offending_rows"]


def _known(df: DataFrame, cols: list[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if not cols or missing:
        raise ValueError(f"unknown key columns: {missing or cols}")


def _any_null(cols: list[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def null_key_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where any of ``cols`` is null (empty text is a value)."""
    _known(df, cols)
    return df.where(_any_null(cols))


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: ``column_name`` and its number of nulls."""
    _known(df, cols)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "nulls")


def duplicate_key_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every row whose key occurs in two or more rows, the first included, with
    ``copies`` = rows sharing the key.  Null keys are equal to each other.

    The key counts are a grouped aggregate joined back (null-safe), so a very
    frequent key is counted with partial aggregation instead of being
    gathered into one window partition.
    """
    _known(df, cols)
    counts = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    renamed = counts.select(*[F.col(c).alias(f"_k_{i}") for i, c in enumerate(cols)], "copies")
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{i}")) for i, c in enumerate(cols)]
    return df.join(renamed, cond).drop(*[f"_k_{i}" for i in range(len(cols))])


def check_key(df: DataFrame, cols: list[str], table_name: str) -> DataFrame:
    """NOT NULL and UNIQUE verdict for a key, as one row.

    ``status`` is ``nulls`` when any row has a null key column (offending rows
    are those rows, and duplicates are not examined), else ``duplicates`` when
    a key combination repeats (offending rows are every row of each repeated
    combination), else ``ok``.  One pass of a grouped count decides all three.
    """
    _known(df, cols)
    per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    has_null = _any_null(cols)
    verdict = per_key.agg(
        F.coalesce(F.sum(F.when(has_null, F.col("_n"))), F.lit(0)).alias("_null_rows"),
        F.coalesce(F.sum(F.when(~has_null & (F.col("_n") > 1), F.col("_n"))),
                   F.lit(0)).alias("_dup_rows"))
    status = (F.when(F.col("_null_rows") > 0, F.lit("nulls"))
              .when(F.col("_dup_rows") > 0, F.lit("duplicates")).otherwise(F.lit("ok")))
    offending = (F.when(F.col("_null_rows") > 0, F.col("_null_rows"))
                 .otherwise(F.col("_dup_rows")))
    return verdict.select(
        F.lit(table_name).alias("table_name"),
        F.array(*[F.lit(c) for c in cols]).alias("key_columns"),
        (status == F.lit("ok")).alias("ok"), status.alias("status"),
        offending.cast("bigint").alias("offending_rows"))


def failing_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """The rows that keep ``cols`` from being a complete and unique key, with a
    leading ``problem`` column.

    It is ``nulls`` where a key column is null, else ``duplicates`` where
    another row has the same key; the first such row is listed too.  Nulls in
    other rows do not hide duplicates.
    """
    nulls = null_key_rows(df, cols)
    repeated = duplicate_key_rows(df.where(~_any_null(cols)), cols)
    return (nulls.select(F.lit("nulls").alias("problem"), *df.columns)
            .unionByName(repeated.select(F.lit("duplicates").alias("problem"), *df.columns)))
