"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["consumers", "assignments", "delivery_orders", "order_feed", "landing_files"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalise(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, sql: str, tables_dir: str, digits: int = 9):
    expected_cols, expected = _duck_rows(sql, tables_dir)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == expected_cols
    a, b = Counter(normalise(got, digits)), Counter(normalise(expected, digits))
    only_spark, only_sql = a - b, b - a
    assert not only_spark and not only_sql, (
        f"{sum(a.values())} rows from Spark, {sum(b.values())} from SQL; "
        f"only in Spark: {list(only_spark.items())[:3]}; only in SQL: {list(only_sql.items())[:3]}")


def _duck_rows(sql: str, tables_dir: str):
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
