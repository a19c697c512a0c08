"""General joins with suffixes, and join-then-count summaries.

Null keys match each other by default (``null_safe=True``), like an in-memory
table merge; pass ``null_safe=False`` for SQL equality.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_with_suffixes(left: DataFrame, right: DataFrame, on: list[str], how: str = "left",
                       suffixes: tuple[str, str] = ("_x", "_y"),
                       null_safe: bool = True) -> DataFrame:
    """Join on ``on``; the key columns appear once, other clashing names get
    the suffixes.  ``how`` is any Spark join type."""
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(f"_r_{c}") if c in on else
            (F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c)) for c in right.columns]
    lt, rt = left.select(*lsel), right.select(*rsel)
    eq = [(F.col(k).eqNullSafe(F.col(f"_r_{k}")) if null_safe else F.col(k) == F.col(f"_r_{k}"))
          for k in on]
    joined = lt.join(rt, reduce(lambda a, b: a & b, eq), how)
    right_kept = how.replace("_", "").replace("outer", "") in ("right", "full", "")
    out = []
    for c in left.columns:
        if c in on:
            out.append(F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) if right_kept else F.col(c))
        else:
            out.append(F.col(c + suffixes[0]) if c in clash else F.col(c))
    out += [F.col(c + suffixes[1]) if c in clash else F.col(c)
            for c in right.columns if c not in on]
    return joined.select(*out)


def join_group_count(left: DataFrame, right: DataFrame, on: list[str], group_col: str,
                     how: str = "inner", keep_null_group: bool = False,
                     rank_by_count: bool = False, null_safe: bool = True) -> DataFrame:
    """Join, count joined rows per ``group_col`` and number the groups.

    ``position`` ranks by the group value ascending, or with ``rank_by_count``
    by count descending then group value (nulls last).  The null group is
    dropped unless ``keep_null_group``.  The ranking runs on the grouped
    result, whose size is the number of distinct group values.
    """
    joined = join_with_suffixes(left, right, on, how, null_safe=null_safe)
    counts = joined.groupBy(group_col).agg(F.count(F.lit(1)).alias("count"))
    if not keep_null_group:
        counts = counts.where(F.col(group_col).isNotNull())
    order = ([F.desc("count"), F.col(group_col).asc_nulls_last()] if rank_by_count
             else [F.col(group_col).asc_nulls_last()])
    return counts.withColumn("position", F.row_number().over(Window.orderBy(*order)))
