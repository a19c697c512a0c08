"""Global ordering, exact sampling and the skew-safe previous-event operator.

None of these moves a whole table, group or key into one task:

* :func:`with_position` numbers rows in a total order with a range-partitioned
  sort plus per-partition offsets, instead of an unpartitioned window.
* :func:`with_running_total` sums a column along a total order in the same way.
* :func:`first_rows` keeps the first n rows of a total order by position.
* :func:`sample_exact` draws an exactly sized seeded sample from seeded
  per-copy ranks, picking the winners among a few candidates.
* :func:`previous_time` computes "the previous row's time" per key while
  cutting every key into hours.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.config import ensure_checkpoint_dir

NULL_RANGES = 64
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order_by``.

    The sort is range-partitioned across the cluster.  The sorted rows are
    checkpointed to the shared checkpoint folder so the numbering cannot change
    if a task is retried; each row's position is then the number of rows in
    earlier partitions plus its index in its own partition.  The offsets table
    has one row per partition, so broadcasting it is bounded.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    indexed = (ordered
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_idx", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS)))
    sizes = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_rows").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    return (indexed.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("bigint"))
            .drop("_pid", "_idx", "_offset"))


def with_running_total(df: DataFrame, order_by: list[Column], amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows up to each one in the total order ``order_by``.

    As in :func:`with_position`, the sort is range-partitioned and stored, and
    a small table has what the partitions before each one add up to.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    sums = ordered.groupBy("_pid").agg(F.sum(amount).alias("_sum"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    up_to = (Window.partitionBy("_pid").orderBy(*order_by)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.sum(amount).over(up_to))
            .drop("_pid", "_offset"))


def first_rows(df: DataFrame, order_by: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in the total order ``order_by`` (all if fewer).

    Filters on the global position instead of a single-task top-k merge, so
    the work stays spread however many partitions feed it.  When the input
    holds no more than ``n`` rows (a limited count stops after ``n + 1``), it
    is returned as it is, without the sort.
    """
    if df.limit(n + 1).count() <= n:
        return df
    return with_position(df, order_by, "_first_pos").where(
        F.col("_first_pos") <= F.lit(n)).drop("_first_pos")


def sample_exact(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement; the same input
    and seed always give the same rows.

    Every row copy gets an independent uniform rank ``r`` and the ``n``
    smallest ranks win.  Identical copies are first counted together, so a
    row repeated ``c`` times is one aggregate row, not a group in one task.
    For it, the smallest ``min(c, n)`` of ``c`` uniform ranks are generated
    directly as order statistics: ``log(1 - r_k)`` is a running sum of
    ``log(V_j) / (c - j + 1)`` over seeded uniforms ``V_j``.  The result has
    the same distribution as ranking every copy.

    Only ranks below a threshold ``t`` are kept, where ``t * rows`` exceeds
    ``n`` by ten standard deviations; the ``n`` winners are then picked among
    those few candidates.  Should fewer than ``n`` ranks fall below ``t``
    (practically never), all candidates are ranked by a distributed sort.
    """
    total = df.count()
    if total <= n:
        return df
    cols = [F.col(c) for c in df.columns]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    draws = (counted
             .withColumn("_h", F.xxhash64(F.lit(seed), *cols))
             .withColumn("_j", F.explode(F.sequence(
                 F.lit(1).cast("bigint"), F.least(F.col("_copies"), F.lit(n).cast("bigint"))))))
    bits = F.xxhash64(F.col("_h"), F.col("_j")).bitwiseAND(F.lit((1 << 53) - 1))
    uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
    term = F.log(uniform) / (F.col("_copies") - F.col("_j") + F.lit(1))
    per_row = Window.partitionBy("_h", *cols).orderBy("_j") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = draws.withColumn("_rank", -F.sum(term).over(per_row))
    order = [F.col("_rank"), F.col("_h"), F.col("_j")]
    threshold = min(1.0, (n + 10.0 * n ** 0.5 + 100.0) / total)
    if threshold < 1.0:
        bound = -math.log1p(-threshold)
        candidates = ranked.where(F.col("_rank") < F.lit(bound))
        if candidates.count() >= n:
            return candidates.orderBy(*order).limit(n).select(*df.columns)
    return first_rows(ranked, order, n).select(*df.columns)


def previous_time(df: DataFrame, key: str, time: str, tiebreak: list[str],
                  out: str = "prev_time", null_times: str = "preceding") -> DataFrame:
    """Add ``out``: the time of the row before each row of its ``key``.

    Rows of a key are ordered by ``time``, then ``tiebreak`` ascending, nulls
    last throughout; the first row of a key gets null.  ``key`` must not be
    null.  For rows with a null time,
    ``null_times="preceding"`` gives the preceding row's time (so only the
    first null-time row gets the key's latest time), ``"last_non_null"``
    gives every null-time row the key's latest non-null time.

    The rows of every key are cut into the hours of their time, and those
    without a time into NULL_RANGES parts, so no task holds a whole frequent
    key.  The first row of an hour takes the latest time of the earlier ones,
    from a table with one row for each key and hour.
    """
    if null_times not in ("preceding", "last_non_null"):
        raise ValueError("null_times must be 'preceding' or 'last_non_null'")
    t = F.col(time)
    # (is null, value) pairs make struct comparison order nulls last.
    tie = F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in tiebreak])
    hour = F.floor(F.unix_seconds(t) / F.lit(3600)).cast("bigint")
    without = F.lit(1 << 60) + F.pmod(F.xxhash64(tie), F.lit(NULL_RANGES))
    rows = df.withColumn("_bucket", F.coalesce(hour, without))

    w = Window.partitionBy(key, "_bucket").orderBy(
        t.asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak])
    rows = rows.withColumn("_lag", F.lag(t).over(w)).withColumn("_rn", F.row_number().over(w))

    per_bucket = rows.groupBy(key, "_bucket").agg(
        F.max(t).alias("_bmax"),
        F.min(F.when(t.isNull(), tie)).alias("_bfirst_null"))
    by_key = Window.partitionBy(key)
    earlier = by_key.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        key, "_bucket",
        F.max("_bmax").over(earlier).alias("_before"),
        F.max("_bmax").over(by_key).alias("_latest"),
        F.min("_bfirst_null").over(by_key).alias("_first_null"))

    joined = rows.join(per_bucket, [key, "_bucket"])
    first_in_bucket = F.col("_rn") == F.lit(1)
    if null_times == "last_non_null":
        null_prev = F.col("_latest")
    else:
        null_prev = F.when(first_in_bucket & tie.eqNullSafe(F.col("_first_null")), F.col("_latest"))
    prev = F.when(t.isNotNull(), F.when(first_in_bucket, F.col("_before")).otherwise(F.col("_lag"))) \
        .otherwise(null_prev)
    return (joined.withColumn(out, prev)
            .drop("_bucket", "_lag", "_rn", "_before", "_latest", "_first_null"))
