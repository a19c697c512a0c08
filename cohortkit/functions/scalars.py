"""Column expressions shared by the plans.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Times are instants (``TimestampType``); every field that is
read from a time (date, month, formatted text) is computed from epoch seconds
in UTC, whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Scale used to sum money exactly: amounts are summed as decimals, so that a
# total does not depend on how the rows were partitioned, then turned back
# into doubles.
MONEY = "decimal(38,6)"

# One day in microseconds, for whole 24-hour periods between two instants.
DAY_MICROS = 86_400_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """ISO-8601 text to an instant; without a zone it is in UTC.

    Null, empty or malformed text and a time without a date give null.
    """
    text = F.trim(_col(text))
    return F.try_to_timestamp(
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}$"), F.concat(text, F.lit(":00Z")))
        .when(text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d*)?$"), F.concat(text, F.lit("Z")))
        .when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), text))


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of an instant.

    Computed from whole days since the epoch, so it does not depend on the
    session time zone (nor on its daylight-saving changes).
    """
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86_400)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: ColumnOrName) -> Column:
    """Month of year (1-12) of an instant, in UTC, without the year."""
    return F.month(utc_date(ts))


def utc_period_month(ts: ColumnOrName) -> Column:
    """First day of the instant's UTC month: a year-aware period key."""
    return F.trunc(utc_date(ts), "month")


def format_utc_second(ts: ColumnOrName) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in UTC; null for a null instant."""
    secs = F.pmod(F.unix_seconds(_col(ts)), F.lit(86_400))
    clock = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                            ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"))
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(" "), clock)


def order_key(customer: ColumnOrName, ts: ColumnOrName, sep: str = "||") -> Column:
    """Customer id, separator and the order time to the second.

    Null when either part is null (``concat``, unlike ``concat_ws``, does not
    skip nulls).  Two orders of a customer in the same second share a key.
    """
    return F.concat(_col(customer).cast("string"), F.lit(sep), format_utc_second(ts))


def elapsed_days(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, rounded down.

    23:00 to 01:00 the next day is 0 days, unlike a calendar-day difference.
    """
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(DAY_MICROS)).cast("bigint")


def round_half_even(x: ColumnOrName, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves to even, on ``x * 10**places``."""
    scale = float(10 ** places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def percent(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    """``part / whole * 100`` rounded half-to-even; null when ``whole`` is 0."""
    ratio = F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
    return round_half_even(ratio * F.lit(100.0), places)


def next_month(month: ColumnOrName) -> Column:
    """The following month of year, 12 wrapping to 1."""
    return (_col(month) % F.lit(12)) + F.lit(1)


def money(x: ColumnOrName) -> Column:
    """An amount as an exact decimal for summing."""
    return _col(x).cast(MONEY)
