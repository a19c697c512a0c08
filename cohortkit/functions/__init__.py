"""Column expressions: time handling, keys, rounding and statistics."""

from cohortkit.functions.scalars import (
    DAY_MICROS, MONEY, elapsed_days, format_utc_second, money,
    next_month, order_key, parse_utc_timestamp, percent, round_half_even, utc_date, utc_month,
    utc_period_month,
)
from cohortkit.functions.stats import normal_upper_tail, regularized_beta, student_t_upper_tail, welch_columns

__all__ = [
    "DAY_MICROS", "MONEY", "elapsed_days", "format_utc_second",
    "money", "next_month", "order_key", "parse_utc_timestamp", "percent", "round_half_even",
    "utc_date", "utc_month", "utc_period_month", "regularized_beta", "student_t_upper_tail",
    "normal_upper_tail", "welch_columns",
]
