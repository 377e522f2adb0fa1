"""Totals, ratios and statistics with conventions shared by all reports.

Monetary amounts are summed exactly as decimals. Only ratios are floating point.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    covar_pop,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

MONEY = "decimal(38,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of `amount`, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY)


def money_total(amount: Column | str) -> Column:
    """Return the exact sum of `amount`, or 0 if there are no non-null values."""
    return zeroifnull(F.sum(amount)).cast(MONEY)


def count_total(count: Column | str) -> Column:
    """Return the sum of partial counts, or 0 if there are none."""
    return zeroifnull(F.sum(count))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles; null for a zero denominator. Decimal division keeps only six places."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return call_function("div", dividend, divisor)


def round_half_away(value: Column | str, places: int) -> Column:
    """Round `value` to `places` decimal places, half away from zero.

    Near-ties are resolved on the scaled double, whereas `F.round(value, places)` would use the
    value's shortest decimal representation.
    """
    scale = 10.0**places
    return F.round(_to_double(value) * scale) / scale


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
