"""Calendar arithmetic on date columns."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    month,
    struct,
    trunc,
    when,
    year,
)

_UNITS = {"daily": None, "weekly": "week", "monthly": "month", "yearly": "year"}
GRAINS = tuple(_UNITS)


def period_start(day: str, grain: str) -> Column:
    """Truncate `day` to the start of its period at `grain`. Weeks start on Monday."""
    if grain not in _UNITS:
        raise ValueError(
            f"unknown grain {grain!r}; expected one of {', '.join(GRAINS)}"
        )
    unit = _UNITS[grain]
    return trunc(day, unit) if unit else col(day)


def explode_grains(day: str, period_column: str) -> Column:
    """Explode `day` into one row per `grain`, with the period start in `period_column`."""
    structs = [
        struct(lit(g).alias("grain"), period_start(day, g).alias(period_column))
        for g in GRAINS
    ]
    return inline(array(*structs))


def month_start(day: Column | str) -> Column:
    """Truncate `day` to the first day of its month."""
    return trunc(day, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def next_closing_day(day: Column, closing_days: Sequence[date]) -> Column:
    """Return the earliest closing day on or after `day`, or null if there is none."""
    return coalesce(*(when(day <= lit(end), lit(end)) for end in sorted(closing_days)))


def period_ends(first_day: date, last_day: date, months: int) -> list[date]:
    """List the month (1), quarter (3) or year (12) ends from `first_day` through `last_day`."""
    days = (
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    )
    return [
        day for day in days if day.month % months == 0 and (day + timedelta(1)).day == 1
    ]
