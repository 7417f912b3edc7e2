"""Calendar arithmetic on dates and ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    lit,
    month,
    sequence,
    substring,
    transform,
    trunc,
    weekday,
    year,
)


def is_weekend(day: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(day) >= 5).cast("int")


def days_between(start: date, end: date) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    return transform(
        sequence(lit(0), lit((end - start).days)), lambda n: date_add(lit(start), n)
    )


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(trunc(day, "month").cast("string"), 1, 7)


def month_start(year_month: Column | str) -> Column:
    """Return the first date of a ``yyyy-MM`` month."""
    return concat(year_month, lit("-01")).try_cast("date")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in seconds.

    Unlike ``timestampdiff``, this ignores daylight saving transitions in the session time zone.
    """
    return (end - start).cast("decimal(18,6)").cast("double")


def date_parts(timestamp: Column) -> tuple[Column, Column]:
    """Return the wall-clock date and year of ``timestamp``."""
    day = timestamp.cast("date")
    return day, year(day)
