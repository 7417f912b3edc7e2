"""Casts for dirty input. Results do not depend on the session's ANSI mode or time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    nanvl,
    raise_error,
    rint,
    split,
    struct,
    substring,
    to_json,
    try_make_timestamp_ntz,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

# Stricter than Spark's built-in casts, which accept '12f', 'NaN', '0x1p3' and the bare year '2025'.
NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
DATE_PATTERN = rf"^\d{{4}}-\d\d-\d\d(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]\d\d:?\d\d)?)?\z"
TIMESTAMP_PATTERN = rf"^\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d\z"

# Timestamp formats that are detected automatically. The US formats put the month before the day.
_US_DATE_PATTERN = r"^\d\d?/\d\d?/\d{4}"
TIME_FORMATS = {
    "iso": DATE_PATTERN,
    "us_12h": rf"{_US_DATE_PATTERN} (?:0?[1-9]|1[0-2])(?::[0-5]\d){{1,2}} ?(?i:[AP]M)\z",
    "us_24h": rf"{_US_DATE_PATTERN}(?: (?:[01]?\d|2[0-3])(?::[0-5]\d){{1,2}})?\z",
}


def parse_number(text: Column) -> Column:
    """Parse a decimal with optional sign, exponent and surrounding whitespace as a double; null if invalid."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a time, as a date; null if invalid."""
    return when(text.rlike(DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, with a space or ``T`` separator, as ``timestamp_ntz``; null if invalid."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def time_format_of(text: Column) -> Column:
    """Return the name of the ``TIME_FORMATS`` entry that matches ``text``, or null if none does."""
    return coalesce(
        *[when(text.rlike(pattern), name) for name, pattern in TIME_FORMATS.items()]
    )


def parse_known_timestamp(text: Column) -> Column:
    """Parse any of the mutually exclusive ``TIME_FORMATS`` as ``timestamp_ntz``; null if invalid."""
    month, day, year, hour, minute, second = (
        coalesce(get(split(text, r"\D+"), index).try_cast("int"), lit(0))
        for index in range(6)
    )
    is_12_hour = text.rlike(TIME_FORMATS["us_12h"])
    hour = when(is_12_hour, hour % 12 + 12 * text.rlike("[Pp]").cast("int")).otherwise(
        hour
    )
    us_timestamp = try_make_timestamp_ntz(year, month, day, hour, minute, second)
    iso_timestamp = when(text.rlike(DATE_PATTERN), text.try_cast("timestamp_ntz"))
    return iso_timestamp.when(
        is_12_hour | text.rlike(TIME_FORMATS["us_24h"]), us_timestamp
    )


def to_number(value: Column, data_type: DataType) -> Column:
    """Cast a column of any type to double, converting NaN and unparseable values to null."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return nanvl(value, lit(None)).cast("double")
    if isinstance(data_type, (NumericType, BooleanType)):
        return value.cast("double")
    return parse_number(value.cast("string"))


def to_timestamp(
    value: Column, data_type: DataType, text_format: str | None = None
) -> Column:
    """Cast a column of any type to ``timestamp_ntz``, converting unparseable values to null.

    Strings are parsed as ISO 8601 unless ``text_format`` gives a Spark datetime pattern. Time-zone-aware timestamps
    are read in UTC, which is how writers without ``timestamp_ntz`` support store wall-clock times.
    """
    if isinstance(data_type, TimestampNTZType):
        return value
    if isinstance(data_type, TimestampType):
        return expr("TIMESTAMP_NTZ '1970-01-01'") + expr(
            "INTERVAL 1 MICROSECOND"
        ) * unix_micros(value)
    text = value.cast("string")
    if text_format:
        options = {"timestampNTZFormat": text_format}
        return from_json(
            to_json(struct(text.alias("time"))), "time timestamp_ntz", options
        )["time"]
    return when(text.rlike(DATE_PATTERN), text.try_cast("timestamp_ntz"))


def is_fractional(number: Column) -> Column:
    return number != rint(number)


def to_exact_long(number: Column) -> Column:
    """Cast a double to long; null unless it is a whole number."""
    return when(~is_fractional(number), number.try_cast("long"))


def zone_key(value: Column, data_type: DataType) -> Column:
    """Cast a zone ID to a long join key: ``'7.0'`` becomes 7 and unparseable values become null.

    A fractional ID such as 7.5 fails the job, because truncating it would match a different zone.
    """
    if isinstance(data_type, IntegralType):
        return value.cast("long")
    number = to_number(value, data_type)
    error = raise_error(concat(lit("Fractional zone id: "), number.cast("string")))
    return when(is_fractional(number), error).otherwise(number.try_cast("long"))


def date_key(value: Column, data_type: DataType) -> Column:
    """Cast a column to a date join key. Nulls are preserved, but an unparseable value fails the job."""
    if isinstance(data_type, DateType):
        return value
    parsed_date = to_timestamp(value, data_type).cast("date")
    error = raise_error(concat(lit("Unreadable date: "), value.cast("string")))
    return when(value.isNotNull(), coalesce(parsed_date, error))
