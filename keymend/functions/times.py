"""Conversions to and from ``TIMESTAMP_NTZ``. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    floor,
    format_string,
    isnotnull,
    minute,
    monthname,
    timestamp_add,
    when,
    year,
)

from keymend.functions.columns import ColumnOrName, as_column
from keymend.functions.numbers import integer_divide

# The last 100-nanosecond tick of the year 9999, counted from the FILETIME epoch (1601).
MAX_FILETIME_TICKS = 2_650_467_743_999_999_999
MICROSECONDS_PER_DAY = 86_400_000_000


def filetime_to_timestamp(ticks: ColumnOrName) -> Column:
    """Convert a FILETIME (100-nanosecond ticks since 1601) to a timestamp, floored to microseconds.

    Directories represent "never" as 0, the maximum integer or an invalid value; these return null.
    """
    text = as_column(ticks).cast("string")
    parsed_ticks = when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
    micros = integer_divide(
        when(parsed_ticks.between(1, MAX_FILETIME_TICKS), parsed_ticks), 10
    )
    return timestamp_add("MICROSECOND", micros, expr("TIMESTAMP_NTZ '1601-01-01'"))


def days_to_timestamp(days: ColumnOrName) -> Column:
    """Convert a possibly fractional number of days since 1900-01-01 to a timestamp."""
    micros = floor(as_column(days) * MICROSECONDS_PER_DAY).cast("bigint")
    return timestamp_add("MICROSECOND", micros, expr("TIMESTAMP_NTZ '1900-01-01'"))


def format_default_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in the database server's default style, such as ``Jan  5 2024  9:07AM``."""
    hour = F.hour(timestamp)
    formatted = format_string(
        "%s %2d %04d %2d:%02d%s",
        monthname(timestamp),
        dayofmonth(timestamp),
        year(timestamp),
        (hour + 11) % 12 + 1,
        minute(timestamp),
        when(hour < 12, "AM").otherwise("PM"),
    )
    return when(isnotnull(timestamp), formatted)
