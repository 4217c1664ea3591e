"""Exact arithmetic on amounts and counters."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    count,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DataType

from keymend.functions.columns import ColumnOrName, as_column

TOTAL_TYPE = "decimal(38,5)"


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the truncated quotient. ``/`` would cast to double and lose precision."""
    return call_function("div", as_column(dividend), lit(divisor))


def is_numeric(text: ColumnOrName) -> Column:
    """Check whether the string can be cast to a decimal; false for null."""
    return as_column(text).try_cast("decimal(38,1)").isNotNull()


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum, treating nulls as 0."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def strict_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum, or null if any amount is null (``sum`` skips nulls)."""
    return when(count(amount) == count("*"), F.sum(amount))


def cast_or_fail(value: ColumnOrName, data_type: DataType) -> Column:
    """Cast to a narrower numeric type, failing the job on overflow even when ANSI mode is off."""
    value = as_column(value)
    message = concat(
        value.cast("string"), lit(f" overflows {data_type.simpleString()}")
    )
    return coalesce(
        value.try_cast(data_type), when(value.isNotNull(), raise_error(message))
    )
