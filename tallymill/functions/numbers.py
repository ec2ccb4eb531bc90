"""Missing value handling, rounding and strict numeric parsing."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    signum,
    substring_index,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, IntegralType

from tallymill.functions.columns import ColumnOrName, as_column, quoted

# An optional sign, ASCII digits and at most one decimal point.
_PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
# Rounding offset: adding it reaches the next integer for a fraction of exactly 0.5, but not for anything smaller.
_JUST_BELOW_HALF = math.nextafter(0.5, 0)


def finite_sql(name: str) -> str:
    """Return the :func:`is_finite` predicate as a SQL string."""
    return (
        f"({quoted(name)} IS NOT NULL AND abs(double({quoted(name)})) < double('inf'))"
    )


def is_finite(name: str) -> Column:
    """Check whether a value is finite. Null, NaN and infinity yield false; the result is never null."""
    return expr(finite_sql(name))


def all_finite(names: Iterable[str]) -> Column:
    """Check whether all the given columns are finite."""
    return expr(" AND ".join(map(finite_sql, names)) or "true")


def finite_or_null(name: str) -> Column:
    """Cast to double, replacing NaN and infinity with null so that aggregates skip them."""
    return expr(f"if({finite_sql(name)}, double({quoted(name)}), NULL)")


def to_double_array(names: Iterable[str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in names)})")


def truncate(column: ColumnOrName) -> Column:
    """Truncate toward zero. The result stays a double, so it cannot overflow."""
    value = as_column(column)
    return value - value % 1


def round_to_int(column: ColumnOrName) -> Column:
    """Round half away from zero, returning null if the value is missing or overflows an int.

    Spark's ``round`` gives the same result but converts to decimal, which is many times slower.
    """
    value = as_column(column)
    return (value + signum(value) * _JUST_BELOW_HALF).try_cast("int")


def floor_div(dividend: Column | int, divisor: Column | int) -> Column:
    """Compute exact floor division of non-negative integers."""
    return call_function("div", lit(dividend), lit(divisor))


def ceil_div(dividend: Column | int, divisor: Column | int) -> Column:
    """Compute exact ceiling division of non-negative integers."""
    return floor_div(dividend + divisor - 1, divisor)


def divide_if_positive(dividend: Column, divisor: Column) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    return when(divisor > 0, try_divide(dividend, divisor))


def parse_plain_decimal(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse decimals like ``41``, ``41.0``, ``3120.`` or ``-.5``, returning null for other formats or on overflow.

    Exponents, whitespace, separators and tokens such as ``NaN`` are rejected, although a plain cast accepts some.
    Integral types are truncated toward zero on the string itself, so large ids do not lose precision.
    """
    text = as_column(text)
    valid_text = when(text.rlike(_PLAIN_DECIMAL), text)
    if not isinstance(data_type, IntegralType):
        value = valid_text.try_cast(data_type)
        return when(F.abs(value) < math.inf, value)
    integer_part = substring_index(valid_text, ".", 1)
    return (
        when(integer_part.isin("", "+", "-"), "0")
        .otherwise(integer_part)
        .try_cast(data_type)
    )
