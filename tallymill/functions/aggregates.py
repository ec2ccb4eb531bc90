"""Aggregate functions that Spark lacks, or whose built-in versions are unreliable on constant input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    expr,
    greatest,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column, quoted


def has_multiple_values(column: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values. Avoids variance, which rounding can leave just above zero."""
    value = as_column(column)
    return F.min(value) < F.max(value)


def population_std(column: ColumnOrName) -> Column:
    """Return the population standard deviation, which is exactly zero for constant input."""
    return stddev_pop(as_column(column)) * has_multiple_values(column).cast("double")


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant (``corr`` would raise)."""
    x, y = as_column(x), as_column(y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), clamp_correlation(r))


def clamp_correlation(r: Column) -> Column:
    """Clamp a correlation to [-1, 1], since rounding error can push it slightly out of range."""
    return try_divide(r, greatest(F.abs(r), lit(1.0)))


def elementwise_sum(
    array_col: str, length: int, window_spec: str | None = None
) -> Column:
    """Sum arrays of a known ``length`` element-wise, as an aggregate or over a SQL ``window_spec``."""
    over_clause = f" OVER ({window_spec})" if window_spec else ""
    return expr(
        f"array({', '.join(f'sum({quoted(array_col)}[{index}]){over_clause}' for index in range(length))})"
    )
