"""Helpers for referencing columns by name and preventing the optimizer from inlining expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a column name, treating dots and backticks literally."""
    return column if isinstance(column, Column) else expr(quoted(column))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Wide expressions use SQL to avoid a JVM call per Column operation."""
    return "`" + name.replace("`", "``") + "`"


def optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator, for use with ``withColumn``.

    The optimizer inlines a plain column's expression into every filter and lambda that uses it, and folds constants
    out of join keys and window partitions. A generator blocks both rewrites, so the value is computed once per row.
    """
    return explode(array(value))
