"""Cast raw string columns to typed columns and split valid rows from invalid ones."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    get,
    lit,
    raise_error,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
)

from tallymill.functions.columns import as_column, quoted
from tallymill.functions.numbers import finite_sql, is_finite, parse_plain_decimal
from tallymill.functions.text import null_if_token

REASON_COLUMN = "reason"

BY_COLUMN = ("column_name",)
"""Grouping key of the :func:`unpivot_finite_values` output, and the default for operators that consume it."""


class ValidationResult(NamedTuple):
    """A DataFrame split into accepted and rejected rows. Rejected rows include a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def split_valid_rows(df: DataFrame, reason: Column) -> ValidationResult:
    """Accept rows where ``reason`` is null and reject the rest."""
    return ValidationResult(
        df.filter(reason.isNull()),
        df.withColumn(REASON_COLUMN, reason).filter(col(REASON_COLUMN).isNotNull()),
    )


def reject_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> ValidationResult:
    """Reject rows with a null, NaN or infinite value in any of ``columns`` (default: all columns)."""
    reasons = [
        when(~all_present(df, [name]), f"missing {name}")
        for name in columns or df.columns
    ]
    return split_valid_rows(df, coalesce(*reasons))


def all_present(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null and, if floating-point, finite."""
    return expr(all_present_sql(df, columns))


def all_present_sql(df: DataFrame, columns: Sequence[str]) -> str:
    """Return the :func:`all_present` predicate as a SQL string."""
    float_columns = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    }
    return " AND ".join(
        finite_sql(name) if name in float_columns else f"{quoted(name)} IS NOT NULL"
        for name in columns
    )


def replace_null_tokens(
    df: DataFrame, tokens: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace values equal to any of ``tokens`` with null in ``columns`` (default: all string columns)."""
    target_columns = _get_string_columns(df) if columns is None else columns
    return df.withColumns(
        {name: null_if_token(name, tokens) for name in target_columns}
    )


def find_token_positions(df: DataFrame, key: str, tokens: Sequence[str]) -> DataFrame:
    """Return the ``key`` and ``column_name`` of every string value equal to one of ``tokens``."""
    matches = [
        when(as_column(name).isin(*tokens), name)
        for name in _get_string_columns(df)
        if name != key
    ]
    return df.select(
        key, F.explode(array_compact(array(*matches))).alias("column_name")
    )


def cast_columns(
    df: DataFrame, schema: StructType | str, strict: bool = True
) -> DataFrame:
    """Cast string columns to the types in ``schema``. Integer casts truncate, so ``18.9`` becomes 18.

    Invalid values fail the job if ``strict`` is set, and become null otherwise.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.withColumns(
        {
            field.name: _cast_column(field.name, field.dataType, strict)
            for field in schema
        }
    )


def split_to_columns(
    df: DataFrame,
    column: str,
    separator: str,
    part_types: Mapping[str, str],
    part_pattern: str,
) -> DataFrame:
    """Replace a delimited ``column`` with one column per part, using the names and types in ``part_types``.

    All new columns are null unless there is exactly one part per name and each matches the regex ``part_pattern``.
    """
    text = as_column(column)
    escaped = re.escape(separator)
    parts = when(
        text.rlike(
            r"\A" + escaped.join([f"(?:{part_pattern})"] * len(part_types)) + r"\z"
        ),
        split(text, escaped),
    )
    typed_parts = [
        get(parts, index).try_cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(part_types.items())
    ]
    position = df.columns.index(column)
    return df.select(
        *map(as_column, df.columns[:position]),
        *typed_parts,
        *map(as_column, df.columns[position + 1 :]),
    )


def split_to_rows(
    df: DataFrame,
    column: str,
    separator: str,
    output_column: str,
    keep_null: bool = False,
) -> DataFrame:
    """Explode a delimited column into one row per untrimmed item. Null inputs are dropped unless ``keep_null`` is set."""
    explode = explode_outer if keep_null else F.explode
    return df.withColumn(
        output_column, explode(split(as_column(column), re.escape(separator)))
    ).drop(column)


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value``, dropping null, NaN and infinite values."""
    doubles_df = df.selectExpr(
        *map(quoted, keep),
        *(f"double({name}) AS {name}" for name in map(quoted, columns)),
    )
    return doubles_df.unpivot(list(keep), None, "column_name", "value").filter(
        is_finite("value")
    )


def with_overall_group(
    df: DataFrame, column: str, output_column: str, overall_label: str = "all"
) -> DataFrame:
    """Emit each row once for the ``overall_label`` group and, if ``column`` is non-null, once for that value's group."""
    groups = F.explode(array(lit(overall_label), as_column(column).cast("string")))
    return df.withColumn(output_column, groups).filter(col(output_column).isNotNull())


def _get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def _cast_column(name: str, data_type: DataType, strict: bool) -> Column:
    text = as_column(name)
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        value = coalesce(value, parse_plain_decimal(text, data_type))
    if not strict:
        return value
    error_message = concat(
        lit(f"{name} is not a valid {data_type.simpleString()}: "), text
    )
    return when(text.isNotNull(), coalesce(value, raise_error(error_message)))
