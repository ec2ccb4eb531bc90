"""Not-null, length, unique key and foreign key constraints, checked with queries because Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tallymill.functions.columns import quoted
from tallymill.operators.cleaning import (
    ValidationResult,
    all_present_sql,
    split_valid_rows,
)
from tallymill.runtime.sizes import create_small_df

_ROW_COUNT_CHECK = ("checked", "*")
_REPORT_SCHEMA = "table_name string, rule string, column_name string, n_checked bigint, n_violations bigint"


class ConstraintViolation(RuntimeError):
    """Raised to abort a load whose tables violate their constraints."""


@dataclass(frozen=True)
class TableConstraints:
    """Constraints for one table. Missing values, including NaN and infinity, violate only ``not_null``.

    Attributes:
        not_null: columns that must not have missing values.
        max_length: maximum length in code points for each listed string column.
        key: columns that together must be unique.
        parents: maps each foreign key column to its parent table, which must contain the value in a same-named column.
        ignore_case: key and foreign key columns that are lowercased before comparison.
    """

    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    key: Sequence[str] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    ignore_case: Sequence[str] = ()


def first_violation(df: DataFrame, constraints: TableConstraints) -> Column:
    """Return a message for each row's first not-null or length violation, or null if it has none."""
    reasons = [
        when(expr(condition), f"{rule}: {column}")
        for rule, column, condition in _iter_row_checks(df, constraints)
    ]
    return coalesce(*reasons, lit(None).cast("string"))


def validate_rows(df: DataFrame, constraints: TableConstraints) -> ValidationResult:
    """Reject rows that violate a not-null or length constraint."""
    return split_valid_rows(df, first_violation(df, constraints))


def build_violation_report(
    tables: Mapping[str, DataFrame],
    constraints: Mapping[str, TableConstraints],
    parent_tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return ``n_checked`` and ``n_violations`` per table, rule and column, including checks with no violations.

    Foreign keys are looked up in ``parent_tables``, which defaults to ``tables``. Each table is scanned once: a row
    emits a marker for every check it matches, and the markers from all tables are counted in one shuffle.
    """
    checks: list[tuple[str, str, str]] = []
    marker_dfs = []
    for name, df in tables.items():
        marker_exprs = []
        for rule, column, condition, key_columns in _iter_all_checks(
            df, constraints[name]
        ):
            marker_fields = f"{len(checks)} AS check, {_comparison_key_sql(key_columns, constraints[name])} AS value"
            checks.append((name, rule, column))
            marker_exprs.append(
                f"if({condition}, struct({marker_fields}, false AS is_parent), NULL)"
            )
            if rule == "no_parent":
                parent_df = (parent_tables or tables)[constraints[name].parents[column]]
                marker_dfs.append(
                    parent_df.selectExpr(
                        f"struct({marker_fields}, true AS is_parent) AS mark"
                    )
                )
        marker_dfs.append(
            df.selectExpr(f"explode(array({', '.join(marker_exprs)})) AS mark").dropna()
        )

    value_counts = (
        reduce(DataFrame.union, marker_dfs)
        .groupBy("mark.check", "mark.value")
        .agg(F.count("*").alias("n_rows"), F.max("mark.is_parent").alias("has_parent"))
    )
    check_counts = (
        value_counts.filter(~col("has_parent"))
        .groupBy("check")
        .agg(F.sum("n_rows"), F.count("*"))
    )
    totals = dict.fromkeys(checks, 0)
    for index, n_rows, n_values in check_counts.collect():
        totals[checks[index]] = (
            n_rows - n_values if checks[index][1] == "repeated_key" else n_rows
        )
    rows = [
        (*check, totals[check[0], *_ROW_COUNT_CHECK], count)
        for check, count in totals.items()
        if check[1:] != _ROW_COUNT_CHECK
    ]
    return create_small_df(check_counts.sparkSession, rows, _REPORT_SCHEMA)


def list_violations(report: DataFrame) -> list[str]:
    """Return one message per violated constraint in the report, or an empty list if all checks pass."""
    failed_checks = report.filter(col("n_violations") > 0).collect()
    return sorted(
        f"{row.table_name}.{row.column_name}: {row.n_violations} x {row.rule}"
        for row in failed_checks
    )


def raise_on_violations(report: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` if the report contains any violations."""
    if violations := list_violations(report):
        raise ConstraintViolation("; ".join(violations))


def _iter_row_checks(
    df: DataFrame, constraints: TableConstraints
) -> Iterator[tuple[str, str, str]]:
    """Yield the rule, column and SQL violation condition for each row-level check."""
    for column in constraints.not_null:
        yield "not_null", column, f"NOT ({all_present_sql(df, [column])})"
    for column, limit in constraints.max_length.items():
        yield "too_long", column, f"char_length({quoted(column)}) > {limit}"


def _iter_all_checks(
    df: DataFrame, constraints: TableConstraints
) -> Iterator[tuple[str, str, str, Sequence[str]]]:
    """Yield the rule, column, SQL row filter and comparison key columns for each check."""
    yield *_ROW_COUNT_CHECK, "true", []
    for check in _iter_row_checks(df, constraints):
        yield *check, []
    if constraints.key:
        yield "repeated_key", ",".join(constraints.key), all_present_sql(
            df, constraints.key
        ), constraints.key
    for column in constraints.parents:
        yield "no_parent", column, all_present_sql(df, [column]), [column]


def _comparison_key_sql(columns: Sequence[str], constraints: TableConstraints) -> str:
    key_exprs = (
        f"{'lower' if name in constraints.ignore_case else 'string'}({quoted(name)})"
        for name in columns
    )
    return f"CAST(array({', '.join(key_exprs)}) AS array<string>)"
