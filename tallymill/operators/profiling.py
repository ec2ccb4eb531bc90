"""Data profiling: column profiles, summary statistics, frequencies and cross-tabulations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnan,
    least,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from tallymill.functions.columns import as_column
from tallymill.functions.numbers import finite_or_null
from tallymill.operators.cleaning import (
    BY_COLUMN,
    unpivot_finite_values,
    reject_incomplete_rows,
)
from tallymill.operators.joins import join_group_stats
from tallymill.operators.quantiles import (
    QUARTILES,
    count_values,
    exact_quantiles,
    summarize_counts,
)
from tallymill.runtime.sizes import create_small_df

# Distance from a quartile to its box plot fence, in interquartile ranges.
_IQR_MULTIPLIER = 1.5


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, total row count and count of non-null, non-NaN values."""

    def profile_column(position: int, field: StructField) -> Column:
        value = as_column(field.name)
        if isinstance(field.dataType, DoubleType | FloatType):
            value = when(~isnan(value), value)
        return struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("n_rows"),
            count(value).alias("n_present"),
        )

    profiles = array(
        *(
            profile_column(position, field)
            for position, field in enumerate(df.schema, 1)
        )
    )
    return df.agg(profiles.alias("columns")).select(inline("columns"))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    counts = count_values(unpivot_finite_values(df, columns))
    stats_df = summarize_counts(counts, QUARTILES).withColumnRenamed(
        "std_sample", "std"
    )
    return _include_empty_columns(
        stats_df.select("column_name", "n", "mean", "std", "min", *QUARTILES, "max"),
        columns,
    )


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    per_milles: Sequence[int],
    method: Callable[[DataFrame, Mapping[str, float]], DataFrame] = exact_quantiles,
) -> DataFrame:
    """Return one row per column and ``per_mille``, with the value count ``n`` and the ``quantile`` from ``method``."""
    wide_df = method(
        unpivot_finite_values(df, columns),
        {str(per_mille): per_mille / 1000 for per_mille in per_milles},
    )
    long_df = _include_empty_columns(wide_df, columns).unpivot(
        ["column_name", "n"], None, "per_mille", "quantile"
    )
    return long_df.select("column_name", col("per_mille").cast("int"), "n", "quantile")


def compute_box_plot_stats(
    values: DataFrame, by: Sequence[str] = BY_COLUMN
) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each group."""
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    low_fence = q1 - _IQR_MULTIPLIER * (q3 - q1)
    high_fence = q3 + _IQR_MULTIPLIER * (q3 - q1)
    counts = count_values(values, by)
    quartiles = summarize_counts(counts, QUARTILES, by).select(*by, "n", *QUARTILES)
    return (
        join_group_stats(counts, quartiles, by)
        .groupBy(quartiles.columns)
        .agg(
            least(F.min(when(value >= low_fence, value)), q1).alias("lower_whisker"),
            greatest(F.max(when(value <= high_fence, value)), q3).alias(
                "upper_whisker"
            ),
            F.sum(col("n_values") * (value < low_fence).cast("int")).alias(
                "n_low_outliers"
            ),
            F.sum(col("n_values") * (value > high_fence).cast("int")).alias(
                "n_high_outliers"
            ),
        )
    )


def category_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` of each value per column, and its ``share`` of that column's non-null values."""
    string_df = df.select(
        *(as_column(name).cast("string").alias(name) for name in columns)
    )
    long_df = string_df.unpivot([], None, "column_name", "value").filter(
        col("value").isNotNull()
    )
    counts = long_df.groupBy("column_name", "value").agg(count("*").alias("n"))
    column_totals = broadcast(
        counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    )
    with_total = counts.join(column_totals, "column_name")
    return with_total.select(
        "column_name", "value", "n", (col("n") / col("total")).alias("share")
    )


def compute_category_share(
    df: DataFrame, column: str, match_values: Sequence[Any]
) -> DataFrame:
    """Return one row with the count and share of rows matching ``match_values``. The denominator includes nulls."""
    counts = df.agg(
        count("*").alias("n_rows"),
        count_if(as_column(column).isin(*match_values)).alias("n_matching"),
    )
    return counts.withColumn("share", try_divide("n_matching", "n_rows"))


def compute_group_extents(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each group's row count and the mean, min and max of ``columns``, excluding incomplete rows."""
    agg_exprs = [
        agg_func(name).cast("double").alias(f"{prefix}_{name}")
        for name in columns
        for prefix, agg_func in (("mean", avg), ("min", F.min), ("max", F.max))
    ]
    return (
        reject_incomplete_rows(df, [group_col, *columns])
        .accepted.groupBy(group_col)
        .agg(count("*").alias("n"), *agg_exprs)
    )


def pivot_means(
    df: DataFrame,
    by: Sequence[str],
    pivot_cols: Sequence[str],
    pivot_values: Mapping[str, Sequence[Any]],
    value_col: str,
) -> DataFrame:
    """Build a pivot table of the mean finite ``value_col``, with one row per ``by`` group, including null keys.

    ``pivot_values`` maps each output column name to the values of ``pivot_cols`` that it aggregates.
    """

    def conditional_mean(levels: Sequence[Any]) -> Column:
        condition = lit(True)
        for name, level in zip(pivot_cols, levels, strict=True):
            condition &= as_column(name).eqNullSafe(level)
        return avg(when(condition, finite_or_null(value_col)))

    return df.groupBy(*by).agg(
        *(conditional_mean(levels).alias(name) for name, levels in pivot_values.items())
    )


def _include_empty_columns(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row with ``n`` set to zero for each column that has no values."""
    names_df = create_small_df(
        stats_df.sparkSession, zip(columns), "column_name string"
    )
    return names_df.join(stats_df, "column_name", "left").fillna(0, ["n"])
