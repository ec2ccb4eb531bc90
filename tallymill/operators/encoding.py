"""Encoders and scalers that are fitted on one DataFrame and can be applied to others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    struct,
    when,
)

from tallymill.functions.columns import as_column, optimizer_barrier, quoted
from tallymill.functions.numbers import finite_or_null
from tallymill.operators.joins import Lookup, join_lookups
from tallymill.operators.ranking import with_running_sums
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizes import collect_at_most, create_small_df

# Default limit on the category levels used as columns or classes, since their names are collected to the driver.
MAX_LEVELS = 30_000


class OneHotEncoding(NamedTuple):
    """A row's 0/1 ``values`` of length ``size``, the names of its active indicators, and its category codes."""

    size: int
    values: Column
    hot_names: Column
    levels: Column


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table of ``column_name``, ``value`` and ``code``, which may be as large as the input data."""

    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Assign zero-based codes to each string column's distinct non-null values in code-point order."""
        values = materialize(_distinct_values(df, columns).withColumn("one", lit(1)))
        ranked = with_running_sums(
            values, ["value"], {"position": "one"}, by=["column_name"]
        )
        return cls(
            ranked.select(
                "column_name", "value", (col("position") - 1).cast("int").alias("code")
            )
        )

    def sizes(self, columns: Sequence[str]) -> list[int]:
        """Return the cardinality of each of ``columns``."""
        counts = dict(self.table.groupBy("column_name").count().collect())
        return [counts.get(column, 0) for column in columns]

    def encode(self, df: DataFrame, code_columns: Mapping[str, str]) -> DataFrame:
        """Add each column's code under its name in ``code_columns``. Null and unseen values encode to null."""
        return join_lookups(
            df,
            [
                Lookup(self._entries(column, column, code), column)
                for column, code in code_columns.items()
            ],
        )

    def decode(
        self,
        df: DataFrame,
        code_columns: Mapping[str, str],
        output_columns: Mapping[str, str],
    ) -> DataFrame:
        """Look up the original value for each column's code and add it under its name in ``output_columns``."""
        lookups = [
            Lookup(self._entries(column, output_columns[column], code), code)
            for column, code in code_columns.items()
        ]
        return join_lookups(df, lookups)

    def one_hot(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add the concatenated one-hot vectors of ``columns`` as ``indicators``, and the active names as ``hot_names``."""
        encoded_df, encoding = self.indicators(df, columns)
        new_columns = {"indicators": encoding.values, "hot_names": encoding.hot_names}
        return encoded_df.withColumns(new_columns).select(
            *map(as_column, dict.fromkeys([*df.columns, *new_columns]))
        )

    def indicators(
        self, df: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, OneHotEncoding]:
        """Return ``df`` with a temporary code column for each of ``columns``, and the one-hot encoding built on them."""
        code_columns = {
            column: f"_code_{index}" for index, column in enumerate(columns)
        }
        sizes = self.sizes(columns)
        vectors, names = [_zeros(lit(0))], []
        for (column, code_column), n_levels in zip(
            code_columns.items(), sizes, strict=True
        ):
            code, size = col(code_column), lit(n_levels)
            one_hot_vector = concat(
                _zeros(code), array(lit(1)), _zeros(size - code - 1)
            )
            vectors.append(coalesce(one_hot_vector, _zeros(size)))
            names.append(
                when(code.isNotNull(), concat(lit(f"{column}_"), as_column(column)))
            )
        arrays = (
            concat(*vectors),
            array_compact(array(*names)),
            array(*code_columns.values()),
        )
        return self.encode(df, code_columns), OneHotEncoding(sum(sizes), *arrays)

    def _entries(self, column: str, value_column: str, code_column: str) -> DataFrame:
        return (
            self.table.filter(col("column_name") == column)
            .select("value", "code")
            .toDF(value_column, code_column)
        )


def list_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
) -> dict[str, list[str]]:
    """Collect each string column's distinct non-null values in code-point order; raise if over ``max_levels`` in total.

    Use this when the output needs one column or class per level. Otherwise, use a :class:`Vocabulary`.
    """
    rows = collect_at_most(_distinct_values(df, columns), max_levels, "category levels")
    return {
        column: sorted(value for name, value in rows if name == column)
        for column in columns
    }


def indicator_names(levels: Mapping[str, Sequence[str]]) -> dict[str, str]:
    """Map column names to ``column_level`` labels. Each name is its label, numbered on a case-insensitive collision."""
    names, seen = {}, set()
    for label in (
        f"{column}_{level}"
        for column, column_levels in levels.items()
        for level in column_levels
    ):
        suffixed_names = (f"{label} ({number})" for number in count(2))
        name = next(
            candidate
            for candidate in chain([label], suffixed_names)
            if candidate.upper().casefold() not in seen
        )
        seen.add(name.upper().casefold())
        names[name] = label
    return names


def with_indicator_columns(
    df: DataFrame, levels: Mapping[str, Sequence[str]], drop_first: bool = False
) -> DataFrame:
    """Replace each column in ``levels`` with 0/1 indicator columns named by :func:`indicator_names`.

    Unlisted values encode to all zeros. Each row needs one lookup per column, and its indicators come from one vector.
    """
    levels = {
        column: column_levels[drop_first:] for column, column_levels in levels.items()
    }
    entries = [
        (column, level, code)
        for column, column_levels in levels.items()
        for code, level in enumerate(column_levels)
    ]
    vocabulary = Vocabulary(
        create_small_df(
            df.sparkSession, entries, "column_name string, value string, code int"
        )
    )
    (encoded_df, encoding), names = vocabulary.indicators(
        df, list(levels)
    ), indicator_names(levels)
    passthrough_columns = (
        quoted(name) for name in df.columns if name not in levels and name not in names
    )
    indicator_exprs = (
        f"_indicators[{index}] AS {quoted(name)}" for index, name in enumerate(names)
    )
    return encoded_df.withColumn(
        "_indicators", optimizer_barrier(encoding.values)
    ).selectExpr(*passthrough_columns, *indicator_exprs)


@dataclass(frozen=True)
class RangeScaler:
    """Min-max scaler that maps each column's fitted range to [0, 1], without clipping. A zero range is treated as 1."""

    ranges: Mapping[str, tuple[float, float] | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> RangeScaler:
        """Compute the minimum and maximum of each column's finite values."""
        bounds = df.agg(
            *(
                struct(F.min(value), F.max(value))
                for value in map(finite_or_null, columns)
            )
        ).first()
        return cls(
            {
                name: None if lo is None else (lo, hi)
                for name, (lo, hi) in zip(columns, bounds, strict=True)
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their :meth:`scaled` values."""
        return df.withColumns({name: self.scaled(name) for name in self.ranges})

    def scaled(self, name: str) -> Column:
        """Scale one fitted column. The result is null for missing values, or if the column had no values at fit time."""
        if self.ranges[name] is None:
            return lit(None).cast("double")
        lo, hi = self.ranges[name]
        return (finite_or_null(name) - lo) / (hi - lo or 1.0)


def _distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    if not columns:
        return create_small_df(df.sparkSession, [], "column_name string, value string")
    return df.unpivot([], list(columns), "column_name", "value").dropna().distinct()


def _zeros(n: Column) -> Column:
    return array_repeat(lit(0), n)
