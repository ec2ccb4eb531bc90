"""Test helpers for comparing tables with each other and with DuckDB query results."""

import inspect
import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.keyed_table import KeyedTable

NAN, INF = math.nan, math.inf


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def run_sql(statement, data_folder):
    """Run a DuckDB statement against the Parquet tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def write_table(folder, name, rows, schema):
    """Write literal rows to the Parquet table ``name`` in a data folder."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(struct)),
        f"{folder}/{name}.parquet",
    )


def read_pandas(data_folder, name):
    """Read a Parquet table into pandas, treating nulls and infinities as NaN."""
    return (
        pq.read_table(f"{data_folder}/{name}.parquet")
        .to_pandas()
        .replace([INF, -INF], NAN)
    )


def plotting_quantile(values, p):
    """Return the quantile interpolated at rank ``n * p + 0.4 + 0.2 * p`` (Cunnane plotting position)."""
    return np.interp(
        len(values) * p + 0.4 + 0.2 * p, np.arange(1, len(values) + 1), np.sort(values)
    )


def to_sorted_rows(table):
    """Convert a DataFrame, Arrow table or list to row tuples, sorted on a key that ignores floating-point noise."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)
    rows = (
        tuple(cell.tolist() if hasattr(cell, "tolist") else cell for cell in row)
        for row in table
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two tables have the same rows in any order, with an absolute or relative tolerance for floats."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, statement, data_folder, tolerance=1e-9):
    """Assert that a DataFrame has the same column names, types and rows as the result of a DuckDB statement."""
    actual = df.toArrow()
    expected = run_sql(statement, data_folder)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(actual, expected, tolerance)


def list_queries_with_sql(queries, sql):
    """Return the names of public functions in module ``queries`` that have a matching statement in module ``sql``."""
    functions = inspect.getmembers(
        queries, lambda member: inspect.getmodule(member) is queries
    )
    return [
        name
        for name, _ in functions
        if not name.startswith("_") and hasattr(sql, name.upper())
    ]


@contextmanager
def stopping_after(step, table=""):
    """Patch the ``KeyedTable`` method ``step`` to run normally, then simulate a job failure if it ran on ``table``."""
    original = getattr(KeyedTable, step)

    def run_then_fail(self, batch):
        original(self, batch)
        if self.location.endswith(table):
            raise SimulatedJobFailure

    with mock.patch.object(KeyedTable, step, run_then_fail):
        yield


def _columns(table):
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
