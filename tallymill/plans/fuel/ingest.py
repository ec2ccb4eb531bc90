"""Parse fuel test records: nine whitespace-delimited fields, with a quoted car name and ``?`` for missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    explode,
    get,
    least,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType

from tallymill.functions.columns import optimizer_barrier
from tallymill.functions.numbers import parse_plain_decimal
from tallymill.functions.text import null_if_token
from tallymill.sources.lines import OK, store_parsed_lines, whitespace_fields
from tallymill.sources.tables import Results

# Numeric fields in file order. The car name is the last field.
MEASURE_TYPES = {
    "mpg": DoubleType(),
    "cylinders": IntegerType(),
    "displacement": DoubleType(),
    "horsepower": DoubleType(),
    "weight": DoubleType(),
    "acceleration": DoubleType(),
    "model_year": IntegerType(),
    "origin": IntegerType(),
}
MEASURES = tuple(MEASURE_TYPES)
FIELDS = (*MEASURES, "car_name")
MISSING_TOKEN = "?"

_MAX_MAGNITUDE = 1e9


def parse_vehicle_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a ``status``, typed values (null if rejected) and the missing field names in ``gaps``.

    A line is rejected as ``field_count`` unless it has nine fields, and as ``bad_number`` unless each measure is ``?``
    or a plain decimal with magnitude below one billion.
    """
    fields = col("fields")
    raw = {name: get(fields, index) for index, name in enumerate(FIELDS)}
    split_df = lines_df.withColumn(
        "fields", optimizer_barrier(whitespace_fields("raw_line"))
    )
    typed_df = split_df.withColumns(
        {
            name: parse_plain_decimal(raw[name], dtype)
            for name, dtype in MEASURE_TYPES.items()
        }
    )

    def is_valid_measure(name: str) -> Column:
        return coalesce(
            F.abs(col(name).cast("double")) < _MAX_MAGNITUDE, raw[name] == MISSING_TOKEN
        )

    has_all_fields = array_size(fields).eqNullSafe(len(FIELDS))
    all_measures_valid = least(*map(is_valid_measure, MEASURES))
    status = (
        when(~has_all_fields, "field_count")
        .when(~all_measures_valid, "bad_number")
        .otherwise(OK)
    )
    missing = array_compact(
        array(*(when(raw[name] == MISSING_TOKEN, name) for name in FIELDS))
    )
    validated_df = typed_df.withColumns(
        {
            "car_name": null_if_token(raw["car_name"], [MISSING_TOKEN]),
            "gaps": when(has_all_fields, missing),
            "status": status,
        }
    ).withColumn("n_missing", array_size("gaps"))
    is_ok = col("status") == OK
    value_columns = (
        when(is_ok, col(name)).alias(name) for name in (*FIELDS, "n_missing")
    )
    return validated_df.select("line_id", "status", *value_columns, "gaps", "raw_line")


def find_missing_values(parsed_df: DataFrame) -> DataFrame:
    """Return the ``line_id`` and ``column_name`` of each missing value in lines that have all nine fields."""
    return parsed_df.select("line_id", explode("gaps").alias("column_name"))


def ingest_vehicles(lines_df: DataFrame, store: Results) -> DataFrame:
    """Write the typed table, rejected lines and missing values. Return the typed table, with one row per input line."""
    parsed_df = store_parsed_lines(parse_vehicle_lines(lines_df), store, "vehicles")
    store.write("gaps", find_missing_values(parsed_df))
    return parsed_df.drop("gaps")
