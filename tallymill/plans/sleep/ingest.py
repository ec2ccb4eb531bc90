"""Parse the sleep study's concatenated CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, greatest, transform, when
from pyspark.sql.types import DoubleType, IntegerType, LongType, NumericType, StringType

from tallymill.functions.numbers import parse_plain_decimal
from tallymill.functions.text import null_if_token
from tallymill.operators.cleaning import split_to_columns
from tallymill.sources.lines import OK, csv_fields, csv_value, store_parsed_lines
from tallymill.sources.tables import Results

# The fields of a record, in file order.
FIELD_TYPES = {
    "person_id": LongType(),
    "gender": StringType(),
    "age": IntegerType(),
    "occupation": StringType(),
    "sleep_duration": DoubleType(),
    "quality_of_sleep": IntegerType(),
    "physical_activity_level": IntegerType(),
    "stress_level": IntegerType(),
    "bmi_category": StringType(),
    "blood_pressure": StringType(),
    "heart_rate": IntegerType(),
    "daily_steps": IntegerType(),
    "sleep_disorder": StringType(),
}
# "None" is not a null token: it is a valid sleep_disorder value meaning no disorder.
NULL_TOKENS = ("", "NA", "N/A", "nan")
HEADER_PREFIX = "Person ID,"
PRESSURE_COLUMNS = ("systolic", "diastolic")
PRESSURE_PATTERN = "[0-9]{1,3}"


def split_blood_pressure(records_df: DataFrame) -> DataFrame:
    """Replace ``blood_pressure`` with ``systolic`` and ``diastolic``; both are null unless formatted like 120/80."""
    return split_to_columns(
        records_df,
        "blood_pressure",
        "/",
        dict.fromkeys(PRESSURE_COLUMNS, "int"),
        PRESSURE_PATTERN,
    )


def parse_sleep_lines(
    lines_df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse non-empty, non-header lines into a ``status`` and typed columns, which are null for invalid lines.

    The status reports the first error: ``malformed`` (quoting or field count), ``bad_number`` or ``bad_pressure``.
    """
    line = col("raw_line")
    fields = transform(
        csv_fields(line), lambda field: null_if_token(csv_value(field), null_tokens)
    )
    split_df = lines_df.filter(
        (line != "") & ~line.startswith(HEADER_PREFIX)
    ).withColumn("fields", fields)

    raw_columns = {name: get("fields", index) for index, name in enumerate(FIELD_TYPES)}
    numeric_columns = {
        name: parse_plain_decimal(raw_columns[name], data_type)
        for name, data_type in FIELD_TYPES.items()
        if isinstance(data_type, NumericType)
    }
    typed_df = split_blood_pressure(split_df.withColumns(raw_columns | numeric_columns))

    def has_parse_error(raw_name: str, parsed_name: str) -> Column:
        return raw_columns[raw_name].isNotNull() & col(parsed_name).isNull()

    status = (
        when(~array_size("fields").eqNullSafe(len(FIELD_TYPES)), "malformed")
        .when(
            greatest(*(has_parse_error(name, name) for name in numeric_columns)),
            "bad_number",
        )
        .when(has_parse_error("blood_pressure", "systolic"), "bad_pressure")
        .otherwise(OK)
    )
    is_ok = col("status") == OK
    value_columns = (
        when(is_ok, col(name)).alias(name)
        for name in typed_df.columns
        if name not in split_df.columns
    )
    return typed_df.withColumn("status", status).select(
        "line_id", "status", *value_columns, "raw_line"
    )


def ingest_sleep_records(
    lines_df: DataFrame, results: Results, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Write the typed table and the rejected lines, and return the typed table with one row per record."""
    return store_parsed_lines(
        parse_sleep_lines(lines_df, null_tokens), results, "records"
    )
