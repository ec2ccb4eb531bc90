"""Lossless CSV round trips that preserve quotes, newlines and whitespace, and distinguish empty strings from null."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallymill.functions.columns import as_column
from tallymill.operators.cleaning import cast_columns, replace_null_tokens
from tallymill.sources.tables import Results

# Null tokens commonly written by spreadsheets and DataFrame libraries.
COMMON_NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, results: Results, name: str) -> str:
    """Write or overwrite this run's output ``name`` as CSV files with headers, and return the output path.

    Nulls are written as empty fields and empty strings as a pair of quotes.
    """
    results.writer(name, df).options(
        **_DIALECT, **_TIMESTAMP_FORMATS, lineSep="\n"
    ).csv(results.path(name))
    return results.path(name)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_tokens: Sequence[str] = (),
    line_ending: str | None = "\n",
) -> DataFrame:
    """Read CSV files with headers. Malformed records and values that do not match ``schema`` fail the job.

    Args:
        schema: the columns in file order. If omitted, names come from the header and each column's type is inferred
            as the first of bigint, double or string that all its values can be cast to.
        null_tokens: exact field values to read as null. Empty by default, since ``None`` or ``NA`` can be real values.
        line_ending: the record separator. None auto-detects it per file, but may alter line endings in quoted fields.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # Spark reads an unquoted empty field as nullValue, then converts every field equal to nullValue to null.
    # A random sentinel that never occurs in the data keeps quoted empty strings distinct from null.
    reader = spark.read.options(
        **_DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    string_schema = schema and StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = replace_null_tokens(
        reader.csv(path, schema=string_schema, lineSep=line_ending), null_tokens
    )
    return cast_columns(raw_df, schema or _infer_schema(raw_df))


def _infer_schema(df: DataFrame) -> StructType:
    def can_cast(name: str, data_type: str):
        return count(as_column(name).try_cast(data_type)) == count(as_column(name))

    cast_checks = df.agg(
        *(
            array(can_cast(name, "long"), can_cast(name, "double"))
            for name in df.columns
        )
    ).first()
    return StructType(
        [
            StructField(
                name,
                LongType() if is_long else DoubleType() if is_double else StringType(),
            )
            for name, (is_long, is_double) in zip(df.columns, cast_checks, strict=True)
        ]
    )
