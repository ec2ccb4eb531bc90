"""Read and write JSON Lines files, and parse JSON documents in string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    md5,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from tallymill.functions.columns import optimizer_barrier
from tallymill.sources.tables import Results

_WRITE_OPTIONS = {
    "ignoreNullFields": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_json_records(df: DataFrame, results: Results, name: str) -> str:
    """Write the output ``name`` as one JSON object per row, including null fields, and return its path."""
    results.writer(name, df).options(**_WRITE_OPTIONS).json(results.path(name))
    return results.path(name)


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read one JSON object per line. A line that does not match ``schema`` fails the job."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def with_json_field(
    df: DataFrame, json_col: str, field: str, data_type: str
) -> DataFrame:
    """Add the top-level ``field`` of the JSON string in ``json_col`` as a column of type ``data_type``.

    The result is null unless the entire string is one well-formed object containing the field. Unlike with
    ``from_json``, a nested value of the wrong type becomes null without affecting its siblings. For duplicate keys, the
    last value is kept; Spark only supports this through a session-level setting, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # Spark stops parsing after the first value, so wrap the input in an array with its own digest as a sentinel. The
    # input cannot contain its digest, so the digest is the second element only if the input was exactly one value.
    digest = md5(json_col)
    wrapped_json = concat(lit("["), col(json_col), lit(',"'), digest, lit('"]'))

    def extract_value(path: str, target_type: str) -> Column:
        return try_variant_get("_parsed", path, target_type)

    value = when(
        extract_value("$[1]", "string") == digest,
        extract_value(f"$[0].{field}", data_type),
    )
    parsed_df = df.withColumn(
        "_parsed", optimizer_barrier(try_parse_json(wrapped_json))
    )
    return parsed_df.withColumn(field, optimizer_barrier(value)).drop("_parsed")
