"""Read folders of externally exported CSV files that have no record IDs and a separate header per file.

Fields may contain newlines, so Spark's CSV reader would read each file in a single task. This module reads files as
lines instead, which keeps them splittable. Quotes are always paired within a record, so the few lines with an odd quote
count mark multiline record boundaries, and only those are compared with their neighbours. No record passes through Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StructType

from tallymill.functions.columns import optimizer_barrier
from tallymill.functions.numbers import parse_plain_decimal
from tallymill.functions.text import null_if_token
from tallymill.operators.cleaning import REASON_COLUMN
from tallymill.operators.joins import join_group_stats
from tallymill.operators.ranking import (
    with_running_maxima,
    with_running_sums,
    with_row_number,
)
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizes import broadcast_if_small
from tallymill.sources.csv import COMMON_NULL_TOKENS
from tallymill.sources.folders import Folder
from tallymill.sources.lines import OK, csv_fields, csv_value, number_by_split
from tallymill.sources.tables import Results

# Match the content of a quoted field, and a complete field with valid quoting.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_CLOSING_QUOTE_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


class ParsedExport(NamedTuple):
    """All records with typed columns, the raw fields of rejected records, and the rejected files."""

    records: DataFrame
    rejected_records: DataFrame
    rejected_files: DataFrame

    def store(self, results: Results) -> ParsedExport:
        """Write all three DataFrames and return the stored tables."""
        return ParsedExport(**results.write_all(**self._asdict()))


def read_exports(
    spark: SparkSession,
    folder: str,
    schema: str,
    headers: Mapping[str, str],
    null_tokens: Sequence[str] = COMMON_NULL_TOKENS,
) -> ParsedExport:
    """Parse CSV exports, reading each ``schema`` column from the first field whose header matches its ``headers`` entry.

    Each record has a 1-based ``position`` (ordered by file path, then by position in the file), a ``file_path`` and a
    ``status``: ``malformed`` for invalid quoting or a field count that differs from the header's, ``bad_number`` if a
    numeric field is not a plain decimal of its type, and ok otherwise. Values are null unless the status is ok. Files
    must be UTF-8. Empty lines are skipped, and files missing a required header, including empty files, are rejected.
    """
    source = Folder(spark, folder)
    target_schema = StructType.fromDDL(schema)
    required_headers = [headers[name] for name in target_schema.names]
    records = read_records(source)
    layouts = _resolve_file_layouts(records, required_headers)
    valid_layouts = layouts.filter(~array_contains("places", -1))
    data_records = join_group_stats(records, valid_layouts, ["file_path"]).filter(
        col("line_id") > col("header_id")
    )
    split_df = with_row_number(data_records, ["line_id"]).withColumn(
        "fields", optimizer_barrier(_fields(col("record")))
    )

    is_complete = array_size("fields").eqNullSafe(col("n_fields"))
    selected_fields = when(
        is_complete, transform("places", lambda index: col("fields")[index])
    )
    unquoted_fields = coalesce(
        transform(coalesce(selected_fields, "fields"), csv_value), array("record")
    )
    parsed_df = split_df.withColumn("is_complete", is_complete).withColumn(
        "fields", optimizer_barrier(unquoted_fields)
    )

    # Compute the string and typed values once. Inlining them at every use makes the generated code too large to optimise.
    string_values = transform("fields", lambda field: null_if_token(field, null_tokens))
    string_cols = {
        name: get("texts", index) for index, name in enumerate(target_schema.names)
    }
    numeric_fields = [
        field for field in target_schema if isinstance(field.dataType, NumericType)
    ]
    typed_cols = string_cols | {
        field.name: parse_plain_decimal(string_cols[field.name], field.dataType)
        for field in numeric_fields
    }
    typed_struct = struct(*(value.alias(name) for name, value in typed_cols.items()))
    parsed_df = parsed_df.withColumn(
        "texts", optimizer_barrier(string_values)
    ).withColumn("typed", optimizer_barrier(typed_struct))

    values = {name: col("typed")[name] for name in target_schema.names}
    status = when(~col("is_complete"), "malformed")
    for field in numeric_fields:
        status = status.when(
            string_cols[field.name].isNotNull() & values[field.name].isNull(),
            "bad_number",
        )
    validated_df = parsed_df.withColumn(
        "status", optimizer_barrier(status.otherwise(OK))
    )

    is_ok = col("status") == OK
    source_cols = ["position", "file_path"]
    missing_headers = (
        when(coalesce(get("places", index), lit(-1)) < 0, name)
        for index, name in enumerate(required_headers)
    )
    reason = concat(lit("no column "), concat_ws(", ", *missing_headers)).alias(
        REASON_COLUMN
    )
    rejected_files = (
        source.listing()
        .join(layouts, "file_path", "left")
        .filter("array_contains(places, -1) IS NOT FALSE")
    )
    return ParsedExport(
        validated_df.select(
            *source_cols,
            "status",
            *(when(is_ok, value).alias(name) for name, value in values.items()),
        ),
        validated_df.filter(~is_ok).select(
            *source_cols, "fields", col("status").alias(REASON_COLUMN)
        ),
        rejected_files.select("file_path", reason),
    )


def read_records(folder: Folder) -> DataFrame:
    """Return each CSV ``record`` with its ``file_path`` and a ``line_id`` that increases in source order."""
    lines = number_by_split(
        folder.scan("text", "line string", lineSep="\n"),
        ["file_path", "split_start"],
        "line_id",
    )
    lines = lines.join(
        broadcast_if_small(_find_multiline_records(lines)), "line_id", "left"
    )
    single_line_df = lines.filter(col("first_id").isNull()).select(
        "file_path", "line_id", "line"
    )
    sorted_lines = sort_array(collect_list(struct("line_id", "line")))["line"]
    multiline_groups = lines.filter(col("first_id").isNotNull()).groupBy(
        "file_path", "first_id"
    )
    multiline_df = multiline_groups.agg(array_join(sorted_lines, "\n"))
    records = single_line_df.union(materialize(multiline_df)).withColumn(
        "record", regexp_replace("line", r"\r\z", "")
    )
    return records.filter(~col("line").isin("", "\r")).drop("line")


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Map the ``line_id`` of each line in a multiline record to that record's ``first_id``.

    A line with an odd quote count may open a record, close one, or be ambiguous. Ambiguous lines are resolved from the
    most recent unambiguous line, so a stray quote does not corrupt the rest of the file.
    """
    line, opens, closes, row_number = map(col, ("line", "opens", "closes", "number"))
    has_odd_quotes = (
        octet_length(line) - octet_length(replace(line, lit('"')))
    ) % 2 == 1
    quote_flags = line.rlike(_UNCLOSED_QUOTE_PATTERN).alias("opens"), line.rlike(
        _CLOSING_QUOTE_PATTERN
    ).alias("closes")
    candidates_df = (
        lines.filter(has_odd_quotes)
        .select("file_path", "line_id", *quote_flags, lit(1).alias("one"))
        .filter(opens | closes)
    )
    numbered_df = with_running_sums(
        materialize(candidates_df), ["line_id"], {"number": "one"}, ["file_path"]
    )

    # "verdict" increases with the row number, and its parity matches the row numbers of opening lines from that row on.
    parity_df = numbered_df.withColumn(
        "verdict",
        when(opens != closes, 2 * row_number + (row_number + closes.cast("int")) % 2),
    )
    parity_df = materialize(parity_df)
    resolved_df = with_running_maxima(
        parity_df, ["number"], {"latest": "verdict"}, ["file_path"]
    )
    opening_lines = resolved_df.filter(row_number % 2 == coalesce("latest", lit(1)) % 2)
    record_starts = opening_lines.select(
        "file_path", (row_number + 1).alias("number"), col("line_id").alias("first_id")
    )
    spans = record_starts.join(parity_df.filter(closes), ["file_path", "number"])
    return spans.select(
        explode(sequence("first_id", "line_id")).alias("line_id"), "first_id"
    )


def _resolve_file_layouts(
    records: DataFrame, required_headers: Sequence[str]
) -> DataFrame:
    """Return each file's header line ID, field count and required header indices (``places``, -1 if missing)."""
    headers_df = records.groupBy("file_path").agg(
        F.min(struct("line_id", "record")).alias("header")
    )
    header_names = coalesce(
        transform(_fields(col("header.record")), csv_value), array()
    )
    field_indices = array(
        *(array_position("names", name).cast("int") - 1 for name in required_headers)
    ).alias("places")
    layout_cols = (
        col("header.line_id").alias("header_id"),
        size("names").alias("n_fields"),
        field_indices,
    )
    return materialize(
        headers_df.withColumn("names", optimizer_barrier(header_names)).select(
            "file_path", *layout_cols
        )
    )


def _fields(record: Column) -> Column:
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_VALID_RECORD_PATTERN), csv_fields(record)
    )
