"""Shared helpers for reading document tables and joining operator results back to the input rows.

All operators follow the same rules. Null text is treated as empty. Rows with the same id and text are one document and
get the same result; null ids sort last. A result column overwrites an input column of the same name, and other input
columns never collide with intermediate columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    element_at,
    inline,
    lit,
    make_valid_utf8,
    nullif,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.llm.batches import text_slices
from tallymill.runtime.sizes import broadcast_if_small

KEY = ["id", "digest"]
KEY_SCHEMA = "id long, digest long"
NULL_ID_SENTINEL = 2**63 - 1


def sanitize_text(column: ColumnOrName) -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(as_column(column).cast("string"), lit("")))


def restore_null_id(column: ColumnOrName) -> Column:
    """Convert ``NULL_ID_SENTINEL`` back to null."""
    return nullif(as_column(column), lit(NULL_ID_SENTINEL))


def with_text_analysis(
    docs: DataFrame,
    text_column: str,
    analyze: Callable[[pa.Array], pa.StructArray],
    result_schema: str,
) -> DataFrame:
    """Add the ``result_schema`` columns by applying ``analyze`` to whole texts in batches of a few megabytes.

    Only the text column leaves the JVM, and no shuffle is needed.
    """
    schema = StructType.fromDDL(result_schema)

    def analyze_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [analyze(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    analysis = arrow_udf(analyze_batch, schema)(sanitize_text(text_column))
    # Wrap the UDF in a generator so it is evaluated once, no matter how many filters reference its output.
    return docs.select(
        *map(as_column, exclude_columns(docs.columns, schema.names)),
        inline(array(analysis)),
    )


class KeyedDocuments:
    """Documents keyed by (``id``, ``digest``), for operators that work on narrow rows and then join back to the text.

    All joins against these rows within a query reuse the same shuffle, so the text crosses the network only once.
    """

    def __init__(self, docs: DataFrame, id_column: str, text_column: str):
        self._columns = docs.columns
        self._text_column = text_column
        self._rows = docs.select(
            coalesce(as_column(id_column).cast("long"), lit(NULL_ID_SENTINEL)).alias(
                "id"
            ),
            xxhash64(as_column(text_column).cast("string")).alias("digest"),
            struct(*map(as_column, docs.columns)).alias("row"),
        )
        self.original_text = col("row")[text_column]

    def texts(self) -> DataFrame:
        """Return the key and sanitized ``text`` of every row."""
        return self._rows.select(*KEY, sanitize_text(self.original_text).alias("text"))

    def texts_with(self, annotations_df: DataFrame) -> DataFrame:
        """Inner join ``annotations_df``, returning the key, ``text`` and the annotations as a ``notes`` array."""
        return self._joined(annotations_df, "inner").select(
            *KEY, sanitize_text(self.original_text).alias("text"), "notes"
        )

    def rows_with(self, annotations_df: DataFrame) -> DataFrame:
        """Left join ``annotations_df``, returning every ``row`` with a ``notes`` array that is empty if unmatched."""
        return self._joined(annotations_df, "left").withColumn(
            "notes", coalesce("notes", array())
        )

    def rows_without(self, keys: DataFrame) -> DataFrame:
        """Anti join the input rows against the materialized ``keys``, broadcasting the keys if they are small."""
        return self.restored(
            self._rows.join(broadcast_if_small(keys), KEY, "left_anti"), {}
        )

    def distinct_rows_without(self, keys: DataFrame) -> DataFrame:
        """Deduplicate the input rows by key and anti join them against ``keys``."""
        return self.restored(
            self._rows.dropDuplicates(KEY).join(keys, KEY, "left_anti"), {}
        )

    def restored(
        self, rows: DataFrame, results: Mapping[str, Column], text: Column | None = None
    ) -> DataFrame:
        """Select the input columns followed by ``results``. If given, ``text`` replaces non-null original text."""
        columns = {
            name: col("row")[name] for name in exclude_columns(self._columns, results)
        }
        for name in columns:
            if text is not None and name.lower() == self._text_column.lower():
                columns[name] = when(self.original_text.isNotNull(), text)
        return rows.select(
            *(column.alias(name) for name, column in (columns | dict(results)).items())
        )

    def _joined(self, annotations_df: DataFrame, how: str) -> DataFrame:
        notes_array = sort_array(
            collect_set(struct(*exclude_columns(annotations_df.columns, KEY)))
        )
        joined = self._rows.join(
            annotations_df.groupBy(KEY).agg(notes_array.alias("notes")), KEY, how
        )
        # The optimizer cannot prune struct fields through an array, so every join reuses the same shuffle.
        return joined.withColumn("row", element_at(array("row"), 1))


def exclude_columns(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the column names that are not in ``excluded``, ignoring case."""
    excluded = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded]
