"""Keyed merges as DataFrame transforms: last-write-wins deduplication, upsert and insert-only merge."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, struct, when

_TOLERANCE = 1e-9


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted ascending by ``order_by``. Rows are pre-aggregated before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    )
    return latest.select(
        *(
            name if name in keys else col("_latest")[name].alias(name)
            for name in df.columns
        )
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys and update existing ones, without deleting any. Both inputs must have one row per key.

    With ``order_by``, a target row is kept if it is newer than the batch row, so late-arriving data cannot overwrite
    it. Unmatched target rows only go through an anti join, which needs no shuffle for a small batch.
    """
    keys = list(keys)
    unmatched = target.join(batch, keys, "left_anti").select(*target.columns)
    if not order_by:
        return unmatched.unionByName(batch)
    matched = target.join(batch, keys, "left_semi").withColumn("_incoming", lit(False))
    candidates = matched.unionByName(batch.withColumn("_incoming", lit(True)))
    return unmatched.unionByName(
        get_latest_per_key(candidates, keys, [*order_by, "_incoming"]).drop("_incoming")
    )


def find_new_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose keys are not in the target, deduplicated by key.

    The target is first filtered to the batch's keys, so for a small batch it is scanned but not shuffled.
    """
    keys = list(keys)
    batch = batch.dropDuplicates(keys)
    return batch.join(target.join(batch, keys, "left_semi"), keys, "left_anti").select(
        *target.columns
    )


def merge_outcome(existing: Column, incoming: Column) -> Column:
    """Classify a key's upsert outcome from its existing and incoming values, given as structs (null if absent)."""
    return (
        when(incoming.isNull(), "untouched")
        .when(existing.isNull(), "inserted")
        .when(existing == incoming, "unchanged")
        .otherwise("updated")
    )


def with_merge_outcomes(
    after: DataFrame, before: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``outcome`` column to the merged table ``after``, using the labels from :func:`merge_outcome`.

    Doubles are compared with a relative tolerance of 1e-9, because floating-point means depend on summation order.
    """
    keys, old_row = list(keys), col("_before")

    def is_column_unchanged(name: str, dtype: str) -> Column:
        if dtype == "double":
            return F.abs(col(name) - old_row[name]) <= _TOLERANCE * greatest(
                F.abs(name), F.abs(old_row[name])
            )
        return col(name).eqNullSafe(old_row[name])

    joined = after.join(
        before.select(*keys, struct("*").alias("_before")), keys, "left"
    )
    joined = joined.join(
        batch.select(*keys, lit(True).alias("_incoming")), keys, "left"
    )
    is_unchanged = when(
        old_row.isNotNull(),
        reduce(and_, (is_column_unchanged(*column) for column in after.dtypes)),
    )
    return joined.select(
        *after.columns, merge_outcome(is_unchanged, col("_incoming")).alias("outcome")
    )
