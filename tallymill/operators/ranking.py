"""Distributed row numbers and running aggregates that avoid sorting a large group in a single task.

A window partitioned by group processes each entire group in one task. This module instead range-partitions the rows
into similarly sized ranges and processes each independently. A second, small window over one summary row per range
then provides the offset from the preceding ranges.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tallymill.functions.columns import as_column, optimizer_barrier
from tallymill.functions.randomness import hash_to_uniform
from tallymill.operators.joins import join_null_safe
from tallymill.runtime.parallel import get_shuffle_partitions
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizes import broadcast_if_small, fits_one_task, is_known_small

_RANGE = "_range"
_WHOLE_TABLE = "_whole_table"
_HASH_RANGES_PER_PARTITION = 8
_TOP_N_SALTS = 256


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number per ``by`` group, ascending by ``order_by``, which must be unique within the group."""
    df, by = _grouped(df, by)
    partitioned = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    id_cols = {_RANGE: spark_partition_id(), "_serial": monotonically_increasing_id()}
    with_ids = materialize(partitioned.withColumns(id_cols))

    range_stats = with_ids.groupBy(*by, _RANGE).agg(
        F.count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    n_preceding = coalesce(F.sum("_size").over(_preceding_ranges_window(by)), lit(0))
    offsets = range_stats.select(
        *by, _RANGE, (n_preceding + 1 - col("_first")).alias("_offset")
    )
    return (
        join_null_safe(with_ids, broadcast_if_small(offsets), [*by, _RANGE])
        .withColumn(name, col("_serial") + col("_offset"))
        .drop(_WHOLE_TABLE, _RANGE, "_serial", "_offset")
    )


def with_hash_position(
    df: DataFrame,
    hash_expr: Column,
    key: str,
    by: Sequence[str] = (),
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position``, ordered by a uniform 64-bit hash, and its group's ``n_rows``.

    Rows are ordered by ``strata`` first, if given. Equal-width ranges of a uniform hash are already balanced, so no
    sampling or checkpoint is needed.
    """
    with_ranges, by = _grouped(_with_hash_range(df, hash_expr), by)
    range_key = [*by, *strata, _RANGE]

    range_sizes = with_ranges.groupBy(range_key).agg(F.count("*").alias("_size"))
    offsets = range_sizes.select(
        *range_key,
        coalesce(
            F.sum("_size").over(_preceding_ranges_window(by, strata)), lit(0)
        ).alias("_offset"),
        F.sum("_size").over(_full_group_window(by, [*strata, _RANGE])).alias("n_rows"),
    )
    rank_in_range = row_number().over(
        Window.partitionBy(_RANGE, *by, *strata).orderBy("_hash", key)
    )
    return (
        join_null_safe(
            with_ranges.withColumn("position", rank_in_range),
            broadcast_if_small(offsets),
            range_key,
        )
        .withColumn("position", col("_offset") + col("position"))
        .drop(_WHOLE_TABLE, _RANGE, "_hash", "_offset")
    )


class HashOrder:
    """An ordering by a uniform 64-bit hash, used to split a DataFrame at exact positions without shuffling its rows.

    The first pass counts the rows per hash range. The second sorts only the keys in ranges containing a split point.
    """

    def __init__(self, df: DataFrame, hash_expr: Column, key: str):
        self._hashed, self._key = hash_expr, key
        self._keys = _with_hash_range(df, hash_expr).select(_RANGE, "_hash", key)
        self._sizes = sorted(self._keys.groupBy(_RANGE).count().collect())
        self.n_rows = sum(size for _, size in self._sizes)

    def among_first(self, counts: Collection[int]) -> dict[int, Column]:
        """Map each n in ``counts`` to a predicate matching exactly the first n rows. Intended for only a few counts."""
        offsets = [0, *accumulate(size for _, size in self._sizes)]
        range_indices = {
            count: bisect_left(offsets, count) - 1 for count in counts if count
        }
        splits = {
            count: (self._sizes[index][_RANGE], count - offsets[index])
            for count, index in range_indices.items()
        }

        rank_in_range = row_number().over(
            Window.partitionBy(_RANGE).orderBy("_hash", self._key)
        )
        ranked = self._keys.filter(
            col(_RANGE).isin([range_id for range_id, _ in splits.values()])
        ).withColumn("_rank", rank_in_range)
        candidates = ranked.filter(
            col("_rank").isin([rank for _, rank in splits.values()])
        ).collect()
        boundaries = {
            (range_id, rank): (hash_value, key)
            for range_id, hash_value, key, rank in candidates
        }

        def is_at_or_before(hash_value: int, key: object) -> Column:
            return (self._hashed < hash_value) | (
                (self._hashed == hash_value) & (as_column(self._key) <= key)
            )

        return {
            count: is_at_or_before(*boundaries[splits[count]]) if count else lit(False)
            for count in counts
        }


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[str],
    sums: Mapping[str, str],
    by: Sequence[str] = (),
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums per group, ascending by ``order_by`` and including the current row.

    ``sums`` maps each output column to its source column. ``totals`` does the same for sums over the whole group.
    ``df`` is read more than once, so it should be materialized.
    """
    return _with_running_aggregates(
        df,
        order_by,
        sums,
        by,
        totals or {},
        F.sum,
        lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
    )


def with_running_maxima(
    df: DataFrame,
    order_by: Sequence[str],
    maxima: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running maxima per group, ascending by ``order_by`` and including the current row. Nulls are ignored.

    For a column that increases with the sort order, this forward-fills the last non-null value, like an as-of join.
    """
    return _with_running_aggregates(df, order_by, maxima, by, {}, F.max, greatest)


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ascending by ``order_by`` and numbered from 1.

    For small limits, Spark filters each partition before the shuffle. For large inputs, the remaining rows are reduced
    in two stages using a salt, so that no task receives a group's candidates from every partition.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_row_number(df, order_by, by, name).filter(col(name) <= n)

    def keep_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn(name, rank).filter(col(name) <= n)

    if not is_known_small(df):
        df = keep_top_n(
            df.withColumn("_salt", spark_partition_id() % _TOP_N_SALTS), *by, "_salt"
        ).drop("_salt")
    return keep_top_n(df, *by).withColumn(name, col(name).cast("long"))


def top_n_rows(
    df: DataFrame, order_by: Sequence[str], n: int, name: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows, ascending by ``order_by`` with nulls last, each with a distinct 1-based position."""
    top_rows = (
        df.orderBy(*(as_column(column).asc_nulls_last() for column in order_by))
        .limit(n)
        .toArrow()
    )
    return df.sparkSession.createDataFrame(
        top_rows.add_column(0, name, pa.array(range(1, len(top_rows) + 1), pa.int32()))
    )


def _with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    running_cols: Mapping[str, str],
    by: Sequence[str],
    totals: Mapping[str, str],
    agg_func: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    df, by = _grouped(df, by)

    def build_running_exprs(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {
            name: agg_func(source).over(window) for name, source in running_cols.items()
        }

    def build_total_exprs(*sort_cols: str) -> dict[str, Column]:
        return {
            name: agg_func(source).over(_full_group_window(by, sort_cols))
            for name, source in totals.items()
        }

    if fits_one_task(df):
        return df.withColumns(
            build_running_exprs(*by) | build_total_exprs(*order_by)
        ).drop(_WHOLE_TABLE)

    # Range boundaries are sampled, so materialize the result to ensure both reads see the same ranges.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(_RANGE, spark_partition_id())
    )
    source_cols = dict.fromkeys([*running_cols.values(), *totals.values()])
    range_stats = partitioned.groupBy(*by, _RANGE).agg(
        *(agg_func(source).alias(source) for source in source_cols)
    )
    offset_exprs = {
        f"_before_{name}": agg_func(source).over(_preceding_ranges_window(by))
        for name, source in running_cols.items()
    }
    # A single struct key makes the join null-safe and lets it reuse the window's shuffle.
    range_key = struct(*by, _RANGE).alias("_range_key")
    offsets = range_stats.withColumns(offset_exprs | build_total_exprs(_RANGE)).select(
        range_key, *offset_exprs, *totals
    )
    return (
        partitioned.select("*", range_key)
        .withColumns(build_running_exprs("_range_key"))
        .join(offsets, "_range_key")
        .withColumns(
            {name: combine(col(name), col(f"_before_{name}")) for name in running_cols}
        )
        .drop(_WHOLE_TABLE, _RANGE, "_range_key", *offset_exprs)
    )


def _with_hash_range(df: DataFrame, hash_expr: Column) -> DataFrame:
    n_ranges = _HASH_RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return df.withColumn("_hash", hash_expr).withColumn(
        _RANGE, floor(hash_to_uniform(col("_hash")) * n_ranges)
    )


def _grouped(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame and its grouping columns, adding a constant group key if ``by`` is empty."""
    if by:
        return df, list(by)
    return df.withColumn(_WHOLE_TABLE, optimizer_barrier(lit(True))), [_WHOLE_TABLE]


def _preceding_ranges_window(
    by: Sequence[str], strata: Sequence[str] = ()
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*strata, _RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _full_group_window(by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    """Return a whole-group window. The ordering only serves to let Spark evaluate it with the running window."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
