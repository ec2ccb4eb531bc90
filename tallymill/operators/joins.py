"""Skew-aware equi-joins and related join helpers."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    xxhash64,
)

from tallymill.functions.columns import as_column
from tallymill.operators.frequent_keys import KeyCounts, find_frequent_keys, key_hash
from tallymill.runtime.parallel import map_concurrently, get_shuffle_partitions
from tallymill.runtime.sizes import (
    broadcast_if_small,
    is_known_small,
    get_max_rows_per_task,
    create_small_df,
)

# A key that is frequent on neither side can produce up to roughly this multiple of the per-task row limit in one task.
_DEFAULT_TASK_COUNT = 100
# Salted keys are hash partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 16
_KEY_HASH = "_key_hash"


class Lookup(NamedTuple):
    """A lookup ``table`` and its join ``key``, which must be unique in that table."""

    table: DataFrame
    key: str


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    many_to_many: bool = False,
) -> DataFrame:
    """Return the same result as ``left.join(right, keys, how)``, salting hot keys to reduce skew.

    Rows with a hot key are salted by a hash of the whole row, so they should include a unique ID. Matching rows on
    the other side are replicated once per salt.

    By default, ``right`` is assumed to have few rows per key, and salting is skipped if the planner knows it is small.
    With ``many_to_many`` (inner joins only), hot keys are identified by their output row count, and both sides are
    salted to split that output into similarly sized buckets.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        many_to_many and how != "inner"
    ):
        raise ValueError(f"cannot balance this kind of join: {how}")
    keys = list(keys)
    if not many_to_many:
        return _salted_many_to_one_join(left, right, keys, how, counted=left)
    return salted_many_to_many_join(
        left, right, keys, *estimate_join_key_counts([left, right], keys)
    )


def estimate_join_key_counts(
    dfs: Sequence[DataFrame], keys: Sequence[str]
) -> list[KeyCounts]:
    """Estimate each DataFrame's frequent key counts at the resolution needed for a many-to-many join."""
    spark = dfs[0].sparkSession
    resolution = math.isqrt(_DEFAULT_TASK_COUNT * get_max_rows_per_task(spark))
    return map_concurrently(
        spark, lambda df: find_frequent_keys(df, keys, resolution), dfs
    )


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_counts: KeyCounts,
    right_counts: KeyCounts,
) -> DataFrame:
    """Run a many-to-many :func:`skew_join` with precomputed key counts, which affect the plan but not the result."""
    left_salts, right_salts = _compute_salt_counts(
        left.sparkSession, left_counts, right_counts
    )
    if not left_salts:
        return left.join(right, keys)
    # Shuffle even if one side could be broadcast, because it is the join output that needs to be evenly distributed.
    salted_keys = [*keys, "_left_salt", "_right_salt"]
    left, right = _add_salt(left, right, keys, left_salts, "_left_salt")
    right, left = _add_salt(right, left, keys, right_salts, "_right_salt")
    left, right = (
        df.repartition(get_shuffle_partitions(df.sparkSession), *salted_keys)
        for df in (left, right)
    )
    return left.join(right, salted_keys).drop("_left_salt", "_right_salt")


def join_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left-join each lookup in order. Hot keys are detected on the original ``df`` to avoid recomputing joins."""
    return reduce(
        lambda acc, lookup: _salted_many_to_one_join(
            acc, lookup.table, [lookup.key], "left", counted=df
        ),
        lookups,
        df,
    )


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join ``stats_df`` (one row per group) to ``df``, using a broadcast if it is small and a shuffle otherwise."""
    return skew_join(df, broadcast_if_small(stats_df), by)


def join_ignoring_case(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Run a many-to-many inner join on two string columns after Unicode lowercasing. Nulls never match."""
    left = left.filter(col(left_key).isNotNull()).withColumn("_lower", lower(left_key))
    right = right.filter(col(right_key).isNotNull()).withColumn(
        "_lower", lower(right_key)
    )
    return skew_join(left, right, ["_lower"], many_to_many=True).drop("_lower")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join with null-safe equality, so null keys match as they do in ``groupBy``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def align_columns(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join DataFrames on a shared unique ``key``."""
    joined, *remaining_dfs = dfs
    for df in remaining_dfs:
        joined = joined.join(df, key, "full")
    return joined


def _salted_many_to_one_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, counted: DataFrame
) -> DataFrame:
    if is_known_small(right):
        return left.join(right, keys, how)
    salt_counts, _ = _compute_salt_counts(
        left.sparkSession, find_frequent_keys(counted, keys), KeyCounts({}, others=1)
    )
    if not salt_counts:
        return left.join(right, keys, how)
    left, right = _add_salt(left, right, keys, salt_counts, "_salt")
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def _compute_salt_counts(
    spark: SparkSession, left: KeyCounts, right: KeyCounts
) -> tuple[dict[int, int], dict[int, int]]:
    """Return the left and right salt counts for each hot key hash. A hash collision only salts an extra key."""
    rows_per_bucket = get_max_rows_per_task(spark)
    max_buckets = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    left_salts, right_salts = {}, {}
    for key in {*left.listed, *right.listed}:
        n_left, n_right = left.of(key), right.of(key)
        if (
            n_buckets := min(math.ceil(n_left * n_right / rows_per_bucket), max_buckets)
        ) > 1:
            # Giving each bucket equally many rows from both sides minimizes replication.
            left_salts[key] = min(
                math.ceil(math.sqrt(n_buckets * n_left / n_right)), n_buckets
            )
            right_salts[key] = math.ceil(n_buckets / left_salts[key])
    return left_salts, right_salts


def _add_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    salt_counts: Mapping[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    hot_keys = broadcast(
        create_small_df(
            skewed_df.sparkSession,
            salt_counts.items(),
            f"{_KEY_HASH} long, _n_salts long",
        )
    )
    n_salts = coalesce("_n_salts", lit(1))

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined = df.withColumn(_KEY_HASH, key_hash(keys)).join(
            hot_keys, _KEY_HASH, "left"
        )
        return joined.withColumn(salt_col, salt_expr).drop(_KEY_HASH, "_n_salts")

    row_salt = pmod(xxhash64(*map(as_column, skewed_df.columns)), n_salts)
    return with_salt(skewed_df, row_salt), with_salt(
        replicated_df, explode(sequence(lit(0), n_salts - 1))
    )
