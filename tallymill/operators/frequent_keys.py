"""Find a table's most frequent keys (heavy hitters) without counting every key."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id, xxhash64

MAX_KEYS = 10_000

# The error of a frequent-items sketch with k entries (Misra and Gries 1982) is less than this factor times n / k.
_ERROR_FACTOR = 4
_MAX_MERGING_TASKS = 32
# Expected number of sampled rows for a key at the detection threshold.
_MIN_SAMPLE_HITS = 10


class KeyCounts(NamedTuple):
    """Estimated row counts of the most frequent keys by :func:`key_hash`, and an approximate upper bound for any other."""

    listed: Mapping[int, int]
    others: int

    def of(self, key: int) -> int:
        """Return an approximate upper bound on the row count of ``key``."""
        return self.listed.get(key, self.others)

    def times(self, other: KeyCounts) -> KeyCounts:
        """Estimate the key counts of an outer join of the two tables."""
        joined_counts = {
            key: max(self.of(key), 1) * max(other.of(key), 1)
            for key in {*self.listed, *other.listed}
        }
        return KeyCounts(joined_counts, max(self.others, 1) * max(other.others, 1))


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns."""
    return xxhash64(*keys)


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], resolution: int | None = None
) -> KeyCounts:
    """Estimate key frequencies in one scan. Each task emits a fixed-size sketch, which avoids shuffling the keys.

    The sketch error grows with the table size. If keys with more than ``resolution`` rows could be missed, a second
    pass finds them by counting a small sample.
    """
    hashes = df.select(key_hash(keys).alias("key"))
    merge_groups = hashes.withColumn(
        "merger", spark_partition_id() % _MAX_MERGING_TASKS
    ).groupBy("merger")
    sketches = merge_groups.agg(
        F.count("*"), expr(f"approx_top_k(key, {MAX_KEYS}, {MAX_KEYS})")
    ).toArrow()
    counts, entries = Counter(), sketches[2].combine_chunks().flatten()
    for key, count in zip(
        *(field.to_pylist() for field in entries.flatten()), strict=True
    ):
        counts[key] += count
    error_bound = _ERROR_FACTOR * sum(sketches[1].to_pylist()) // MAX_KEYS

    if resolution is not None and error_bound > resolution:
        error_bound, fraction = resolution, min(_MIN_SAMPLE_HITS / resolution, 1.0)
        sample_counts = (
            hashes.sample(fraction, seed=0)
            .groupBy("key")
            .count()
            .orderBy(desc("count"))
            .limit(MAX_KEYS)
        )
        counts = Counter(
            {key: round(count / fraction) for key, count in sample_counts.collect()}
        )
    return KeyCounts(
        {
            key: count
            for key, count in counts.most_common(MAX_KEYS)
            if count > error_bound
        },
        error_bound,
    )
