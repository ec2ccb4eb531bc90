"""Deterministic pseudo-random values derived from row keys.

All randomness in the library comes from hashing a seed, a salt and the row key, never from ``rand()``. Results are
therefore reproducible across task retries, partitionings and clusters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftright, xxhash64

from tallymill.functions.columns import ColumnOrName, as_column

DEFAULT_SEED = 123


def seeded_hash(seed: int, salt: str, *columns: ColumnOrName) -> Column:
    """Return a signed 64-bit hash that is independent across seeds, salts (one per use case) and column values."""
    return xxhash64(lit(f"{salt}/{seed}"), *map(as_column, columns))


def hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1). The mapping is monotonically non-decreasing."""
    return shiftright(hash_value, 11) / 2.0**53 + 0.5
