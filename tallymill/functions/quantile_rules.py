"""Quantile estimation methods: linear interpolation and plotting positions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, get, greatest, least, lit, size

RankRule = Callable[[Column, float], Column]
"""Gives the fractional 1-based rank of quantile ``p`` among ``n`` sorted values."""

# Value of both plotting-position constants, alpha and beta (Cunnane 1978).
_PLOTTING_OFFSET = 0.4

CENTRAL_95 = (0.025, 0.975)


def linear_rank(n: Column, p: float) -> Column:
    """Return the rank for standard linear interpolation. The integers 1 to 10 have quartiles 3.25, 5.5 and 7.75."""
    return 1 + (n - 1) * float(p)


def plotting_rank(n: Column, p: float) -> Column:
    """Return the plotting-position rank. The integers 1 to 10 have quartiles 2.95, 5.5 and 8.05."""
    rank = n * float(p) + (_PLOTTING_OFFSET + (1 - 2 * _PLOTTING_OFFSET) * p)
    return greatest(least(rank, n.cast("double")), lit(1.0))


def interpolate(lower: Column, upper: Column, rank: Column) -> Column:
    """Linearly interpolate at a fractional rank between the values at the two adjacent integer ranks."""
    return lower + (upper - lower) * (rank - floor(rank))


def quantile_of_sorted(values: Column, p: float, rule: RankRule) -> Column:
    """Return quantile ``p`` of a short array sorted in ascending order, or null if it is empty."""
    rank = rule(size(values), p)
    lower, upper = (
        get(values, round_fn(rank).cast("int") - 1) for round_fn in (floor, ceil)
    )
    return interpolate(lower, upper, rank)
