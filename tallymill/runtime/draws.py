"""Deterministic per-row random number streams, generated within a task from each row's seeded hash."""

from __future__ import annotations

import math

import numpy as np

# The constants of the SplitMix64 generator (Steele, Lea and Flood 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LANES = 4
_LANE_VALUES = 2**16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_POISSON_BY_LANE_VALUE = np.searchsorted(
    _POISSON_CDF, (np.arange(_LANE_VALUES) + 0.5) / _LANE_VALUES
).astype(np.uint8)


def draw_random_bits(hashes: np.ndarray, index: np.ndarray | int) -> np.ndarray:
    """Return the value at ``index`` in the SplitMix64 stream seeded by each 64-bit hash, with NumPy broadcasting."""
    state = (
        hashes.view(np.uint64)
        + (np.atleast_1d(index).astype(np.uint64) + np.uint64(1)) * _INCREMENT
    )
    state = (state ^ (state >> np.uint64(30))) * _MULTIPLIERS[0]
    state = (state ^ (state >> np.uint64(27))) * _MULTIPLIERS[1]
    return state ^ (state >> np.uint64(31))


def draw_poisson_counts(hashes: np.ndarray, replicates: range) -> np.ndarray:
    """Return a (row, replicate) matrix of Poisson(1) counts: how often each row occurs in each bootstrap replicate.

    Independent counts approximate sampling n rows with replacement (Oza and Russell 2001) without a shuffle.
    """
    word_indices = np.arange(replicates.start // _LANES, -(-replicates.stop // _LANES))
    lanes = draw_random_bits(hashes[:, None], word_indices).view(np.uint16)
    offset = replicates.start % _LANES
    return _POISSON_BY_LANE_VALUE.take(lanes[:, offset : offset + len(replicates)])
