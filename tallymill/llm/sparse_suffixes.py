"""A word-level sparse suffix array: sample suffixes by minimiser and find the windows they share.

Every window of ``min_words`` words selects the position of its ``head_words``-gram with the smallest hash. The choice
depends only on the window's content, so identical windows select the same relative offset, and only about one position
in twenty is sampled.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallymill.llm.batches import (
    lengths_to_parent_indices,
    ranges,
    run_starts,
    sliding_minima,
)
from tallymill.llm.words import TokenizedTexts, hash_ngrams, hash_spans

_POSITION_BITS = 32


@dataclass(frozen=True)
class PassageConfig:
    """Passages have at least ``min_words`` words. Suffixes are sampled and keyed by the first ``head_words`` words."""

    min_words: int = 50
    head_words: int = 8

    def __post_init__(self):
        if not 1 <= self.head_words < self.min_words:
            raise ValueError("head_words must be positive and below min_words")

    @property
    def reach(self) -> int:
        """The maximum offset of a minimiser within its window, in words."""
        return self.min_words - self.head_words


class Suffixes(NamedTuple):
    """Sampled suffix positions. Each has a context: the words ``[start, end)`` covered by the windows selecting it."""

    owner: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray
    head: np.ndarray
    context: np.ndarray


def select_suffixes(words: TokenizedTexts, passages: PassageConfig) -> Suffixes:
    """Return a batch's minimiser positions as word offsets within each text, with their head and context hashes.

    Periodic text selects the same context repeatedly. Repeats after the first are merged into one suffix spanning them.
    """
    hashes = words.hashes()
    head_hashes = hash_ngrams(hashes, passages.head_words)
    sort_keys = head_hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(head_hashes), dtype=np.uint64
    )
    n_windows = np.maximum(words.counts() - passages.min_words + 1, 0)
    window_starts = ranges(words.offsets[:-1], n_windows)
    minimizers = (
        sliding_minima(sort_keys, passages.reach + 1)[window_starts] % 2**_POSITION_BITS
    ).view(np.int64)

    run_offsets = run_starts(minimizers)
    starts = window_starts[run_offsets]
    ends = (
        starts
        + np.diff(run_offsets, append=len(window_starts))
        - 1
        + passages.min_words
    )
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    context_hashes = hash_spans(hashes, starts, ends).view(np.int64)

    matches_previous = (context_hashes[1:] == context_hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    keep_indices = np.delete(
        np.arange(len(run_offsets)),
        np.flatnonzero(matches_previous[1:] & matches_previous[:-1]) + 2,
    )
    positions = minimizers[run_offsets[keep_indices]]
    doc_indices = doc_indices[keep_indices]
    relative_offsets = (
        np.stack(
            [positions, starts[keep_indices], np.maximum.reduceat(ends, keep_indices)]
        )
        - words.offsets[doc_indices]
    )
    return Suffixes(
        doc_indices,
        *relative_offsets.astype(np.int32),
        head_hashes[positions].view(np.int64),
        context_hashes[keep_indices],
    )


def shared_windows(
    word_hashes: np.ndarray,
    lengths: np.ndarray,
    suffix_offsets: np.ndarray,
    passages: PassageConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: windows that also occur in another context, and windows that occur in an earlier one.

    ``word_hashes`` holds the concatenated contexts, and ``suffix_offsets`` the number of words before each suffix. Both
    masks have one row per context, and column j is the window that starts j words before the suffix.

    Suffixes that share their first n words are adjacent in sorted order, with a longest common prefix (LCP) of at least
    n between neighbours. Sorting the reversed preceding words gives the same property on the left. Two contexts share a
    window when their match extends far enough on both sides.
    """
    aligned = np.zeros((len(lengths), passages.reach + passages.min_words), np.uint64)
    aligned[
        lengths_to_parent_indices(lengths),
        ranges(passages.reach - suffix_offsets, lengths),
    ] = word_hashes
    right = _SortedRows(aligned[:, passages.reach :])
    left = _SortedRows(aligned[:, passages.reach - 1 :: -1])

    is_shared, is_later = np.zeros((2, len(lengths), passages.reach + 1), bool)
    for n_before in range(passages.reach + 1):
        n_after = passages.min_words - n_before
        valid_rows = np.flatnonzero(
            (suffix_offsets >= n_before) & (lengths - suffix_offsets >= n_after)
        )
        window_keys = (
            right.runs_agreeing(n_after)[valid_rows] * len(lengths)
            + left.runs_agreeing(n_before)[valid_rows]
        )
        _, first_indices, group_ids, counts = np.unique(
            window_keys, return_index=True, return_inverse=True, return_counts=True
        )
        is_shared[valid_rows, n_before] = counts[group_ids] > 1
        is_later[valid_rows, n_before] = (
            valid_rows[first_indices][group_ids] != valid_rows
        )
    return is_shared, is_later


class _SortedRows:
    """Rows in lexicographic order, with the longest common prefix length of each adjacent pair."""

    def __init__(self, rows: np.ndarray):
        rows = np.ascontiguousarray(rows)
        self._order = np.argsort(rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel())
        matches_previous = rows[self._order[1:]] == rows[self._order[:-1]]
        self._common = np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)

    def runs_agreeing(self, prefix_length: int) -> np.ndarray:
        """Return a group id per row, grouping rows by their first ``prefix_length`` values."""
        group_ids = np.zeros(len(self._order), np.int64)
        group_ids[self._order[1:]] = np.cumsum(self._common < prefix_length)
        return group_ids
