"""Word shingle sets and task-local operations on bounded groups of them."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import lengths_to_offsets, lengths_to_parent_indices, ranges
from tallymill.llm.words import tokenize_whitespace, hash_ngrams, mix64, hash_spans

_MAX_MATRIX_CELLS = 4_000_000


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` percent for linking sets of ``shingle_words``-word shingles."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def links[Numbers](
        self, overlap: Numbers, size: Numbers, other_size: Numbers
    ) -> Numbers:
        """Return whether sets with the given sizes and overlap meet the threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def min_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of tokens a set of this size must share with another to meet the threshold."""
        return -(-self.percent * size // 100)


class PackedSets(NamedTuple):
    """Multiple sets stored as a flat ``members`` array with per-set ``sizes``."""

    members: np.ndarray
    sizes: np.ndarray

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the members of each set selected by ``mask``."""
        return np.diff(lengths_to_offsets(mask)[lengths_to_offsets(self.sizes)])

    def only(self, mask: np.ndarray) -> PackedSets:
        """Filter each set to the members selected by ``mask``."""
        return PackedSets(self.members[mask], self.count(mask))

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit fingerprint for each set of hashes."""
        prefix_sums = np.append(np.uint64(0), np.cumsum(self.members.view(np.uint64)))
        return mix64(np.diff(prefix_sums[lengths_to_offsets(self.sizes)])).view(
            np.int64
        )


def shingle_sets(column: pa.Array, n: int) -> PackedSets:
    """Return each text's distinct shingle hashes in ascending order.

    A text with fewer than ``n`` words produces a single shingle, or none if it has no words.
    """
    words = tokenize_whitespace(pc.ascii_lower(column))
    hashes = words.hashes()
    counts = words.counts()
    doc_offsets = words.offsets[:-1]
    sizes = np.maximum(counts - n + 1, 0)
    tokens = hash_ngrams(hashes, n)[ranges(doc_offsets, sizes)]

    short_docs = np.flatnonzero((counts > 0) & (counts < n))
    bounds = lengths_to_offsets(counts[short_docs])
    short_doc_hashes = hash_spans(
        hashes[ranges(doc_offsets[short_docs], counts[short_docs])],
        bounds[:-1],
        bounds[1:],
    )
    tokens = np.insert(
        tokens, lengths_to_offsets(sizes)[short_docs], short_doc_hashes
    ).view(np.int64)
    sizes[short_docs] = 1

    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    return PackedSets(tokens, sizes).only(is_first[:-1])


def intersection_sizes(left: PackedSets, right: PackedSets) -> np.ndarray:
    """Compute pairwise intersection sizes for two bounded groups of small-integer sets by matrix multiplication."""
    overlaps = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    n_columns = left.members.max(initial=0) + 1
    chunk_size = max(_MAX_MATRIX_CELLS // max(overlaps.shape), 1)
    for start in range(0, n_columns, chunk_size):
        columns = range(start, min(start + chunk_size, n_columns))
        overlaps += (
            _indicator_matrix(left, columns) @ _indicator_matrix(right, columns).T
        ).astype(np.int64)
    return overlaps


def smallest_reachable(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with the smallest id in its connected component."""
    while True:
        right = np.where(adjacency, np.minimum(left[:, None], right), right).min(axis=0)
        updated_left = np.where(adjacency, right, left[:, None]).min(axis=1)
        if (updated_left == left).all():
            return left, right
        left = updated_left


def _indicator_matrix(sets: PackedSets, columns: range) -> np.ndarray:
    matrix = np.zeros((len(sets.sizes), len(columns)), np.float32)
    is_in_range = (sets.members >= columns.start) & (sets.members < columns.stop)
    matrix[
        lengths_to_parent_indices(sets.sizes)[is_in_range],
        sets.members[is_in_range] - columns.start,
    ] = 1
    return matrix
