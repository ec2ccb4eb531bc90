"""An inverted index with batched block-max WAND search (Ding and Suel, 2011).

Blocks cover fixed ranges of entries, as in Dimopoulos, Nepomnyachiy and Suel (2013), and a term's maxima are stored
only for blocks that contain it. As in MaxScore (Turtle and Flood, 1995), an entry's most frequent terms are
non-essential: they cannot reach the threshold alone, so they count towards every upper bound for the block instead of
generating candidates. A query therefore computes bounds only for blocks with which it shares a rarer, essential term,
and the WAND cursors traverse those whose bound reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallymill.llm.batches import lengths_to_offsets, ranges, run_starts

BLOCK_ENTRIES = 4
# Block maxima are quantised to this many levels, rounding up, and fit in ``_STEP_BITS`` bits.
_STEPS, _STEP_BITS = 4000, 12
_MAXIMA_AT_ONCE = 2**18
_BLOCKS_AT_ONCE = 20_000


class TermBlocks(NamedTuple):
    """Candidate blocks per term: ``t`` is essential in ``blocks[offsets[t] : offsets[t + 1]]``.

    ``maxima`` holds the term's maximum weight in each of those blocks. ``rests`` holds, per block, an upper bound on
    the contribution of non-essential terms to an entry's score.
    """

    offsets: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray
    rests: np.ndarray


class BlockMaxIndex(NamedTuple):
    """Sorted postings encoded as ``term * n_entries + entry``, each with a weight in [0, 1] and its block maximum."""

    postings: np.ndarray
    weights: np.ndarray
    block_maxima: np.ndarray
    leads: TermBlocks

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        slack: float = 0.0,
    ) -> BlockMaxIndex:
        """Build an index from distinct pairs of zero-based term and entry ids, for thresholds above ``slack``.

        An entry's most frequent terms are non-essential as long as their cumulative weight is below ``slack``.
        """
        n_blocks = entries.max(initial=0) // BLOCK_ENTRIES + 1
        frequencies = np.bincount(terms)
        quantised = np.floor(weights * _STEPS).astype(np.uint16) + 1
        cumulative_weights = _running_totals(entries, -frequencies[terms], quantised)
        is_essential = cumulative_weights >= int(slack * _STEPS)
        nonessential_bounds = np.zeros(n_blocks, np.int64)
        np.maximum.at(
            nonessential_bounds,
            entries[~is_essential] // BLOCK_ENTRIES,
            cumulative_weights[~is_essential],
        )

        postings = terms * (n_blocks * BLOCK_ENTRIES) + entries
        order = np.argsort(postings)
        postings = postings[order]
        weights = weights[order]
        quantised = quantised[order]
        is_essential = is_essential[order]
        essential_keys, essential_maxima = _block_maxima(
            postings[is_essential], quantised[is_essential]
        )
        offsets = np.searchsorted(
            essential_keys, np.arange(len(frequencies) + 1) * n_blocks
        )
        term_blocks = TermBlocks(
            offsets,
            (essential_keys % n_blocks).astype(np.int32),
            essential_maxima,
            nonessential_bounds,
        )
        keys, maxima = _block_maxima(postings, quantised)
        maxima = maxima[np.searchsorted(keys, postings // BLOCK_ENTRIES)]
        return cls(
            np.append(postings, 2**62),
            np.append(weights, 0.0),
            np.append(maxima, np.uint16(0)),
            term_blocks,
        )

    def search(
        self, queries: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, entries and scores of hits reaching ``threshold``. Queries are term sets padded with -1."""
        if threshold * _STEPS <= self.leads.rests.max():
            raise ValueError(
                "the threshold must be positive and above the index's slack"
            )
        queries = np.sort(queries, axis=1)
        queries[:, 1:][queries[:, 1:] == queries[:, :-1]] = -1
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), self.weights[:0])]
        for query_ids, blocks, bounds in self.block_bounds(queries):
            candidates = np.flatnonzero(bounds >= int(threshold * _STEPS))
            for chunk in np.split(
                candidates, range(_BLOCKS_AT_ONCE, len(candidates), _BLOCKS_AT_ONCE)
            ):
                results += self._wand(
                    queries, query_ids[chunk], blocks[chunk], threshold
                )
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def block_bounds(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query ids, candidate blocks and quantised score upper bounds for each chunk of queries."""
        term_blocks = self.leads
        block_bits = len(self.leads.rests).bit_length()
        query_ids = np.nonzero(queries >= 0)[0]
        terms = queries[queries >= 0]
        starts = term_blocks.offsets[terms]
        lengths = term_blocks.offsets[terms + 1] - starts
        query_starts = run_starts(query_ids)
        chunk_starts = query_starts[
            run_starts(lengths_to_offsets(lengths)[query_starts] // _MAXIMA_AT_ONCE)
        ]
        for chunk in (
            slice(*endpoints) for endpoints in pairwise([*chunk_starts, len(terms)])
        ):
            indices = ranges(starts[chunk], lengths[chunk])
            pairs = np.repeat(
                query_ids[chunk] << block_bits, lengths[chunk]
            ) | term_blocks.blocks.take(indices)
            sorted_keys = np.sort(
                pairs << _STEP_BITS | term_blocks.maxima.take(indices)
            )
            runs = run_starts(sorted_keys >> _STEP_BITS)
            pairs = sorted_keys[runs] >> _STEP_BITS
            sums = np.add.reduceat(sorted_keys & 2**_STEP_BITS - 1, runs)
            blocks = pairs & 2**block_bits - 1
            yield pairs >> block_bits, blocks, sums + term_blocks.rests.take(blocks)

    def _wand(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        blocks: np.ndarray,
        threshold: float,
    ) -> list[tuple]:
        """Run WAND on all candidate blocks in lockstep, scoring a pivot entry only once no cursor is behind it."""
        n_entries = len(self.leads.rests) * BLOCK_ENTRIES
        targets = blocks * BLOCK_ENTRIES
        results = []
        while len(query_ids):
            terms = queries[query_ids].astype(np.int64)
            ends = (blocks + 1) * BLOCK_ENTRIES
            cursors = np.searchsorted(
                self.postings, terms * n_entries + targets[:, None]
            )
            entries = np.minimum(
                self.postings[cursors] - terms * n_entries, ends[:, None]
            )

            order = np.argsort(entries, axis=1)
            bounds = np.take_along_axis(
                self.block_maxima[cursors], order, axis=1
            ).cumsum(axis=1)
            sorted_entries = np.take_along_axis(entries, order, axis=1)
            pivots = np.where(
                bounds >= threshold * _STEPS, sorted_entries, ends[:, None]
            ).min(axis=1)

            aligned = np.flatnonzero((pivots == sorted_entries[:, 0]) & (pivots < ends))
            scores = (
                self.weights[cursors[aligned]]
                * (entries[aligned] == pivots[aligned, None])
            ).sum(axis=1)
            hits = scores >= threshold
            results.append(
                (query_ids[aligned[hits]], pivots[aligned[hits]], scores[hits])
            )
            pivots[aligned] += 1
            is_active = pivots < ends
            query_ids = query_ids[is_active]
            blocks = blocks[is_active]
            targets = pivots[is_active]
        return results


def _running_totals(
    owners: np.ndarray, ranks: np.ndarray, amounts: np.ndarray
) -> np.ndarray:
    """Return the inclusive cumulative sum of ``amounts``, partitioned by ``owners`` and ordered by ``ranks``."""
    order = np.lexsort((ranks, owners))
    totals = np.empty(len(amounts), np.int64)
    prefix_sums = lengths_to_offsets(amounts[order])
    totals[order] = (
        prefix_sums[1:] - prefix_sums[np.searchsorted(owners[order], owners[order])]
    )
    return totals


def _block_maxima(
    postings: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct ``term * n_blocks + block`` key in the sorted postings, and its maximum weight."""
    block_starts = run_starts(postings // BLOCK_ENTRIES)
    return postings[block_starts] // BLOCK_ENTRIES, np.maximum.reduceat(
        weights, block_starts
    )
