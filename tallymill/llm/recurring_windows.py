"""Use fingerprints to find word windows that also occur in a document with a smaller id.

The *anchor* of a window is its minimiser: the smallest hash among its word n-grams. Identical windows have the same
anchor, and about twenty consecutive windows share one, so counting anchors cheaply filters out most of a corpus. The
remaining windows are grouped by anchor into bounded-size blocks, where their fingerprints identify the duplicates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from tallymill.functions.numbers import ceil_div
from tallymill.llm.batches import (
    lengths_to_offsets,
    lookup_sorted,
    ranges,
    run_starts,
    sliding_minima,
)
from tallymill.llm.words import (
    TextBuffer,
    TokenizedTexts,
    hash_ngrams,
    mix64,
    hash_spans,
)
from tallymill.runtime.parallel import get_shuffle_partitions

# A run of consecutive windows beginning at word ``start`` of a shard. At most ``crowd`` rows share the same anchor.
CANDIDATE_SCHEMA = (
    "anchor long, crowd long, id long, shard int, start int, fingerprints binary"
)
# The ``n_windows`` windows at word ``start`` of a shard match those at ``source_start``, which belong to a smaller id.
LINK_SCHEMA = "source_shard int, source_start int, shard int, start int, n_windows int"

_WINDOWS_PER_RUN = 64
_RUNS_PER_GROUP = 20_000
_GROUPS_PER_TASK = 8


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor: the start word, window count and anchor of each run."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``n_words`` words, with anchors computed from n-grams of ``anchor_words`` words."""

    n_words: int = 50
    anchor_words: int = 12

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words < self.n_words:
            raise ValueError("anchor_words must be positive and below n_words")

    def stretches(self, words: TokenizedTexts, hashes: np.ndarray) -> WindowRuns:
        """Group all windows of the texts into bounded-length runs that share an anchor."""
        starts = ranges(
            words.offsets[:-1], np.maximum(words.counts() - self.n_words + 1, 0)
        )
        ngram_hashes = hash_ngrams(hashes, self.anchor_words)
        anchors = sliding_minima(ngram_hashes, self.n_words - self.anchor_words + 1)[
            starts
        ].view(np.int64)
        run_offsets = np.union1d(
            run_starts(anchors), run_starts(starts - np.arange(len(starts)))
        )
        n_chunks = -(-np.diff(run_offsets, append=len(starts)) // _WINDOWS_PER_RUN)
        run_offsets = run_offsets.repeat(n_chunks) + _WINDOWS_PER_RUN * ranges(
            0, n_chunks
        )
        return WindowRuns(
            starts[run_offsets],
            np.diff(run_offsets, append=len(starts)),
            anchors[run_offsets],
        )

    def candidates(
        self,
        words: TokenizedTexts,
        ids: np.ndarray,
        shard: int,
        recurring_anchors: pa.Table,
    ) -> pa.Table:
        """Build a shard's ``CANDIDATE_SCHEMA`` rows from its recurring anchors. The texts must be sorted by id."""
        hashes, recurring_anchors = words.hashes(), recurring_anchors.sort_by("anchor")
        starts, sizes, anchors = self.stretches(words, hashes)
        anchor_indices = lookup_sorted(recurring_anchors["anchor"].to_numpy(), anchors)
        starts, sizes, anchor_indices = (
            values[anchor_indices >= 0] for values in (starts, sizes, anchor_indices)
        )
        window_starts = ranges(starts, sizes)
        doc_ids = ids[words.offsets.searchsorted(starts, "right") - 1]
        fingerprints = hash_spans(hashes, window_starts, window_starts + self.n_words)
        columns = {
            name: recurring_anchors[name].take(anchor_indices)
            for name in ("anchor", "crowd")
        } | {
            "id": doc_ids,
            "shard": np.full(len(starts), shard, np.int32),
            "start": starts.astype(np.int32),
            "fingerprints": _as_binary(fingerprints, sizes),
        }
        is_needed = _needs_verification(
            window_starts, fingerprints, doc_ids.repeat(sizes)
        )
        return pa.table(columns).filter(is_needed[lengths_to_offsets(sizes)[:-1]])


def link_to_earlier(
    candidates: DataFrame, n_candidates: int, max_anchor_count: int, block_size: int
) -> DataFrame:
    """Link each candidate window to a matching window with a smaller id, if any, as ``LINK_SCHEMA`` rows.

    The source is the next smaller id in the block rather than the smallest, which limits the fan-out of any one source.
    Anchors with more than ``block_size`` candidates are salted across blocks. The first occurrences in each block are
    then regrouped by fingerprint and linked recursively.
    """
    if block_size < 2:
        raise ValueError("a block must hold two candidates or more")
    spark = candidates.sparkSession
    n_tasks = max(
        math.ceil(n_candidates / _RUNS_PER_GROUP / _GROUPS_PER_TASK),
        get_shuffle_partitions(spark),
    )
    n_groups = n_tasks * math.ceil(max(n_candidates, 1) / _RUNS_PER_GROUP / n_tasks)
    block_key = xxhash64("anchor", col("shard") % ceil_div(col("crowd"), block_size))
    partitioned = candidates.withColumn(
        "group", pmod(block_key, n_groups).cast("int")
    ).repartitionById(n_tasks, "group")
    links = partitioned.groupBy("group").applyInArrow(_build_links, LINK_SCHEMA)
    if max_anchor_count <= block_size:
        return links
    representatives = partitioned.groupBy("group").applyInArrow(
        lambda table: _select_block_representatives(table, block_size), CANDIDATE_SCHEMA
    )
    return links.union(
        link_to_earlier(
            representatives,
            n_candidates,
            math.ceil(max_anchor_count / block_size),
            block_size,
        )
    )


def find_link_run_starts(
    shards: np.ndarray, starts: np.ndarray, sizes: np.ndarray, *extra_keys: np.ndarray
) -> np.ndarray:
    """Return the start index of each run of sorted links that are contiguous in a shard and share ``extra_keys``."""
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] != (starts + sizes)[:-1]
    for values in (shards, *extra_keys):
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _needs_verification(
    window_starts: np.ndarray, fingerprints: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return a mask that keeps, among a shard's identical candidate runs, one for each of the two smallest ids.

    Anything duplicated in the second run is also duplicated in the later ones, where the shard's automaton finds it.
    """
    run_offsets = run_starts(window_starts - np.arange(len(window_starts)))
    sizes = np.diff(run_offsets, append=len(window_starts))
    run_hashes = np.add.reduceat(
        mix64(fingerprints + ranges(0, sizes).view(np.uint64)), run_offsets
    )
    order = run_hashes.argsort(kind="stable")
    group_starts = np.union1d(
        run_starts(run_hashes[order]), run_starts(ids[run_offsets][order])
    )
    ranks = ranges(
        0,
        np.diff(run_starts(run_hashes[order][group_starts]), append=len(group_starts)),
    )
    is_needed = np.zeros(len(run_offsets), bool)
    is_needed[order[group_starts[ranks < 2]]] = True
    return is_needed.repeat(sizes)


class _WindowMatches:
    """Candidates exploded into individual windows and sorted by id, each with its source window's index or -1."""

    def __init__(self, candidates: pa.Table):
        candidates = candidates.sort_by(
            [(name, "ascending") for name in ("id", "shard", "start")]
        )
        packed = TextBuffer.of(candidates["fingerprints"].combine_chunks())
        self.fingerprints = packed.data.view(np.int64)
        sizes = np.diff(packed.offsets) // 8
        window_columns = (
            candidates[name].to_numpy().repeat(sizes)
            for name in ("crowd", "id", "shard")
        )
        self.crowds, self.ids, self.shards = window_columns
        self.starts = ranges(candidates["start"].to_numpy(), sizes).astype(np.int32)
        self.sources = _find_previous_occurrences(self.fingerprints, self.ids)


def _build_links(candidates: pa.Table) -> pa.Table:
    matches = _WindowMatches(candidates)
    duplicates = np.flatnonzero(matches.sources >= 0)
    shards = matches.shards[duplicates]
    starts = matches.starts[duplicates]
    sources = matches.sources[duplicates]
    run_offsets = find_link_run_starts(
        shards,
        starts,
        np.ones_like(duplicates),
        matches.shards[sources],
        matches.starts[sources] - starts,
    )
    return pa.table(
        {
            "source_shard": matches.shards[sources[run_offsets]],
            "source_start": matches.starts[sources[run_offsets]],
            "shard": shards[run_offsets],
            "start": starts[run_offsets],
            "n_windows": np.diff(run_offsets, append=len(duplicates)).astype(np.int32),
        }
    )


def _select_block_representatives(candidates: pa.Table, block_size: int) -> pa.Table:
    matches = _WindowMatches(
        candidates.filter(candidates["crowd"].to_numpy() > block_size)
    )
    first_indices = np.flatnonzero(matches.sources < 0)
    return pa.table(
        {
            "anchor": matches.fingerprints[first_indices],
            "crowd": -(-matches.crowds[first_indices] // block_size),
            "id": matches.ids[first_indices],
            "shard": matches.shards[first_indices],
            "start": matches.starts[first_indices],
            "fingerprints": _as_binary(
                matches.fingerprints[first_indices], np.ones_like(first_indices)
            ),
        }
    )


def _find_previous_occurrences(
    fingerprints: np.ndarray, sorted_ids: np.ndarray
) -> np.ndarray:
    """Return, for each window, the index of a matching window with the nearest smaller id, or -1 if there is none."""
    order = fingerprints.argsort(kind="stable")
    is_first = np.zeros(len(order), bool)
    is_first[run_starts(fingerprints[order])] = True
    group_starts = np.flatnonzero(
        is_first | (np.diff(sorted_ids[order], prepend=0) != 0)
    )
    sources = np.empty_like(order)
    sources[order] = np.where(
        is_first[group_starts], -1, order[group_starts - 1]
    ).repeat(np.diff(group_starts, append=len(order)))
    return sources


def _as_binary(fingerprints: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return TextBuffer(
        fingerprints.view(np.uint8), 8 * lengths_to_offsets(sizes)
    ).column(pa.binary())
