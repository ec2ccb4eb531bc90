"""Gradient-boosted trees with logistic loss and regularized leaf values (Friedman 2001; Chen and Guestrin 2016).

Trees are grown from gradient and Hessian sums (see :mod:`tallymill.learning.passes`), and each pass is shared by the
current tree of every candidate in every trial. Gradients and Hessians are quantized to a fixed step, so their sums,
and therefore the trees, do not depend on partitioning.

A task that finishes a subtree knows its rows' updated margins, so it also computes their contribution to the next
tree's root histogram. If those histograms are small enough to collect, the root needs no separate pass.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import astuple, dataclass, fields, replace
from functools import partial, reduce
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, explode, lit

from tallymill.learning.features import FeatureSpace
from tallymill.learning.growth import Frontier, Growth, Members, graft
from tallymill.learning.passes import (
    Draw,
    can_collect_sums,
    collect_once,
    finish_subtrees,
    grow_tops,
    spread_blocks,
    tree_code,
)
from tallymill.learning.scoring import stream_parts
from tallymill.learning.trees import LEAF, CellLayout, Cuts, Histogram, Trees
from tallymill.runtime.arrays import ddl_to_arrow_schema
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizes import get_max_rows_per_task

_SEQUENCES_PER_GROUP = 64
_SAMPLES_PER_BLOCK = 131_072
_MIN_SAMPLES_PER_UPDATE = 30_000
_MAX_ROUNDS_PER_UPDATE = 10
_UPDATES_PER_CHECKPOINT = 10
_NODES_PER_WRITE = 1_000_000
_QUANTIZATION_STEP = np.float32(2.0**-20)
_MIN_SPLIT_GAIN = 1e-6
_MODEL_PARTS_SCHEMA = "trial int, team int, tree int, cuts array<int>, lefts array<int>, leaf_values array<float>"


@dataclass(frozen=True)
class BoostedTrees:
    """Hyperparameters for a gradient-boosted binary classifier. Its score is the probability of label 1.

    Attributes:
        l1_penalty: L1 regularization, applied to the absolute leaf value.
        l2_penalty: L2 regularization, applied to half the squared leaf value.
        min_curvature: Minimum Hessian sum per leaf (``min_child_weight`` in XGBoost).
    """

    learning_rate: float = 0.1
    max_depth: int = 5
    n_trees: int = 100
    l1_penalty: float = 0.0
    l2_penalty: float = 1.0
    min_curvature: float = 1.0

    def __post_init__(self) -> None:
        positive_params = (
            self.learning_rate,
            self.max_depth,
            self.n_trees,
            self.l2_penalty,
            self.min_curvature,
        )
        if min(positive_params) <= 0 or self.l1_penalty < 0:
            raise ValueError(
                f"settings must be positive, and only l1_penalty may be zero: {self}"
            )


class _SequenceGroup(NamedTuple):
    """Split rule for one trial's slice of :func:`_plan_sequences`, starting at ``first``. Tags index into the slice."""

    trial: int
    first: int
    settings: np.ndarray
    layout: CellLayout

    def tried_cells(
        self, members: Members, slots: np.ndarray, frontier: Frontier
    ) -> np.ndarray:
        return members.cells.take(members.rows, axis=0)

    def gain(
        self,
        tags: np.ndarray,
        n_splits: np.ndarray,
        child_sums: np.ndarray,
        sibling_sums: np.ndarray,
    ) -> np.ndarray:
        param_names = "l1_penalty", "l2_penalty", "min_curvature"
        l1, l2, min_hessian = (
            self.settings[name].take(tags).repeat(n_splits) for name in param_names
        )
        gains = _structure_score(child_sums, l1, l2)
        gains += _structure_score(sibling_sums, l1, l2)
        gains[np.minimum(child_sums[1], sibling_sums[1]) < min_hessian] = 0
        return gains

    def judge(
        self, frontier: Frontier, best_splits: Cuts
    ) -> tuple[np.ndarray, np.ndarray]:
        params = self.settings[frontier.tags]
        parent_score = _structure_score(
            best_splits.left + best_splits.right,
            params["l1_penalty"],
            params["l2_penalty"],
        )
        return best_splits.gains - parent_score > _MIN_SPLIT_GAIN, np.zeros(
            len(params), bool
        )

    def child_tags(self, tags: np.ndarray) -> np.ndarray:
        return tags.repeat(2)

    def may_split(self, children: Frontier, sums: np.ndarray) -> np.ndarray:
        params = self.settings[children.tags]
        return (children.depths < params["max_depth"]) & (
            sums[1] >= 2 * params["min_curvature"]
        )

    def values(self, tags: np.ndarray, sums: np.ndarray) -> np.ndarray:
        params = self.settings[tags]
        thresholded_gradient = np.sign(sums[:1]) * np.maximum(
            np.abs(sums[0]) - params["l1_penalty"], 0
        )
        return (
            -params["learning_rate"]
            * thresholded_gradient
            / (sums[1] + params["l2_penalty"])
        )


def fit(
    df: DataFrame,
    space: FeatureSpace,
    candidates: Mapping[int, BoostedTrees],
    seed: int,
) -> DataFrame:
    """Fit all candidates and return one model part per trial, sequence group (the ``team`` column) and tree."""
    spark = df.sparkSession
    sequences = _plan_sequences(candidates)
    schema = ddl_to_arrow_schema(_MODEL_PARTS_SCHEMA)
    params = np.array(
        list(map(astuple, sequences)),
        [(field.name, np.float64) for field in fields(BoostedTrees)],
    )
    groups = [
        _SequenceGroup(
            trial, start, params[start : start + _SEQUENCES_PER_GROUP], space.layout
        )
        for start in range(0, len(sequences), _SEQUENCES_PER_GROUP)
        for trial in space.trials
    ]
    blocks = spread_blocks(
        df,
        space,
        seed,
        len(sequences),
        _SAMPLES_PER_BLOCK // min(len(sequences), _SEQUENCES_PER_GROUP),
    )
    n_rounds = int(params["n_trees"].max())
    part_dfs = []
    pending_batches = []
    n_nodes = 0
    for round_number, parts in enumerate(
        _run_boosting_rounds(
            blocks, groups, space, n_rounds, get_max_rows_per_task(spark)
        ),
        1,
    ):
        pending_batches.append(
            pa.record_batch(list(map(list, zip(*parts, strict=True))), schema=schema)
        )
        if (
            n_nodes := n_nodes + len(pending_batches[-1]["cuts"].values)
        ) > _NODES_PER_WRITE or round_number == n_rounds:
            part_dfs.append(
                materialize(
                    spark.createDataFrame(pa.Table.from_batches(pending_batches))
                )
            )
            pending_batches, n_nodes = [], 0
    return reduce(DataFrame.union, part_dfs)


def score(
    df: DataFrame,
    keep_cols: Sequence[str],
    space: FeatureSpace,
    parts: DataFrame,
    candidates: Mapping[int, BoostedTrees],
) -> DataFrame:
    """Score each row with every ``candidate``, returning ``keep_cols`` with the ``score`` and ``prediction``."""
    layout = space.layout
    sequence_ids = {
        replace(sequence, n_trees=1): index
        for index, sequence in enumerate(_plan_sequences(candidates))
    }
    last_trees = [
        (candidate_id, sequence_ids[replace(params, n_trees=1)], params.n_trees - 1)
        for candidate_id, params in candidates.items()
    ]

    def predict_margins(
        bins: pa.Array, group_parts: Iterable[SimpleNamespace]
    ) -> dict[int, np.ndarray]:
        cells = layout.cells(bins)
        margins = 0.0
        candidate_margins = {}
        for part in group_parts:
            trees = Trees(part.cuts, part.lefts)
            margins = margins + part.leaf_values.take(trees.leaves(cells, layout))
            for candidate_id, sequence_id, last_tree in last_trees:
                if (
                    last_tree == part.tree
                    and 0 <= sequence_id - part.team < trees.n_roots
                ):
                    candidate_margins[candidate_id] = margins[
                        sequence_id - part.team, :, None
                    ].copy()
        return candidate_margins

    group_starts = list(range(0, len(sequence_ids), _SEQUENCES_PER_GROUP))
    exploded_df = df.select("trial", *keep_cols, space.bins()).withColumn(
        "team", explode(lit(group_starts))
    )
    probability = 1 / (1 + exp(-col("outputs")[0]))
    scored_df = stream_parts(
        exploded_df,
        "bins",
        parts,
        ["trial", "team"],
        predict_margins,
        len(candidates),
        order=["tree"],
    )
    return scored_df.withColumns(
        {"score": probability, "prediction": (probability > 0.5).cast("int")}
    )


def _plan_sequences(candidates: Mapping[int, BoostedTrees]) -> list[BoostedTrees]:
    """Return the tree sequences to fit, deepest first.

    Candidates that differ only in ``n_trees`` share one sequence, since shorter ensembles are prefixes of the longest.
    """
    sorted_candidates = sorted(candidates.values(), key=lambda params: params.n_trees)
    longest_by_params = {
        replace(params, n_trees=1): params for params in sorted_candidates
    }
    return sorted(longest_by_params.values(), key=lambda params: -params.max_depth)


class _MarginCache:
    """Cache of per-block ``records``: trial, labels, cells and a (sequence, row) margin matrix.

    Trees not yet applied to the margins are buffered in ``pending``. For small tasks, re-evaluating a few trees is
    cheaper than updating the cache.
    """

    def __init__(self, blocks: RDD, space: FeatureSpace, n_sequences: int):
        initial_rdd = blocks.map(
            lambda block: (
                block[0],
                *block[2:],
                np.zeros((n_sequences, len(block[1])), np.float32),
            )
        )
        self.records = initial_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.pending = ()
        samples_per_task = space.n_rows * n_sequences / blocks.getNumPartitions()
        self._rounds_per_update = min(
            math.ceil(_MIN_SAMPLES_PER_UPDATE / samples_per_task),
            _MAX_ROUNDS_PER_UPDATE,
        )
        self._layout = space.layout
        self._n_rounds = 0
        self._superseded = []

    def add(self, parts: Sequence[tuple]) -> None:
        """Add a round's trees. Growing them materialized the latest RDD, so the previous one can be unpersisted."""
        while self._superseded:
            self._superseded.pop().unpersist()
        self.pending, self._n_rounds = (*self.pending, *parts), self._n_rounds + 1
        if self._n_rounds % self._rounds_per_update == 0:
            update_fn = tree_code(_SequenceGroup).task(
                partial(map, partial(_update_margins, self.pending, self._layout))
            )
            self._superseded.append(self.records)
            self.records, self.pending = self.records.mapPartitions(update_fn), ()
            self.records.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if (
                self._n_rounds % (self._rounds_per_update * _UPDATES_PER_CHECKPOINT)
                == 0
            ):
                self.records.checkpoint()

    def close(self) -> None:
        """Unpersist all cached RDDs."""
        for rdd in (*self._superseded, self.records):
            rdd.unpersist()


def _run_boosting_rounds(
    blocks: RDD,
    teams: Sequence[_SequenceGroup],
    space: FeatureSpace,
    n_rounds: int,
    max_rows: int,
) -> Iterator[list]:
    """Run the boosting loop, yielding the model parts for each round."""
    layout, root_histograms = space.layout, []
    with closing(
        _MarginCache(blocks, space, teams[-1].first + len(teams[-1].settings))
    ) as cache:
        for round_index in range(n_rounds):
            root_states = [
                _init_growth(group, round_index, space.trials[group.trial].n_rows)
                for group in teams
            ]
            active_groups = {
                key: state.rule
                for key, state in enumerate(root_states)
                if len(state.frontier.nodes)
            }
            sample_fn = partial(
                _build_root_samples, active_groups, cache.pending, layout
            )
            partial_trees = grow_tops(
                cache.records,
                partial(_with_derivatives_and_counts, sample_fn),
                root_states,
                max_rows,
                root_histograms,
            )
            subtrees, root_histograms = defaultdict(list), []
            if any(len(state.frontier.nodes) for state in partial_trees):
                grow_fn = partial(
                    _grow_subtrees, round_index, can_collect_sums(partial_trees)
                )
                for key, (*subtree, packed_histogram) in collect_once(
                    finish_subtrees(cache.records, sample_fn, partial_trees, grow_fn)
                ):
                    subtrees[key].append(subtree)
                    root_histograms += (
                        [(key, Histogram.unpacked(*packed_histogram))]
                        if packed_histogram
                        else []
                    )
            full_trees = (
                (
                    group,
                    *graft(
                        partial_trees[key].trees,
                        partial_trees[key].values,
                        subtrees[key],
                    ),
                )
                for key, group in active_groups.items()
            )
            parts = [
                (group.trial, group.first, round_index, *trees, values[0])
                for group, trees, values in full_trees
            ]
            yield parts
            cache.add(parts)


def _init_growth(group: _SequenceGroup, number: int, n_rows: int) -> Growth:
    state = Growth.at_roots(group, np.arange(len(group.settings)), 1, n_rows)
    return state._replace(
        frontier=state.frontier.filter(group.settings["n_trees"] > number)
    )


def _build_root_samples(
    teams: Mapping[int, _SequenceGroup],
    pending: Sequence[tuple],
    layout: CellLayout,
    record: tuple,
) -> Iterator[tuple[int, Members]]:
    """Assign a block's rows to the root nodes of each group in its trial, with margins and labels in ``amounts``."""
    trial, labels, cells, margins = _update_margins(pending, layout, record)
    for key, group in teams.items():
        if group.trial == trial:
            group_margins = margins[group.first :][: len(group.settings)]
            roots, rows = np.indices(group_margins.shape).reshape(2, -1)
            yield key, Members(
                cells,
                rows,
                roots,
                np.array([group_margins.ravel(), labels.take(rows)], np.float32),
            )


def _with_derivatives_and_counts(
    draw: Draw, record: tuple
) -> Iterator[tuple[int, Members]]:
    for key, members in draw(record):
        yield key, members._replace(
            amounts=_loss_derivatives(*members.amounts, with_counts=True)
        )


def _loss_derivatives(
    margins: np.ndarray, labels: np.ndarray, with_counts: bool
) -> np.ndarray:
    """Return quantized gradients and Hessians of the logistic loss, plus optional counts for tracking node sizes."""
    probability = 0.5 + 0.5 * np.tanh(0.5 * margins)
    gradient = probability - labels.astype(np.float64)
    hessian = np.maximum(probability * (1 - probability), _QUANTIZATION_STEP)
    stats = np.ones((2 + with_counts, len(margins)), np.float32)
    stats[:2] = (
        np.rint(gradient / _QUANTIZATION_STEP) * _QUANTIZATION_STEP,
        np.rint(hessian / _QUANTIZATION_STEP) * _QUANTIZATION_STEP,
    )
    return stats


def _grow_subtrees(
    number: int, may_count_ahead: bool, top: Growth, members: Members
) -> tuple:
    """Grow subtrees for round ``number`` and return them with a partial root histogram for the next round, or None.

    The histogram is skipped if any rows already ended in a leaf of ``top``. Those rows never reach a subtree task, so
    it would be incomplete.
    """
    (margins, labels), group = members.amounts, top.rule
    subtrees = top.finish(
        members._replace(amounts=_loss_derivatives(margins, labels, with_counts=False))
    )
    n_finished = np.count_nonzero(group.settings["n_trees"] <= number)
    if not may_count_ahead or np.count_nonzero(
        top.trees.cuts == LEAF
    ) - n_finished > len(top.frontier.nodes):
        return *subtrees, None

    roots = np.unique(members.nodes, return_inverse=True)[1]
    leaves = Trees(subtrees.cuts, subtrees.lefts).paths_from(
        roots, members.rows, members.cells, group.layout
    )[-1]
    stats = _loss_derivatives(
        margins + subtrees.values[0].take(leaves), labels, with_counts=True
    )
    next_state = _init_growth(group, number + 1, len(members.cells))
    active_samples, slots = next_state.at_frontier(
        members._replace(nodes=top.frontier.tags[members.nodes], amounts=stats)
    )
    return *subtrees, (
        next_state.histogram(active_samples, slots).packed() if len(slots) else None
    )


def _update_margins(parts: Sequence[tuple], layout: CellLayout, record: tuple) -> tuple:
    block_trial, labels, cells, margins = *record[:3], record[3].copy()
    for trial, start, _, splits, left_children, leaf_values in parts:
        if trial == block_trial:
            deltas = leaf_values.take(
                Trees(splits, left_children).leaves(cells, layout)
            )
            margins[start:][: len(deltas)] += deltas
    return block_trial, labels, cells, margins


def _structure_score(sums: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    scores = np.abs(sums[0])
    scores -= np.minimum(scores, l1)
    scores *= scores
    scores /= sums[1] + l2
    return scores
