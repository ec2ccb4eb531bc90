"""Random forests (Breiman 2001), with subtrees trained and merged on the executors.

A row's bootstrap weight in each tree is derived from its hash, so samples are recomputed on each pass and never stored
(see :mod:`tallymill.learning.passes`). Each node is identified by a 64-bit seed that determines its feature subset and
its children's seeds, so a tree is independent of task placement and of the trees trained with it. Trees can therefore
be trained in batches, which bounds per-task memory regardless of the number of trees and trials.

A tree with a lower depth limit or a larger ``min_split`` is a pruned version of a larger tree, and a smaller forest is
a prefix of a larger one. Only these covering forests are trained; candidates are derived from them at scoring time.
"""

from __future__ import annotations

import math
import pickle
import random
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, product
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode, get, lit, try_divide

from tallymill.functions.aggregates import elementwise_sum
from tallymill.functions.arrays import argmax, array_sum
from tallymill.learning.features import FeatureSpace
from tallymill.learning.growth import Branches, Frontier, Growth, Members, graft
from tallymill.learning.passes import Block, finish_subtrees, grow_tops, spread_blocks
from tallymill.learning.scoring import stream_parts
from tallymill.learning.tallies import Packing, count_kinds
from tallymill.learning.trees import LEAF, CellLayout, Cuts, Trees, distinct
from tallymill.runtime.arrays import ddl_to_arrow_schema, limit_arrow_batch_size
from tallymill.runtime.draws import draw_random_bits, draw_poisson_counts
from tallymill.runtime.parallel import get_task_slots
from tallymill.runtime.sizes import get_max_rows_per_task

# Effective depth limit when ``max_depth`` is None.
DEPTH_LIMIT = 30

# A tree has fewer than two nodes per sampled row, so (tree, row) pair counts bound the size of a bundle of trees
# trained together, of each task slot's share of a batch, and of the scoring group (``team``) that one task reads.
_PAIRS_PER_BUNDLE = 160_000
_PAIRS_PER_TASK_SLOT = 4_000_000
_PAIRS_PER_GROUP = 1_000_000_000
_VOTES_PER_BATCH = 1_000_000
_ROWS_PER_BLOCK = 32_768
# ``tallies`` stores flattened per-node statistics: the weight of each class, followed by the row count.
_MODEL_PARTS_SCHEMA = "trial int, team int, forest int, first_tree int, cuts array<int>, lefts array<int>, tallies array<float>"
# Votes are rounded to integers so that totals do not depend on summation order.
_VOTES_PER_TREE = 2**24


@dataclass(frozen=True)
class RandomForest:
    """Hyperparameters for a multiclass random forest using Gini impurity. The score is the probability of label 1.

    Attributes:
        min_leaf: minimum number of rows in a leaf.
        min_split: minimum number of rows required to split a node.
        max_resample: approximate cap on each tree's bootstrap sample, which is drawn from all labelled rows and
            otherwise matches their count. Trees of unlimited depth grow with the sample, so this bounds model size.
    """

    max_depth: int | None = None
    min_leaf: int = 1
    min_split: int = 2
    n_trees: int = 100
    max_resample: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            min(
                self.depth,
                self.min_leaf,
                self.min_split,
                self.n_trees,
                self.max_resample,
            )
            < 1
        ):
            raise ValueError(f"settings must be positive: {self}")

    @property
    def depth(self) -> int:
        """Effective maximum leaf depth."""
        return DEPTH_LIMIT if self.max_depth is None else self.max_depth


class _TreeBundle(NamedTuple):
    """Split rule for the trees indexed by ``numbers`` in one forest and trial, each sampling rows at ``rate``.

    A node's tag is its seed. Its statistics are the weight of each class, followed by the row count.
    """

    trial: int
    settings: RandomForest
    numbers: range
    rate: float
    layout: CellLayout

    @property
    def n_tried(self) -> int:
        """Number of features considered per split attempt."""
        return math.ceil(math.sqrt(self.layout.n_columns))

    def tried_cells(
        self, members: Members, slots: np.ndarray, frontier: Frontier
    ) -> np.ndarray:
        n_columns = self.layout.n_columns
        feature_order = draw_random_bits(
            frontier.tags[:, None], np.arange(n_columns)
        ).argsort(axis=1)
        positions = (
            frontier.attempts[:, None] * self.n_tried + np.arange(self.n_tried)
        ) % n_columns
        indices = np.take_along_axis(feature_order, positions, axis=1).T.take(
            slots, axis=1
        )
        indices += members.rows * np.intp(n_columns)
        return members.cells.take(indices).T

    def gain(
        self,
        tags: np.ndarray,
        n_splits: np.ndarray,
        stats: np.ndarray,
        sibling_stats: np.ndarray,
    ) -> np.ndarray:
        gains = _purity(stats[:-1])
        gains += _purity(sibling_stats[:-1])
        gains *= np.minimum(stats[-1], sibling_stats[-1]) >= self.settings.min_leaf
        return gains

    def judge(
        self, frontier: Frontier, best_splits: Cuts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return split and retry masks. A node with no valid split retries with new features until none remain."""
        is_split = best_splits.gains > 0
        return is_split, ~is_split & (
            (frontier.attempts + 1) * self.n_tried < self.layout.n_columns
        )

    def child_tags(self, tags: np.ndarray) -> np.ndarray:
        return (
            draw_random_bits(tags[:, None], np.array([-2, -3])).view(np.int64).ravel()
        )

    def may_split(self, children: Frontier, stats: np.ndarray) -> np.ndarray:
        has_enough_rows = stats[-1] >= max(
            self.settings.min_split, 2 * self.settings.min_leaf
        )
        return (
            ((stats[:-1] > 0).sum(axis=0) > 1)
            & has_enough_rows
            & (children.depths < self.settings.depth)
        )

    def values(self, tags: np.ndarray, stats: np.ndarray) -> np.ndarray:
        return stats


def fit(
    df: DataFrame,
    space: FeatureSpace,
    candidates: Mapping[int, RandomForest],
    seed: int,
) -> Iterator[DataFrame]:
    """Yield batches of model parts, one part per trial and tree bundle. Write each batch before requesting the next.

    The driver holds only the top few nodes of each tree.
    """
    forests = list(dict.fromkeys(_get_covering_forests(candidates).values()))
    base_seed = random.Random(seed).getrandbits(62)
    sample_size = min(
        space.largest_trial, max(forest.max_resample for forest in forests)
    )
    bundle_size = math.ceil(_PAIRS_PER_BUNDLE / sample_size)
    tree_ranges = [
        (rf, range(rf.n_trees)[i : i + bundle_size])
        for rf in forests
        for i in range(0, rf.n_trees, bundle_size)
    ]
    group_size = math.ceil(_PAIRS_PER_GROUP / (bundle_size * sample_size))
    n_classes = space.problem.n_classes
    layout = space.layout

    root_states, part_keys = [], []
    for (index, (forest, tree_ids)), (trial, stats) in product(
        enumerate(tree_ranges), space.trials.items()
    ):
        bundle = _TreeBundle(
            trial, forest, tree_ids, forest.max_resample / stats.n_rows, layout
        )
        root_states.append(
            Growth.at_roots(
                bundle, np.add(tree_ids, base_seed), n_classes + 1, stats.n_rows
            )
        )
        part_keys.append(
            (trial, index // group_size, forests.index(forest), tree_ids[0])
        )

    blocks = spread_blocks(
        df, space, seed, sum(forest.n_trees for forest in forests), _ROWS_PER_BLOCK
    )
    n_pairs = sum(
        len(state.rule.numbers) * min(state.rule.rate, 1) * state.frontier.sizes[0]
        for state in root_states
    )
    batch_size = math.ceil(
        len(root_states)
        / math.ceil(n_pairs / (_PAIRS_PER_TASK_SLOT * get_task_slots(df.sparkSession)))
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for start in range(0, len(root_states), batch_size):
            batch = slice(start, start + batch_size)
            yield from _train_bundles(
                df.sparkSession, blocks, part_keys[batch], root_states[batch], n_classes
            )
    finally:
        blocks.unpersist()


def score(
    df: DataFrame,
    key_cols: Sequence[str],
    space: FeatureSpace,
    parts: DataFrame,
    candidates: Mapping[int, RandomForest],
) -> DataFrame:
    """Return ``key_cols``, which must identify a row, with each ``candidate``'s ``score`` and ``prediction``."""
    layout = space.layout
    n_classes = space.problem.n_classes
    covering_forests = _get_covering_forests(candidates)
    candidates_by_forest = [
        {
            candidate: settings
            for candidate, settings in candidates.items()
            if covering_forests[candidate] == forest
        }
        for forest in dict.fromkeys(covering_forests.values())
    ]

    def count_votes(
        bins: pa.Array, group_parts: Iterable[SimpleNamespace]
    ) -> dict[int, np.ndarray]:
        cells = layout.cells(bins)
        votes = defaultdict(lambda: np.zeros((len(bins), n_classes)))
        for part in group_parts:
            for candidate, rows, part_votes in _compute_votes(
                cells, part, candidates_by_forest[part.forest], layout, n_classes
            ):
                votes[candidate][rows] += part_votes
        return votes

    group_ids = parts.agg(collect_set("team")).first()[0]
    exploded_df = df.select("trial", *key_cols, space.bins()).withColumn(
        "team", explode(lit(group_ids))
    )
    totals = stream_parts(
        exploded_df,
        "bins",
        parts,
        ["trial", "team"],
        count_votes,
        len(candidates) * n_classes,
    )
    if len(group_ids) > 1:
        totals = totals.groupBy(*key_cols, "candidate").agg(
            elementwise_sum("outputs", n_classes).alias("outputs")
        )
    probability = try_divide(get("outputs", 1), array_sum("outputs"))
    return totals.withColumns({"score": probability, "prediction": argmax("outputs")})


def _get_covering_forests(
    candidates: Mapping[int, RandomForest],
) -> dict[int, RandomForest]:
    """Map each candidate to the covering forest from which it is pruned."""

    def get_covering_forest(settings: RandomForest) -> RandomForest:
        key = settings.min_leaf, settings.max_resample
        compatible = [
            rf for rf in candidates.values() if (rf.min_leaf, rf.max_resample) == key
        ]
        depths, min_splits, n_trees = zip(
            *((rf.depth, rf.min_split, rf.n_trees) for rf in compatible), strict=True
        )
        return replace(
            settings,
            max_depth=max(depths),
            min_split=min(min_splits),
            n_trees=max(n_trees),
        )

    return {
        candidate: get_covering_forest(settings)
        for candidate, settings in candidates.items()
    }


def _train_bundles(
    spark: SparkSession,
    blocks: RDD,
    part_keys: Sequence[tuple],
    root_states: Sequence[Growth],
    n_classes: int,
) -> Iterator[DataFrame]:
    """Yield the model parts for a batch of bundles, then clean up shuffle files once the parts are written."""
    resample = partial(_resample, [state.rule for state in root_states], n_classes)
    tops = grow_tops(blocks, resample, root_states, get_max_rows_per_task(spark))
    parts_rdd = _assemble_model_parts(
        part_keys, tops, finish_subtrees(blocks, resample, tops, _grow_subtrees)
    )
    yield _parts_to_dataframe(spark, parts_rdd)
    parts_rdd.cleanShuffleDependencies(blocking=True)


def _resample(
    bundles: Sequence[_TreeBundle], n_classes: int, record: tuple
) -> Iterator[tuple[int, Members]]:
    """Yield each bundle's bootstrap samples from a block, using each row's draw count as its class weight."""
    block = Block(*record)
    for bundle_id, bundle in enumerate(bundles):
        if bundle.trial == block.trial:
            trees, rows, weights = _draw_bootstrap_samples(bundle, block.hashes)
            stats = np.zeros((n_classes + 1, len(rows)), np.uint8)
            stats[block.labels.take(rows), np.arange(len(rows))], stats[-1] = weights, 1
            yield bundle_id, Members(block.cells, rows, trees, stats)


def _draw_bootstrap_samples(
    bundle: _TreeBundle, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sampled tree indices, row indices and draw counts. Rows in no tree's subsample skip the Poisson draw."""
    eligible_rows = np.arange(len(hashes))
    in_subsample = True
    if bundle.rate < 1:
        in_subsample = (
            draw_random_bits(~hashes, np.array(bundle.numbers)[:, None])
            < bundle.rate * 2.0**64
        )
        eligible_rows = np.flatnonzero(in_subsample.any(axis=0))
        hashes = hashes.take(eligible_rows)
        in_subsample = in_subsample.take(eligible_rows, axis=1)
    counts = (draw_poisson_counts(hashes, bundle.numbers).T * in_subsample).ravel()
    flat_indices = np.flatnonzero(counts > 0)
    trees = flat_indices // max(len(eligible_rows), 1)
    return (
        trees,
        eligible_rows.take(flat_indices - trees * len(eligible_rows)),
        counts.take(flat_indices),
    )


def _grow_subtrees(top: Growth, members: Members) -> Branches:
    """Run :meth:`Growth.finish` below the roots, with sample statistics dictionary-encoded by (class, weight)."""
    class_weights = members.amounts[:-1]
    n_stats = len(members.amounts)
    weights = class_weights.max(axis=0)
    unique_keys, codes = distinct(
        class_weights.argmax(axis=0) * (int(weights.max()) + 1) + weights
    )
    representatives = np.empty(len(unique_keys), np.intp)
    representatives[codes] = np.arange(len(codes))
    stats_by_code = members.amounts[:, representatives]

    def find_best_splits(state: Growth, samples: Members, slots: np.ndarray) -> Cuts:
        rule, frontier = state.rule, state.frontier
        # A node's totals are an upper bound on its per-cell sums. The margin allows for float32 rounding.
        packing = Packing(
            n_stats, int(1.001 * state.values[:, frontier.nodes].max()).bit_length()
        )

        def compute_gain(
            node_indices: np.ndarray, n_splits: np.ndarray, *child_stats: np.ndarray
        ) -> np.ndarray:
            return rule.gain(
                frontier.tags.take(node_indices),
                n_splits,
                *map(packing.unpacked, child_stats),
            )

        cells = rule.tried_cells(samples, slots, frontier)
        histogram = count_kinds(
            slots, cells, samples.amounts, packing.packed(stats_by_code), rule.layout
        )
        best = histogram.best_cuts(rule.layout, compute_gain)
        return best._replace(
            left=packing.unpacked(best.left), right=packing.unpacked(best.right)
        )

    return top.finish(
        members._replace(amounts=codes.astype(np.int32)), find_best_splits
    )


def _purity(weights: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->j", weights, weights)
    squares /= np.maximum(weights.sum(axis=0), 1)
    return squares


def _assemble_model_parts(
    part_keys: Sequence[tuple], tops: Sequence[Growth], subtrees: RDD
) -> RDD:
    """Build one pickled model part per bundle, including bundles with no subtrees."""

    def merge_subtrees(
        records: Iterable[tuple[int, tuple | None]],
    ) -> Iterator[tuple[bytes]]:
        by_bundle = defaultdict(list)
        for bundle_id, branches in records:
            by_bundle[bundle_id] += [branches] if branches else []
        for bundle_id in sorted(by_bundle):
            trees, node_stats = graft(
                tops[bundle_id].trees, tops[bundle_id].values, by_bundle.pop(bundle_id)
            )
            yield (pickle.dumps((*part_keys[bundle_id], *trees, node_stats.T.ravel())),)

    def add_placeholders(
        partition_id: int, records: Iterable[tuple]
    ) -> Iterator[tuple]:
        return chain(
            ((bundle_id, None) for bundle_id in range(len(tops)) if partition_id == 0),
            records,
        )

    n_tasks = min(len(tops), subtrees.getNumPartitions())
    return (
        subtrees.mapPartitionsWithIndex(add_placeholders)
        .partitionBy(n_tasks, int)
        .mapPartitions(merge_subtrees)
    )


def _parts_to_dataframe(spark: SparkSession, pickled_parts: RDD) -> DataFrame:
    schema = ddl_to_arrow_schema(_MODEL_PARTS_SCHEMA)

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(batch["part"] for batch in batches):
            yield pa.record_batch(
                [[value] for value in pickle.loads(part.as_buffer())], schema=schema
            )

    limit_arrow_batch_size(spark)
    return spark.createDataFrame(pickled_parts, "part binary").mapInArrow(
        deserialize, _MODEL_PARTS_SCHEMA
    )


def _compute_votes(
    cells: np.ndarray,
    part: SimpleNamespace,
    candidates: Mapping[int, RandomForest],
    layout: CellLayout,
    n_classes: int,
) -> Iterator[tuple[int, slice, np.ndarray]]:
    """Yield a (row, class) vote matrix per candidate and row slice, with trees pruned to the candidate's limits."""
    trees = Trees(part.cuts, part.lefts)
    stats = part.tallies.reshape(-1, n_classes + 1).astype(np.float64)
    node_votes = np.rint(
        _VOTES_PER_TREE
        * stats[:, :-1]
        / np.maximum(stats[:, :-1].sum(axis=1, keepdims=True), 1)
    )
    tree_counts = defaultdict(dict)
    for candidate, rf in candidates.items():
        if rf.n_trees > part.first_tree:
            tree_counts[rf.depth, rf.min_split][candidate] = min(
                rf.n_trees - part.first_tree, trees.n_roots
            )
    pruned_leaves = {
        limits: _find_pruned_leaves(trees, stats[:, -1], *limits)
        for limits in tree_counts
    }
    batch_size = math.ceil(_VOTES_PER_BATCH / (trees.n_roots * n_classes))
    for row_slice in (
        slice(start, start + batch_size) for start in range(0, len(cells), batch_size)
    ):
        leaves = trees.leaves(cells[row_slice], layout)
        for limits, counts in tree_counts.items():
            tree_votes = node_votes.take(pruned_leaves[limits].take(leaves), axis=0)
            totals = {n: tree_votes[:n].sum(axis=0) for n in set(counts.values())}
            yield from (
                (candidate, row_slice, totals[n]) for candidate, n in counts.items()
            )


def _find_pruned_leaves(
    trees: Trees, node_sizes: np.ndarray, max_depth: int, min_split: int
) -> np.ndarray:
    """Map each node to the leaf that replaces it after pruning to these limits, or to itself if it is retained."""
    node_map = np.arange(len(trees.cuts), dtype=np.int32)
    nodes = np.arange(trees.n_roots)
    depth = 0
    while len(parents := nodes[trees.cuts.take(nodes) != LEAF]):
        pruned = parents[(node_sizes[parents] < min_split) | (depth >= max_depth)]
        node_map[trees.lefts[pruned]] = node_map[trees.lefts[pruned] + 1] = node_map[
            pruned
        ]
        nodes = (trees.lefts[parents, None] + np.arange(2)).ravel()
        depth = depth + 1
    return node_map
