"""Exact set similarity join with group-level pruning, using the token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are assigned to groups of bounded size, and each group stores the union of its tokens. The matrix has one
cell per (group, token) pair. A set's overlap with the union is an upper bound on its overlap with any member, so
members are compared only against sets whose bound allows a link. Grouping quality affects cost, not correctness.

Prefix filtering makes two groups a candidate pair only if they share one of their members' rarest tokens, so common
boilerplate does not generate candidates. When only connected components are needed, pairs of groups already known to
be in the same component are also skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import batched
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.batches import (
    split_batches_by_text_size,
    lengths_to_offsets,
    lengths_to_parent_indices,
    lookup_sorted,
    ranges,
)
from tallymill.llm.components import connected_components
from tallymill.llm.shingle_sets import (
    PackedSets,
    Similarity,
    intersection_sizes,
    shingle_sets,
    smallest_reachable,
)
from tallymill.operators.joins import skew_join
from tallymill.runtime.arrays import ddl_to_arrow_schema, to_records
from tallymill.runtime.scratch import materialize

_GROUP_TOKENS = 250_000
_ROWS_PER_BATCH = 16
# A token probed by more groups than this is hot. Its groups are first compared along a few bounded random chains.
# Up to this threshold, comparing all pairs (about 2,000) is cheaper than computing connected components twice.
_CROWD_GROUPS = 64
_N_CHAIN_ORDERS, _CHAIN_GROUPS = 2, 10_000
# ``cells`` holds each member's token indices into the group's union. ``copies`` counts the documents with its set.
_MEMBERS = "nodes array<long>, copies array<long>, sizes array<long>, cells array<int>"
_GROUPS = f"group long, tokens array<long>, {_MEMBERS}"
_QUERIES = "group long, " + ", ".join(
    f"query_{column}" for column in [*_MEMBERS.split(", "), "bounds array<long>"]
)
_LINKS = "node array<long>, root array<long>, n_links array<long>"


def group_sets(texts: DataFrame, similarity: Similarity, max_members: int) -> DataFrame:
    """Group distinct shingle sets, given as rows of ``node``, ``text``, ``copies``, ``family`` and ``min_hash``.

    Each group holds consecutive sets from one family. Range partitioning spreads large families across tasks.
    """
    sort_cols = ["family", "min_hash", "node"]
    schema = ddl_to_arrow_schema(_GROUPS)

    def chunk_members(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
        members, n_tokens, current_family = [], 0, None
        for batch in split_batches_by_text_size(batches):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            columns = (batch[name].to_pylist() for name in ("family", "node", "copies"))
            for family, *member in zip(
                *columns,
                np.split(sets.members, lengths_to_offsets(sets.sizes)[1:-1]),
                strict=True,
            ):
                if members and (
                    family != current_family
                    or len(members) == max_members
                    or n_tokens > _GROUP_TOKENS
                ):
                    yield members
                    members, n_tokens = [], 0
                members.append(member)
                n_tokens = n_tokens + len(member[-1])
                current_family = family
        if members:
            yield members

    def build_group_row(members: list[tuple]) -> tuple:
        nodes, copies, token_sets = zip(*members, strict=True)
        union, cells = np.unique(np.concatenate(token_sets), return_inverse=True)
        return (
            nodes[0],
            union,
            nodes,
            copies,
            [len(tokens) for tokens in token_sets],
            cells.astype(np.int32),
        )

    sorted_texts = texts.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return materialize(
        sorted_texts.mapInArrow(
            lambda batches: _to_record_batches(
                map(build_group_row, chunk_members(batches)), schema
            ),
            _GROUPS,
        )
    )


def link_groups(groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Return all links, summarized as one row per linked ``node`` per compared group pair to keep the output linear.

    Within that pair, ``n_links`` counts the documents the node links to and ``root`` is the smallest reachable node.
    """
    probing = _select_probing_groups(groups, similarity)
    return _stored(
        _link_within_groups(groups, similarity),
        _between(_all_candidate_pairs(_explode_probes(probing)), probing, similarity),
    )


def span_groups(groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Return enough (``node``, ``root``) links to produce the same connected components as :func:`link_groups`.

    Groups sharing a hot token are first compared with a few neighbours each, which connects a large family of near
    duplicates in linear time. The remaining candidate pairs are compared only if they could merge two components.
    A group with a member just below the threshold keeps all its candidate pairs, since any might link that member.
    """
    probing = _select_probing_groups(groups, similarity)
    known_links = _link_within_groups(groups, similarity)
    probes = _explode_probes(probing)
    hot_tokens = materialize(
        probes.groupBy("token").count().filter(col("count") > _CROWD_GROUPS)
    )
    if hot_tokens.isEmpty():
        return _stored(
            known_links, _between(_all_candidate_pairs(probes), probing, similarity)
        ).drop("n_links")

    adjacent_pairs = materialize(
        _adjacent_candidate_pairs(probes.join(hot_tokens, "token"))
    )
    known_links = _stored(known_links, _between(adjacent_pairs, probing, similarity))
    labels = materialize(connected_components(known_links.select("node", "root")))
    remaining_pairs = _cross_component_pairs(probing, labels).join(
        adjacent_pairs, ["group", "target"], "left_anti"
    )
    return labels.toDF("node", "root").unionByName(
        _stored(_between(remaining_pairs, probing, similarity)).drop("n_links")
    )


def _select_probing_groups(groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the groups whose members may link to other groups, with their prefix tokens in ``probes``."""
    matrix = groups.select("group", posexplode("tokens").alias("cell", "token"))
    shared_tokens = materialize(
        matrix.groupBy("token").agg(count("*").alias("n_groups")).filter("n_groups > 1")
    )
    rarest_first = sort_array(collect_list(struct("n_groups", "cell")))["cell"]
    ranked = (
        matrix.join(shared_tokens, "token")
        .groupBy("group")
        .agg(rarest_first.alias("shared"))
    )
    with_probes = partial(_with_probes, similarity=similarity)
    return materialize(
        _flat_map_rows(
            groups.join(ranked, "group"), with_probes, f"{_GROUPS}, probes array<long>"
        )
    )


def _explode_probes(probing: DataFrame) -> DataFrame:
    return probing.select("group", explode("probes").alias("token"))


def _all_candidate_pairs(probes: DataFrame) -> DataFrame:
    candidates = skew_join(
        probes, probes.toDF("target", "token"), ["token"], many_to_many=True
    )
    return candidates.filter("group < target").drop("token").distinct()


def _adjacent_candidate_pairs(hot_probes: DataFrame) -> DataFrame:
    """Pair each token's adjacent groups in hash order. All tokens share the orderings, so pairs mostly coincide."""
    replicated = hot_probes.withColumn(
        "order", explode(lit(list(range(_N_CHAIN_ORDERS))))
    )
    sort_key = xxhash64("order", "group")
    chain_window = Window.partitionBy(
        "token", "order", pmod(sort_key, ceil(col("count") / _CHAIN_GROUPS))
    ).orderBy(sort_key)
    return _deduplicate_pairs(
        replicated.withColumn("target", lag("group").over(chain_window))
    )


def _cross_component_pairs(probing: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the candidate pairs whose groups are not entirely within the same component.

    Each token's most frequent component appears on only one side of the join, so pairs within it are never generated.
    """
    members = probing.select("group", explode("nodes").alias("node")).join(
        labels, "node", "left"
    )
    label = coalesce("label", "node")
    group_components = members.groupBy("group").agg(
        when(F.min(label) == F.max(label), F.min(label)).alias("home")
    )
    probes = materialize(
        _explode_probes(probing)
        .join(group_components, "group")
        .select("group", "token", "home")
    )
    component_counts = probes.groupBy("token", "home").agg(count("home").alias("count"))
    top_components = materialize(
        component_counts.groupBy("token").agg(
            F.max(struct("count", "home"))["home"].alias("leader")
        )
    )
    non_top_probes = materialize(
        probes.join(top_components, "token")
        .filter("(home = leader) IS NOT TRUE")
        .drop("leader")
    )
    candidates = skew_join(
        non_top_probes,
        probes.toDF("target", "token", "target_home"),
        ["token"],
        many_to_many=True,
    )
    return _deduplicate_pairs(candidates.filter("(home = target_home) IS NOT TRUE"))


def _deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    canonical_pair = least("group", "target").alias("group"), greatest(
        "group", "target"
    ).alias("target")
    return candidates.filter("group != target").select(*canonical_pair).distinct()


def _link_within_groups(groups: DataFrame, similarity: Similarity) -> DataFrame:
    return _flat_map_rows(
        groups.drop("tokens"),
        partial(_intra_group_links, similarity=similarity),
        _LINKS,
    )


def _between(pairs: DataFrame, probing: DataFrame, similarity: Similarity) -> DataFrame:
    """Find inter-group links: prune ``group`` members by overlap with the ``target`` union, then verify the rest."""
    unions = probing.select("group", "tokens", array_min("sizes")).toDF(
        "target", "union", "min_size"
    )
    candidates = pairs.join(probing.drop("probes"), "group").join(unions, "target")
    # Materialize so that no task runs two Python steps, each of which would need its own worker.
    queries = materialize(
        _flat_map_rows(
            candidates,
            partial(_filter_candidate_members, similarity=similarity),
            _QUERIES,
        )
    )
    queries_with_targets = queries.join(probing.drop("tokens", "probes"), "group")
    return _flat_map_rows(
        queries_with_targets, partial(_inter_group_links, similarity=similarity), _LINKS
    )


def _stored(*links: DataFrame) -> DataFrame:
    return materialize(
        reduce(DataFrame.unionByName, links).select(
            inline(arrays_zip("node", "root", "n_links"))
        )
    )


def _with_probes(group: SimpleNamespace, similarity: Similarity) -> Iterator[tuple]:
    """Yield the group with its probe tokens if it can match outside itself. Any such match must contain a probe."""
    ranks = np.full(len(group.tokens), -1)
    ranks[group.shared] = np.arange(len(group.shared))
    members = PackedSets(ranks[group.cells], group.sizes).only(ranks[group.cells] >= 0)
    n_probes = np.maximum(members.sizes - similarity.min_overlap(group.sizes) + 1, 0)
    if n_probes.any():
        sorted_ranks = members.members[
            np.lexsort((members.members, lengths_to_parent_indices(members.sizes)))
        ]
        probes = group.tokens[
            group.shared[
                np.unique(
                    sorted_ranks[
                        ranges(lengths_to_offsets(members.sizes)[:-1], n_probes)
                    ]
                )
            ]
        ]
        yield group.group, group.tokens, group.nodes, group.copies, group.sizes, group.cells, probes


def _filter_candidate_members(
    pair: SimpleNamespace, similarity: Similarity
) -> Iterator[tuple]:
    """Yield the members that may link to the target group, with their token indices into that group's union."""
    cells = lookup_sorted(pair.union, pair.tokens)[pair.cells]
    bounds = PackedSets(cells, pair.sizes).count(cells >= 0)
    may_link = similarity.links(bounds, pair.sizes, np.maximum(bounds, pair.min_size))
    if may_link.any():
        cells = cells[(cells >= 0) & np.repeat(may_link, pair.sizes)].astype(np.int32)
        yield pair.target, pair.nodes[may_link], pair.copies[may_link], pair.sizes[
            may_link
        ], cells, bounds[may_link]


def _intra_group_links(
    group: SimpleNamespace, similarity: Similarity
) -> Iterator[tuple]:
    if len(group.nodes) > 1:
        members = PackedSets(group.cells, group.sizes)
        is_linked = similarity.links(
            intersection_sizes(members, members), group.sizes[:, None], group.sizes
        )
        roots, _ = smallest_reachable(is_linked, group.nodes, group.nodes)
        yield _filter_linked_nodes(
            group.nodes, roots, is_linked @ group.copies - group.copies
        )


def _inter_group_links(
    opened: SimpleNamespace, similarity: Similarity
) -> Iterator[tuple]:
    overlaps = intersection_sizes(
        PackedSets(opened.query_cells, opened.query_bounds),
        PackedSets(opened.cells, opened.sizes),
    )
    is_linked = similarity.links(overlaps, opened.query_sizes[:, None], opened.sizes)
    query_roots, roots = smallest_reachable(is_linked, opened.query_nodes, opened.nodes)
    yield _filter_linked_nodes(
        opened.query_nodes, query_roots, is_linked @ opened.copies
    )
    yield _filter_linked_nodes(opened.nodes, roots, opened.query_copies @ is_linked)


def _filter_linked_nodes(
    nodes: np.ndarray, roots: np.ndarray, n_links: np.ndarray
) -> tuple:
    return nodes[n_links > 0], roots[n_links > 0], n_links[n_links > 0]


def _flat_map_rows(
    rows: DataFrame, step: Callable[[SimpleNamespace], Iterable[tuple]], columns: str
) -> DataFrame:
    schema = ddl_to_arrow_schema(columns)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                result
                for batch in batches
                for row in to_records(batch)
                for result in step(row)
            ),
            schema,
        )

    return rows.mapInArrow(map_partition, columns)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk, strict=True))), schema=schema)
