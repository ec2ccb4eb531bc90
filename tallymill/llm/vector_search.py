"""Exact top-k inner product search using vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are partitioned into blocks of bounded size, and each block quantizes every dimension into equal-frequency
cells. A batch of queries scans only those cells to bound every score, then reads exact vectors in descending order of
upper bound until no unread vector can displace the kth result. A higher score means a shorter distance, so an upper
bound on the score corresponds to a lower bound on the distance.

Cells and exact vectors are stored in separate columns, and a search has two phases. The filter phase compares query
batches with the cells of all blocks, in tiles of bounded size, to find each query's pruning threshold (``floor``): its
kth highest lower bound. The refine phase fetches exact vectors only for blocks with an upper bound at or above that
threshold. Nothing is collected or broadcast, and a block probed by many queries is replicated across several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallymill.functions.columns import as_column
from tallymill.llm.batches import lengths_to_parent_indices, packed, ranges, unpacked
from tallymill.llm.index_files import read_index, write_index
from tallymill.runtime.arrays import ddl_to_arrow_schema, matrix_to_lists
from tallymill.runtime.parallel import get_shuffle_partitions
from tallymill.runtime.scratch import materialize
from tallymill.sources.tables import Results

_BLOCKS_PER_TILE = 32
_MAX_TASKS = 100_000
_QUERIES_AT_ONCE = 256
_READS_PER_STEP = 8
# Widen bounds by this fraction of a score's maximum magnitude to cover floating-point error in computing them.
_ROUNDING = 1e-9
_MAX_SCORE = 2**63 - 1
_PROSPECTS = "query long, block int, upper double, lowers array<double>"


class QuantizationCells(NamedTuple):
    """Component ``j`` of the vector with id ``ids[i]`` lies between ``low`` and ``high`` at ``[numbers[i, j], j]``."""

    ids: np.ndarray
    low: np.ndarray
    high: np.ndarray
    numbers: np.ndarray


class QuantizedBlock(NamedTuple):
    """The quantization cells and exact vectors of one block."""

    cells: QuantizationCells
    exact: np.ndarray


@dataclass(frozen=True)
class VectorIndex:
    """An index with one row per ``block``, holding its ``cells`` (with ids and bounds) and ``exact`` vectors."""

    blocks: DataFrame
    n_blocks: int
    score_type: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        bits: int = 6,
        block_rows: int = 8192,
    ) -> VectorIndex:
        """Index every valid row, using ``2 ** bits`` cells per dimension.

        Rows with a null id, a null vector, or a null or non-finite component are skipped. Integer vectors get integer
        scores that saturate at 64 bits; other vectors are scored in double precision.
        """
        if not 1 <= bits <= 8:
            raise ValueError("a cell number takes 1 to 8 bits")
        score_type = _component_type(df, vector_column)
        valid_df = _filter_valid_vectors(df, id_column, vector_column, score_type)
        n_blocks = max(math.ceil(valid_df.count() / block_rows), 1)
        # Round-robin partitioning keeps blocks balanced even when there are many duplicate rows.
        partitioned_df = valid_df.repartition(n_blocks).withColumn(
            "block", spark_partition_id()
        )
        blocks = partitioned_df.mapInArrow(
            partial(_encode_block, bits=bits), "block int, cells binary, exact binary"
        )
        return cls(
            Results.in_scratch(df.sparkSession, "vectors").write("blocks", blocks),
            n_blocks,
            score_type,
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder."""
        write_index(
            folder, self.blocks, n_blocks=self.n_blocks, score_type=self.score_type
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorIndex:
        """Load an index written by :meth:`save`."""
        blocks, settings = read_index(spark, folder)
        return cls(blocks, **settings)

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        skip_own_id: bool = False,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return up to ``k`` top matches per valid query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties are broken by ascending id. ``skip_own_id`` excludes indexed rows with the query's id. Neither indexed
        rows nor queries are deduplicated. The shorter of two vectors is treated as zero-padded, so an empty vector
        scores 0. Other columns are ignored, and the result is empty if the index or the query set is empty.
        """
        if k < 1:
            raise ValueError("k must be positive")
        if (self.score_type, _component_type(queries, vector_column)) == (
            "long",
            "double",
        ):
            raise ValueError("an index of whole numbers takes queries of whole numbers")
        valid_df = _filter_valid_vectors(
            queries, id_column, vector_column, self.score_type
        )
        keyed_queries = materialize(
            valid_df.withColumn("query", monotonically_increasing_id())
        )
        candidates = self._prospects(keyed_queries, k, skip_own_id, block_rows)
        matches = self._refined(
            _visits(candidates, keyed_queries, k), k, skip_own_id, block_rows
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )

    def _prospects(
        self, asked: DataFrame, k: int, skip_own_id: bool, block_rows: int
    ) -> DataFrame:
        """Return the max ``upper`` bound and top-k ``lowers`` of each query-block pair not pruned within its tile."""
        n_buckets = max(math.ceil(asked.count() / block_rows), 1)
        schema = ddl_to_arrow_schema(_PROSPECTS)
        groups_for_parallelism = min(
            math.ceil(get_shuffle_partitions(asked.sparkSession) / n_buckets),
            self.n_blocks,
        )
        n_groups = max(
            math.ceil(self.n_blocks / _BLOCKS_PER_TILE), groups_for_parallelism
        )

        def compute_bounds(queries: pa.Table, blocks: pa.Table) -> pa.Table:
            batches = (
                _compute_tile_bounds(queries, blocks, k, skip_own_id)
                if len(queries) and len(blocks)
                else []
            )
            return pa.Table.from_batches(batches, schema)

        queries = asked.withColumn("share", _query_bucket(lit(n_buckets))).withColumn(
            "group", _explode_range(lit(n_groups))
        )
        cells = self.blocks.select(
            "block", "cells", (col("block") % n_groups).cast("long").alias("group")
        )
        queries, cells = (
            df.repartition(
                min(n_buckets * n_groups, _MAX_TASKS), "share", "group"
            ).groupBy("share", "group")
            for df in (
                queries,
                cells.withColumn("share", _explode_range(lit(n_buckets))),
            )
        )
        return materialize(
            queries.cogroup(cells).applyInArrow(compute_bounds, _PROSPECTS)
        )

    def _refined(
        self, probes: DataFrame, k: int, skip_own_id: bool, block_rows: int
    ) -> DataFrame:
        """Return the top-k exact scores per query-block pair. A block is fetched once per ``block_rows`` queries."""
        schema_ddl = f"query long, query_id long, vec_id long, score {self.score_type}"
        schema = ddl_to_arrow_schema(schema_ddl)

        def refine(queries: pa.Table, blocks: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                (
                    _refine_candidates(queries, blocks, k, skip_own_id)
                    if len(queries)
                    else []
                ),
                schema,
            )

        bucket_counts = materialize(
            probes.groupBy("block").agg(ceil(count("*") / block_rows).alias("n_shares"))
        )
        queries = probes.join(bucket_counts, "block").withColumn(
            "share", _query_bucket(col("n_shares"))
        )
        blocks = (
            self.blocks.join(bucket_counts, "block")
            .withColumn("share", _explode_range(col("n_shares")))
            .drop("n_shares")
        )
        return (
            queries.groupBy("block", "share")
            .cogroup(blocks.groupBy("block", "share"))
            .applyInArrow(refine, schema_ddl)
        )


def _visits(prospects: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Return one row per query and ``block`` with an upper bound at or above the query's threshold (``floor``)."""
    lower_bounds = prospects.select("query", explode("lowers").alias("floor"))
    rank = row_number().over(Window.partitionBy("query").orderBy(desc("floor")))
    thresholds = lower_bounds.withColumn("rank", rank).filter(col("rank") == k)
    candidates = prospects.join(thresholds, "query").filter("upper >= floor")
    return materialize(
        candidates.join(asked, "query").select(
            "block", "query", "id", "vector", "floor"
        )
    )


def _query_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("query"), n_buckets)


def _explode_range(n: Column) -> Column:
    return explode(sequence(lit(0), n.cast("long") - 1))


def _encode_block(
    batches: Iterable[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    if non_empty := [batch for batch in batches if len(batch)]:
        table = pa.Table.from_batches(non_empty)
        cells, exact = quantize_block(
            table["id"].to_numpy(), _to_padded_matrix(table), bits
        )
        yield pa.record_batch(
            {
                "block": non_empty[0]["block"][:1],
                "cells": [packed(cells)],
                "exact": [packed([exact])],
            }
        )


def _compute_tile_bounds(
    queries: pa.Table, blocks: pa.Table, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    block_ids = blocks["block"].to_numpy()
    block_cells = [
        QuantizationCells(*unpacked(cells.as_py())) for cells in blocks["cells"]
    ]
    for batch in _iter_query_batches(queries):
        vectors = _to_padded_matrix(batch)
        excluded_ids = batch["id"].to_numpy() if skip_own_id else None
        uppers = np.empty((len(batch), len(blocks)))
        lowers = np.empty((len(batch), len(blocks), k))
        for i, cells in enumerate(block_cells):
            lowers[:, i], upper = _bounds(cells, vectors, k, excluded_ids)
            uppers[:, i] = upper.max(axis=1)
        thresholds = np.partition(lowers.reshape(len(batch), -1), -k, axis=1)[:, -k]
        query_idx, block_idx = np.nonzero(uppers >= thresholds[:, None])
        bounds = {
            "upper": uppers[query_idx, block_idx],
            "lowers": matrix_to_lists(lowers[query_idx, block_idx]),
        }
        yield pa.record_batch(
            {
                "query": batch["query"].to_numpy()[query_idx],
                "block": block_ids[block_idx],
            }
            | bounds
        )


def _refine_candidates(
    queries: pa.Table, blocks: pa.Table, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    block = QuantizedBlock(
        QuantizationCells(*unpacked(blocks["cells"][0].as_py())),
        *unpacked(blocks["exact"][0].as_py()),
    )
    for batch in _iter_query_batches(queries):
        query_keys, ids, thresholds = (
            batch[name].to_numpy() for name in ("query", "id", "floor")
        )
        query_idx, row_idx, scores, _ = search_block(
            block, _to_padded_matrix(batch), k, ids if skip_own_id else None, thresholds
        )
        matches = {"vec_id": block.cells.ids[row_idx], "score": scores}
        yield pa.record_batch(
            {"query": query_keys[query_idx], "query_id": ids[query_idx]} | matches
        )


def _iter_query_batches(queries: pa.Table) -> Iterator[pa.Table]:
    return (
        queries.slice(start, _QUERIES_AT_ONCE)
        for start in range(0, len(queries), _QUERIES_AT_ONCE)
    )


def quantize_block(ids: np.ndarray, vectors: np.ndarray, bits: int) -> QuantizedBlock:
    """Quantize one block. Each cell is bounded by the minimum and maximum of its values."""
    n_cells = 2**bits
    values = vectors.astype(np.float64)
    cells = np.empty(vectors.shape, np.uint8)
    low, high = np.zeros((2, n_cells, vectors.shape[1]))
    for dim, sorted_values in enumerate(np.sort(values, axis=0).T):
        edges = sorted_values[np.arange(n_cells) * len(sorted_values) // n_cells]
        cells[:, dim] = np.searchsorted(edges, values[:, dim], "right") - 1
        low[:, dim] = edges
        high[:, dim] = sorted_values[
            np.append(np.searchsorted(sorted_values, edges[1:]), len(sorted_values)) - 1
        ]
    downcast = vectors.astype(np.int16 if vectors.dtype.kind == "i" else np.float32)
    return QuantizedBlock(
        QuantizationCells(ids, low, high, cells),
        downcast if (downcast == vectors).all() else vectors,
    )


def search_block(
    block: QuantizedBlock,
    queries: np.ndarray,
    k: int,
    excluded_ids: np.ndarray | None = None,
    floors: np.ndarray | float = -np.inf,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Find each query's top ``k`` rows in a block. Return query indices, row indices, scores and the read count.

    Rows whose upper bound is below the query's threshold in ``floors`` (the kth score in other blocks) are neither
    read nor returned.
    """
    n_dims = min(queries.shape[1], block.exact.shape[1])
    queries = queries[:, :n_dims]
    query_idx, row_idx, upper = _select_candidates(
        block.cells, queries, k, excluded_ids, floors
    )
    cursors = np.searchsorted(query_idx, np.arange(len(queries)))
    ends = np.append(cursors[1:], len(query_idx))

    top_k, scores = np.empty(0, np.int64), np.zeros(len(row_idx), queries.dtype)
    active, n_read = np.flatnonzero(cursors < ends), 0
    while len(active):
        steps = np.minimum(ends[active] - cursors[active], _READS_PER_STEP)
        read_idx = ranges(cursors[active], steps)
        scores[read_idx] = _inner_products(
            queries[query_idx[read_idx]],
            block.exact[row_idx[read_idx], :n_dims].astype(queries.dtype),
        )
        cursors[active] += steps
        n_read += len(read_idx)

        top_k = np.concatenate([top_k, read_idx])
        top_k, kth = [
            top_k[idx]
            for idx in _top_k_indices(
                query_idx[top_k], block.cells.ids[row_idx[top_k]], scores[top_k], k
            )
        ]
        kth_scores = np.full(len(queries), -np.inf)
        kth_scores[query_idx[kth]] = scores[kth]
        active = active[cursors[active] < ends[active]]
        active = active[upper[cursors[active]] >= kth_scores[active]]
    return query_idx[top_k], row_idx[top_k], scores[top_k], n_read


def _top_k_indices(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each query's top ``k`` results in rank order, and the indices of the kth results."""
    order = np.lexsort((ids, -scores, query_idx))
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    return order[ranks < k], order[ranks == k - 1]


def _select_candidates(
    cells: QuantizationCells,
    queries: np.ndarray,
    k: int,
    excluded_ids: np.ndarray | None,
    floors: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query-row pairs whose upper bound is at least the query's threshold and kth lower bound.

    Pairs are sorted by query, then by descending upper bound.
    """
    lowers, upper = _bounds(cells, queries, k, excluded_ids)
    is_allowed = True if excluded_ids is None else excluded_ids[:, None] != cells.ids
    query_idx, row_idx = np.nonzero(
        (upper >= np.maximum(lowers.min(axis=1), floors)[:, None]) & is_allowed
    )
    order = np.lexsort((-upper[query_idx, row_idx], query_idx))
    return query_idx[order], row_idx[order], upper[query_idx, row_idx][order]


def _bounds(
    cells: QuantizationCells,
    queries: np.ndarray,
    k: int,
    excluded_ids: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top-k lower bounds and per-row upper bounds. Excluded and missing rows get ``-inf``."""
    dims = np.arange(min(queries.shape[1], cells.numbers.shape[1]))
    is_integer = queries.dtype.kind == "i"
    midpoints = (cells.low + cells.high) / 2
    radii = (cells.high - cells.low) / 2 + _ROUNDING * np.maximum(
        np.abs(cells.low), np.abs(cells.high)
    )
    queries = queries[:, : len(dims)].astype(np.float64)
    cell_idx = cells.numbers[:, : len(dims)]
    centre = queries @ midpoints[cell_idx, dims].T
    radius = np.abs(queries) @ radii[cell_idx, dims].T
    lower = centre - radius
    upper = np.add(centre, radius, out=centre)
    if is_integer:
        np.minimum(lower, _MAX_SCORE, out=lower)
        np.maximum(upper, -_MAX_SCORE, out=upper)
    if excluded_ids is not None:
        self_matches = np.nonzero(excluded_ids[:, None] == cells.ids)
        lower[self_matches] = upper[self_matches] = -np.inf

    pivot = max(len(cells.ids) - k, 0)
    lower.partition(pivot, axis=1)
    return (
        np.pad(
            lower[:, pivot:],
            [(0, 0), (k + pivot - len(cells.ids), 0)],
            constant_values=-np.inf,
        ),
        upper,
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    if (
        left.dtype.kind == "i"
        and np.abs(left.astype(np.float64) * right).sum(axis=1).max() > _MAX_SCORE / 2
    ):
        return (
            (left.astype(object) * right)
            .sum(axis=1)
            .clip(-_MAX_SCORE, _MAX_SCORE)
            .astype(np.int64)
        )
    return (left * right).sum(axis=1)


def _component_type(df: DataFrame, vector_column: str) -> str:
    element_type = df.select(as_column(vector_column)).schema[0].dataType.elementType
    return "long" if isinstance(element_type, IntegralType) else "double"


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    vector = as_column(vector_column).cast(f"array<{element_type}>")
    typed_df = df.select(
        as_column(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    return typed_df.filter(
        col("id").isNotNull()
        & forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    )


def _to_padded_matrix(rows: pa.Table) -> np.ndarray:
    """Convert the ``vector`` column to a matrix, zero-padding each row to the longest vector."""
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(rows), lengths.max()), values.dtype)
    matrix[lengths_to_parent_indices(lengths), ranges(0, lengths)] = values
    return matrix
