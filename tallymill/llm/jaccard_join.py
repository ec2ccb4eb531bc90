"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Collapse documents with identical shingle sets into one node, so any number of duplicates costs a single row.
2. Prune sets that have too many tokens unique to them to reach the threshold. This eliminates most documents using
   only a fixed fraction of their tokens.
3. Join the remaining sets through a token-group matrix (see :mod:`tallymill.llm.token_groups`).
4. Compute the connected components of the resulting similarity graph.

Shingles and sets are compared by 64-bit hashes. No step samples documents or caps candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    zeroifnull,
)

from tallymill.llm.batches import (
    split_batches_by_text_size,
    lengths_to_offsets,
    ranges,
    run_starts,
)
from tallymill.llm.components import connected_components
from tallymill.llm.documents import KEY, KEY_SCHEMA, KeyedDocuments, restore_null_id
from tallymill.llm.shingle_sets import Similarity, shingle_sets
from tallymill.llm.token_groups import group_sets, link_groups, span_groups
from tallymill.llm.words import TextBuffer
from tallymill.runtime.parallel import get_shuffle_partitions
from tallymill.runtime.scratch import materialize

_N_MIN_HASHES = 4
_TOKENS_PER_BUCKET = 1_000_000
# Fraction of the token space to prefilter on, as a multiple of the fraction of unshared tokens a match may have.
_PREFILTER_MARGIN = 1.6
_SHARED_TOKEN_SENTINEL = 0
_BUCKET_SCHEMA = "bucket int, hashes binary, values binary"


def similar_documents(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    group_size: int = 256,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per input row.

    Text is split on ASCII whitespace with A-Z lowercased, and is never truncated. A text shorter than one shingle
    becomes a single shingle. Two rows are linked if their similarity is at or above the threshold. ``component_id`` is
    the smallest id in the connected component, and ``n_links`` counts the other rows linked directly. Pairs are never
    materialized, but counting them for m mutually similar sets takes (m / ``group_size``)^2 / 2 block comparisons,
    distributed across the cluster. With ``count_links=False``, ``n_links`` is omitted and the same components take
    about 3 m / ``group_size`` blocks.

    Null, empty and blank texts have no shingles and no links. Duplicate rows link to each other. ``component_id`` is
    null only if every id in the component is null. Other columns are ignored, and empty input returns no rows.
    """
    components = _assign_components(
        KeyedDocuments(docs, id_column, text_column),
        similarity,
        group_size,
        count_links,
    )
    doc_id = restore_null_id("id").alias("doc_id")
    component_id = restore_null_id(col("first.id")).alias("component_id")
    return components.select(
        doc_id, "n_shingles", component_id, *(["n_links"] if count_links else [])
    )


def drop_similar_documents(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    group_size: int = 256,
) -> DataFrame:
    """Drop near-duplicates, keeping the full row with the smallest id in each :func:`similar_documents` component.

    Null ids sort last, and ties are broken by text hash. Rows with the same id and text are deduplicated.
    Apart from that, all texts without words are kept. Empty input returns no rows.
    """
    documents = KeyedDocuments(docs, id_column, text_column)
    components = _assign_components(
        documents, similarity, group_size, count_links=False
    )
    return documents.distinct_rows_without(
        components.filter(struct(*KEY) != col("first")).select(KEY)
    )


def _assign_components(
    documents: KeyedDocuments,
    similarity: Similarity,
    group_size: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's key, ``n_shingles``, its component's smallest key as ``first`` and optionally ``n_links``."""
    summary_schema = f"{KEY_SCHEMA}, node long, n_shingles long, min_hashes array<long>"
    summaries = materialize(
        documents.texts().mapInArrow(
            partial(_summarise, similarity=similarity), summary_schema
        )
    )
    doc_key = struct(*KEY)
    distinct_sets = materialize(
        summaries.filter("n_shingles > 0")
        .groupBy("node", "n_shingles", "min_hashes")
        .agg(F.min(doc_key).alias("example"), count("*").alias("copies"))
    )

    candidates = _with_blocking_keys(
        materialize(_prefilter_sets(distinct_sets, documents, similarity))
    )
    candidate_keys = candidates.select(
        "example.*", "node", "copies", "family", "min_hash"
    )
    texts = (
        documents.texts_with(candidate_keys)
        .select("text", inline("notes"))
        .dropDuplicates(["node"])
    )
    edges = (link_groups if count_links else span_groups)(
        group_sets(texts, similarity, group_size), similarity
    )

    components, counts = connected_components(edges.select("node", "root")), {}
    if count_links:
        components = components.join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node"
        )
        counts = {"n_links": zeroifnull("n_links") + col("copies") - 1}
    matched = (
        distinct_sets.join(components, "node", "left")
        .filter("copies > 1 OR label IS NOT NULL")
        .withColumns(counts)
    )
    matched = materialize(
        matched.select(
            "node", "example", coalesce("label", "node").alias("label"), *counts
        )
    )
    representatives = materialize(
        matched.groupBy("label").agg(F.min("example").alias("first"))
    )
    return summaries.join(
        matched.join(representatives, "label"), "node", "left"
    ).select(
        *KEY,
        "n_shingles",
        coalesce("first", doc_key).alias("first"),
        *(zeroifnull(name).alias(name) for name in counts),
    )


def _summarise(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        sketch_sizes = np.minimum(sets.sizes, _N_MIN_HASHES)
        sketch_hashes = sets.members[
            ranges(lengths_to_offsets(sets.sizes)[:-1], sketch_sizes)
        ]
        min_hashes = pa.ListArray.from_arrays(
            lengths_to_offsets(sketch_sizes).astype(np.int32), sketch_hashes
        )
        summary = {
            "node": sets.fingerprints(),
            "n_shingles": sets.sizes,
            "min_hashes": min_hashes,
        }
        yield pa.record_batch({name: batch[name] for name in KEY} | summary)


def _prefilter_sets(
    sets: DataFrame, documents: KeyedDocuments, similarity: Similarity
) -> DataFrame:
    """Keep the sets that can still reach the threshold without the unshared tokens found in part of the token space.

    Each batch emits a token once, with its sole owner or the shared sentinel, so frequent tokens cause no bucket skew.
    """
    fraction = min(_PREFILTER_MARGIN * max(100 - similarity.percent, 5) / 100, 1)
    n_tokens = fraction * (
        sets.agg(F.sum(col("n_shingles") * col("copies"))).first()[0] or 0
    )
    n_buckets = max(
        math.ceil(n_tokens / _TOKENS_PER_BUCKET),
        get_shuffle_partitions(sets.sparkSession),
    )

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, 4 * 2**20):
            full_sets = shingle_sets(batch["text"], similarity.shingle_words)
            subsets = full_sets.only(full_sets.members & 0xFFFF < fraction * 2**16)
            yield _pack_buckets(
                *_resolve_token_owners(
                    subsets.members, np.repeat(full_sets.fingerprints(), subsets.sizes)
                ),
                n_buckets,
            )

    def count_unshared_tokens(bucket: pa.Table) -> pa.Table:
        _, owners = _resolve_token_owners(*_unpack_bucket(bucket))
        return pa.table(
            _pack_buckets(
                *np.unique(
                    owners[owners != _SHARED_TOKEN_SENTINEL], return_counts=True
                ),
                n_buckets,
            )
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        owners, counts = _unpack_bucket(bucket)
        nodes, node_indices = np.unique(owners, return_inverse=True)
        return pa.table(
            {
                "node": nodes,
                "n_private": np.bincount(node_indices, counts).astype(np.int64),
            }
        )

    by_token = (
        documents.texts().mapInArrow(emit_postings, _BUCKET_SCHEMA).groupBy("bucket")
    )
    by_node = by_token.applyInArrow(count_unshared_tokens, _BUCKET_SCHEMA).groupBy(
        "bucket"
    )
    unshared_counts = by_node.applyInArrow(
        sum_partial_counts, "node long, n_private long"
    )
    max_overlap = col("n_shingles") - coalesce("n_private", lit(0))
    return sets.join(unshared_counts, "node", "left").filter(
        similarity.links(max_overlap, col("n_shingles"), max_overlap)
    )


def _pack_buckets(
    hashes: np.ndarray, values: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack 64-bit (hash, value) pairs into one row per bucket, which is far cheaper to shuffle than a row per pair."""
    buckets = ((hashes >> 16) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    offsets = hashes.itemsize * np.append(starts, len(order))
    packed = [
        TextBuffer(array[order].view(np.uint8), offsets).column(pa.binary())
        for array in (hashes, values)
    ]
    return pa.record_batch(
        [buckets[order[starts]].astype(np.int32), *packed],
        ["bucket", "hashes", "values"],
    )


def _unpack_bucket(bucket: pa.Table) -> list[np.ndarray]:
    return [
        TextBuffer.of(bucket[name].combine_chunks()).data.view(np.int64)
        for name in ("hashes", "values")
    ]


def _resolve_token_owners(
    tokens: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct token with its sole owner or the shared sentinel. Runs of the same owner stay together."""
    order = np.argsort(tokens)
    starts = run_starts(tokens[order])
    is_shared = np.minimum.reduceat(owners[order], starts) != np.maximum.reduceat(
        owners[order], starts
    )
    owners = owners.copy()
    owners[order[starts[is_shared]]] = _SHARED_TOKEN_SENTINEL
    distinct_indices = np.sort(order[starts])
    return tokens[distinct_indices], owners[distinct_indices]


def _with_blocking_keys(sets: DataFrame) -> DataFrame:
    """Use each set's most frequent min-hash as its ``family`` blocking key, so edits rarely split near-duplicates."""
    tokens = sets.select(
        "node", "example", "copies", explode("min_hashes").alias("token")
    )
    token_counts = materialize(tokens.groupBy("token").count())
    return (
        tokens.join(token_counts, "token")
        .groupBy("node", "example", "copies")
        .agg(
            F.max(struct("count", "token"))["token"].alias("family"),
            F.min("token").alias("min_hash"),
        )
    )
