"""A BM25 index of benchmark items, partitioned into shards of bounded size.

Questions and answers are split into segments of at most ``SEGMENT_WORDS`` words, and each segment is an index entry.
A segment's BM25 weights are normalised to sum to 1, so scores are relative to a verbatim copy and a single threshold
works for both long and short items.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    collect_list,
    inline,
    lit,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
)

from tallymill.functions.columns import as_column
from tallymill.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    packed,
    ranges,
    unpacked,
)
from tallymill.llm.block_max import BlockMaxIndex, TermBlocks
from tallymill.llm.documents import NULL_ID_SENTINEL, sanitize_text
from tallymill.llm.index_files import read_index, write_index
from tallymill.llm.words import tokenize_normalized
from tallymill.runtime.arrays import slice_batches
from tallymill.runtime.scratch import materialize

SEGMENT_WORDS = 32
# Shorter answers, such as "yes", would match everything, so their items are retrieved by the question if there is one.
_MIN_DISTINCTIVE_ANSWER_WORDS = 4
# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
# Fraction of the threshold every passage is assumed to reach, so that score bounds need no lookup of frequent terms.
_SLACK = 0.4
_SHARD_SCHEMA = "shard int, items binary, terms array<long>, counts array<long>, n_segments long, n_words long"


class BenchmarkItems(NamedTuple):
    """Benchmark items as word hashes. Item ``i`` has its question in field ``2 i`` and its answer in ``2 i + 1``."""

    ids: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    def field(self, index: int) -> np.ndarray:
        """Return the word hashes of one question or answer."""
        return self.words[self.offsets[index] : self.offsets[index + 1]]


class Shard(NamedTuple):
    """An index shard: its items, the word hash of each term, the item of each segment, and the inverted index."""

    items: BenchmarkItems
    vocabulary: np.ndarray
    segment_items: np.ndarray
    index: BlockMaxIndex

    def arrays(self) -> list[np.ndarray]:
        """Flatten the shard into plain arrays for storage or broadcast."""
        return [
            *self.items,
            self.vocabulary,
            self.segment_items,
            *self.index[:-1],
            *self.index.leads,
        ]

    @classmethod
    def from_arrays(cls, arrays: Iterable[np.ndarray]) -> Shard:
        """Rebuild a shard from the output of :meth:`arrays`."""
        (
            ids,
            words,
            offsets,
            vocabulary,
            segment_items,
            postings,
            weights,
            maxima,
            *term_block_arrays,
        ) = arrays
        index = BlockMaxIndex(postings, weights, maxima, TermBlocks(*term_block_arrays))
        return cls(
            BenchmarkItems(ids, words, offsets), vocabulary, segment_items, index
        )


@dataclass(frozen=True)
class BenchmarkIndex:
    """A BM25 index with one row per shard. Document frequencies and mean segment length are global across shards."""

    shards: DataFrame
    n_shards: int
    n_segments: int
    n_words: int

    @classmethod
    def build(
        cls,
        items: DataFrame,
        id_column: str = "item_id",
        question_column: str = "text",
        answer_column: str | None = None,
        shard_bytes: int = 8_000_000,
    ) -> BenchmarkIndex:
        """Index every distinct item, however short. Null texts are treated as empty, and other columns are ignored."""
        distinct_df = items.select(
            coalesce(as_column(id_column).cast("long"), lit(NULL_ID_SENTINEL)).alias(
                "id"
            ),
            array(
                sanitize_text(question_column),
                sanitize_text(answer_column or lit(None)),
            ).alias("fields"),
        ).distinct()
        n_bytes = (
            distinct_df.agg(F.sum(octet_length(array_join("fields", " ")))).first()[0]
            or 1
        )
        n_shards = math.ceil(n_bytes / shard_bytes)
        partitioned_df = distinct_df.repartition(n_shards).withColumn(
            "shard", spark_partition_id()
        )
        shard_stats_df = materialize(
            partitioned_df.mapInArrow(_count_terms, _SHARD_SCHEMA)
        )

        counts_df = shard_stats_df.select(
            "shard", inline(arrays_zip("terms", "counts"))
        )
        global_counts_df = counts_df.join(
            counts_df.groupBy("terms").agg(F.sum("counts").alias("frequency")), "terms"
        )
        frequencies_by_term = sort_array(collect_list(struct("terms", "frequency")))[
            "frequency"
        ]
        frequencies_df = global_counts_df.groupBy("shard").agg(
            frequencies_by_term.alias("frequencies")
        )
        totals = shard_stats_df.agg(F.sum("n_segments"), F.sum("n_words")).first()
        shards_df = materialize(
            shard_stats_df.select("shard", "items").join(frequencies_df, "shard")
        )
        return cls(shards_df, n_shards, *(total or 0 for total in totals))

    def save(self, path: str) -> None:
        """Write the index to a new directory. Items are stored as word hashes, not as text."""
        write_index(
            path,
            self.shards,
            n_shards=self.n_shards,
            n_segments=self.n_segments,
            n_words=self.n_words,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BenchmarkIndex:
        """Load an index written by :meth:`save`."""
        shards_df, metadata = read_index(spark, path)
        return cls(shards_df, **metadata)

    def searchable(self, threshold: float) -> DataFrame:
        """Return one row per ``shard`` with serialised :class:`Shard` ``arrays`` to search at ``threshold`` or more."""
        n_segments = self.n_segments
        mean_words = self.n_words / max(self.n_segments, 1)

        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in slice_batches(batches, 1):
                items = BenchmarkItems(*unpacked(row["items"][0].as_py()))
                frequencies = row["frequencies"].flatten().to_numpy()
                shard = _build_weighted_shard(
                    items, frequencies, n_segments, mean_words, _SLACK * threshold
                )
                yield pa.record_batch(
                    {"shard": row["shard"], "arrays": [packed(shard.arrays())]}
                )

        return materialize(
            self.shards.mapInArrow(build_shards, "shard int, arrays binary")
        )


def _build_weighted_shard(
    items: BenchmarkItems,
    frequencies: np.ndarray,
    n_segments: int,
    mean_words: float,
    slack: float,
) -> Shard:
    vocabulary, segment_items, segments, terms, counts = _build_postings(items)
    idf = np.log1p((n_segments - frequencies + 0.5) / (frequencies + 0.5))
    relative_lengths = np.bincount(segments, counts) / mean_words
    weights = (
        idf[terms]
        * counts
        * (_K1 + 1)
        / (counts + _K1 * (1 - _B + _B * relative_lengths[segments]))
    )
    norm_weights = weights / np.bincount(segments, weights)[segments]
    return Shard(
        items,
        vocabulary,
        segment_items,
        BlockMaxIndex.build(terms, segments, norm_weights, slack),
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if non_empty_batches := [batch for batch in batches if len(batch)]:
        batch = pa.concat_batches(non_empty_batches)
        words = tokenize_normalized(batch["fields"].flatten())
        items = BenchmarkItems(batch["id"].to_numpy(), words.hashes(), words.offsets)
        vocabulary, segment_items, _, terms, counts = _build_postings(items)
        yield pa.record_batch(
            {
                "shard": batch["shard"][:1],
                "items": [packed(items)],
                "terms": [vocabulary],
                "counts": [np.bincount(terms)],
                "n_segments": [len(segment_items)],
                "n_words": [counts.sum()],
            }
        )


def _build_postings(items: BenchmarkItems) -> tuple[np.ndarray, ...]:
    """Return the vocabulary, each segment's item, and the segment, term and term frequency of each posting."""
    lengths = np.diff(items.offsets)
    lengths[1::2] *= (lengths[1::2] >= _MIN_DISTINCTIVE_ANSWER_WORDS) | (
        lengths[::2] == 0
    )
    n_segments = -(-lengths // SEGMENT_WORDS)
    fields = lengths_to_parent_indices(lengths)
    segments = (
        lengths_to_offsets(n_segments)[fields]
        + ranges(0, lengths) * n_segments[fields] // lengths[fields]
    )
    vocabulary, terms = np.unique(
        items.words[ranges(items.offsets[:-1], lengths)].view(np.int64),
        return_inverse=True,
    )
    pairs, counts = np.unique(segments * len(vocabulary) + terms, return_counts=True)
    return (
        vocabulary,
        lengths_to_parent_indices(n_segments) // 2,
        *np.divmod(pairs, len(vocabulary)),
        counts,
    )
