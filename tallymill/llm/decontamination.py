"""Detect benchmark contamination in training documents.

Each document is split into passages, which are queried against the BM25 index of benchmark items. Passages overlap by
half and are twice as long as index segments, so a copied segment is always fully contained in one. Candidates that
reach the score threshold are then verified by the word n-gram overlap of their question and answer with the document.
The corpus is never shuffled. Shards are broadcast in groups of bounded size, with one corpus scan per group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tallymill.llm.batches import (
    split_batches_by_text_size,
    lengths_to_parent_indices,
    lookup_sorted,
    ranges,
    unpacked,
)
from tallymill.llm.benchmark_index import SEGMENT_WORDS, BenchmarkIndex, Shard
from tallymill.llm.documents import KEY, KEY_SCHEMA, KeyedDocuments, restore_null_id
from tallymill.llm.words import TokenizedTexts, hash_ngrams, tokenize_normalized
from tallymill.runtime.arrays import ddl_to_arrow_schema
from tallymill.runtime.scratch import materialize

# Broadcast size limit per corpus scan, equivalent to about 50 MB of items. A larger shard gets a scan of its own.
INDEX_BYTES_PER_SCAN = 256 * 2**20
_MEASURES = ["score", "question_overlap", "answer_overlap"]
_LEAKS = f"{KEY_SCHEMA}, item long, " + ", ".join(
    f"{name} double" for name in _MEASURES
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for reporting a benchmark item as leaked.

    ``min_score`` is the BM25 threshold, as a fraction of a verbatim segment's score. Overlap is the fraction of words
    in a question or answer covered by n-grams that also occur in the document, where n is ``run_words`` (or the field
    length, if shorter). A missing question or answer has a null overlap and is not required to match. Set
    ``min_answer_overlap=0`` to also report questions that leaked without their answer. A field with at least
    ``enough_words`` matched words passes regardless of its length.
    """

    min_score: float = 0.4
    run_words: int = 5
    min_question_overlap: float = 0.5
    min_answer_overlap: float = 0.5
    enough_words: int = 50

    def confirms(self, n_matched: Sequence[int], n_words: Sequence[int]) -> bool:
        """Return whether the matched word counts of both the question and the answer meet the thresholds."""
        fields = zip(
            n_matched,
            n_words,
            (self.min_question_overlap, self.min_answer_overlap),
            strict=True,
        )
        return all(
            matched >= min(min_overlap * total, self.enough_words)
            for matched, total, min_overlap in fields
        )


def find_leaks(
    docs: DataFrame,
    index: BenchmarkIndex,
    thresholds: LeakThresholds = LeakThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row and leaked item, with ``doc_id``, ``item_id``, ``score`` and both overlaps.

    Matching ignores case and punctuation and covers the full text, regardless of length. All items above the threshold
    are retrieved, including ties. Null or empty texts, an empty input and an empty index produce no rows.
    Duplicate rows are each reported, and null ids are preserved. Other columns are ignored.
    """
    leaks_df = _scan_for_leaks(
        KeyedDocuments(docs, id_column, text_column), index, thresholds
    )
    return leaks_df.select(
        restore_null_id("id").alias("doc_id"),
        restore_null_id("item").alias("item_id"),
        *_MEASURES,
    )


def drop_leaking_documents(
    docs: DataFrame,
    index: BenchmarkIndex,
    thresholds: LeakThresholds = LeakThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows whose own text is flagged by :func:`find_leaks`, preserving all columns."""
    documents = KeyedDocuments(docs, id_column, text_column)
    return documents.rows_without(
        _scan_for_leaks(documents, index, thresholds).select(KEY)
    )


def _scan_for_leaks(
    documents: KeyedDocuments, index: BenchmarkIndex, thresholds: LeakThresholds
) -> DataFrame:
    texts_df = documents.texts()
    schema = ddl_to_arrow_schema(_LEAKS)
    shards_df = index.searchable(thresholds.min_score)

    def scan_corpus(shard_ids: list[int]) -> DataFrame:
        shard_rows = shards_df.filter(col("shard").isin(shard_ids)).toLocalIterator()
        shards_bc = texts_df.sparkSession.sparkContext.broadcast(
            [list(unpacked(row.arrays)) for row in shard_rows]
        )

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = list(map(Shard.from_arrays, shards_bc.value))
            for batch in split_batches_by_text_size(batches):
                matches = _find_verified_leaks(
                    tokenize_normalized(batch["text"]), shards, thresholds
                )
                rows = [
                    (batch["id"][row].as_py(), batch["digest"][row].as_py(), *rest)
                    for row, *rest in matches
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(schema))
                )

        leaks_df = materialize(texts_df.mapInArrow(search_partition, _LEAKS))
        shards_bc.destroy()
        return leaks_df

    return reduce(DataFrame.unionByName, map(scan_corpus, _plan_shard_scans(shards_df)))


def _plan_shard_scans(shards_df: DataFrame) -> list[list[int]]:
    scans, n_bytes = [[]], 0
    for shard_id, size in sorted(shards_df.select("shard", length("arrays")).collect()):
        if scans[-1] and n_bytes + size > INDEX_BYTES_PER_SCAN:
            scans, n_bytes = [*scans, []], 0
        scans[-1].append(shard_id)
        n_bytes += size
    return scans


def _find_verified_leaks(
    words: TokenizedTexts, shards: Sequence[Shard], thresholds: LeakThresholds
) -> Iterator[tuple]:
    hashes = words.hashes()
    text_indices, passages = _split_passages(words)
    encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
    unique_hashes = encoded.dictionary.to_numpy()
    passages = encoded.indices.to_numpy()[passages]
    for shard in shards:
        terms = lookup_sorted(shard.vocabulary, unique_hashes).astype(np.int32)
        query_ids, segments, scores = shard.index.search(
            terms[passages], thresholds.min_score
        )
        candidates = defaultdict(dict)
        for hit in np.argsort(scores):
            candidates[text_indices[query_ids[hit]]][
                shard.segment_items[segments[hit]]
            ] = min(scores[hit], 1.0)
        for row, best_scores in candidates.items():
            doc_ngrams = _DocumentNgrams(
                hashes[words.offsets[row] : words.offsets[row + 1]],
                thresholds.run_words,
            )
            for item, score in best_scores.items():
                fields = [
                    shard.items.field(field) for field in (2 * item, 2 * item + 1)
                ]
                n_matched, n_words = list(map(doc_ngrams.count_found, fields)), list(
                    map(len, fields)
                )
                if thresholds.confirms(n_matched, n_words):
                    overlaps = (
                        matched / n if n else None
                        for matched, n in zip(n_matched, n_words, strict=True)
                    )
                    yield row, shard.items.ids[item], score, *overlaps


def _split_passages(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's text index and word indices. Short passages are padded by repeating their last word."""
    counts = words.counts()
    n_passages = np.maximum((counts - 1) // SEGMENT_WORDS, counts > 0)
    text_ids = lengths_to_parent_indices(n_passages)
    starts = words.offsets[text_ids] + SEGMENT_WORDS * ranges(0, n_passages)
    return text_ids, np.minimum(
        starts[:, None] + np.arange(2 * SEGMENT_WORDS),
        words.offsets[text_ids + 1, None] - 1,
    )


class _DocumentNgrams:
    """The word n-gram hashes of one document, cached per n-gram size."""

    def __init__(self, words: np.ndarray, ngram_size: int):
        self._run_words = ngram_size
        self._of_length = cache(lambda n: np.sort(hash_ngrams(words, n)))

    def count_found(self, field: np.ndarray) -> int:
        if not len(field):
            return 0
        n = min(self._run_words, len(field))
        is_match = lookup_sorted(self._of_length(n), hash_ngrams(field, n)) >= 0
        return np.count_nonzero(np.convolve(is_match, np.ones(n)))
