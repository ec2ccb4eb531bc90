"""Deduplicate long passages across a corpus using a distributed sparse suffix array.

Suffixes are sampled at minimiser positions (see :mod:`tallymill.llm.sparse_suffixes`) and partitioned by their head
(leading n-gram). An aggregation merges suffixes with identical contexts, so thousands of copies are sorted only once.
The remaining contexts are fetched, sorted and compared with their neighbours, and matches are extended left and right.
Suffixes with a very frequent head are sorted in several blocks, whose representative windows are then compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.functions.columns import optimizer_barrier
from tallymill.functions.numbers import ceil_div
from tallymill.llm.batches import (
    range_mask,
    split_batches_by_text_size,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    to_struct_array,
    text_slices,
)
from tallymill.llm.documents import KEY, KEY_SCHEMA, KeyedDocuments, sanitize_text
from tallymill.llm.sparse_suffixes import PassageConfig, select_suffixes, shared_windows
from tallymill.llm.words import (
    TextBuffer,
    TokenizedTexts,
    tokenize_whitespace,
    hash_spans,
)
from tallymill.runtime.parallel import get_shuffle_partitions
from tallymill.runtime.scratch import materialize

_SPAN_COLUMNS = [*KEY, "start", "end"]
_SUFFIX_SCHEMA = (
    f"{KEY_SCHEMA}, position int, start int, end int, head long, context long"
)
_CONTEXT_SCHEMA = f"{KEY_SCHEMA}, start int, end int, position int, sort int, is_split boolean, words binary"
_REPEAT_SCHEMA = f"{KEY_SCHEMA}, start int, end int, is_later boolean"
_REPRESENTATIVE_SCHEMA = f"{KEY_SCHEMA}, start int, end int, window long"
_REMOVAL_SCHEMA = "text string, n_repeated_words long, n_removed_words long, removed array<struct<start: long, end: long>>"
_HASH_BYTES = 8
_BUCKETS_PER_PARTITION = 4


def remove_repeated_passages(
    docs: DataFrame,
    passages: PassageConfig = PassageConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    suffixes_per_sort: int = 10_000,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs under a smaller id or earlier in the same text.

    Returns every row with its deduplicated text, plus ``n_repeated_words`` (words in passages that occur more than
    once, including first occurrences), ``n_removed_words``, and the ``removed`` spans as code point offsets into the
    original. Words are split on ASCII whitespace and compared by 64-bit hash without normalisation. There are no false
    negatives. ``suffixes_per_sort`` bounds task memory: larger groups of suffixes with one head are sorted in blocks.

    Null, empty and short texts are unchanged, and long texts are never truncated. Rows with the same id and text are
    treated as one document and get the same result. Null ids sort last, and ties on id are broken by a hash of the
    text. Empty input gives empty output. Other columns pass through, unless named like one of the three result columns.
    """
    documents = KeyedDocuments(docs, id_column, text_column)
    suffixes = _shared_suffixes(documents, passages)
    contexts = materialize(_find_first_occurrences(suffixes))
    findings = _find_full_repeats(suffixes, contexts).union(
        _find_partial_repeats(documents, contexts, passages, suffixes_per_sort)
    )

    text_with_repeats = when(size("notes") > 0, documents.original_text)
    removal = arrow_udf(_remove_repeats, _REMOVAL_SCHEMA)(
        sanitize_text(text_with_repeats), "notes"
    )
    rows = documents.rows_with(findings).withColumn("cut", optimizer_barrier(removal))
    result_columns = {
        name: col("cut")[name]
        for name in ("n_repeated_words", "n_removed_words", "removed")
    }
    deduplicated_text = when(col("cut.n_removed_words") > 0, col("cut.text")).otherwise(
        documents.original_text
    )
    return documents.restored(rows, result_columns, text=deduplicated_text)


def _shared_suffixes(documents: KeyedDocuments, passages: PassageConfig) -> DataFrame:
    """Return the sampled suffixes whose head occurs more than once, since no other suffix can have a match."""
    suffixes = materialize(
        documents.texts().mapInArrow(
            partial(_select_suffix_batches, passages=passages), _SUFFIX_SCHEMA
        )
    )
    shared_heads = materialize(
        suffixes.groupBy("head").count().filter("count > 1").select("head")
    )
    return materialize(suffixes.join(shared_heads, "head", "left_semi"))


def _find_first_occurrences(suffixes: DataFrame) -> DataFrame:
    first = F.min(struct(*_SPAN_COLUMNS, "position"))
    last = F.max(struct(*_SPAN_COLUMNS, "position"))
    return suffixes.groupBy("head", "context").agg(
        first.alias("first"), (first != last).alias("is_repeated")
    )


def _find_full_repeats(suffixes: DataFrame, contexts: DataFrame) -> DataFrame:
    is_later = struct(*_SPAN_COLUMNS) != struct(
        *(col("first")[name].alias(name) for name in _SPAN_COLUMNS)
    )
    return suffixes.join(contexts.filter("is_repeated"), "context").select(
        *_SPAN_COLUMNS, is_later.alias("is_later")
    )


def _find_partial_repeats(
    documents: KeyedDocuments,
    contexts: DataFrame,
    passages: PassageConfig,
    suffixes_per_sort: int,
) -> DataFrame:
    """Find spans shared by distinct contexts with the same head.

    Nothing is materialised after the fetch, because that would shuffle the texts again.
    """
    head_counts = materialize(contexts.groupBy("head").count().filter("count > 1"))
    n_contexts, max_head_count = head_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    n_buckets = max(
        math.ceil(n_contexts / suffixes_per_sort),
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(contexts.sparkSession),
    )
    n_blocks = ceil_div(col("count"), suffixes_per_sort)
    bucket_id = pmod(xxhash64("head", pmod("context", n_blocks)), lit(n_buckets)).cast(
        "int"
    )
    context_spans = contexts.join(head_counts, "head").select(
        "first.*", bucket_id.alias("sort"), (n_blocks > 1).alias("is_split")
    )
    buckets = (
        documents.texts_with(materialize(context_spans))
        .mapInArrow(_fetch_contexts, _CONTEXT_SCHEMA)
        .groupBy("sort")
    )
    block_repeats = buckets.applyInArrow(
        lambda table: _SortedContexts(table, passages).findings(), _REPEAT_SCHEMA
    )
    if max_head_count <= suffixes_per_sort:
        return block_repeats

    representatives = buckets.applyInArrow(
        lambda table: _SortedContexts(
            table.filter(table["is_split"]), passages
        ).leaders(),
        _REPRESENTATIVE_SCHEMA,
    )
    window_spec = Window.partitionBy("window")
    span = struct(*_SPAN_COLUMNS)
    repeat_columns = {
        "is_later": span != F.min(span).over(window_spec),
        "n_blocks": count("*").over(window_spec),
    }
    return block_repeats.union(
        representatives.withColumns(repeat_columns)
        .filter("n_blocks > 1")
        .select(block_repeats.columns)
    )


def _select_suffix_batches(
    batches: Iterable[pa.RecordBatch], passages: PassageConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        suffixes = select_suffixes(
            tokenize_whitespace(batch["text"]), passages
        )._asdict()
        doc_indices = suffixes.pop("owner")
        yield pa.record_batch(
            {name: batch[name].take(doc_indices) for name in KEY} | suffixes
        )


def _fetch_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        words, context_spans = (
            tokenize_whitespace(batch["text"]),
            batch["notes"].flatten(),
        )
        doc_indices = lengths_to_parent_indices(
            batch["notes"].value_lengths().to_numpy()
        )
        starts = context_spans.field("start").to_numpy()
        ends = context_spans.field("end").to_numpy()
        hashes = words.hashes()[
            ranges(words.offsets[doc_indices] + starts, ends - starts)
        ]
        contexts = TextBuffer(
            hashes.view(np.uint8), _HASH_BYTES * lengths_to_offsets(ends - starts)
        ).column(pa.binary())
        span_columns = {
            field.name: context_spans.field(field.name) for field in context_spans.type
        }
        yield pa.record_batch(
            {name: batch[name].take(doc_indices) for name in KEY}
            | span_columns
            | {"words": contexts}
        )


class _SortedContexts:
    """A bucket of fetched contexts, sorted and compared with their neighbours to find shared windows."""

    def __init__(self, contexts: pa.Table, passages: PassageConfig):
        # Duplicate input rows produce duplicate contexts. Deduplicate them so they do not match themselves.
        contexts = contexts.group_by(
            contexts.column_names, use_threads=False
        ).aggregate([])
        self._contexts = contexts.sort_by(
            [(name, "ascending") for name in _SPAN_COLUMNS]
        )
        self._length = passages.min_words
        position, self._start, self._end = (
            self._contexts[name].to_numpy() for name in ("position", "start", "end")
        )
        self._words = TextBuffer.of(self._contexts["words"].combine_chunks()).data.view(
            np.uint64
        )
        self._window_starts = position[:, None] - np.arange(
            passages.reach + 1, dtype=np.int32
        )
        self._marks = shared_windows(
            self._words, self._end - self._start, position - self._start, passages
        )

    def findings(self) -> pa.Table:
        """Return the repeated spans. A context's windows overlap at its suffix, so shared ones merge into one span."""
        spans = []
        for is_later, mask in enumerate(self._marks):
            rows = np.flatnonzero(mask.any(axis=1))
            start = self._window_starts[rows, -1 - mask[rows, ::-1].argmax(axis=1)]
            end = self._window_starts[rows, mask[rows].argmax(axis=1)] + self._length
            spans.append(
                self._keyed(
                    rows,
                    start=start,
                    end=end,
                    is_later=np.full(len(rows), bool(is_later)),
                )
            )
        return pa.concat_tables(spans)

    def leaders(self) -> pa.Table:
        """Return the first occurrence of each distinct window, with a hash of its words."""
        starts = self._window_starts
        is_in_bounds = (starts >= self._start[:, None]) & (
            starts + self._length <= self._end[:, None]
        )
        rows, columns = np.nonzero(is_in_bounds & ~self._marks[1])
        start = starts[rows, columns]
        word_offsets = (lengths_to_offsets(self._end - self._start)[:-1] - self._start)[
            rows
        ] + start
        window_hashes = hash_spans(
            self._words, word_offsets, word_offsets + self._length
        ).view(np.int64)
        return self._keyed(
            rows, start=start, end=start + self._length, window=window_hashes
        )

    def _keyed(self, rows: np.ndarray, **columns: np.ndarray) -> pa.Table:
        return pa.table(
            {name: self._contexts[name].take(rows) for name in KEY} | columns
        )


def _remove_repeats(texts: pa.Array, findings: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_repeated_words(tokenize_whitespace(texts[rows]), findings[rows])
            for rows in text_slices(texts)
        ]
    )


def _remove_repeated_words(
    words: TokenizedTexts, findings: pa.ListArray
) -> pa.StructArray:
    doc_indices = words.owners()
    spans = findings.flatten()
    doc_offsets = np.repeat(words.offsets[:-1], findings.value_lengths().to_numpy())
    starts = doc_offsets + spans.field("start").to_numpy()
    ends = doc_offsets + spans.field("end").to_numpy()
    is_later = spans.field("is_later").to_numpy(zero_copy_only=False)
    is_repeated = range_mask(starts, ends, len(doc_indices))
    is_removed = range_mask(starts[is_later], ends[is_later], len(doc_indices))
    deduplicated_text, removed_spans = words.without(is_removed)
    return to_struct_array(
        {
            "text": deduplicated_text,
            "n_repeated_words": np.bincount(
                doc_indices[is_repeated], minlength=len(findings)
            ),
            "n_removed_words": np.bincount(
                doc_indices[is_removed], minlength=len(findings)
            ),
            "removed": removed_spans,
        }
    )
