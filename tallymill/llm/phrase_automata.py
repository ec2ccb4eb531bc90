"""Remove passages that also appear in a document with a smaller id, using Aho-Corasick automata.

The corpus is hash-partitioned into shards. Fingerprints identify duplicate passages and the shards that may contain
them (see :mod:`tallymill.llm.recurring_windows`). Each shard receives the text of those passages from an earlier
document, compiles them into an automaton and scans all its documents with it. Each document is therefore matched only
against its own shard's phrases, regardless of corpus size, and words are removed only on an exact match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tallymill.functions.columns import as_column
from tallymill.llm.batches import (
    range_mask,
    split_batches_by_text_size,
    group_into_lists,
    lengths_to_offsets,
    ranges,
    text_slices,
)
from tallymill.llm.documents import NULL_ID_SENTINEL, exclude_columns, sanitize_text
from tallymill.llm.recurring_windows import (
    CANDIDATE_SCHEMA,
    Windows,
    find_link_run_starts,
    link_to_earlier,
)
from tallymill.llm.words import TokenizedTexts, tokenize_whitespace
from tallymill.operators.joins import skew_join
from tallymill.runtime.arrays import ddl_to_arrow_schema
from tallymill.runtime.parallel import get_shuffle_partitions
from tallymill.runtime.scratch import materialize

_PHRASES = "shard int, source_id long, n_words int, phrase string"
_RESULTS = {
    "n_words": "long",
    "n_removed_words": "long",
    "removed": "array<struct<start: long, end: long>>",
}
_BYTES_PER_ROW = 100
_BYTES_PER_TASK = 2**26
# An automaton uses about 80 bytes of memory per byte of phrase text.
_BYTES_PER_AUTOMATON = 2**20
_MATCHES_AT_ONCE = 2**20


def remove_recurring_phrases(
    docs: DataFrame,
    windows: Windows = Windows(),
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 2**21,
    block_size: int = 1000,
) -> DataFrame:
    """Remove every word covered by a window (word n-gram) that also appears in a document with a smaller id.

    Returns every row with its remaining text, its original ``n_words``, ``n_removed_words``, and the ``removed`` spans
    as code point offsets into the original. Words are split on ASCII whitespace and compared without normalisation.
    Windows are matched against the original input, and repeats within a document are ignored. ``shard_bytes`` and
    ``block_size`` set how much text and how many candidate passages a task holds at once; neither affects the result.

    Null, empty and short texts are unchanged, and long texts are never truncated. Rows with the same id, including
    duplicate rows, are not deduplicated against each other, and null ids sort last. Empty input gives empty output.
    Other columns pass through, unless they share a name with one of the three result columns.
    """
    passthrough_columns = exclude_columns(docs.columns, [text_column, *_RESULTS])
    rows = docs.select(
        coalesce(as_column(id_column).cast("long"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(as_column(id_column), as_column(text_column)).alias("key"),
        make_valid_utf8(as_column(text_column).cast("string")).alias("text"),
        struct(*map(as_column, passthrough_columns)).alias("row"),
    )
    texts = rows.select("key", sanitize_text("text").alias("text"))
    doc_anchors = materialize(
        texts.mapInArrow(
            partial(_list_anchors, windows), "key long, size int, anchors array<long>"
        )
    )
    n_bytes = doc_anchors.agg(F.sum(col("size") + _BYTES_PER_ROW)).first()[0] or 1
    shards = _ShardedDocuments(rows, n_bytes, shard_bytes)

    shard_anchors = shards.assigned(doc_anchors).select(
        "shard", explode("anchors").alias("anchor")
    )
    duplicate_anchors = materialize(
        shard_anchors.groupBy("anchor")
        .agg(count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    n_candidates, max_anchor_count = duplicate_anchors.agg(
        zeroifnull(F.sum("crowd")), zeroifnull(F.max("crowd"))
    ).first()
    candidates = shards.visit(
        skew_join(shard_anchors, duplicate_anchors, ["anchor"]),
        partial(_fingerprint, windows),
        CANDIDATE_SCHEMA,
    )
    links = link_to_earlier(candidates, n_candidates, max_anchor_count, block_size)

    requests = links.withColumnRenamed("shard", "target").withColumnRenamed(
        "source_shard", "shard"
    )
    phrases = shards.visit(
        requests, partial(_extract_requested_passages, windows), _PHRASES
    )
    results_ddl = ", ".join(map(" ".join, _RESULTS.items()))
    deduplicated = shards.visit(
        phrases,
        _remove_phrases,
        f"{rows.select('row', 'text').schema.toNullable().toDDL()}, {results_ddl}",
    )
    passthrough_values = {name: col("row")[name] for name in passthrough_columns}
    output_columns = (
        passthrough_values.get(name, col("text")).alias(name)
        for name in exclude_columns(docs.columns, _RESULTS)
    )
    return deduplicated.select(*output_columns, *_RESULTS)


def locate_phrases(
    words: TokenizedTexts, phrases: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all phrase matches in batches of (last word indices, phrase indices).

    ``phrases`` must be distinct, with words separated by a single space. Phrases and texts are padded with spaces so
    that only whole words match. If the phrases exceed the size limit for one automaton, they are split across several
    and the texts are scanned with each.
    """
    from ahocorasick import STORE_INTS, Automaton

    texts = _joined(words.column(), words.counts())
    stream = "".join(f" {text} " for text in _decode_latin1(texts) if text)
    doc_indices = words.owners()
    trailing_space_offsets = (
        np.cumsum(
            words.ends - words.starts + 1 + (np.diff(doc_indices, prepend=-1) > 0)
        )
        - 1
    )
    for phrase_slice in text_slices(phrases, _BYTES_PER_AUTOMATON):
        automaton = Automaton(STORE_INTS)
        for phrase_index, phrase in enumerate(
            _decode_latin1(phrases[phrase_slice]), phrase_slice.start
        ):
            automaton.add_word(f" {phrase} ", phrase_index)
        automaton.make_automaton()
        matches = chain.from_iterable(automaton.iter(stream))
        while len(
            match_batch := np.fromiter(islice(matches, 2 * _MATCHES_AT_ONCE), np.int64)
        ):
            yield trailing_space_offsets.searchsorted(match_batch[::2]), match_batch[
                1::2
            ]


class _ShardedDocuments:
    """Documents sharded by ``key``. All ``visit`` calls in a query reuse one exchange, so texts are shuffled once."""

    def __init__(self, rows: DataFrame, n_bytes: int, shard_bytes: int):
        self._n_tasks = max(
            math.ceil(n_bytes / _BYTES_PER_TASK),
            get_shuffle_partitions(rows.sparkSession),
        )
        self._n_shards = self._n_tasks * math.ceil(
            n_bytes / shard_bytes / self._n_tasks
        )
        self._rows = rows

    def assigned(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column derived from ``key``."""
        return df.withColumn("shard", pmod("key", lit(self._n_shards)).cast("int"))

    def visit(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, TokenizedTexts, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``side_input`` and apply ``func`` to each shard's rows, words and side input.

        Rows are sorted by id and key, so word positions are deterministic.
        """
        arrow_schema = ddl_to_arrow_schema(schema)

        def process_shard(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("id", "ascending"), ("key", "ascending")])
            return func(
                rows,
                tokenize_whitespace(rows["text"].combine_chunks().fill_null("")),
                side_rows,
            ).cast(arrow_schema)

        return (
            self._grouped(self.assigned(self._rows))
            .cogroup(self._grouped(side_input))
            .applyInArrow(process_shard, schema)
        )

    def _grouped(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self._n_tasks, "shard").groupBy("shard")


def _list_anchors(
    windows: Windows, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        words = tokenize_whitespace(batch["text"])
        starts, _, anchors = windows.stretches(words, words.hashes())
        doc_anchors = group_into_lists(
            words.offsets.searchsorted(starts, "right") - 1, len(batch), anchors
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "size": pc.binary_length(batch["text"]),
                "anchors": doc_anchors,
            }
        )


def _fingerprint(
    windows: Windows, rows: pa.Table, words: TokenizedTexts, recurring: pa.Table
) -> pa.Table:
    return windows.candidates(
        words, rows["id"].to_numpy(), rows["shard"][0].as_py(), recurring
    )


def _extract_requested_passages(
    windows: Windows, rows: pa.Table, words: TokenizedTexts, requests: pa.Table
) -> pa.Table:
    """Merge contiguous links into passages and return each passage's text once per requesting shard."""
    requests = requests.sort_by([("target", "ascending"), ("start", "ascending")])
    columns = "target", "start", "n_windows", "source_start"
    target_shards, starts, n_windows, source_starts = (
        requests[name].to_numpy() for name in columns
    )
    run_starts = find_link_run_starts(
        target_shards, starts, n_windows, source_starts - starts
    )
    lengths = (
        np.add.reduceat(n_windows, run_starts, dtype=np.int32) + windows.n_words - 1
    )
    target_shards, source_starts, lengths = np.unique(
        [target_shards[run_starts], source_starts[run_starts], lengths], axis=1
    )
    passages = _joined(words.column().take(ranges(source_starts, lengths)), lengths)
    source_ids = rows["id"].take(words.offsets.searchsorted(source_starts, "right") - 1)
    return pa.table(
        {
            "shard": target_shards,
            "source_id": source_ids,
            "n_words": lengths,
            "phrase": passages,
        }
    )


def _remove_phrases(
    rows: pa.Table, words: TokenizedTexts, phrases: pa.Table
) -> pa.Table:
    phrases = phrases.group_by(["phrase", "n_words"], use_threads=False).aggregate(
        [("source_id", "min")]
    )
    lengths = phrases["n_words"].to_numpy()
    source_ids = phrases["source_id_min"].to_numpy()
    doc_ids = rows["id"].to_numpy()
    doc_indices = words.owners()
    is_removed = np.zeros(len(doc_indices), bool)
    for last_word_indices, phrase_indices in locate_phrases(
        words, phrases["phrase"].combine_chunks()
    ):
        is_duplicate = (
            doc_ids[doc_indices[last_word_indices]] > source_ids[phrase_indices]
        )
        ends = last_word_indices[is_duplicate] + 1
        is_removed |= range_mask(
            ends - lengths[phrase_indices[is_duplicate]], ends, len(doc_indices)
        )

    remaining_texts, removed_spans = words.without(is_removed)
    return pa.table(
        {
            "row": rows["row"],
            "text": pc.if_else(rows["text"].is_valid(), remaining_texts, None),
            "n_words": words.counts(),
            "n_removed_words": np.bincount(
                doc_indices[is_removed], minlength=len(rows)
            ),
            "removed": removed_spans,
        }
    )


def _joined(words: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(lengths).astype(np.int32), words),
        " ",
    )


def _decode_latin1(texts: pa.Array) -> list[str]:
    return [text.decode("latin-1") for text in texts.view(pa.binary()).to_pylist()]
