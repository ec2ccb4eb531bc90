"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence length.

Documents are partitioned round-robin into pools of bounded size, so each pool reflects the corpus's length distribution
regardless of input order or skew. Each task tokenises one pool and packs it by bin completion. The text is shuffled
only once, and partitioning costs less than one extra sequence per pool compared with packing the corpus as a whole.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from tallymill.functions.columns import as_column
from tallymill.llm.batches import (
    split_batches_by_text_size,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)
from tallymill.llm.bin_completion import complete_bins
from tallymill.llm.documents import sanitize_text
from tallymill.llm.token_ids import TextEncoder, encoder_for
from tallymill.llm.words import TextBuffer

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary, sequence_id long, offset long"
_SEQUENCES_PER_POOL = 2**32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    ``end_id`` is the EOS token appended to every document. The search for each pool stops after ``max_fillings`` and
    keeps the best solution found so far.
    """

    max_tokens: int = 4096
    end_id: int = 1
    pool_documents: int = 16_384
    max_fillings: int = 50_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    config: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per document piece.

    The columns are ``doc_id``, ``piece``, ``start``, ``length``, ``token_ids``, ``sequence_id`` and ``offset``. Only
    documents longer than ``max_tokens`` are split, into pieces of that length plus a remainder. ``start`` is the
    piece's token offset in its document, and ``offset`` is its token offset in its sequence; sequences have no gaps.
    ``token_ids`` holds little-endian uint32 values.

    Every row is packed, so duplicates are kept and null ids stay null. A null or empty text produces only the EOS
    token. Pieces of equal length are interchangeable. Other columns are ignored, and empty input gives empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pack_pool(batches, encoder_for(tokenizer_json), config)
        # Python workers are reused and would otherwise hold this partition's memory through all later jobs.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    texts = docs.select(
        as_column(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    return texts.repartition(
        max(math.ceil(docs.count() / config.pool_documents), 1)
    ).mapInArrow(pack_partition, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus the ``doc_ids`` and ``offsets`` for an attention mask."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    columns = {
        "token_ids": token_ids,
        "doc_ids": col("parts.doc_id"),
        "offsets": col("parts.offset"),
    }
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .withColumns(columns)
        .drop("parts")
    )


def _pack_pool(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    """Pack one pool, emitting full-length pieces immediately and buffering only the remainders for bin packing."""
    next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_POOL
    pending_batches = []
    for batch in split_batches_by_text_size(batches, 2 * 2**20):
        pieces = _split_documents(
            batch["doc_id"], *encoder.encode(batch["text"]), config
        )
        is_full = pieces["length"].to_numpy() == config.max_tokens
        full_sequence_indices = np.arange(is_full.sum())
        yield _with_placement(
            pieces.filter(is_full),
            next_sequence_id + full_sequence_indices,
            np.zeros_like(full_sequence_indices),
        )
        next_sequence_id += len(full_sequence_indices)
        pending_batches.append(pieces.filter(~is_full))

    sequence_indices, offsets = _assign_sequences(
        [n for pieces in pending_batches for n in pieces["length"].to_pylist()], config
    )
    for pieces, start in zip(
        pending_batches,
        lengths_to_offsets([len(pieces) for pieces in pending_batches]),
        strict=False,
    ):
        batch_slice = slice(start, start + len(pieces))
        yield _with_placement(
            pieces,
            next_sequence_id + sequence_indices[batch_slice],
            offsets[batch_slice],
        )


def _split_documents(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, config: PackingConfig
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, offsets[1:], config.end_id).astype(
        "<u4", copy=False
    )
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // config.max_tokens)
    doc_indices = lengths_to_parent_indices(n_pieces)
    piece_indices = ranges(0, n_pieces)
    starts = piece_indices * config.max_tokens
    lengths = np.minimum(n_tokens[doc_indices] - starts, config.max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": lengths,
            "token_ids": TextBuffer(
                token_ids.view(np.uint8),
                token_ids.itemsize * lengths_to_offsets(lengths),
            ).column(pa.binary()),
        }
    )


def _assign_sequences(lengths: list[int], config: PackingConfig) -> np.ndarray:
    """Bin-pack the pieces and return the sequence index and offset of each."""
    unassigned_by_length = defaultdict(list)
    for piece_index, length in enumerate(lengths):
        unassigned_by_length[length].append(piece_index)
    placements = np.empty((2, len(lengths)), np.int64)
    for sequence_index, piece_lengths in enumerate(
        complete_bins(lengths, config.max_tokens, config.max_fillings)
    ):
        for length, offset in zip(
            piece_lengths, lengths_to_offsets(piece_lengths), strict=False
        ):
            placements[:, unassigned_by_length[length].pop()] = sequence_index, offset
    return placements


def _with_placement(
    pieces: pa.RecordBatch, sequence_ids: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    return pieces.append_column("sequence_id", pa.array(sequence_ids)).append_column(
        "offset", pa.array(offsets)
    )
