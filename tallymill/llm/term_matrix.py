"""Build a sparse document-term matrix as compressed sparse row (CSR) shards over a global vocabulary.

The vocabulary grows with the corpus, so it stays distributed. Each shard dictionary-encodes its words locally and
sends each distinct word once to the partition that owns its hash. Owners assign global term IDs and send them back.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from tallymill.functions.columns import as_column
from tallymill.llm.batches import (
    split_batches_by_text_size,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_starts,
)
from tallymill.llm.documents import exclude_columns, sanitize_text
from tallymill.llm.words import TextBuffer, TokenizedTexts, tokenize_whitespace
from tallymill.runtime.parallel import get_shuffle_partitions
from tallymill.runtime.scratch import materialize

_WORDS_PER_OWNER = 2_000_000
_WORDS_PER_NUMBERING = 500_000
_SHARDS_PER_TASK = 8
_REQUESTS = "owner int, shard long, words array<string>"
_REPLIES = "owner int, shard long, term_ids array<long>"
_CSR = "offsets array<int>, term_ids array<long>, counts array<int>"
_FIGURES = ("n_words", "n_distinct_words")


@dataclass(frozen=True)
class TermMatrix:
    """Term frequencies per document. Words are split on ASCII whitespace and compared without normalization.

    Each input row, including duplicates, becomes a matrix row. Null or blank text yields an empty row, texts are never
    truncated, and empty input yields no shards. All other columns pass through unchanged.

    Attributes:
        terms: The vocabulary, mapping each distinct ``word`` to its ``term_id`` (matrix column index).
        shards: One CSR block per shard, with the passthrough columns in ``rows``. Row i's ``term_ids`` (ascending)
            and ``counts`` are in the slice ``offsets[i]:offsets[i + 1]``.
    """

    terms: DataFrame
    shards: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, text_column: str = "text", shard_bytes: int = 2**23
    ) -> TermMatrix:
        """Build the matrix with one scan of the texts. Shards of about ``shard_bytes`` bound per-task memory."""
        passthrough_cols = [
            as_column(name) for name in exclude_columns(docs.columns, [text_column])
        ] or [lit(0).alias(_FIGURES[0])]
        texts = docs.select(
            sanitize_text(text_column).alias("text"),
            struct(*passthrough_cols).alias("row"),
        )
        rows_ddl = texts.select(array("row").alias("rows")).schema.toNullable().toDDL()
        encoded = texts.mapInArrow(
            partial(_encode_shards, shard_bytes),
            f"{rows_ddl}, lengths array<long>, codes binary, n_words long, words string",
        )
        encoded = materialize(
            encoded.withColumn("shard", monotonically_increasing_id())
        )
        n_shards, n_words = encoded.agg(
            count("*"), zeroifnull(F.sum("n_words"))
        ).first()
        n_owners = max(
            math.ceil(n_words / _WORDS_PER_OWNER),
            get_shuffle_partitions(docs.sparkSession),
        )
        n_tasks = max(
            math.ceil(n_shards / _SHARDS_PER_TASK),
            get_shuffle_partitions(docs.sparkSession),
        )

        requests = encoded.select("shard", "words").mapInArrow(
            partial(_route_word_requests, n_owners), _REQUESTS
        )
        # Term IDs are assigned in arrival order, so sort to keep them deterministic when a task is rerun.
        requests_by_owner = requests.repartitionById(
            n_owners, "owner"
        ).sortWithinPartitions("shard")
        replies = requests_by_owner.mapInArrow(
            partial(_emit_term_id_replies, n_owners), _REPLIES
        )
        grouped_shards, grouped_replies = (
            df.repartition(n_tasks, "shard").groupBy("shard")
            for df in (encoded.drop("words"), replies)
        )
        return cls(
            terms=requests_by_owner.mapInArrow(
                partial(_list_terms, n_owners), "term_id long, word string"
            ),
            shards=grouped_shards.cogroup(grouped_replies).applyInArrow(
                _compress_rows, f"{rows_ddl}, {_CSR}"
            ),
        )

    def row_figures(self) -> DataFrame:
        """Return each row's passthrough columns with ``n_words`` (row sum) and ``n_distinct_words`` (nonzero count).

        Existing columns with either name are replaced.
        """
        row_counts_sql = "slice(counts, offsets[i] + 1, offsets[i + 1] - offsets[i])"
        stats_sql = f"aggregate({row_counts_sql}, 0L, (total, count) -> total + count), bigint(offsets[i + 1] - offsets[i])"
        rows = self.shards.selectExpr(
            f"inline(transform(rows, (row, i) -> struct(row, {stats_sql})))"
        )
        rows = rows.toDF("row", *_FIGURES)
        passthrough_cols = exclude_columns(rows.schema["row"].dataType.names, _FIGURES)
        return rows.select(
            *(col("row")[name].alias(name) for name in passthrough_cols), *_FIGURES
        )


def _encode_shards(
    shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each shard, sorting its ``words`` by hash so that each owner gets a contiguous slice.

    The ``codes`` are byte-shuffled (all first bytes, then all second bytes, and so on) to improve compression.
    """
    for batch in split_batches_by_text_size(batches, shard_bytes):
        words = tokenize_whitespace(batch["text"])
        encoded = words.column().dictionary_encode()
        hash_order = _hash_words(encoded.dictionary).argsort()
        codes = hash_order.argsort().astype("<u4")[encoded.indices.to_numpy()]
        shard = {
            "rows": _to_single_list_array(batch["row"]),
            "lengths": _to_single_list_array(words.counts()),
            "codes": [codes.view(np.uint8).reshape(-1, 4).T.tobytes()],
            "n_words": [len(hash_order)],
            "words": pc.binary_join(
                _to_single_list_array(encoded.dictionary.take(hash_order)), " "
            ),
        }
        yield pa.record_batch(shard)


def _route_word_requests(
    n_owners: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        words = tokenize_whitespace(shard["words"])
        owners = ((words.hashes() >> 32) * n_owners >> 32).astype(np.int32)
        owner_starts = run_starts(owners)
        word_lists = pa.ListArray.from_arrays(
            np.append(owner_starts, len(owners)).astype(np.int32), words.column()
        )
        shard_ids = pa.repeat(shard["shard"][0], len(owner_starts))
        yield pa.record_batch(
            {"owner": owners[owner_starts], "shard": shard_ids, "words": word_lists}
        )


def _assign_term_ids(
    n_owners: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield one owner's replies and new terms per batch of requests. Only its vocabulary is retained in memory."""
    vocabulary = pa.array([], pa.string())
    for requests in _coalesce_batches(batches):
        owner = requests["owner"][0].as_py()
        n_known = len(vocabulary)
        encoded = pa.concat_arrays(
            [vocabulary, requests["words"].flatten()]
        ).dictionary_encode()
        vocabulary = encoded.dictionary
        term_ids = np.arange(len(encoded.dictionary)) * n_owners + owner
        offsets = lengths_to_offsets(
            requests["words"].value_lengths().to_numpy()
        ).astype(np.int32)
        term_id_lists = pa.ListArray.from_arrays(
            offsets, term_ids[encoded.indices.to_numpy()[n_known:]]
        )
        new_terms = pa.record_batch(
            {"term_id": term_ids[n_known:], "word": vocabulary[n_known:]}
        )
        yield requests.drop_columns("words").append_column(
            "term_ids", term_id_lists
        ), new_terms


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_words = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_words := n_words + len(batch["words"].values)) >= _WORDS_PER_NUMBERING:
            yield pa.concat_batches(buffer)
            buffer, n_words = [], 0
    if n_words:
        yield pa.concat_batches(buffer)


def _emit_term_id_replies(
    n_owners: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (replies for replies, _ in _assign_term_ids(n_owners, batches))


def _list_terms(
    n_owners: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (terms for _, terms in _assign_term_ids(n_owners, batches))


def _compress_rows(shard: pa.Table, replies: pa.Table) -> pa.Table:
    """Convert a shard to CSR by sorting words by (row, column) and counting each run as one matrix entry."""
    term_ids = (
        replies.sort_by("owner")["term_ids"].combine_chunks().flatten().to_numpy()
    )
    codes = (
        np.frombuffer(shard["codes"][0].as_buffer(), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<u4")
    )
    lengths = shard["lengths"][0].values.to_numpy()
    term_order = term_ids.argsort()
    cell_keys = np.sort(
        lengths_to_parent_indices(lengths) << 32 | term_order.argsort()[codes]
    )
    entry_starts = run_starts(cell_keys)
    entries = cell_keys[entry_starts]
    matrix = {
        "offsets": entries.searchsorted(np.arange(len(lengths) + 1) << 32).astype(
            np.int32
        ),
        "term_ids": term_ids[term_order][entries & 2**32 - 1],
        "counts": np.diff(entry_starts, append=len(cell_keys)).astype(np.int32),
    }
    return pa.table(
        {"rows": shard["rows"]}
        | {name: _to_single_list_array(values) for name, values in matrix.items()}
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    texts = TextBuffer.of(words)
    return TokenizedTexts(
        texts, texts.offsets[:-1], texts.offsets[1:], np.arange(len(texts.offsets))
    ).hashes()


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
