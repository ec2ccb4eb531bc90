import math
import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import queries, token_ids
from tallymill.llm.bin_completion import best_fit_decreasing, complete_bins, lower_bound
from tallymill.llm.packing import PackingConfig, assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_text,
    read_sample_rows,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *"aJ.,' \n\v\x1c\x85\xa0\u0301\u030cİΣ語😀19!",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def fewest_bins(sizes, capacity, rooms=()):
    """Return the minimum bin count by brute force, trying every bin for every item."""
    if not sizes:
        return len(rooms)
    size, remaining_sizes = sizes[0], sizes[1:]
    next_states = [
        (*rooms[:i], free_space - size, *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, capacity))
        if free_space >= size
    ]
    return min(
        fewest_bins(remaining_sizes, capacity, tuple(sorted(state)))
        for state in next_states
    )


def expected_pieces(rows, tokenizer_file, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            yield doc_id, piece_index, start, len(
                piece_tokens := ids[start : start + max_tokens]
            ), piece_tokens.tobytes()


def count_gapless_sequences(pieces, max_tokens):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= max_tokens
    return len(sequences)


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, n_improved = random.Random(1), 0
    for _ in range(3000):
        capacity = rng.randint(10, 40)
        max_size = rng.choice([capacity, capacity // 2 + 1])
        sizes = sorted(
            (rng.randint(capacity // 6, max_size) for _ in range(rng.randint(0, 10))),
            reverse=True,
        )
        bins = complete_bins(sizes, capacity, 10**6)
        assert sorted(sum(bins, []), reverse=True) == sizes and all(
            sum(bin_items) <= capacity for bin_items in bins
        )
        assert (
            lower_bound(sizes, capacity)
            <= len(bins)
            == fewest_bins(tuple(sizes), capacity)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert n_improved >= 3


def test_falls_back_to_best_fit_when_search_budget_is_exhausted():
    sizes = [5, 4, 3, 3, 3, 2]
    assert (
        complete_bins(sizes, 10, 0) == best_fit_decreasing(sizes, 10)
        and len(complete_bins(sizes, 10, 100)) == 2
    )


def test_bin_completion_uses_fewer_bins_than_best_fit_on_large_input():
    sizes = np.random.default_rng(2).integers(300, 1500, 3000).tolist()
    assert len(complete_bins(sizes, 4096, 50_000)) < len(
        best_fit_decreasing(sizes, 4096)
    )


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(queries.word_tokenizer_file()).read_text()
    return token_ids.encoder_for(tokenizer_json), token_ids.TextEncoder(tokenizer_json)


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    assert isinstance(encoders[0], token_ids.WordEncoder)
    for actual_ids, expected_ids in zip(
        *(encoder.encode(pa.array(texts)) for encoder in encoders), strict=True
    ):
        assert actual_ids.tolist() == expected_ids.tolist()


def test_word_encoder_is_correct_after_cache_reset(encoders, monkeypatch):
    monkeypatch.setattr(token_ids, "_MAX_CACHED_BYTES", 500)
    for seed in range(4):
        actual_ids, expected_ids = (
            encoder.encode(pa.array([make_text(seed, 30, 50)]))[0]
            for encoder in encoders
        )
        assert actual_ids.tolist() == expected_ids.tolist()


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trips_edge_case_rows_ties_and_long_text(spark, vocabulary):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    rows = [*EDGE_CASE_ROWS, (1, make_text(1, 20_000)), (2, "a " * 63), (3, "a " * 64)]
    rows += [(n, make_text(n, n % 9)) for n in range(4, 90)]
    packed_df = pack_documents(
        make_documents_df(spark, rows),
        tokenizer_file,
        PackingConfig(max_tokens=64, pool_documents=40),
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert_same_rows(
        [piece[:5] for piece in pieces], list(expected_pieces(rows, tokenizer_file, 64))
    )
    assert count_gapless_sequences(pieces, 64) == len(sequences)
    assert all(
        sequences[p.sequence_id].token_ids[4 * p.offset :][: 4 * p.length]
        == p.token_ids
        for p in pieces
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), queries.word_tokenizer_file()
        ).collect()
        == []
    )


def test_packs_sample_documents_into_minimum_number_of_sequences(spark, small_dir):
    pieces = queries.packed_documents(spark, small_dir).collect()
    expected = expected_pieces(
        read_sample_rows(small_dir, "documents", "doc_id", "text"),
        queries.word_tokenizer_file(),
        4096,
    )
    assert_same_rows(
        [piece[:5] for piece in pieces],
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected],
    )
    assert count_gapless_sequences(pieces, 4096) == math.ceil(
        sum(piece.length for piece in pieces) / 4096
    )
