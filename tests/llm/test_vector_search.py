import math

import numpy as np
import pytest

from tallymill.llm import queries, sql, vector_search
from tallymill.llm.vector_search import VectorIndex, quantize_block, search_block
from tests.llm.corpora import make_documents_df
from tests.support import assert_matches_sql, assert_same_rows, write_table

WHOLE = "vec_id long, embedding array<long>"
REAL = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, query_rows, k):
    for query_id, query in query_rows:
        scores = [
            (sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in rows
        ]
        clipped = [
            (max(min(score, 2**63 - 1), 1 - 2**63), vec_id)
            for score, vec_id in scores
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(clipped, key=lambda pair: (-pair[0], pair[1]))[:k], 1
        ):
            yield query_id, rank, vec_id, score


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_block_search_returns_exact_top_k_at_any_quantization_level(bits):
    vectors = np.random.default_rng(bits).integers(-2, 3, (300, 4))
    ids = np.arange(300)[::-1]
    query_indices, row_indices, scores, _ = search_block(
        quantize_block(ids, vectors, bits), vectors[:20], 7, ids[:20]
    )
    pairs = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(pairs, pairs[:20], 7)
    ]
    assert (
        list(zip(ids[query_indices], ids[row_indices], scores, strict=True)) == expected
    )


def test_block_search_reads_under_one_percent_of_exact_vectors():
    vectors = np.random.default_rng(0).normal(size=(8000, 64))
    *_, n_read = search_block(
        quantize_block(np.arange(8000), vectors, 6), vectors[:50], 5
    )
    assert n_read < 0.01 * 8000 * 50


def test_kth_scores_from_other_blocks_prune_most_reads():
    vectors = np.random.default_rng(0).normal(size=(20_000, 32))
    block = quantize_block(np.arange(2000), vectors[:2000], 6)
    query_vectors = vectors[-50:]
    thresholds = np.sort(query_vectors @ vectors[2000:].T)[:, -5]
    query_indices, row_indices, _, n_read = search_block(
        block, query_vectors, 5, floors=thresholds
    )
    assert n_read < search_block(block, query_vectors, 5)[-1] / 3
    expected = np.argwhere(query_vectors @ vectors[:2000].T >= thresholds[:, None])
    assert len(expected) and set(map(tuple, expected)) <= set(
        zip(query_indices, row_indices, strict=True)
    )


def test_search_prunes_blocks_without_collecting_queries(
    spark, without_broadcasts, monkeypatch
):
    rows = list(
        enumerate(np.random.default_rng(3).integers(-99, 99, (1600, 6)).tolist())
    )
    vectors_df = make_documents_df(spark, rows, WHOLE)
    visits = []
    original_visits = vector_search._visits
    index = VectorIndex.build(vectors_df, block_rows=100)
    with monkeypatch.context() as patch:
        patch.setattr(
            vector_search,
            "_visits",
            lambda *args: visits.append(original_visits(*args)) or visits[0],
        )
        for action in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(
                type(vectors_df), action, lambda *_: pytest.fail("rows were collected")
            )
        result_df = index.search(vectors_df.where("vec_id < 40"), 2, skip_own_id=True)
    assert_same_rows(result_df, list(brute_force_top_k(rows, rows[:40], 2)))
    assert visits[0].count() < 40 * index.n_blocks / 4


def test_saved_index_handles_queries_spanning_multiple_tiles(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(2).integers(-3, 4, (560, 3)).tolist()))
    vectors_df = make_documents_df(spark, rows, WHOLE)
    VectorIndex.build(vectors_df, block_rows=25).save(str(tmp_path))
    result_df = VectorIndex.load(spark, str(tmp_path)).search(
        vectors_df, 3, skip_own_id=True, block_rows=300
    )
    assert_same_rows(result_df, list(brute_force_top_k(rows, rows, 3)))


def test_search_handles_ties_duplicates_ragged_vectors_and_overflow_across_blocks(
    spark,
):
    rows = list(enumerate(np.random.default_rng(1).integers(-9, 9, (90, 5)).tolist()))
    rows += [
        *((100 + n, rows[0][1]) for n in range(45)),
        rows[3],
        (200, []),
        (201, [1] * 5000),
        (202, [2**62] * 5),
    ]
    query_rows = [*rows[:6], rows[0], *rows[-3:]]
    invalid_rows = [(300, None), (301, [1, None]), (None, [9] * 5)]
    index = VectorIndex.build(
        make_documents_df(spark, rows + invalid_rows, WHOLE), block_rows=32
    )
    result_df = index.search(
        make_documents_df(spark, query_rows + invalid_rows, WHOLE),
        4,
        skip_own_id=True,
        block_rows=4,
    )
    assert_same_rows(result_df, list(brute_force_top_k(rows, query_rows, 4)))


def test_search_handles_float_vectors_with_fewer_than_k_rows(spark):
    rows = [(1, [0.1, -0.2]), (2, [1e-9, 3.0]), (3, [0.3, 0.3])]
    vectors_df = make_documents_df(
        spark, [*rows, (4, [math.nan, 1.0]), (5, [-math.inf, 1.0])], REAL
    )
    result_df = VectorIndex.build(vectors_df).search(vectors_df, 9, skip_own_id=True)
    assert_same_rows(result_df, list(brute_force_top_k(rows, rows, 9)))


def test_empty_index_or_empty_queries_return_no_rows(spark):
    empty_df = make_documents_df(spark, [], WHOLE)
    non_empty_df = make_documents_df(spark, [(1, [1])], WHOLE)
    for vectors_df, queries_df in ((empty_df, non_empty_df), (non_empty_df, empty_df)):
        assert VectorIndex.build(vectors_df).search(queries_df, 1).collect() == []


def test_nearest_embeddings_match_sql(spark, small_dir, tmp_path):
    edge_cases = [(0, [0.5, -0.001]), (2, [1.0, 1.0]), (100, None)]
    edge_cases += [(50, [math.nan, 1.0]), (150, [0.0, None]), (1, [math.inf, 0.0])]
    write_table(
        tmp_path,
        "embeddings",
        [*edge_cases, (3, [1.0, 1.0])],
        "vec_id long, embedding array<float>",
    )
    for folder in (small_dir, str(tmp_path)):
        assert_matches_sql(
            queries.nearest_embeddings(spark, folder), sql.NEAREST_EMBEDDINGS, folder
        )
