import random
import re

import pytest

from tallymill.llm import queries, sql, token_groups
from tallymill.llm.components import connected_components
from tallymill.llm.jaccard_join import drop_similar_documents, similar_documents
from tallymill.llm.shingle_sets import Similarity
from tallymill.runtime.sizes import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    replace_random_words,
    make_text,
    words,
)
from tests.support import assert_matches_sql, assert_same_rows


def brute_force_jaccard_clusters(rows, similarity):
    def get_shingles(text):
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        n = similarity.shingle_words
        return {
            tuple(tokens[start : start + n])
            for start in range(max(len(tokens) - n + 1, bool(tokens)))
        }

    sets = [get_shingles(text) for _, text in rows]
    neighbors = [
        [
            j
            for j, b in enumerate(sets)
            if a and 100 * len(a & b) >= similarity.percent * len(a | b)
        ]
        for a in sets
    ]
    for index, (doc_id, _) in enumerate(rows):
        visited = [index]
        for node in visited:
            visited += set(neighbors[node]) - set(visited)
        component = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        yield doc_id, len(sets[index]), component, len(set(neighbors[index]) - {index})


def make_near_duplicate_rows():
    star = words("star", 120)
    chain = words("chain", 150)
    boilerplate = make_text("boilerplate", 40)
    rows = []
    for n in range(40):
        chain = replace_random_words(chain, 2, n)
        rows += [
            " ".join(replace_random_words(star, n % 6, n)),
            " ".join(chain),
            f"{boilerplate} {make_text(n, n)}",
        ]
    random.Random(0).shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(
    ("rows", "similarity", "group_size"),
    [
        (make_near_duplicate_rows(), Similarity(4, 85), 256),
        (make_near_duplicate_rows(), Similarity(), 3),
        (
            [(n, make_text(n, n % 13, vocabulary=3)) for n in range(150)],
            Similarity(3, 60),
            5,
        ),
    ],
    ids=["whole groups", "split groups", "few distinct words"],
)
def test_similarity_join_matches_brute_force(
    spark, without_broadcasts, rows, similarity, group_size
):
    actual_df = similar_documents(
        make_documents_df(spark, rows), similarity, group_size=group_size
    )
    assert_same_rows(actual_df, list(brute_force_jaccard_clusters(rows, similarity)))


@pytest.mark.parametrize(
    ("rows", "similarity", "group_size"),
    [
        (make_near_duplicate_rows(), Similarity(), 1),
        (
            [(n, make_text(n, n % 13, vocabulary=3)) for n in range(150)],
            Similarity(3, 60),
            2,
        ),
    ],
    ids=["single members", "mixed groups"],
)
def test_pruning_comparisons_preserves_components(
    spark, without_broadcasts, monkeypatch, rows, similarity, group_size
):
    monkeypatch.setattr(token_groups, "_CROWD_GROUPS", 8)
    actual_df = similar_documents(
        make_documents_df(spark, rows),
        similarity,
        group_size=group_size,
        count_links=False,
    )
    assert_same_rows(
        actual_df, [row[:3] for row in brute_force_jaccard_clusters(rows, similarity)]
    )


def test_deduplicates_large_cluster_with_linear_comparison_count(spark, monkeypatch):
    pair_counts = []
    original_compare = token_groups._between

    def count_comparisons(pairs, *args):
        pair_counts.append(pairs.count())
        return original_compare(pairs, *args)

    monkeypatch.setattr(token_groups, "_between", count_comparisons)
    original = words("family", 200)
    n_copies = 1200
    group_size = 4
    rows = [
        *((n, " ".join(replace_random_words(original, 1, n))) for n in range(n_copies)),
        (5000, make_text("other", 200)),
    ]
    deduplicated = drop_similar_documents(
        make_documents_df(spark, rows), group_size=group_size
    ).collect()
    assert sorted(row.doc_id for row in deduplicated) == [0, 5000]
    assert sum(pair_counts) < 5 * n_copies / group_size


def test_handles_edge_cases_exact_threshold_and_very_long_texts(spark):
    long_text = words("long", 100_000)
    exact = words("exact", 24)
    pairs = [
        (1, " ".join(long_text)),
        (2, " ".join(replace_random_words(long_text, 9, 0))),
        (3, "Éa  B"),
        (4, "ÉA\tb"),
        (5, "éa b"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *pairs,
        (6, " ".join(exact)),
        (None, " ".join(exact[:20])),
        (7, " ".join(exact[5:])),
        (8, ""),
    ]
    assert_same_rows(
        similar_documents(make_documents_df(spark, rows)),
        list(brute_force_jaccard_clusters(rows, Similarity())),
    )
    deduplicated = drop_similar_documents(make_documents_df(spark, rows)).collect()
    assert_same_rows(
        [row[:1] for row in deduplicated],
        [(n,) for n in (1, 3, 5, 6, 7, 8, 9001, 9002, 9003, 9004, None)],
    )
    assert_extra_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert similar_documents(make_documents_df(spark, [])).collect() == []
    assert drop_similar_documents(make_documents_df(spark, [])).collect() == []


def test_labels_path_and_star_components_with_min_node_id(spark):
    path = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(200, 260)),
        (900, 900),
    ]
    expected = [
        *((node, 0) for node in path),
        *((node, 200) for node in (500, *range(200, 260))),
        (900, 900),
    ]
    assert_same_rows(
        connected_components(create_small_df(spark, edges, "a long, b long")), expected
    )


def test_query_planning_scales_to_many_iterations_on_long_path(spark):
    path = random.Random(3).sample(range(100_000), 100_000)
    labels = connected_components(
        create_small_df(spark, zip(path, path[1:], strict=False), "a long, b long")
    )
    assert labels.groupBy("label").count().collect() == [(0, 100_000)]


def test_sample_data_components_match_sql(spark, small_dir):
    assert_matches_sql(
        queries.document_components(spark, small_dir),
        sql.DOCUMENT_COMPONENTS,
        small_dir,
    )


def test_sample_data_link_counts_match_sql(spark, small_dir):
    actual_df = similar_documents(
        spark.read.parquet(f"{small_dir}/documents.parquet"), Similarity(4, 85)
    )
    assert_matches_sql(actual_df, sql.COMPONENTS_AND_LINK_COUNTS, small_dir)
