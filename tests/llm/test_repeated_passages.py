from collections import defaultdict

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.repeated_passages import remove_repeated_passages
from tallymill.llm.sparse_suffixes import PassageConfig
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    with_read_counter,
    make_documents_df,
    replace_random_words,
    get_executed_plan,
    make_text,
    split,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows


def brute_force_passage_removal(rows, window_size):
    """Return the document ID, repeated word count, removed word count and retained words for each row."""
    occurrences_by_hash = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        tokens = split(row[1])
        for start in range(len(tokens) - window_size + 1):
            occurrences_by_hash[
                hash(tuple(tokens[start : start + window_size]))
            ].append((row, start))
    for duplicates in (
        occurrences
        for occurrences in occurrences_by_hash.values()
        if len(occurrences) > 1
    ):
        for rank, (row, start) in enumerate(duplicates):
            repeated[row].update(range(start, start + window_size))
            removed[row].update(range(start, start + window_size * (rank > 0)))
    return [
        (
            row[0],
            len(repeated[row]),
            len(removed[row]),
            np.delete(split(row[1]), list(removed[row])),
        )
        for row in rows
    ]


def to_result_tuples(rows):
    return [
        (row.doc_id, row.n_repeated_words, row.n_removed_words, split(row.text))
        for row in rows
    ]


@pytest.mark.parametrize("suffixes_per_sort", [10_000, 12])
def test_matches_brute_force_on_small_vocabulary(
    spark, without_broadcasts, suffixes_per_sort
):
    rows = [
        (doc_id, make_text(doc_id, doc_id % 70, vocabulary=3))
        for doc_id in (*range(90), 20, 21)
    ]
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, rows),
        PassageConfig(8, 3),
        suffixes_per_sort=suffixes_per_sort,
    )
    assert_same_rows(
        to_result_tuples(cleaned_df.collect()), brute_force_passage_removal(rows, 8)
    )


def test_handles_injected_passages_edge_case_rows_and_long_text(spark):
    min_length_passage = make_text("a", 50)
    short_passage = make_text("b", 49)
    original = words("c", 400)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (
                n,
                f"{make_text(n, n)} {min_length_passage}\n{make_text(-n, 30 - n, 10**9)} {short_passage} end{n}",
            )
            for n in range(30)
        ),
        *(
            (100 + n, " ".join(replace_random_words(original, n % 4, n)))
            for n in range(12)
        ),
        (200, f"{make_text('d', 300_000)} {min_length_passage}"),
        (201, "again " * 300),
        *[(202, make_text("e", 80))] * 2,
        (None, min_length_passage),
    ]
    result = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    assert_same_rows(to_result_tuples(result), brute_force_passage_removal(rows, 50))
    assert_extra_columns_preserved(result)
    for row in (row for row in result if row.doc_id is not None):
        text = dict(rows)[row.doc_id]
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert row.text == text


def test_query_matches_brute_force_with_one_file_scan(
    spark, without_broadcasts, small_dir
):
    cleaned_df = queries.documents_without_repeated_passages(spark, small_dir)
    assert get_executed_plan(cleaned_df).count("FileScan") == 1
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    assert_same_rows(
        to_result_tuples(cleaned_df.collect()), brute_force_passage_removal(rows, 50)
    )


def test_reads_input_twice_in_total_when_skewed_group_is_sorted_in_blocks(
    spark, without_broadcasts
):
    rows = [
        (n, f"{make_text(n, 40)} {make_text('shared', 70)} {make_text(-n, 40, 10**9)}")
        for n in range(40)
    ]
    docs_df, read_counter = with_read_counter(make_documents_df(spark, rows))
    assert_same_rows(
        to_result_tuples(
            remove_repeated_passages(docs_df, suffixes_per_sort=3).collect()
        ),
        brute_force_passage_removal(rows, 50),
    )
    assert read_counter.value == 2 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
