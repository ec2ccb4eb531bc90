import pyarrow as pa
import pytest

from tallymill.llm import phrase_automata, queries, sql
from tallymill.llm.phrase_automata import locate_phrases, remove_recurring_phrases
from tallymill.llm.recurring_windows import Windows
from tallymill.llm.words import tokenize_whitespace
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    with_read_counter,
    make_documents_df,
    replace_random_words,
    make_text,
    split,
    words,
)
from tests.support import INF, assert_matches_sql, assert_same_rows, write_table


def brute_force_phrase_removal(rows, window_size):
    """Yield the document ID, word count, removed word count and retained words for each row."""

    def hash_windows(text):
        tokens = split(text)
        return [
            hash(tuple(tokens[start : start + window_size]))
            for start in range(len(tokens) - window_size + 1)
        ]

    min_id_by_hash = {}
    for doc_id, text in rows:
        for window_hash in hash_windows(text) if doc_id is not None else []:
            min_id_by_hash[window_hash] = min(
                doc_id, min_id_by_hash.get(window_hash, INF)
            )
    for doc_id, text in rows:
        rank = INF if doc_id is None else doc_id
        starts = [
            start
            for start, window_hash in enumerate(hash_windows(text))
            if min_id_by_hash.get(window_hash, INF) < rank
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        yield doc_id, len(split(text)), len(removed), [
            word for i, word in enumerate(split(text)) if i not in removed
        ]


def to_result_tuples(rows):
    return [
        (row.doc_id, row.n_words, row.n_removed_words, split(row.text)) for row in rows
    ]


@pytest.mark.parametrize("bytes_per_automaton", [1, 1000])
def test_matches_overlapping_phrases_respecting_word_and_document_boundaries(
    monkeypatch, bytes_per_automaton
):
    monkeypatch.setattr(phrase_automata, "_BYTES_PER_AUTOMATON", bytes_per_automaton)
    monkeypatch.setattr(phrase_automata, "_MATCHES_AT_ONCE", 2)
    texts = tokenize_whitespace(pa.array(["", "é é\t\té 語", " ", "aé é", "é 語x\0 é"]))
    phrases = pa.array(["é é", "é 語", "語x\0 é"])
    matches = [
        pair
        for batch in locate_phrases(texts, phrases)
        for pair in zip(*batch, strict=True)
    ]
    assert sorted(matches) == [(1, 0), (2, 0), (3, 1), (8, 2)]


@pytest.mark.parametrize(("shard_bytes", "block_size"), [(2**21, 1000), (400, 8)])
def test_matches_brute_force_on_small_vocabulary(
    spark, without_broadcasts, shard_bytes, block_size
):
    rows = [
        (seed % 100 - 9, make_text(seed, seed % 70, vocabulary=3))
        for seed in (*range(130), 20, 21)
    ]
    cleaned_df = remove_recurring_phrases(
        make_documents_df(spark, rows),
        Windows(8, 3),
        "doc_id",
        "text",
        shard_bytes,
        block_size,
    )
    assert_same_rows(
        to_result_tuples(cleaned_df.collect()), brute_force_phrase_removal(rows, 8)
    )


def test_handles_injected_passages_many_duplicates_edge_case_rows_and_long_text(spark):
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
            for n in range(90)
        ),
        (-(2**63), "\t".join(original[100:170])),
        (200, f"{make_text('d', 300_000)} {min_length_passage}"),
        (201, "again " * 300),
        (202, "and " + "again " * 70),
        (203, f"{make_text('f', 60)} {make_text('f', 60)}"),
        *[(204, make_text("e", 80))] * 2,
        (None, min_length_passage),
    ]
    result = remove_recurring_phrases(
        make_documents_df(spark, rows), block_size=20
    ).collect()
    assert_same_rows(to_result_tuples(result), brute_force_phrase_removal(rows, 50))
    assert_extra_columns_preserved(result)
    for row in (row for row in result if row.doc_id is not None):
        text = dict(rows)[row.doc_id]
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert row.text == text


def test_reads_input_twice_regardless_of_skewed_group_splits(spark):
    docs_df, read_counter = with_read_counter(
        make_documents_df(spark, [(n, make_text(0, 60)) for n in range(40)])
    )
    cleaned_df = remove_recurring_phrases(docs_df, shard_bytes=500, block_size=4)
    assert (
        sum(row.n_removed_words for row in cleaned_df.collect()) == 39 * 60
        and read_counter.value == 2 * 40
    )


def test_query_matches_sql(spark, small_dir, tmp_path):
    mixed_whitespace_text = f"\v {make_text(0, 30)}\r\n \f{make_text(1, 30)} x \t"
    write_table(
        tmp_path,
        "documents",
        [
            *EDGE_CASE_ROWS,
            (1, mixed_whitespace_text),
            (2, f"a\nb {mixed_whitespace_text}c  d"),
        ],
        DOCUMENT_SCHEMA,
    )
    for data_dir in (small_dir, str(tmp_path)):
        cleaned_df = queries.documents_without_recurring_phrases(spark, data_dir)
        assert_matches_sql(
            cleaned_df, sql.DOCUMENTS_WITHOUT_RECURRING_PHRASES, data_dir
        )


def test_empty_input_returns_no_rows_and_output_replaces_conflicting_columns(spark):
    cleaned_df = remove_recurring_phrases(
        make_documents_df(
            spark, [], f"{DOCUMENT_SCHEMA}, n_words string, shard int, key int"
        )
    )
    assert (
        cleaned_df.collect() == []
        and cleaned_df.columns.count("n_words") == 1
        and {"shard", "key"} < set(cleaned_df.columns)
    )
