import re
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from tallymill.llm import line_chunks, queries
from tallymill.llm.documents import KeyedDocuments
from tallymill.llm.line_chunks import Chunking, remove_repeated_chunks
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    get_executed_plan,
    make_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def make_lines(seed, n):
    return [make_text(f"{seed}/{line}", 3) for line in range(n)]


def collect_chunks(spark, rows, chunking=Chunking()):
    texts_df = KeyedDocuments(make_documents_df(spark, rows), "doc_id", "text").texts()
    chunks = {doc_id: [] for doc_id, _ in rows}
    for row in sorted(line_chunks.split_line_chunks(texts_df, chunking).collect()):
        chunks[row.id].append(row.chunk)
    return chunks


def reference_chunks(text, chunking=Chunking()):
    """Split text into content-defined chunks, hashing like Spark's ``xxhash64`` (signed XXH64, seed 42)."""
    lines = text.split("\n")
    radius = chunking.radius
    rolling_hashes = []
    for i in range(len(lines)):
        window_hash = 0
        for lag in range(min(chunking.window, i + 1)):
            line_hash = xxhash.xxh64_intdigest(lines[i - lag].encode(), seed=42)
            window_hash ^= (line_hash << lag | line_hash >> 64 - lag) % 2**64
        rolling_hashes.append(window_hash - 2**64 * (window_hash >= 2**63))
    candidates = range(radius, len(lines) - radius - 1)
    boundaries = [
        i + 1
        for i in candidates
        if min(range(i - radius, i + radius + 1), key=rolling_hashes.__getitem__) == i
    ]
    return [
        "\n".join(lines[start:end])
        for start, end in pairwise([0, *boundaries, len(lines)])
    ]


def reference_deduplicate_chunks(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        retained, removed = [], []
        for chunk in reference_chunks(text):
            is_multiline = sum(bool(line.strip()) for line in chunk.split("\n")) > 1
            (removed if chunk in seen and is_multiline else retained).append(chunk)
            seen.add(chunk)
        yield doc_id, "\n".join(retained), len(removed), sum(
            chunk.count("\n") + 1 for chunk in removed
        )


def collect_results(cleaned_df):
    return [
        (row.doc_id, row.text, row.n_removed_chunks, row.n_removed_lines)
        for row in cleaned_df.collect()
    ]


@pytest.mark.parametrize("chunking", [Chunking(), Chunking(window=1, radius=3)])
def test_chunking_is_lossless_and_shift_resistant(spark, chunking):
    rows = [
        (shift, "\n".join(make_lines(shift, shift) + make_lines("shared", 200)))
        for shift in range(6)
    ]
    chunks = collect_chunks(spark, rows, chunking)
    for doc_id, text in rows:
        assert "\n".join(chunks[doc_id]) == text and chunks[doc_id] == reference_chunks(
            text, chunking
        )
        assert all(chunk.count("\n") >= chunking.radius for chunk in chunks[doc_id])
        assert len(chunks[doc_id]) > 15 and set(chunks[0][2:]) <= set(chunks[doc_id])


@pytest.mark.parametrize("all_fingerprints_collide", [False, True])
def test_removes_only_exact_duplicates_after_first_occurrence(
    spark, without_broadcasts, monkeypatch, all_fingerprints_collide
):
    if all_fingerprints_collide:
        monkeypatch.setattr(
            line_chunks, "_fingerprint", lambda chunk: F.length(chunk) * 0
        )
    shared_lines = make_lines("shared", 12)
    texts = (
        make_lines(n, n % 5)
        + shared_lines * (n % 3)
        + ["", ""] * (n % 4)
        + make_lines(-n, n % 7)
        for n in range(40)
    )
    rows = list(enumerate(map("\n".join, texts)))
    expected = list(reference_deduplicate_chunks(rows))
    assert sum(n_lines > 0 for *_, n_lines in expected) >= 25
    assert_same_rows(
        collect_results(remove_repeated_chunks(make_documents_df(spark, rows))),
        expected,
    )


def test_deduplication_meets_minimum_recall_for_each_run_length(spark):
    min_recall_by_length = {6: 0.25, 10: 0.5, 30: 0.8, 100: 0.95}
    n_pairs = 100
    runs = [
        make_lines(f"run {length} {pair}", length)
        for length in min_recall_by_length
        for pair in range(n_pairs)
    ]
    rows = [
        (n, "\n".join(make_lines(f"before {n}", 5) + run + make_lines(f"after {n}", 5)))
        for n, run in enumerate(runs * 2)
    ]
    actual = sorted(
        collect_results(remove_repeated_chunks(make_documents_df(spark, rows)))
    )
    assert (
        actual == list(reference_deduplicate_chunks(rows))
        and [row[:2] for row in actual[: len(runs)]] == rows[: len(runs)]
    )
    for length, min_recall in min_recall_by_length.items():
        n_removed = sum(
            row[-1]
            for row, run in zip(actual[len(runs) :], runs, strict=True)
            if len(run) == length
        )
        assert min_recall <= n_removed / (length * n_pairs) <= 1


def test_handles_edge_case_rows_ties_and_long_text(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    unchanged = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (3, "a\nb"),
        (3, "a\nb"),
        (4, "twice"),
        (5, " \n\t "),
    ]
    cleaned_df = remove_repeated_chunks(
        make_documents_df(spark, [*unchanged, (2, long_text), (None, "a\nb")])
    )
    actual = [
        (doc_id, text, n_lines)
        for doc_id, text, _, n_lines in collect_results(cleaned_df)
    ]
    assert_same_rows(
        actual, [*((*row, 0) for row in unchanged), (2, "", 30_000), (None, "", 2)]
    )
    assert_extra_columns_preserved(cleaned_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_with_one_file_scan_and_no_python_udfs(
    spark, without_broadcasts, small_dir
):
    cleaned_df = queries.documents_without_repeated_lines(spark, small_dir)
    plan = get_executed_plan(cleaned_df)
    assert plan.count("FileScan") == 1 and not re.search("Python|Arrow|Pandas", plan)
    assert_same_rows(
        collect_results(cleaned_df),
        list(
            reference_deduplicate_chunks(
                read_sample_rows(small_dir, "documents", "doc_id", "text")
            )
        ),
    )
