from collections import Counter
from itertools import pairwise, permutations

import pytest
from pyspark.sql.functions import col, lit, nullif

from tallymill.llm import queries, sql, term_matrix
from tallymill.llm.filter_audit import (
    QualityFilters,
    audit_orders,
    audit_quality_filters,
)
from tallymill.llm.term_matrix import TermMatrix
from tallymill.runtime.sizes import create_small_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    make_text,
    split,
)
from tests.support import assert_matches_sql, assert_same_rows, write_table

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
DOCUMENT_WITH_LANG_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"


def make_numbered_text(n, n_distinct):
    return " ".join(f"w{number % n_distinct}" for number in range(n))


@pytest.mark.parametrize("shard_bytes", [300, 2**23])
def test_shards_store_all_term_counts_with_shared_vocabulary(
    spark, configure, monkeypatch, shard_bytes
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
    monkeypatch.setattr(term_matrix, "_WORDS_PER_NUMBERING", 5)
    texts = [
        *(make_text(n, n, vocabulary=60) for n in range(50)),
        *dict(EDGE_CASE_ROWS).values(),
        "a A a\0 " + "long" * 99,
    ]
    matrix = TermMatrix.build(
        make_documents_df(spark, enumerate(texts)), shard_bytes=shard_bytes
    )
    terms = matrix.terms.collect()
    assert len(dict(terms)) == len(terms)
    assert sorted(dict(terms).values()) == sorted(
        {word for text in texts for word in split(text)}
    )
    term_counts = {}
    for shard in matrix.shards.collect():
        for row, (start, end) in zip(shard.rows, pairwise(shard.offsets), strict=True):
            assert shard.term_ids[start:end] == sorted(set(shard.term_ids[start:end]))
            term_counts[row.doc_id] = {
                dict(terms)[shard.term_ids[i]]: shard.counts[i]
                for i in range(start, end)
            }
    assert term_counts == {
        doc_id: Counter(split(text)) for doc_id, text in enumerate(texts)
    }


def test_row_stats_handle_edge_cases_and_very_long_text(spark):
    rows = [*EDGE_CASE_ROWS, (1, make_text(1, 400_000))]
    stats = (
        TermMatrix.build(make_documents_df(spark, rows).withColumn("n_words", lit("x")))
        .row_figures()
        .collect()
    )
    expected = [
        (doc_id, len(split(text)), len(set(split(text)))) for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.n_words, row.n_distinct_words) for row in stats], expected
    )
    assert_extra_columns_preserved(stats)
    assert_same_rows(
        TermMatrix.build(
            create_small_df(spark, [("a b a",)], "text string")
        ).row_figures(),
        [(3, 2)],
    )


def test_filters_at_threshold_boundaries(spark, as_if_large):
    cases = [
        (1, make_numbered_text(200, 100), ""),
        (2, make_numbered_text(199, 199), "A"),
        (3, make_numbered_text(201, 100), "B"),
        (4, "ABC" + "😀" * 97, "A"),
        (5, "ABCÉ" + "😀" * 95, "AC"),
        *(
            (10 + n, f"{make_numbered_text(200, 200)}{symbol}", "D")
            for n, symbol in enumerate("#$%&*|")
        ),
        (20, None, "A"),
        (21, "", "AE"),
        (22, " ", "A"),
        *[(30, "tie", "A")] * 2,
        *((doc_id, "tie", "AE") for doc_id in (*range(31, 99), None)),
    ]
    failures = (
        QualityFilters()
        .failures(make_documents_df(spark, [case[:2] for case in cases]), "label")
        .collect()
    )
    actual = [
        (row.doc_id, "".join(name for name in "ABCDE" if row[name])) for row in failures
    ]
    assert_same_rows(actual, [(doc_id, failed) for doc_id, _, failed in cases])


def test_audit_matches_applying_custom_filters_in_every_order(spark):
    divisors, expected = {"x": 2, "y": 3, "z": 4}, []
    failed_ids = {
        name: {n for n in range(1, 50) if n % divisor == 0}
        for name, divisor in divisors.items()
    }
    total_removed = Counter()
    for order in map("".join, permutations(failed_ids)):
        remaining = set(range(50))
        for step, name in enumerate(order, 1):
            removed = remaining & failed_ids[name]
            remaining = remaining - failed_ids[name]
            exclusive = failed_ids[name].difference(
                *(ids for other, ids in failed_ids.items() if other != name)
            )
            counts = map(
                len,
                (
                    remaining,
                    removed,
                    failed_ids[name] - removed,
                    exclusive,
                    removed & set(range(10)),
                ),
            )
            expected.append(("all", order, step, *counts))
            total_removed[name] += len(removed)
    conditions = {
        name: nullif(col("id"), lit(0)) % divisor == 0
        for name, divisor in divisors.items()
    }
    audit_df = audit_orders(
        spark.range(50), conditions, lit("all"), {"small_lost": col("id") < 10}
    )
    assert_same_rows(
        audit_df, [(*row, total_removed[row[1][row[2] - 1]]) for row in expected]
    )


def test_filter_interactions_match_sql(spark, small_dir, tmp_path):
    rows = [(*row, lang) for row in EDGE_CASE_ROWS for lang in (None, "", "de")] + [
        (1, make_numbered_text(300, 300), "fr")
    ]
    write_table(tmp_path, "documents", rows, DOCUMENT_WITH_LANG_SCHEMA)
    write_table(
        tmp_path,
        "labels",
        [(9001, 1, None), (9001, 1, 1), (9002, None, 1), (None, 1, 1), (5, 1, 1)],
        LABEL_SCHEMA,
    )
    for data_dir in (small_dir, str(tmp_path)):
        assert_matches_sql(
            queries.filter_interactions(spark, data_dir),
            sql.FILTER_INTERACTIONS,
            data_dir,
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_quality_filters(
            make_documents_df(spark, [], DOCUMENT_WITH_LANG_SCHEMA),
            create_small_df(spark, [], LABEL_SCHEMA),
        ).collect()
        == []
    )


@pytest.mark.parametrize("names", [[], ["ab"], "abcdefgh"])
def test_rejects_invalid_filter_names_or_count(spark, names):
    with pytest.raises(ValueError):
        audit_orders(spark.range(1), dict.fromkeys(names, lit(True)), "id")
