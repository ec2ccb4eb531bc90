import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tallymill.llm import block_max, decontamination, queries
from tallymill.llm.benchmark_index import BenchmarkIndex
from tallymill.llm.block_max import BlockMaxIndex
from tallymill.llm.decontamination import (
    LeakThresholds,
    drop_leaking_documents,
    find_leaks,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    make_text,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string, answer string"


def build_benchmark_index(spark, items, **settings):
    return BenchmarkIndex.build(
        make_documents_df(spark, items, ITEM_SCHEMA), answer_column="answer", **settings
    )


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.7])
@pytest.mark.parametrize("slack_share", [0.0, 0.4, 1.0])
def test_wand_search_matches_exhaustive_scoring(monkeypatch, threshold, slack_share):
    monkeypatch.setattr(block_max, "_MAXIMA_AT_ONCE", 500)
    monkeypatch.setattr(block_max, "_BLOCKS_AT_ONCE", 30)
    rng = np.random.default_rng(0)
    weights = rng.random((60, 45)) * (rng.random((60, 45)) < 0.12)
    weights /= weights.sum(axis=0).clip(min=1e-9)
    query_terms = rng.integers(-1, 60, (200, 30))
    scores = np.array(
        [weights[sorted(set(terms) - {-1})].sum(axis=0) for terms in query_terms]
    )
    index = BlockMaxIndex.build(
        *np.nonzero(weights), weights[weights > 0], slack_share * threshold
    )
    actual = index.search(query_terms, threshold)
    expected = (*np.nonzero(scores >= threshold), scores[scores >= threshold])
    assert_same_rows(list(zip(*actual, strict=True)), list(zip(*expected, strict=True)))


def test_term_in_every_entry_selects_no_blocks_but_contributes_to_score():
    entries = np.arange(4000).repeat(2)
    terms = np.where(np.arange(8000) % 2, entries + 1, 0)
    index = BlockMaxIndex.build(
        terms, entries, np.where(terms == 0, 0.125, 0.875), slack=0.2
    )
    query_terms = np.array([[0, 43], [0, -1]])
    assert [
        (query_ids.tolist(), blocks.tolist())
        for query_ids, blocks, _ in index.block_bounds(query_terms)
    ] == [([0], [10])]
    assert list(zip(*index.search(query_terms, 0.9), strict=True)) == [(0, 42, 1.0)]
    with pytest.raises(ValueError, match="slack"):
        index.search(query_terms, 0.1)


def test_large_sharded_index_scans_corpus_once(spark):
    def make_word(position):
        rank = floor(F.pow(200_000, pmod(xxhash64("id", position), lit(2**20)) / 2**20))
        return concat(lit("wd"), rank.cast("string"))

    text = array_join(transform(sequence(lit(1), lit(60)), make_word), " ")
    items = spark.range(0, 14_000, 1, 2).select(
        col("id").alias("item_id"), text.alias("text")
    )
    n_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    ids = range(0, 20_000, 200)
    docs = spark.range(ids.start, ids.stop, ids.step, 2).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    index = BenchmarkIndex.build(items, shard_bytes=2_000_000)
    leaks_df = find_leaks(docs.mapInArrow(count_reads, docs.schema), index)
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"), [(n, n) for n in ids if n < 14_000]
    )
    assert index.n_shards == 3 and n_read.value == len(ids)


def test_scores_match_bm25_across_shards_and_scans(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_BYTES_PER_SCAN", 9000)
    items = [words(n, 6 + n, vocabulary=60) for n in range(20)]
    doc_freq = Counter(word for item in items for word in set(item))
    mean_length = np.mean(list(map(len, items)))

    def bm25(passage, item):
        norm = 1.2 * (0.25 + 0.75 * len(item) / mean_length)
        idf = {
            word: math.log(1 + (20 - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            for word in item
        }
        return sum(
            idf[word] * n * 2.2 / (n + norm)
            for word, n in Counter(item).items()
            if word in passage
        )

    passages = [words(-n, 50, vocabulary=60) for n in range(1, 15)]
    scored_pairs = [
        (doc_id, item_id, bm25(passage, item) / bm25(item, item))
        for doc_id, passage in enumerate(passages)
        for item_id, item in enumerate(items)
    ]
    index = build_benchmark_index(
        spark,
        [(n, " ".join(item), None) for n, item in enumerate(items)],
        shard_bytes=400,
    )
    docs = make_documents_df(
        spark, [(n, " ".join(passage)) for n, passage in enumerate(passages)]
    )
    score_only_thresholds = LeakThresholds(min_score=0.55, min_question_overlap=0)
    leaks_df = find_leaks(docs, index, score_only_thresholds).select(
        "doc_id", "item_id", "score"
    )
    assert index.n_shards > 2
    assert_same_rows(leaks_df, [pair for pair in scored_pairs if pair[2] >= 0.55])


def test_question_and_answer_overlap_are_checked_separately(spark):
    question = words("question", 90)
    answer = make_text("answer", 10)
    verbatim = " ".join(question)
    misspelt = " ".join([*question[:40], "typo", *question[41:]])
    reformatted = verbatim.replace("w", "W").replace(" ", ", ")
    rows = [
        *(
            (n, f"{make_text(n, n)} “{reformatted}” {make_text(-n, 99)} {answer}")
            for n in range(70)
        ),
        (100, f"{misspelt} {answer}"),
        (101, verbatim),
        (102, " ".join(reversed(question)) + f" {answer}"),
        (103, answer),
    ]
    docs = make_documents_df(spark, rows)
    index = build_benchmark_index(
        spark, [(7, verbatim, answer), (8, make_text("other", 20), "yes")]
    )
    expected = [*((n, 7, 1.0, 1.0) for n in range(70)), (100, 7, 89 / 90, 1.0)]
    assert_same_rows(find_leaks(docs, index).drop("score"), expected)
    answer_optional_df = find_leaks(docs, index, LeakThresholds(min_answer_overlap=0))
    assert_same_rows(answer_optional_df.drop("score"), [*expected, (101, 7, 1.0, 0.0)])


def test_detects_short_items_cjk_text_and_long_excerpts(spark):
    long_item = words("long", 400)
    cjk_text = "水在标准大气压下的沸点是多少摄氏度"
    index = build_benchmark_index(
        spark,
        [
            (1, "Who wrote Emma?", None),
            (2, f"{cjk_text}？", None),
            (3, " ".join(long_item), None),
        ],
    )
    texts = [
        "who wrote emma",
        f"请问{cjk_text}呢",
        " ".join(long_item[100:280]),
        "emma wrote who 水在",
    ]
    docs = make_documents_df(
        spark,
        [
            (n, f"{make_text(n, 40)} {text} {make_text(-n, 9)}")
            for n, text in enumerate(texts, 1)
        ],
    )
    assert_same_rows(
        find_leaks(docs, index).select("doc_id", "item_id"), [(1, 1), (2, 2), (3, 3)]
    )


def test_index_finds_leaks_after_save_and_load(spark, tmp_path):
    build_benchmark_index(
        spark, [(n, make_text(n, 20), None) for n in range(9)], shard_bytes=600
    ).save(str(tmp_path))
    docs = make_documents_df(
        spark, [(n, f"{make_text('before', n)} {make_text(n, 20)}") for n in range(12)]
    )
    leaks_df = find_leaks(docs, BenchmarkIndex.load(spark, str(tmp_path)))
    assert_same_rows(leaks_df, [(n, n, 1.0, 1.0, None) for n in range(9)])


def test_handles_edge_case_rows_and_items_and_very_long_text(spark):
    item = make_text("item", 12)
    index = build_benchmark_index(
        spark,
        [
            (1, item, None),
            (1, item, None),
            (None, item, ""),
            (2, None, None),
            (3, "twice", None),
        ],
    )
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, f"{make_text(1, 300_000)} {item}"),
            (None, item),
            (9004, item),
            (9004, item),
        ],
    )
    expected = [
        (doc_id, item_id) for doc_id in (1, None, 9004, 9004) for item_id in (1, None)
    ] + [(9004, 3)] * 2
    assert_same_rows(find_leaks(docs, index).select("doc_id", "item_id"), expected)
    clean_rows = drop_leaking_documents(docs, index).collect()
    assert_same_rows(
        [row[:2] for row in clean_rows],
        [row for row in EDGE_CASE_ROWS if row[1] != "twice"],
    )
    assert_extra_columns_preserved(clean_rows)


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, "a b c d", None)]),
        (EDGE_CASE_ROWS, []),
        (EDGE_CASE_ROWS, [(1, "", None)]),
    ],
)
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, rows, items):
    assert (
        find_leaks(
            make_documents_df(spark, rows), build_benchmark_index(spark, items)
        ).collect()
        == []
    )


def test_sample_data_leaks_match_substring_search(spark, small_dir):
    def read_normalized(table, key):
        rows = read_sample_rows(small_dir, table, key, "text")
        return [
            (row_id, re.sub(r"[\W_]+", " ", f" {text.lower()} "))
            for row_id, text in rows
        ]

    items = read_normalized("benchmark", "item_id")
    texts = read_normalized("documents", "doc_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    ]
    assert_same_rows(
        queries.benchmark_leaks(spark, small_dir).select("doc_id", "item_id"), expected
    )
