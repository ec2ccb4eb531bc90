"""Tests for toxicity training and scoring. The toxic terms are made-up placeholders."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tallymill.llm import queries
from tallymill.llm.chain_field import forward_backward, minimise
from tallymill.llm.toxicity import ToxicityModel, score_toxicity
from tallymill.llm.toxicity_training import (
    _FeatureBlock,
    fit_toxicity_model,
    infer_spans,
    sample_examples,
)
from tallymill.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    make_text,
    read_sample_rows,
)

LABEL_SCHEMA = "doc_id long, toxic int"
SPAN_SCHEMA = "text string, spans array<struct<start: long, end: long>>"


def remark(seed):
    """Return a text and its toxic spans. Every third seed adds a three-word insult with a unique last word."""
    prefix = make_text(seed, 5 + seed % 40, 300)
    suffix = make_text(-seed, 30, 300)
    if seed % 3:
        return f"{prefix} {suffix}", []
    insult = f"Grobnak zlúrf snarvel{seed}"
    return f"{prefix} {insult}, {suffix}", [
        (len(prefix) + 1, len(prefix) + 1 + len(insult))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(
        make_documents_df(
            spark, [*map(remark, range(240)), (None, None), ("", [])], SPAN_SCHEMA
        )
    )


def assert_tags_unseen_texts(spark, model):
    spans_by_text = dict(map(remark, range(1000, 1060)))
    for row in score_toxicity(
        make_documents_df(spark, list(enumerate(spans_by_text))), model
    ).collect():
        assert list(map(tuple, row.toxic_spans)) == spans_by_text[row.text] and (
            row.toxicity >= 0.5
        ) == bool(row.toxic_spans)


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 2.5])
def test_forward_backward_marginals_match_brute_force(coupling):
    emissions = np.random.default_rng(0).normal(0, 3, 18)
    offsets = np.array([0, 7, 7, 8, 18])
    posterior = forward_backward(emissions, coupling, offsets)
    log_partition = 0.0
    for start, end in ((start, end) for start, end in pairwise(offsets) if start < end):
        tags = np.array(list(product([0, 1], repeat=end - start)))
        pairs = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(tags @ emissions[start:end] + coupling * pairs.sum(axis=1))
        assert np.allclose(posterior.tagged[start:end], weights @ tags / weights.sum())
        assert np.allclose(
            posterior.paired[start:end], [0, *weights @ pairs / weights.sum()]
        )
        log_partition += np.log(weights.sum())
    assert posterior.log_partition == pytest.approx(log_partition)


def test_optimiser_converges_on_convex_quadratic():
    curvature = np.array([0.2, 1.0, 9.0])
    optimum = np.array([3.0, -2.0, 1.0])
    solution = minimise(
        lambda x: (curvature @ (x - optimum) ** 2 / 2, curvature * (x - optimum)),
        np.zeros(3),
        30,
    )
    assert np.allclose(solution, optimum, atol=0.1)


def test_model_trained_on_spans_tags_unseen_texts_after_reload(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    assert model.coupling > 0
    assert_tags_unseen_texts(
        spark, ToxicityModel.load(spark, str(tmp_path / "model.json"))
    )


def test_model_trained_on_document_labels_tags_unseen_texts(spark):
    docs_df = make_documents_df(
        spark, [*((n, remark(n)[0]) for n in range(400)), *EDGE_CASE_ROWS]
    )
    labels_df = make_documents_df(
        spark,
        [*((n, int(n % 3 == 0)) for n in range(400)), (0, 0), (1, None), (None, 1)],
        LABEL_SCHEMA,
    )
    examples_df = sample_examples(docs_df, labels_df, max_documents=240)
    assert examples_df.count() == 240
    assert_tags_unseen_texts(spark, fit_toxicity_model(infer_spans(examples_df)))


def test_training_on_noisy_labels_uses_all_rows_and_yields_calibrated_scores(spark):
    docs_df = make_documents_df(spark, [(n, remark(n)[0]) for n in range(600)])
    labels_df = make_documents_df(
        spark,
        [(n, int(n % 3 == 0 and n % 5 > 0 or n == 1)) for n in range(600)],
        LABEL_SCHEMA,
    )
    examples_df = infer_spans(sample_examples(docs_df, labels_df))
    model = fit_toxicity_model(examples_df)
    assert examples_df.count() == 600
    assert_tags_unseen_texts(spark, model)
    toxic_df = score_toxicity(docs_df.filter("doc_id % 3 = 0"), model)
    assert toxic_df.agg(avg("toxicity")).first()[0] == pytest.approx(0.8, abs=0.05)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.integers(6, size=(3, 5))
    word_ids = rng.integers(5, size=14)
    tags = rng.random(14) < 0.5
    block = _FeatureBlock(features, word_ids, tags, np.array([0, 6, 6, 14]), None)
    params = rng.normal(size=8)
    loss_plus, loss_minus = (
        [block.loss(np.arange(6), params + delta)[0] for delta in step * np.eye(8)]
        for step in (1e-6, -1e-6)
    )
    assert np.allclose(
        block.loss(np.arange(6), params)[1:], np.subtract(loss_plus, loss_minus) / 2e-6
    )


def test_sampling_respects_max_documents_with_duplicate_ids(spark):
    docs_df = make_documents_df(
        spark, [*((1, f"version {n:03d}") for n in range(300)), (1, None), (2, "other")]
    )
    examples_df = sample_examples(
        docs_df,
        make_documents_df(spark, [(1, 1), (2, 0)], LABEL_SCHEMA),
        max_documents=2,
    )
    assert sorted(examples_df.collect()) == [("other", False), ("version 299", True)]


def test_handles_edge_case_rows_and_long_texts(spark, model):
    long_text = make_text("long", 300_000, 300)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, f"{long_text} grobnak ZLÚRF"),
        *[(3, "grobnak zlúrf")] * 2,
    ]
    result = score_toxicity(
        make_documents_df(spark, rows).withColumn("toxicity", lit("replaced")), model
    ).collect()
    assert len(result) == len(rows) and sorted(
        row.doc_id for row in result if row.toxicity >= 0.5
    ) == [2, 3, 3]
    assert len({row.toxicity for row in result if row.doc_id == 3}) == 1
    assert {row.toxicity for row in result if not row.text} == {
        min(row.toxicity for row in result)
    }
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(9001, 1), (9004, 0)])],
)
def test_predicts_non_toxic_without_usable_training_data(spark, rows, labels):
    docs_df = make_documents_df(spark, rows)
    model = fit_toxicity_model(
        infer_spans(
            sample_examples(docs_df, make_documents_df(spark, labels, LABEL_SCHEMA))
        )
    )
    assert [
        0 <= row.toxicity < 0.5 for row in score_toxicity(docs_df, model).collect()
    ] == [True] * len(rows)


def test_predicts_held_out_labels_without_leakage(spark, small_dir):
    scored_by_id = {
        row.doc_id: row for row in queries.document_toxicity(spark, small_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored_by_id.items()
    )
    label_rows = read_sample_rows(small_dir, "labels", "doc_id", "toxic")
    held_out = {
        doc_id: toxic for doc_id, toxic in label_rows if scored_by_id[doc_id].held_out
    }
    assert (
        np.mean(
            [
                scored_by_id[doc_id].predicted == toxic
                for doc_id, toxic in held_out.items()
            ]
        )
        >= 0.95
    )

    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.abs(col("toxic") - col("doc_id").isin(list(held_out)).cast("int"))
    )
    rescored_rows = (
        score_toxicity(docs_df, queries.toxicity_model(docs_df, flipped_labels_df))
        .select("doc_id", "toxicity")
        .collect()
    )
    assert all(
        toxicity == pytest.approx(scored_by_id[doc_id].score, abs=1e-4)
        for doc_id, toxicity in rescored_rows
    )
