"""Tests for the corpus pipeline. The toxic terms are made-up placeholders."""

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    replace_random_words,
    make_text,
    words,
)
from tests.support import write_table

CORPUS_SCHEMA = (
    "doc_id long, text string, n_chars long, toxicity string, n_removed_lines string"
)
TOXIC_DOC_IDS = range(0, 120, 4)


def write_corpus(data_dir, texts):
    rows = [
        (doc_id, text, None if text is None else len(text), "own", None)
        for doc_id, text in texts
    ]
    write_table(data_dir, "documents", rows, CORPUS_SCHEMA)
    write_table(
        data_dir,
        "labels",
        [(n, int(n in TOXIC_DOC_IDS)) for n in range(100)],
        "doc_id long, toxic int",
    )
    write_table(
        data_dir, "benchmark", [(1, make_text("item", 25))], "item_id long, text string"
    )
    return rows


def test_each_stage_drops_only_expected_documents(spark, results, tmp_path):
    original = words("original", 200)
    page = "\n".join(make_text(f"line {n}", 8) for n in range(20))
    texts = [
        *(
            (
                n,
                f"{make_text(n, 40, 300)}{' grobnak zlurf grobnak' * (n in TOXIC_DOC_IDS)} {make_text(-n - 1, 9)}",
            )
            for n in range(120)
        ),
        *[(200, page), (201, page), (202, f"{make_text('fresh', 400)}\n{page}")],
        *((300 + n, " ".join(replace_random_words(original, n, n))) for n in range(3)),
        (400, f"{make_text('long', 50_000)} {make_text('item', 25)}"),
        (401, make_text("longer", 50_000)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents_df(spark, write_corpus(tmp_path, texts), CORPUS_SCHEMA)
    expected_ids = [doc_id for doc_id, _ in texts]
    expected_dtypes = docs_df.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [TOXIC_DOC_IDS, [201], [301, 302, 9004], [400]],
        strict=False,
    ):
        docs_df = results.write(name, stage(spark, docs_df, str(tmp_path)))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            expected_ids, key=str
        )

    retained_rows = docs_df.collect()
    assert [
        row.doc_id for row in retained_rows if (row.doc_id, row.text) not in texts
    ] == [202]
    assert all((row.n_chars or 0) == len(row.text or "") for row in retained_rows)
    assert {(row.toxicity, row.n_removed_lines) for row in retained_rows} == {
        ("own", None)
    }
    assert_extra_columns_preserved(retained_rows)
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == set(expected_ids)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
