import re

import pytest

from tallymill.llm import queries
from tallymill.llm.license_scan import Banding, find_licenses
from tallymill.llm.license_templates import TEMPLATES, Template
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    get_executed_plan,
    make_text,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(tokens, tokens[1:], tokens[2:], strict=False))


def brute_force_template_matches(rows, templates):
    license_shingles = [
        (template.license, shingles(template.text)) for template in templates
    ]
    for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows):
        containments = (
            (name, len(doc_shingles & reference) / len(reference))
            for name, reference in license_shingles
        )
        yield from (
            (doc_id, name, containment)
            for name, containment in containments
            if containment >= 0.8
        )


@pytest.mark.parametrize(
    "banding", [Banding(), Banding(stride=1), Banding(stride=8, miss_probability=1e-6)]
)
def test_banding_meets_miss_probability_bound_for_all_sizes(banding):
    sizes = range(1, banding.stride + 1)
    assert all(
        banding.collision_probability(size) >= 1 - banding.miss_probability
        for size in sizes
    )


def test_detects_only_matching_template_at_every_alignment(spark):
    cases = [(template, shift) for template in TEMPLATES for shift in range(7)]
    rows = [
        (n, f"{make_text(n, shift)} {template.text.upper()} {make_text(-n, n % 5)}")
        for n, (template, shift) in enumerate(cases)
    ]
    matches_df = find_licenses(make_documents_df(spark, rows)).select(
        "doc_id", "license", "containment"
    )
    assert_same_rows(
        matches_df,
        [(n, template.license, 1.0) for n, (template, _) in enumerate(cases)],
    )


def test_computes_exact_containment_for_edited_licenses(spark):
    terms = words("terms", 120)
    templates = [Template("custom", "custom", " ".join(terms))]
    rows = [
        (
            n,
            f"{make_text(n, 3 * n)} {' '.join(replace_random_words(terms, n % 14, n))} {make_text(-n, 200)}",
        )
        for n in range(60)
    ]
    expected = list(brute_force_template_matches(rows, templates))
    matches_df = find_licenses(
        make_documents_df(spark, rows),
        [*templates, Template("short", "short", "two words")],
    )
    assert 20 < len(expected) < 60
    assert_same_rows(matches_df.select("doc_id", "license", "containment"), expected)


def test_edited_license_is_not_suppressed_by_distant_exact_match_in_same_family(spark):
    terms = words("terms", 100)
    first, second = (
        " ".join([*terms[:50], name, *terms[50:]]) for name in ("first", "second")
    )
    templates = [Template("one", "shared", first), Template("two", "shared", second)]
    rows = [
        (1, f"{first} {make_text(1, 2000)} {second.replace(terms[20], 'changed')}"),
        (2, f"{first} {make_text(1, 2000)}"),
    ]
    matches_df = find_licenses(make_documents_df(spark, rows), templates).select(
        "doc_id", "license"
    )
    assert_same_rows(matches_df, [(1, "one"), (1, "two"), (2, "one")])


def test_handles_edge_case_rows_ties_and_long_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, make_text(1, 150_000) + " All rights reserved"),
        *[(None, "CC BY 4.0 or CC BY-SA 4.0")] * 2,
    ]
    matches_df = find_licenses(make_documents_df(spark, rows)).select(
        "doc_id", "license"
    )
    assert_same_rows(
        matches_df,
        [(1, "all-rights-reserved"), (None, "CC-BY-4.0"), (None, "CC-BY-SA-4.0")],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_licenses(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_without_python_udfs_or_cross_joins(spark, small_dir):
    matches_df = queries.document_licenses(spark, small_dir).select(
        "doc_id", "license", "containment"
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_executed_plan(matches_df)
    )
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    assert_same_rows(
        matches_df.collect(), list(brute_force_template_matches(rows, TEMPLATES))
    )
