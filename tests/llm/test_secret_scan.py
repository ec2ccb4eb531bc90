"""Tests for secret scanning. All credentials are fake."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallymill.llm import queries
from tallymill.llm.automaton import compile_anchored, compile_reverse_search
from tallymill.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    compile_rules,
    find_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    read_sample_rows,
)
from tests.support import assert_same_rows

REFERENCE_REGEX_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
FRAGMENTS = [
    *"=:'\" \né😀ſ",
    *"token API_key PassWd secret AKIA EXAMPLE0 abcdef012345".split(),
    "0" * 130,
    "xyz",
]


def base_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_REGEX_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan_secret_spans(rules, texts):
    spans_per_text = (
        compile_rules(rules).scan(pa.array(texts)).field("secrets").to_pylist()
    )
    return [[tuple(span.values()) for span in spans] for spans in spans_per_text]


@pytest.mark.parametrize(
    "pattern",
    ["(a|b)*abb", "a{2,4}b?", "(?i:A)[^a]+c", r"(ab|a)(c|\d)*.", "(a?b?)+c", "a{3,}"],
)
def test_automata_match_python_regex(pattern):
    rng = random.Random(0)
    anchored_dfa = compile_anchored(pattern)
    reverse_dfa = compile_reverse_search(["zz", pattern])
    for length in [*range(12), 300] * 8:
        text = "".join(rng.choices("aabbc1\n", k=length))
        expected_end = max(
            (end for end in range(length + 1) if re.fullmatch(pattern, text[:end])),
            default=0,
        )
        assert anchored_dfa.longest_match(text.encode(), 0) == expected_end
        accept_masks = reverse_dfa.accepts[
            reverse_dfa.states(np.frombuffer(text.encode(), np.uint8)[::-1])
        ][::-1]
        assert accept_masks.tolist() == [
            2 * bool(re.match(pattern, text[offset:])) for offset in range(length)
        ]


def test_equivalent_states_are_merged():
    assert (
        len(compile_anchored("(a|b)*abb").accepts)
        == len(compile_anchored("(a*b*)*(abb|aabb)").accepts)
        == 5
    )


@pytest.mark.parametrize("value", ["^a", "a+?", r"(a)\1", "a*"])
def test_rejects_unsupported_patterns(value):
    with pytest.raises(ValueError):
        compile_rules([Rule("bad", "", value)])


def test_spans_match_regex_reference_on_random_texts():
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)]
    texts += ["token=token = abcdefg", "token=", "abcdefg", "0" * 12, "0" * 12]
    assert scan_secret_spans(BASE_RULES, texts) == list(map(base_spans, texts))


def test_detects_full_span_of_known_secret_formats():
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 24,
        "stripe_key": "sk_live_" + "x" * 24,
        "google_key": "AIza" + "x" * 35,
        "web_token": "eyJxxxxxxxxxx.eyJxxxxxxxxxx.xxxxxxxxxx",
        "bearer": "Bearer " + "x" * 20,
        "url_password": "://user:made-up@",
    }
    actual = scan_secret_spans(
        DEFAULT_RULES, [f"é {example} z" for example in examples.values()]
    )
    assert actual == [
        [(kind, 2, 2 + len(example))] for kind, example in examples.items()
    ]


def test_handles_edge_case_rows_and_long_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "語 " * 1_500_000 + "secret: " + "Z" * 5000),
        *[(2, "passwd='abcdef'")] * 2,
    ]
    result = find_secrets(
        make_documents_df(spark, rows).withColumn("secrets", lit(0))
    ).collect()
    actual = [(row.doc_id, list(map(tuple, row.secrets))) for row in result]
    assert_same_rows(actual, [(doc_id, base_spans(text)) for doc_id, text in rows])
    assert_extra_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_query_counts_and_digests_match_regex_reference(spark, small_dir):
    def compute_counts_and_digest(spans):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_REGEX_RULES
        ]
        return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, *compute_counts_and_digest(base_spans(text))) for doc_id, text in rows
    ]
    assert_same_rows(queries.document_secrets(spark, small_dir).drop("spans"), expected)
