import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.batches import text_slices
from tallymill.llm.words import tokenize_whitespace, tokenize_normalized, hash_spans

TEXTS = st.lists(st.text("ab \n\t\0é語😀", max_size=30), min_size=1, max_size=6)


def decode_words(words):
    return [
        words.texts.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_offsets_and_hashes_match_source_text(texts):
    words = tokenize_whitespace(pa.array(["left out", *texts])[1:])
    matches = [match for text in texts for match in re.finditer(r"[^ \t-\r]+", text)]
    assert decode_words(words) == [match[0] for match in matches]
    assert words.texts.code_points(words.owners(), words.ends).tolist() == [
        match.end() for match in matches
    ]
    pairs = set(zip(decode_words(words), words.hashes().tolist(), strict=True))
    assert (
        len(pairs) == len(set(decode_words(words))) == len(set(words.hashes().tolist()))
    )


def test_normalized_tokens_ignore_case_and_punctuation():
    words = tokenize_normalized(pa.array(["¿QUÉ?\xa0“Yes”—it's 2.5", "", "語。語"]))
    assert decode_words(words) == [
        "qué",
        "yes",
        "it",
        "s",
        "2",
        "5",
        "語",
        "語",
    ] and words.counts().tolist() == [6, 0, 2]


def test_span_hash_is_independent_of_offset():
    hashes = tokenize_whitespace(pa.array(["a b c x a b c b a c"])).hashes()
    first, second, reordered = hash_spans(
        hashes, np.array([0, 4, 7]), np.array([3, 7, 10])
    )
    assert first == second != reordered


def test_slices_cover_every_text_once():
    texts = pa.array(["x" * n for n in (0, 3, 50, 0, 4, 4, 4)])
    assert [
        row for rows in text_slices(texts, 8) for row in range(len(texts))[rows]
    ] == list(range(len(texts)))
