"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, based on how often their feature occurs in the main text of labelled
pages. A linear scan finds the contiguous region with the highest total. Elements explicitly marked as boilerplate
(menus, adverts, forms, etc.) score zero and emit no text, so mid-article boilerplate neither splits the region nor
appears in it. If such an element contains the page's title and most of its prose, it is treated as a wrapper and its
contents are scored. Where a name only suggests boilerplate, the words under it get separate features with learned
weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallymill.functions.columns import as_column
from tallymill.llm.batches import split_batches_by_text_size, to_struct_array
from tallymill.llm.documents import sanitize_text, with_text_analysis
from tallymill.llm.html_tokens import Token, tokenize, visible_text
from tallymill.runtime.arrays import ddl_to_arrow_schema

# A token's zone is inside or outside the page's article element. Pages without one use the combined counts.
_INSIDE = "inside"
_OUTSIDE = "outside"
_ANYWHERE = "anywhere"
# Tags that commonly appear in body text.
_PROSE_TAGS = frozenset(
    "b blockquote br code em h1 h2 h3 h4 h5 h6 i p pre span strong sub sup u".split()
)
_PRIOR_TOKENS = 2
_MIN_SHARE = 0.01
_COUNTS_SCHEMA = "zone string, feature string, n_main long, n_all long"


@dataclass(frozen=True)
class TokenWeights:
    """Token weights keyed by zone and feature. Features unseen in training fall back to a conservative prior."""

    learned: Mapping[tuple[str, str], float] = field(default_factory=dict)

    def scores(self, tokens: Sequence[Token]) -> list[float]:
        """Return each token's contribution to a region's score."""
        return [
            (
                0.0
                if token.context.is_furniture
                else token.count * self._weight(zone, token.feature)
            )
            for token, zone in zip(tokens, _assign_zones(tokens), strict=True)
        ]

    def _weight(self, zone: str, feature: str) -> float:
        return self.learned.get((zone, feature)) or _weight(zone, feature, 0, 0)


def fit_token_weights(
    pages: DataFrame, html_column: str = "html", label_column: str | None = None
) -> TokenWeights:
    """Fit token weights from how often each feature occurs in the main text of labelled pages.

    ``label_column`` holds the ground-truth main text; pages whose label is null or not found in the page are skipped.
    If it is omitted, labels are inferred from pages that mark their article with an ``<article>`` element. The feature
    set is fixed, so tasks pre-aggregate and only about a thousand counts are collected to the driver.
    """
    schema = ddl_to_arrow_schema(_COUNTS_SCHEMA)

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_main, n_all = Counter(), Counter()
        for batch in split_batches_by_text_size(batches):
            for html, label in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True
            ):
                for key, n_tokens, is_main in _label_tokens(tokenize(html), label):
                    n_all[key] += n_tokens
                    n_main[key] += n_tokens * is_main
        rows = [
            dict(zip(schema.names, (*key, n_main[key], n), strict=True))
            for key, n in n_all.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)

    label = (
        lit(None).cast("string")
        if label_column is None
        else sanitize_text(label_column)
    )
    labelled = (
        pages
        if label_column is None
        else pages.filter(as_column(label_column).isNotNull())
    )
    counts = labelled.select(
        sanitize_text(html_column).alias("text"), label.alias("label")
    ).mapInArrow(count_features, _COUNTS_SCHEMA)
    totals = (
        counts.groupBy("zone", "feature").agg(F.sum("n_main"), F.sum("n_all")).collect()
    )
    return TokenWeights({(row.zone, row.feature): _weight(*row) for row in totals})


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column containing the words of each page's highest-scoring region.

    HTML entities are decoded, and words and blocks are separated by a single space. Long or malformed pages are parsed
    in full. A null, empty or boilerplate-only page gives an empty string. Ties go to the first region. Rows are
    processed independently, so duplicates are kept and empty input gives empty output. Other columns pass through,
    including nulls; an existing ``text`` column is replaced.
    """

    def extract_batch(column: pa.Array) -> pa.StructArray:
        return to_struct_array(
            {
                "text": pa.array(
                    [extract_page_text(html, weights) for html in column.to_pylist()],
                    pa.string(),
                )
            }
        )

    return with_text_analysis(pages, html_column, extract_batch, "text string")


def extract_page_text(html: str, weights: TokenWeights) -> str:
    """Extract the main text of a single page."""
    tokens = tokenize(html)
    return visible_text(tokens[find_best_region(weights.scores(tokens))])


def find_best_region(scores: Iterable[float]) -> slice:
    """Find the first maximum-sum subarray with Kadane's algorithm. The slice is empty if no score is positive."""
    best_region, best_total = slice(0, 0), 0.0
    start, total = 0, 0.0
    for position, score in enumerate(scores):
        if total <= 0:
            start, total = position, 0.0
        total += score
        if total > best_total:
            best_region = slice(start, position + 1)
            best_total = total
    return best_region


def _weight(zone: str, feature: str, n_main: int, n_all: int) -> float:
    """Return log(p) for a tag or -log(1 - p) for a word, where p is its smoothed probability of being main text."""
    is_tag = feature[0] == "<"
    if zone != _ANYWHERE:
        prior = 0.9 if zone == _INSIDE else 0.1
    elif is_tag:
        prior = 0.9 if feature.strip("</>") in _PROSE_TAGS else 0.1
    else:
        prior = 0.1 if feature.startswith(("a ", "suspect ")) else 0.6
    p_main = min(
        max((n_main + _PRIOR_TOKENS * prior) / (n_all + _PRIOR_TOKENS), _MIN_SHARE),
        1 - _MIN_SHARE,
    )
    return math.log(p_main) if is_tag else -math.log(1 - p_main)


def _assign_zones(tokens: Sequence[Token]) -> list[str]:
    """Assign each token a zone. An article element is the main article only if it has over half of all article words."""
    word_counts = Counter()
    for token in tokens:
        if token.context.article and _is_visible_text(token):
            word_counts[token.context.article] += token.count
    for article, n_words in word_counts.most_common(1):
        if 2 * n_words > word_counts.total():
            positions = [
                i
                for i, token in enumerate(tokens)
                if token.context.article == article and _is_visible_text(token)
            ]
            return [
                _INSIDE if positions[0] <= i <= positions[-1] else _OUTSIDE
                for i in range(len(tokens))
            ]
    return [_ANYWHERE] * len(tokens)


def _label_tokens(
    tokens: Sequence[Token], label: str | None
) -> Iterator[tuple[tuple[str, str], int, bool]]:
    zones = _assign_zones(tokens)
    visible_positions = [
        position for position, token in enumerate(tokens) if _is_visible_text(token)
    ]
    main_positions = (
        [i for i in visible_positions if zones[i] == _INSIDE]
        if label is None
        else _align_label(label, tokens, visible_positions)
    )
    if not main_positions:
        return
    for position, (token, zone) in enumerate(zip(tokens, zones, strict=True)):
        is_main = (
            main_positions[0] <= position <= main_positions[-1]
            and not token.context.is_furniture
        )
        yield (_ANYWHERE, token.feature), token.count, is_main
        if zone != _ANYWHERE and not token.context.is_furniture:
            yield (zone, token.feature), token.count, is_main


def _align_label(
    label: str, tokens: Sequence[Token], visible_positions: Sequence[int]
) -> list[int]:
    """Return the positions of the visible tokens whose concatenated text matches ``label``, ignoring whitespace."""
    token_texts = [
        "".join(tokens[position].text.split()) for position in visible_positions
    ]
    target = "".join(label.split())
    start = "".join(token_texts).find(target)
    ends = accumulate(map(len, token_texts))
    return [
        position
        for position, end in zip(visible_positions, ends, strict=True)
        if 0 <= start < end <= start + len(target)
    ]


def _is_visible_text(token: Token) -> bool:
    return token.count > 0 and not token.is_tag and not token.context.is_furniture
