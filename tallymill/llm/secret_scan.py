"""Detect credentials in text using a single automaton for all rules.

The rules are compiled once into a minimal DFA (see :mod:`tallymill.llm.automaton`). A single pass over the bytes finds
the start of every match, at a cost independent of the number of rules. Only the matches themselves are rescanned, to
find their end offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.automaton import (
    SEPARATOR,
    Automaton,
    compile_anchored,
    compile_reverse_search,
)
from tallymill.llm.batches import group_into_lists, to_struct_array
from tallymill.llm.documents import with_text_analysis
from tallymill.llm.words import TextBuffer


@dataclass(frozen=True)
class Rule:
    """A detection rule: a ``lead`` prefix followed by a ``value``, both regular expressions over UTF-8 bytes.

    A rule's matches are leftmost-longest and non-overlapping. A match whose value, after the longest prefix, is shorter
    than ``min_value_bytes`` is discarded but still consumes its input.
    """

    kind: str
    lead: str
    value: str
    min_value_bytes: int = 1

    @property
    def pattern(self) -> str:
        """The regular expression for a full match."""
        return f"(?:{self.lead})(?:{self.value})"


# Assignments to credential-like names, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]+",
        6,
    ),
    Rule("access", "AKIA", "[A-Z0-9]+", 16),
    Rule("hex", "", "[0-9a-f]{24,}"),
)
# The published formats of widely used tokens, keys and authorisation headers.
FORMAT_RULES = (
    Rule(
        "private_key",
        "-----BEGIN ",
        "(RSA |DSA |EC |OPENSSH |ENCRYPTED )?PRIVATE KEY-----",
    ),
    Rule("github_token", "gh[pousr]_|github_pat_", "[A-Za-z0-9_]+", 36),
    Rule("slack_token", "xox[abprs]-", "[A-Za-z0-9_-]+", 20),
    Rule("stripe_key", "[sr]k_live_", "[A-Za-z0-9_]+", 24),
    Rule("google_key", "AIza", "[A-Za-z0-9_-]+", 35),
    Rule("web_token", "eyJ", r"[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("bearer", "Bearer +", "[A-Za-z0-9+/_.=-]+", 20),
    Rule("url_password", "://[A-Za-z0-9_-]+:", r"[^\s:/@]+@", 4),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with each match's ``kind``, ``start`` and ``end``, sorted by start, then rule order.

    Offsets are in code points and end-exclusive. Matches of different rules may overlap. Each row is scanned
    independently and in full, so duplicate rows are preserved and empty input gives empty output. Null or empty text
    gives an empty list. Other columns pass through, including nulls; an existing ``secrets`` column is replaced.
    """
    output_schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_text_analysis(
        docs, text_column, compile_rules(rules).scan, output_schema
    )


def compile_rules(rules: Sequence[Rule]) -> SecretScanner:
    """Compile a rule set into a scanner."""
    start_dfa = compile_reverse_search([rule.pattern for rule in rules])
    if start_dfa.accepts[start_dfa.start]:
        raise ValueError("a rule matches the empty text")
    match_dfas = [compile_anchored(rule.pattern) for rule in rules]
    prefix_dfas = [compile_anchored(rule.lead) for rule in rules]
    return SecretScanner(rules, start_dfa, match_dfas, prefix_dfas)


@dataclass(frozen=True)
class SecretScanner:
    """Compiled rules, serialised with each task. Their size is bounded by the automaton's state limit."""

    rules: Sequence[Rule]
    starts: Automaton
    matches: Sequence[Automaton]
    leads: Sequence[Automaton]

    def scan(self, column: pa.Array) -> pa.StructArray:
        """Return the ``secrets`` found in each text."""
        texts = TextBuffer.of(column)
        delimited = np.insert(texts.data, texts.offsets[1:], SEPARATOR)
        starts, rule_indices, ends = (
            np.array(sorted(self._spans(delimited)), np.int64).reshape(-1, 3).T
        )
        doc_indices = (
            np.searchsorted(texts.offsets + np.arange(len(column) + 1), starts, "right")
            - 1
        )
        start, end = texts.code_points(
            doc_indices, np.stack([starts, ends]) - doc_indices
        )
        kinds = pa.array([rule.kind for rule in self.rules], pa.string()).take(
            rule_indices
        )
        spans = to_struct_array({"kind": kinds, "start": start, "end": end})
        return to_struct_array(
            {"secrets": group_into_lists(doc_indices, len(column), spans)}
        )

    def _spans(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        states = self.starts.states(data[::-1])[::-1]
        candidate_starts = np.flatnonzero((self.starts.accepts != 0).take(states))
        rule_masks = self.starts.accepts[states[candidate_starts]]
        content = data.tobytes()
        for rule_index, rule in enumerate(self.rules):
            starts = candidate_starts[rule_masks >> rule_index & 1 == 1]
            end = 0
            while (next_index := starts.searchsorted(end)) < len(starts):
                start = int(starts[next_index])
                end = self.matches[rule_index].longest_match(content, start)
                if (
                    end
                    - start
                    - self.leads[rule_index].longest_match(content[start:end], 0)
                    >= rule.min_value_bytes
                ):
                    yield start, rule_index, end
