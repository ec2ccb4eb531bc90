"""Compile regular expressions to minimal byte-level DFAs, stored as transition tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and matches no pattern, so it prevents matches from spanning two texts.
SEPARATOR = 0xFF
MAX_PATTERNS = 63
MAX_STATES = 50_000

_LANE_BYTES = 128
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}


@dataclass(frozen=True)
class Automaton:
    """A DFA. ``transitions[state, byte]`` is the next state; bit i of ``accepts[state]`` marks a match of pattern i."""

    transitions: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int | None

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run speculatively from the start state in one vectorised pass. Lanes with
        the wrong initial state are then recomputed until both runs converge, which is usually within a word.
        """
        lanes = (
            np.pad(data, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        states = np.empty(lanes.shape, np.int32)
        table = self.transitions.ravel()
        current = np.full(lanes.shape[1], self.start, np.int32)
        for step, column in enumerate(lanes):
            current = states[step] = table.take(current << 8 | column)

        pending_lanes = np.arange(1, lanes.shape[1])
        while len(pending_lanes):
            current = states[-1, pending_lanes - 1]
            for step, column in enumerate(lanes):
                current = table.take(current << 8 | column[pending_lanes])
                differs = current != states[step, pending_lanes]
                pending_lanes = pending_lanes[differs]
                current = current[differs]
                states[step, pending_lanes] = current
            pending_lanes = pending_lanes[pending_lanes + 1 < lanes.shape[1]] + 1
        return states.T.ravel()[: len(data)]

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match beginning at ``start``, or ``start`` if there is no match."""
        state, end = self.start, start
        for position in range(start, len(data)):
            state = self.transitions.item(state, data[position])
            if state == self.dead:
                break
            if self.accepts.item(state):
                end = position + 1
        return end


def compile_anchored(pattern: str) -> Automaton:
    """Compile a DFA that accepts when the bytes consumed so far fully match ``pattern``."""
    return _minimise_dfa(
        *_subset_construction(_GlushkovNfa([pattern], backwards=False), restart=False)
    )


def compile_reverse_search(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text in reverse and accepts pattern ``i`` at each byte where a match of it begins."""
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"one automaton takes at most {MAX_PATTERNS} patterns")
    return _minimise_dfa(
        *_subset_construction(_GlushkovNfa(patterns, backwards=True), restart=True)
    )


class _Fragment(NamedTuple):
    """Whether a subexpression matches the empty string, and its first and last positions as bitsets."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _GlushkovNfa:
    """A Glushkov NFA with one state per byte-matching position in the patterns, plus start state 0."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self._backwards = backwards
        self.bytes: list[set[int]] = [set()]
        self.follow = [0]
        self.finals = []
        for pattern in patterns:
            tree = syntax.parse(pattern.encode())
            fragment = self._sequence(tree, tree.state.flags)
            self.follow[0] |= fragment.first
            self.finals.append(fragment.last | fragment.optional)

    def _sequence(self, tree: Sequence[tuple], flags: int) -> _Fragment:
        parts = [self._element(opcode, argument, flags) for opcode, argument in tree]
        return self._chain(reversed(parts) if self._backwards else parts)

    def _chain(self, parts: Iterable[_Fragment]) -> _Fragment:
        result = _Fragment()
        for part in parts:
            self._link(result.last, part.first)
            first = result.first | part.first * result.optional
            result = _Fragment(
                result.optional and part.optional,
                first,
                part.last | result.last * part.optional,
            )
        return result

    def _element(self, opcode: int, argument, flags: int) -> _Fragment:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, tree = argument
            return self._sequence(tree, (flags | add_flags) & ~del_flags)
        if opcode is syntax.BRANCH:
            alternatives = [self._sequence(tree, flags) for tree in argument[1]]
            return _Fragment(
                *(reduce(or_, values) for values in zip(*alternatives, strict=True))
            )
        if opcode is syntax.MAX_REPEAT:
            n_min, n_max, tree = argument
            copies = [
                self._sequence(tree, flags)
                for _ in range(max(n_min, 1) if n_max is syntax.MAXREPEAT else n_max)
            ]
            if n_max is syntax.MAXREPEAT:
                self._link(copies[-1].last, copies[-1].first)
            return self._chain(
                [
                    *copies[:n_min],
                    *(copy._replace(optional=True) for copy in copies[n_min:]),
                ]
            )
        position_bit = 1 << len(self.follow)
        self.bytes.append(_matching_bytes(opcode, argument, flags) - {SEPARATOR})
        self.follow.append(0)
        return _Fragment(False, position_bit, position_bit)

    def _link(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self.follow[position] |= targets


def _matching_bytes(opcode: int, argument, flags: int) -> set[int]:
    all_bytes = set(range(256))
    if opcode is syntax.LITERAL:
        return _matching_bytes(syntax.RANGE, (argument, argument), flags)
    if opcode is syntax.RANGE:
        members = bytes(range(argument[0], argument[1] + 1))
        return set(members + members.swapcase() if flags & re.IGNORECASE else members)
    if opcode is syntax.CATEGORY:
        return set(b"".join(re.findall(_CATEGORIES[argument], bytes(range(256)))))
    if opcode is syntax.NOT_LITERAL:
        return all_bytes - _matching_bytes(syntax.LITERAL, argument, flags)
    if opcode is syntax.ANY:
        return all_bytes if flags & re.DOTALL else all_bytes - {ord("\n")}
    if opcode is syntax.IN:
        is_negated = argument[0][0] is syntax.NEGATE
        members = set().union(
            *(_matching_bytes(*member, flags) for member in argument[is_negated:])
        )
        return all_bytes - members if is_negated else members
    raise ValueError(
        f"anchors, look-around, lazy repeats and back references are not supported, found {opcode}"
    )


def _subset_construction(
    nfa: _GlushkovNfa, restart: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert an NFA to a DFA. Return transitions by byte equivalence class, accept masks, and each byte's class."""
    class_ids: dict[int, int] = {}
    position_masks = (
        sum(1 << i for i, byte_set in enumerate(nfa.bytes) if byte in byte_set)
        for byte in range(256)
    )
    byte_classes = [
        class_ids.setdefault(mask, len(class_ids)) for mask in position_masks
    ]

    subsets, state_ids, table = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(
            or_, (nfa.follow[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [reachable & mask | restart for mask in class_ids]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        table.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES:,} states; use fewer counted repeats"
            )
    accepts = [
        sum(1 << i for i, final in enumerate(nfa.finals) if subset & final)
        for subset in subsets
    ]
    return np.array(table), np.array(accepts, np.int64), np.array(byte_classes)


def _minimise_dfa(
    table: np.ndarray, accepts: np.ndarray, byte_classes: np.ndarray
) -> Automaton:
    """Minimise a DFA with Moore's algorithm: partition states by accept mask, then by transitions until stable."""
    blocks = np.unique(accepts, return_inverse=True)[1]
    n_blocks = 0
    while n_blocks < blocks.max() + 1:
        n_blocks = blocks.max() + 1
        signatures = np.column_stack([blocks, blocks[table]])
        _, rep_states, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    transitions = np.ascontiguousarray(
        blocks[table[rep_states]][:, byte_classes], np.int32
    )
    is_dead = (transitions == np.arange(n_blocks)[:, None]).all(axis=1) & (
        accepts[rep_states] == 0
    )
    return Automaton(
        transitions,
        accepts[rep_states],
        int(blocks[0]),
        int(is_dead.argmax()) if is_dead.any() else None,
    )


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1
