"""Vectorized tokenization and hashing of text batches, without creating a Python object per token."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import (
    group_into_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    to_struct_array,
)

# An odd multiplier (2^64 over the golden ratio) and its inverse, for polynomial hashes modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)
# Range boundaries of scripts written without spaces, given as the first two bytes of a three-byte UTF-8 sequence.
_UNSPACED_BLOCKS = (0xE0B8, 0xE0BC, 0xE381, 0xEA80)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBuffer:
    """The UTF-8 bytes of a batch of texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of a string column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def column(self, data_type: pa.DataType) -> pa.Array:
        """Convert the buffer to a string or binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(data_type)

    def is_visible(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, and tab through carriage return)."""
        return (self.data != ord(" ")) & ~self.is_between("\t", "\r")

    def is_between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive range of ASCII characters."""
        return (self.data >= ord(first)) & (self.data <= ord(last))

    def split(
        self, in_token: np.ndarray, cuts: np.ndarray | None = None
    ) -> TokenizedTexts:
        """Tokenize into runs of ``in_token`` bytes, splitting between texts and before the byte offsets ``cuts``."""
        starts, lasts = _runs(
            in_token, self.offsets if cuts is None else np.append(self.offsets, cuts)
        )
        return TokenizedTexts(
            self, starts, lasts + 1, np.searchsorted(starts, self.offsets)
        )

    def code_points(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte ``positions`` to code point offsets within the texts at ``text_idx``."""
        continuation_idx = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.offsets[text_idx]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuation_idx, positions)
                - np.searchsorted(continuation_idx, starts)
            )
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """Token byte ranges in ``texts``. Text ``i`` has tokens ``offsets[i]`` to ``offsets[i + 1]`` (exclusive)."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each token."""
        return lengths_to_parent_indices(self.counts())

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each run of tokens selected by ``mask`` within a text."""
        return _runs(mask, self.offsets)

    def column(self) -> pa.Array:
        """Return all tokens as a string column."""
        with_gaps = TextBuffer(
            self.texts.data, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        return (
            with_gaps.column(pa.binary())
            .take(np.arange(1, 2 * len(self.starts), 2))
            .view(pa.string())
        )

    def without(self, is_removed: np.ndarray) -> tuple[pa.Array, pa.ListArray]:
        """Remove the flagged tokens. Return the texts and each removed span's ``start`` and ``end`` in code points.

        Whitespace following a removed run of tokens is also removed.
        """
        texts, (firsts, lasts) = self.texts, self.runs(is_removed)
        text_idx = self.offsets.searchsorted(firsts, "right") - 1
        next_starts = np.append(self.starts, len(texts.data))[lasts + 1]
        span_starts = self.starts[firsts]
        span_ends = np.minimum(next_starts, texts.offsets[text_idx + 1])
        offset_shifts = lengths_to_offsets(span_ends - span_starts)[
            np.searchsorted(span_starts, texts.offsets)
        ]
        remaining = TextBuffer(
            np.delete(texts.data, ranges(span_starts, span_ends - span_starts)),
            texts.offsets - offset_shifts,
        )
        start, end = texts.code_points(text_idx, np.stack([span_starts, span_ends]))
        removed_spans = group_into_lists(
            text_idx,
            len(self.offsets) - 1,
            to_struct_array({"start": start, "end": end}),
        )
        return remaining.column(pa.string()), removed_spans

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each token as a little-endian integer."""
        return self._eight_bytes(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of all bytes of each token."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads()) + lengths.view(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        chunk_idx = ranges(1, n_tail_chunks)
        token_idx = np.repeat(long_idx, n_tail_chunks)
        tail_chunks = self._eight_bytes(
            self.starts[token_idx] + 8 * chunk_idx, self.ends[token_idx]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(mix64(tail_chunks) + chunk_idx.view(np.uint64)),
            lengths_to_offsets(n_tail_chunks)[:-1],
        )
        return mix64(hashes)

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.texts.data, np.zeros(8, np.uint8)])
        sliding_windows = np.ndarray(len(self.texts.data), "<u8", padded, strides=(1,))
        return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


def tokenize_whitespace(column: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing them."""
    texts = TextBuffer.of(column)
    return texts.split(texts.is_visible())


def tokenize_normalized(column: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase tokens without punctuation. Lowercasing preserves code point offsets.

    Outside ASCII, Latin-1 symbols (U+0080 to U+00BF), general punctuation (U+2000 to U+203F) and ideographic
    punctuation (U+3000 to U+303F) are delimiters; every other character is treated as a letter. Thai, Lao, kana and
    ideographs are written without spaces, so tokens are also split between any two such characters.
    """
    texts = TextBuffer.of(pc.utf8_lower(column))
    data = texts.data
    in_token = texts.is_between("a", "z") | texts.is_between("0", "9") | (data >= 0x80)
    symbol_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero((data == 0xE2) | (data == 0xE3))
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    in_token[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    lead_byte_idx = np.flatnonzero(data >= 0xE0)
    prefixes = data[lead_byte_idx].astype(np.int32) << 8 | data[lead_byte_idx + 1]
    unspaced_idx = lead_byte_idx[
        np.searchsorted(_UNSPACED_BLOCKS, prefixes, "right") % 2 == 1
    ]
    return texts.split(in_token, cuts=unspaced_idx[1:][np.diff(unspaced_idx) == 3])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of ``n`` consecutive token hashes, indexed by start position."""
    ngram_count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:ngram_count].copy()
    for shift in range(1, n):
        ngram_hashes *= _HASH_BASE
        ngram_hashes += hashes[shift : shift + ngram_count]
    return mix64(ngram_hashes)


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent hash of each span ``hashes[start:end]``."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(len(prefix_sums), _INVERSE_HASH_BASE, np.uint64)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def _runs(mask: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[cuts] = False
    return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
        mask & ~continues_run[1:]
    )
