"""Encode batches of text as token IDs using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import lengths_to_offsets
from tallymill.llm.words import TextBuffer

_MAX_CACHED_BYTES = 32 * 2**20
_WORDS_PER_CALL = 200
# Preprocessing used by end-of-word BPE vocabularies, which makes a word's token IDs independent of its context.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def encoder_for(definition: str) -> TextEncoder:
    """Return the fastest encoder that exactly reproduces the token IDs of the JSON tokenizer ``definition``."""
    config = json.loads(definition)
    encodes_words_independently = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            set(token["content"]).isdisjoint(" \t\n\v\f\r.,")
            for token in config["added_tokens"]
        )
    )
    return (
        WordEncoder(definition)
        if encodes_words_independently
        else TextEncoder(definition)
    )


class TextEncoder:
    """Encoder that tokenizes each text in full, without adding special tokens."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the offsets that delimit each text, including the final end offset."""
        ids = pa.array(map(self._ids, column.to_pylist()), pa.large_list(pa.uint32()))
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class WordEncoder(TextEncoder):
    """Encoder that tokenizes each distinct word once and keeps the results in a bounded cache."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._tokenizer.add_special_tokens(["\n"])
        self._separator = self._tokenizer.token_to_id("\n")
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and offsets. As in the tokenizer, a full stop or comma after a letter starts a new word."""
        texts = TextBuffer.of(column)
        is_visible = texts.is_visible()
        next_bytes = texts.data[1:]
        precedes_punctuation = texts.is_between("a", "z")[:-1] & (
            (next_bytes == ord(".")) | (next_bytes == ord(","))
        )
        words = texts.split(is_visible, cuts=np.flatnonzero(precedes_punctuation) + 1)
        word_array = TextBuffer(
            texts.data[is_visible], lengths_to_offsets(words.ends - words.starts)
        ).column(pa.large_binary())
        word_array = word_array.view(pa.large_string()).dictionary_encode()
        ids = self._look_up(word_array.dictionary).take(word_array.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets]

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes + self._word_ids.nbytes > _MAX_CACHED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(uncached_words)]
        )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        joined_chunks = (
            "\n".join([*chunk, ""])
            for chunk in batched(words.to_pylist(), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, joined_chunks)), np.uint32)
        ends = np.flatnonzero(ids == self._separator) - np.arange(len(words))
        return pa.LargeListArray.from_arrays(
            np.append(0, ends), ids[ids != self._separator]
        )

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )
