"""Toxicity scoring and toxic span detection with a linear-chain conditional random field (CRF).

Features are the whole word and its prefixes, so the model generalizes to unseen inflections of a known stem. The
forward-backward algorithm gives each word's marginal probability of being in a toxic span. The squared marginals are
summed and mapped to a score; squaring keeps small probabilities in a long, clean text from adding up to a toxic word.
See :mod:`tallymill.llm.toxicity_training` for training.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.batches import (
    group_into_lists,
    lengths_to_parent_indices,
    to_struct_array,
)
from tallymill.llm.chain_field import forward_backward
from tallymill.llm.documents import with_text_analysis
from tallymill.llm.words import TokenizedTexts, mix64, tokenize_normalized
from tallymill.runtime import files

_SLOT_BITS = 20
N_SLOTS = 2**_SLOT_BITS
_PREFIX_BYTES = (4, 5, 6, 7, 8)
_MIN_MASS = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF with ``weights`` for up to ``N_SLOTS`` hashed features, bias and coupling terms, and logistic calibration.

    Scores range from ``floor`` to ``ceiling``, the toxic label rates of texts without and with toxic words.
    """

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float
    intercept: float = 0.0
    slope: float = 1.0
    floor: float = 0.0
    ceiling: float = 1.0

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each word's marginal probability of being toxic."""
        dense_weights = np.zeros(N_SLOTS, np.float32)
        dense_weights[self.slots] = self.weights
        emissions = (
            dense_weights.take(features).sum(axis=0, dtype=np.float64) + self.bias
        )
        return forward_backward(emissions, self.coupling, offsets).tagged

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file."""
        values = {
            field.name: np.asarray(getattr(self, field.name)).tolist()
            for field in fields(self)
        }
        files.write_text(spark, path, json.dumps(values))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        values = json.loads(files.read_text(spark, path))
        return cls(
            np.array(values.pop("slots"), np.int32),
            np.array(values.pop("weights"), np.float32),
            **values,
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and ``toxic_spans``, the runs of words with a marginal of at least 0.5.

    Span offsets ``start`` and ``end`` (exclusive) are in code points. The score depends only on the full text, so
    identical texts score the same, and duplicate rows are preserved. Null or empty text gets the minimum score and no
    spans, and empty input yields empty output. Other columns pass through unless they share an output column's name.
    """

    def score_batch(column: pa.Array) -> pa.StructArray:
        words = tokenize_normalized(column)
        marginals = model.marginals(word_features(words), words.offsets)
        first_words, last_words = words.runs(marginals >= 0.5)
        text_indices = np.searchsorted(words.offsets, first_words, "right") - 1
        start, end = words.texts.code_points(
            text_indices, np.stack([words.starts[first_words], words.ends[last_words]])
        )
        probs = logistic(
            model.intercept + model.slope * toxic_mass(marginals, words.offsets)
        )
        scores = model.floor + (model.ceiling - model.floor) * probs
        spans = group_into_lists(
            text_indices, len(column), to_struct_array({"start": start, "end": end})
        )
        # Round off floating-point noise that depends on the text's position in its batch.
        return to_struct_array({"toxicity": scores.round(9), "toxic_spans": spans})

    output_schema = "toxicity double, toxic_spans array<struct<start: long, end: long>>"
    return with_text_analysis(docs, text_column, score_batch, output_schema)


def word_features(words: TokenizedTexts) -> np.ndarray:
    """Return the hashed feature indices (slots), with one column per word."""
    prefixes = words.heads()
    values = [words.hashes(), *(prefixes & (2 ** (8 * n) - 1) for n in _PREFIX_BYTES)]
    multipliers = mix64(np.arange(1, len(values) + 1, dtype=np.uint64)) | 1
    return (np.stack(values) * multipliers[:, None] >> (64 - _SLOT_BITS)).view(np.int64)


def toxic_mass(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the log of each text's soft count of toxic words (the sum of squared marginals)."""
    return np.log(
        np.bincount(
            lengths_to_parent_indices(np.diff(offsets)), marginals**2, len(offsets) - 1
        )
        + _MIN_MASS
    )


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
