"""Train the toxicity model on a bounded sample of labelled texts.

The CRF needs word-level labels, which :func:`infer_spans` derives when only document labels are available. The sample
stays distributed: each pass aggregates counts or gradients, and only model-sized arrays are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, size, when

from tallymill.functions.columns import as_column
from tallymill.functions.randomness import DEFAULT_SEED, seeded_hash
from tallymill.llm.batches import (
    split_batches_by_text_size,
    group_into_lists,
    lengths_to_parent_indices,
    packed,
    ranges,
    to_struct_array,
    unpacked,
)
from tallymill.llm.chain_field import forward_backward, minimise
from tallymill.llm.documents import sanitize_text, with_text_analysis
from tallymill.llm.toxicity import (
    N_SLOTS,
    ToxicityModel,
    logistic,
    toxic_mass,
    word_features,
)
from tallymill.llm.words import tokenize_normalized
from tallymill.runtime.arrays import ArraySumAggregator
from tallymill.runtime.parallel import get_task_slots
from tallymill.runtime.scratch import materialize

# To tag a word, a feature needs several toxic texts, near-best precision and a share of its text's maximum strength.
_MIN_TOXIC_TEXTS = 2
_SHARE_OF_BEST_PRECISION = 0.9
_MIN_SHARE_OF_BEST = 0.35
# Pseudocount of clean texts added when selecting the most precise feature, so that rare ones do not win by chance.
_PRECISION_SMOOTHING = 10
# Features seen only in clean words need at least this many occurrences to get a weight.
_MIN_OCCURRENCES = 10
_MAX_NEWTON_STEPS = 100


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> DataFrame:
    """Sample up to ``max_documents`` labelled IDs by hash and return their distinct ``text`` and ``is_toxic`` rows.

    Labels with a null ID or value are ignored. Conflicting labels for an ID or a text resolve to toxic.
    If an ID has several texts, only the one that sorts last is kept, so the limit holds even with duplicate IDs.
    """
    doc_id = as_column(id_column).alias("id")
    valid_labels = labels.select(
        doc_id, as_column(label_column).cast("boolean").alias("is_toxic")
    ).dropna()
    sampled_labels = valid_labels.groupBy("id").agg(F.max("is_toxic").alias("is_toxic"))
    sampled_labels = sampled_labels.orderBy(
        seeded_hash(DEFAULT_SEED, "examples", "id")
    ).limit(max_documents)
    texts = docs.select(doc_id, as_column(text_column).alias("text")).join(
        broadcast(sampled_labels), "id"
    )
    text_per_id = texts.groupBy("id", "is_toxic").agg(
        F.max(sanitize_text("text")).alias("text")
    )
    examples = text_per_id.groupBy("text").agg(F.max("is_toxic").alias("is_toxic"))
    return materialize(examples.repartition(get_task_slots(docs.sparkSession)))


def infer_spans(examples: DataFrame) -> DataFrame:
    """Add inferred toxic word ``spans`` to a materialized sample of ``text`` and ``is_toxic`` rows.

    Spans cover the words whose features best discriminate toxic texts. To tolerate label noise, features are judged
    relative to the most precise one, and a text with one of the strongest features gets spans regardless of its label.
    """

    def count_features(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for chunk in split_batches_by_text_size([batch]):
            words = tokenize_normalized(chunk["text"])
            pairs, pair_counts = np.unique(
                word_features(words) + N_SLOTS * words.owners(), return_counts=True
            )
            slots = pairs % N_SLOTS
            in_toxic_text = chunk["is_toxic"].to_numpy(zero_copy_only=False)[
                pairs // N_SLOTS
            ]
            for key, weights in enumerate(
                (
                    ~in_toxic_text,
                    in_toxic_text,
                    in_toxic_text * np.log2(1 + pair_counts),
                )
            ):
                yield key, np.bincount(slots, weights, N_SLOTS).astype(np.float64)

    totals = ArraySumAggregator(examples).run(count_features, 3 * N_SLOTS)
    n_clean, n_toxic, toxic_log_counts = (
        totals.get(key, np.zeros(N_SLOTS)) for key in range(3)
    )
    feature_strengths = (
        toxic_log_counts * _is_toxic_feature(n_toxic, n_toxic + n_clean)
    ).astype(np.float32)

    def tag_spans(column: pa.Array) -> pa.StructArray:
        words = tokenize_normalized(column)
        text_indices = words.owners()
        word_strengths = feature_strengths[word_features(words)].max(axis=0)
        max_strengths = np.zeros(len(column))
        np.maximum.at(
            max_strengths,
            text_indices[word_strengths > 0],
            word_strengths[word_strengths > 0],
        )
        toxic_indices = np.flatnonzero(
            word_strengths > _MIN_SHARE_OF_BEST * max_strengths[text_indices]
        )
        start, end = words.texts.code_points(
            text_indices[toxic_indices],
            np.stack([words.starts[toxic_indices], words.ends[toxic_indices]]),
        )
        spans = group_into_lists(
            text_indices[toxic_indices],
            len(column),
            to_struct_array({"start": start, "end": end}),
        )
        return to_struct_array(
            {
                "spans": spans,
                "is_blatant": max_strengths
                > _MIN_SHARE_OF_BEST * feature_strengths.max(),
            }
        )

    tagged = with_text_analysis(
        examples,
        "text",
        tag_spans,
        "spans array<struct<start:long, end:long>>, is_blatant boolean",
    )
    spans = when(col("is_toxic") | col("is_blatant"), col("spans")).otherwise(array())
    return materialize(tagged.select("text", "is_toxic", spans.alias("spans")))


def fit_toxicity_model(
    examples: DataFrame, penalty: float = 0.3, max_passes: int = 20
) -> ToxicityModel:
    """Fit the model to a bounded sample of ``text`` and toxic ``spans`` by maximum likelihood with an L2 ``penalty``.

    Span offsets are in code points, and any word overlapping a span is toxic. Null text or spans are treated as empty.
    With no toxic words, the model predicts everything as clean. Scores are calibrated against ``is_toxic`` if present,
    or else against whether a text has spans. Toxic texts without spans have unknown tags and only affect calibration.
    """
    spans = coalesce("spans", array())
    is_toxic = (
        col("is_toxic").eqNullSafe(True)
        if "is_toxic" in examples.columns
        else size(spans) > 0
    )
    labelled = examples.select(
        sanitize_text("text").alias("text"),
        spans.alias("spans"),
        is_toxic.alias("is_toxic"),
    )
    has_tags = ~col("is_toxic") | (size("spans") > 0)
    # Materialize both, since two Python steps in one task would double the Python workers per executor.
    tagged_blocks, untagged_blocks = (
        materialize(labelled.filter(condition).mapInArrow(_encode, "arrays binary"))
        for condition in (has_tags, ~has_tags)
    )
    aggregator = ArraySumAggregator(tagged_blocks)

    def count_features(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for block in _deserialize_blocks(batch):
            yield from enumerate(
                block.by_slot(weights)
                for weights in (np.ones(len(block.tags)), block.tags)
            )
            yield 2, np.array([len(block.tags), block.tags.sum()])

    totals = {
        0: np.zeros(N_SLOTS),
        1: np.zeros(N_SLOTS),
        2: np.zeros(2),
    } | aggregator.run(count_features, 2 * N_SLOTS + 2)
    n_seen, n_tagged, (n_words, n_toxic) = totals[0], totals[1], totals[2]
    slots = np.flatnonzero((n_tagged > 0) | (n_seen >= _MIN_OCCURRENCES)).astype(
        np.int32
    )
    base_rate = (n_toxic + 0.001) / (n_words + 10)

    # Precondition the optimizer using the expected curvature of each parameter: the weights, bias and coupling.
    scale = (
        np.append(
            n_tagged[slots] + base_rate * n_seen[slots], [n_toxic, base_rate * n_toxic]
        )
        + 1
    ) ** -0.5
    initial_params = np.append(
        np.zeros(len(slots)), [np.log(base_rate / (1 - base_rate)), 0.0]
    )

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        delta = point * scale
        params = initial_params + delta
        loss_and_grad = aggregator.run(
            lambda batch: (
                (0, block.loss(slots, params)) for block in _deserialize_blocks(batch)
            ),
            len(params) + 1,
        )
        return (
            loss_and_grad[0][0] + penalty * (delta @ delta) / 2,
            (loss_and_grad[0][1:] + penalty * delta) * scale,
        )

    params = (
        initial_params
        + scale * minimise(objective, np.zeros(len(initial_params)), max_passes)
        if n_toxic
        else initial_params
    )
    model = ToxicityModel(slots, params[:-2].astype(np.float32), *params[-2:].tolist())
    return (
        _calibrate_model(model, tagged_blocks.union(untagged_blocks))
        if n_toxic
        else model
    )


def _is_toxic_feature(n_toxic: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
    best_feature = (n_toxic / (n_texts + _PRECISION_SMOOTHING)).argmax()
    precision = n_toxic[best_feature] / max(n_texts[best_feature], 1)
    error_margin = np.minimum(
        2 * np.sqrt(n_texts * precision * (1 - precision)), precision * n_texts / 5
    )
    return n_toxic >= np.maximum(
        _SHARE_OF_BEST_PRECISION * precision * n_texts - error_margin, _MIN_TOXIC_TEXTS
    )


class _FeatureBlock(NamedTuple):
    """An encoded text batch: ``features`` per distinct word, ``words`` indexing into them, and per-word ``tags``."""

    features: np.ndarray
    words: np.ndarray
    tags: np.ndarray
    offsets: np.ndarray
    is_toxic: np.ndarray

    def by_slot(self, weights: np.ndarray) -> np.ndarray:
        word_totals = np.bincount(self.words, weights, self.features.shape[1])
        return np.bincount(
            self.features.ravel(), np.tile(word_totals, len(self.features)), N_SLOTS
        ).astype(np.float64)

    def loss(self, slots: np.ndarray, params: np.ndarray) -> np.ndarray:
        """Return the negative log likelihood followed by its gradient in a single array."""
        dense_weights = np.zeros(N_SLOTS)
        dense_weights[slots], (bias, coupling) = params[:-2], params[-2:]
        emissions = dense_weights[self.features].sum(axis=0)[self.words] + bias
        posterior = forward_backward(emissions, coupling, self.offsets)
        follows_tag = np.append(False, self.tags)
        follows_tag[self.offsets] = False
        n_pairs = (self.tags & follows_tag[:-1]).sum()
        residuals = posterior.tagged - self.tags
        nll = posterior.log_partition - emissions[self.tags].sum() - coupling * n_pairs
        return np.concatenate(
            [
                [nll],
                self.by_slot(residuals)[slots],
                [residuals.sum(), posterior.paired.sum() - n_pairs],
            ]
        )


def _encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        words = tokenize_normalized(batch["text"])
        spans = batch["spans"].flatten()
        text_indices = words.owners()
        starts, ends = (text_indices << 32) + words.texts.code_points(
            text_indices, np.stack([words.starts, words.ends])
        )
        base_offsets = (
            lengths_to_parent_indices(batch["spans"].value_lengths().to_numpy()) << 32
        )
        start_indices = np.searchsorted(
            ends, base_offsets + spans.field("start").to_numpy(), "right"
        )
        stop_indices = np.searchsorted(
            starts, base_offsets + spans.field("end").to_numpy()
        )
        tags = np.zeros(len(text_indices), bool)
        tags[ranges(start_indices, np.maximum(stop_indices - start_indices, 0))] = True
        _, unique_indices, word_codes = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        features = word_features(words)[:, unique_indices]
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
        block = _FeatureBlock(
            features.astype(np.int32),
            word_codes.astype(np.int32),
            tags,
            words.offsets,
            is_toxic,
        )
        yield pa.record_batch({"arrays": [packed(block)]})


def _deserialize_blocks(batch: pa.RecordBatch) -> Iterator[_FeatureBlock]:
    return (_FeatureBlock(*unpacked(value.as_py())) for value in batch["arrays"])


def _calibrate_model(model: ToxicityModel, blocks: DataFrame) -> ToxicityModel:
    """Fit the logistic mapping from toxic mass to score, with a unit ridge penalty towards the initial coefficients.

    Whether a text contains toxic words is a latent variable, and its label may disagree. The label noise rates
    determine the floor and ceiling, which are updated alternately with the logistic coefficients.
    """

    def compute_masses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block for batch in batches for block in _deserialize_blocks(batch)
        ):
            mass = toxic_mass(
                model.marginals(block.features[:, block.words], block.offsets),
                block.offsets,
            )
            yield pa.record_batch({"mass": mass.round(2), "is_toxic": block.is_toxic})

    counts = (
        blocks.mapInArrow(compute_masses, "mass double, is_toxic boolean")
        .groupBy("mass", "is_toxic")
        .count()
        .collect()
    )
    mass, is_toxic, n_texts = np.array(sorted(counts), np.float64).reshape(-1, 3).T
    design = np.stack([np.ones(len(mass)), mass])
    prior = np.array([model.intercept, model.slope])
    coefs, floor, ceiling = np.zeros(2), 0.1, 0.9
    for _ in range(_MAX_NEWTON_STEPS):
        probs = logistic(coefs @ design)
        joint = np.array([1 - probs, probs]) * np.where(
            is_toxic, [[floor], [ceiling]], [[1 - floor], [1 - ceiling]]
        )
        expected_counts = n_texts * joint / joint.sum(axis=0)
        floor, ceiling = (expected_counts @ is_toxic + [0.001, 0.999]) / (
            expected_counts.sum(axis=1) + 1
        )
        gradient = design @ (n_texts * probs - expected_counts[1]) + coefs - prior
        coefs -= (
            np.linalg.solve(
                (design * n_texts * probs * (1 - probs)) @ design.T + np.eye(2),
                gradient,
            )
            / 2
        )
    return replace(
        model,
        intercept=float(coefs[0]),
        slope=float(coefs[1]),
        floor=float(floor),
        ceiling=float(ceiling),
    )
