"""Standalone grain study queries over a folder of Parquet tables. Side outputs go to the shared scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, sort_array

from tallymill.functions.arrays import argmax, cross_entropy
from tallymill.operators.ranking import top_n_per_group
from tallymill.operators.sampling import split_rows
from tallymill.plans.grains import study
from tallymill.plans.grains.baseline import LinearPixelModel, squared_hinge
from tallymill.plans.grains.study import KEY, SMALL_NETWORK
from tallymill.runtime.scratch import materialize
from tallymill.sources.tables import Results, read_table
from tallymill.vision.explanations import with_masks
from tallymill.vision.losses import build_loss_column
from tallymill.vision.network import Network
from tallymill.vision.scoring import logits, materialize_scores, with_predictions
from tallymill.vision.superpixels import with_segments
from tallymill.vision.tensors import validate_tensors
from tallymill.vision.training import Schedule

_SIDE = SMALL_NETWORK.side
_CLASSES = range(SMALL_NETWORK.n_classes)
_IMAGES_PER_CLASS = 10


def image_classifier_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a network from scratch, save its weights, and return the loss and accuracy per epoch."""
    images = _split_images(spark, sf_dir)
    return study.train_and_save(
        images, KEY, SMALL_NETWORK, Results.in_scratch(spark, "grains")
    ).history


def image_classifier_finetune(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fine-tune and save the pretrained network; return each labelled image's prediction and loss before and after."""
    results = Results.in_scratch(spark, "grains")
    pretrained = _load_network(spark, sf_dir)
    images = _split_images(spark, sf_dir)
    study.train_and_save(images, KEY, pretrained, results)
    networks = {
        "before": pretrained,
        "after": Network.from_table(results.read("weights"), _SIDE),
    }
    metric_cols = []
    for stage in networks:
        metric_cols += [
            argmax(stage).alias(f"prediction_{stage}"),
            cross_entropy(stage, "label").alias(f"loss_{stage}"),
        ]
    scored = images.withColumns(
        {stage: logits(network) for stage, network in networks.items()}
    )
    return materialize_scores(scored, KEY, "label", "subset", *metric_cols)


def image_custom_model_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a linear model with squared hinge loss; return logits, loss and prediction per labelled image."""
    results = Results.in_scratch(spark, "grains")
    images = _split_images(spark, sf_dir)
    initial_model = LinearPixelModel.zeros(_SIDE, len(_CLASSES))
    study.train_and_save(
        images,
        KEY,
        initial_model,
        results,
        Schedule(images_per_step=None, loss=squared_hinge),
    )
    scored = images.withColumn(
        "logits", logits(initial_model.restored(results.read("weights")))
    )
    metric_cols = build_loss_column(squared_hinge).alias("loss"), argmax(
        "logits"
    ).alias("prediction")
    return materialize_scores(scored, KEY, "label", "subset", "logits").select(
        "*", *metric_cols
    )


def image_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each valid image with the pretrained network and return its class probabilities and prediction."""
    predictions = _score_images(_read_valid_images(spark, sf_dir), sf_dir).select(
        KEY, "prediction", "confidence", "probabilities"
    )
    invalid_images = validate_tensors(_read_images(spark, sf_dir), _SIDE).rejected
    results = Results.in_scratch(spark, "grains")
    return results.write_all(predictions=predictions, unusable_images=invalid_images)[
        "predictions"
    ]


def group_by_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the image count per predicted class, with the first ten image ids for inspection."""
    predictions = materialize(
        _score_images(_read_valid_images(spark, sf_dir), sf_dir).select(
            KEY, "prediction"
        )
    )
    first_per_class = top_n_per_group(
        predictions, ["prediction"], [KEY], _IMAGES_PER_CLASS
    )
    first_ids = first_per_class.groupBy("prediction").agg(
        sort_array(collect_list(KEY)).alias("first_ids")
    )
    return (
        predictions.groupBy("prediction")
        .agg(count("*").alias("n_images"))
        .join(first_ids, "prediction")
    )


def image_superpixels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment each valid image into about twenty superpixels."""
    return with_segments(_read_valid_images(spark, sf_dir), _SIDE).select(
        KEY, "n_segments", "segments"
    )


def explain_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-segment LIME weights for the pretrained network's prediction on each valid image."""
    network = _load_network(spark, sf_dir)
    explanations = study.explain(
        with_predictions(_read_valid_images(spark, sf_dir), network), network
    )
    results = Results.in_scratch(spark, "grains")
    return results.write(
        "explanations", explanations.select(KEY, "prediction", "segments", "weights")
    )


def explanation_masks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mask the first ten images of each true class to the five segments that most support their prediction."""
    network = _load_network(spark, sf_dir)
    images = _read_images(spark, sf_dir)
    candidates = validate_tensors(images, _SIDE).accepted.filter(
        col("label").isNotNull()
    )
    selected = study.select_images_per_group(
        candidates, "label", _IMAGES_PER_CLASS, images
    )
    masked = with_masks(study.explain(with_predictions(selected, network), network))
    return masked.select(
        KEY, "label", "prediction", "segments", "weights", "mask", "masked_pixels"
    )


def class_importance_maps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average the explanation masks per pixel over the first 10, 50 and 100 images of each predicted class."""
    results = Results.in_scratch(spark, "grains")
    return study.run_explanation_study(
        _read_images(spark, sf_dir), _load_network(spark, sf_dir), results
    )


def _read_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "grain_images")


def _read_valid_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    return study.filter_valid_images(_read_images(spark, sf_dir), _SIDE)


def _filter_labelled(images: DataFrame) -> DataFrame:
    return images.filter(col("label").isin(*_CLASSES))


def _split_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    return split_rows(
        materialize(_filter_labelled(_read_valid_images(spark, sf_dir))),
        KEY,
        study.SPLIT,
    )


def _load_network(spark: SparkSession, sf_dir: str) -> Network:
    return Network.from_table(read_table(spark, sf_dir, "network_weights"), _SIDE)


def _score_images(images: DataFrame, sf_dir: str) -> DataFrame:
    return with_predictions(images, _load_network(images.sparkSession, sf_dir))
