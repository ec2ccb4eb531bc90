"""Training and explanation jobs for the grain study, plus the steps they share with the standalone queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, get, lit

from tallymill.operators.metrics import accuracy_by_class
from tallymill.operators.ranking import top_n_per_group
from tallymill.operators.sampling import (
    TEST,
    TRAIN,
    VALIDATION,
    SplitScheme,
    split_rows,
)
from tallymill.runtime.parallel import spread, get_task_slots
from tallymill.runtime.sizes import broadcast_if_small
from tallymill.sources.images import ImageFolder
from tallymill.sources.tables import Results
from tallymill.vision.explanations import LimeExplainer, compute_mean_masks, with_masks
from tallymill.vision.network import Architecture, Network
from tallymill.vision.scoring import ImageModel, with_predictions
from tallymill.vision.superpixels import with_segments
from tallymill.vision.tensors import create_tensor_extractor, validate_tensors
from tallymill.vision.trainable import TrainableModel
from tallymill.vision.training import Schedule, TrainingResult, train_model

KEY = "image_id"
IMAGE_SCHEMA = "image_id bigint, label int, height int, width int, pixels array<float>"

# Architecture for the stored grain tensors. The Architecture defaults describe the full-size network.
SMALL_NETWORK = Architecture(side=44, widths=(4, 8, 16, 32), n_classes=5)
SPLIT = SplitScheme(validation_percent=10, test_percent=20, test_takes_rest=True)
# Number of images per predicted class used for each importance map.
BUDGETS = (10, 50, 100)


def scan_pictures(folder: ImageFolder, results: Results) -> DataFrame:
    """Write and return the labelled images with their mean colours. Unreadable files are recorded separately."""
    images, unreadable = folder.read()
    return results.write_all(pictures=images, unreadable_files=unreadable)["pictures"]


def preprocess_pictures(
    folder: ImageFolder, results: Results, side: int = 128
) -> DataFrame:
    """Write and return the labelled image tensors. Unreadable files are recorded separately."""
    tensors, unreadable = folder.read(create_tensor_extractor(side))
    return results.write_all(tensors=tensors, unreadable_files=unreadable)["tensors"]


def predict_folder(
    folder: ImageFolder,
    weights: str,
    results_folder: str,
    side: int = SMALL_NETWORK.side,
) -> DataFrame:
    """Classify a folder of images with saved ``weights``; ``differs`` flags images that may be mislabelled."""
    results = Results(folder.spark, results_folder)
    network = Network.from_table(folder.spark.read.parquet(weights), side)
    tensors, unreadable = folder.read(create_tensor_extractor(side))
    predictions = with_predictions(tensors, network).select(
        "file_path",
        "class_name",
        "label",
        "prediction",
        _class_name(folder, col("prediction")).alias("predicted_class"),
        "confidence",
        "probabilities",
        (col("prediction") != col("label")).alias("differs"),
    )
    return results.write_all(predictions=predictions, unreadable_files=unreadable)[
        "predictions"
    ]


def run_grain_study(
    folder: ImageFolder,
    results_folder: str,
    side: int = SMALL_NETWORK.side,
    widths: tuple[int, int, int, int] = SMALL_NETWORK.widths,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Train a network on a folder of images, save it and its test accuracy, and return each image's prediction."""
    results = Results(folder.spark, results_folder)
    images = split_rows(preprocess_pictures(folder, results, side), "file_path", SPLIT)
    architecture = Architecture(side, widths, len(folder.class_names))
    network = train_and_save(images, "file_path", architecture, results, schedule).model

    scored = with_predictions(images, network).select(
        "file_path", "label", "subset", "prediction", "confidence"
    )
    predictions = results.write("predictions", scored)
    class_name = _class_name(folder, col("class_label").try_cast("int"))
    accuracies = accuracy_by_class(predictions.filter(col("subset") == TEST))
    results.write("test_accuracy", accuracies.withColumn("class_name", class_name))
    return predictions


def train_and_save(
    images: DataFrame,
    key: str,
    start: Architecture | TrainableModel,
    results: Results,
    schedule: Schedule | None = None,
) -> TrainingResult:
    """Train on pre-split ``images``, from scratch or from a given model, and write the weights and epoch history."""
    train, validation = (
        images.filter(col("subset") == subset) for subset in (TRAIN, VALIDATION)
    )
    training_result = train_model(train, validation, key, start, schedule)
    results.write_all(
        weights=training_result.model.to_table(results.spark),
        history=training_result.history,
    )
    return training_result


def run_explanation_study(
    images: DataFrame,
    model: ImageModel,
    results: Results,
    budgets: Sequence[int] = BUDGETS,
    key: str = KEY,
) -> DataFrame:
    """Explain the first images of each predicted class, ordered by ``key``, and average their masks per ``budget``.

    Writes the explanations and importance maps, and returns the maps. Explanations are reused across budgets.
    """
    predictions = with_predictions(filter_valid_images(images, model.side, key), model)
    selected = select_images_per_group(
        predictions, "prediction", max(budgets), images, key
    )
    masks = with_masks(explain(selected, model, key)).select(
        key, "prediction", "rank", "segments", "weights", "mask"
    )
    per_budget = results.write("explanations", masks).withColumn(
        "budget", explode(lit(list(budgets)))
    )
    within_budget = per_budget.filter(col("rank") <= col("budget"))
    return results.write(
        "importance_maps",
        compute_mean_masks(within_budget, ["budget", "prediction"], model.side),
    )


def filter_valid_images(images: DataFrame, side: int, key: str = KEY) -> DataFrame:
    """Return the valid images from a scan, with enough partitions to use the whole cluster."""
    return validate_tensors(spread(images, key), side).accepted


def select_images_per_group(
    candidates: DataFrame, group_col: str, n: int, images: DataFrame, key: str = KEY
) -> DataFrame:
    """Return the ``n`` candidates with the smallest keys per group, with their ``rank`` and pixels from ``images``.

    Candidates are ranked by key before the join to avoid sorting pixel data.
    """
    selected_keys = broadcast_if_small(
        top_n_per_group(candidates.select(key, group_col), [group_col], [key], n)
    )
    return (
        images.select(key, "pixels")
        .join(selected_keys, key)
        .repartition(get_task_slots(images.sparkSession))
    )


def explain(predictions: DataFrame, model: ImageModel, key: str = KEY) -> DataFrame:
    """Add each image's superpixel ``segments`` and their LIME ``weights`` for its ``prediction``."""
    return LimeExplainer(model).with_weights(
        with_segments(predictions, model.side), key
    )


def _class_name(folder: ImageFolder, label: Column) -> Column:
    return get(lit(folder.class_names).cast("array<string>"), label)
