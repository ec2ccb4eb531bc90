"""Test the image queries against a layer-by-layer reference network and check their output invariants."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallymill.plans.grains import queries
from tallymill.vision.network import Network
from tallymill.vision.superpixels import Slic
from tests.brute_force import predict_class_probabilities
from tests.support import assert_same_rows


def read_sample_tensors(data_dir):
    rows = pq.read_table(f"{data_dir}/network_weights.parquet").to_pylist()
    return {
        row["tensor_name"]: np.reshape(row["weights"], row["shape"]) for row in rows
    }


def scored_images(data_dir):
    """Return the valid images sorted by ID, with their class probabilities and predictions."""
    images = (
        pd.read_parquet(f"{data_dir}/grain_images.parquet")
        .set_index("image_id")
        .sort_index()
    )
    is_valid = [
        pixels is not None and len(pixels) == 1936 and np.isfinite(pixels).all()
        for pixels in images.pixels
    ]
    images = images[
        np.array(is_valid, bool) & (images.height == 44) & (images.width == 44)
    ]
    probabilities = predict_class_probabilities(
        read_sample_tensors(data_dir), np.reshape(list(images.pixels), (-1, 44, 44))
    )
    return images.assign(
        probabilities=list(probabilities), prediction=probabilities.argmax(axis=1)
    )


def compute_region_means(pixels, segments):
    return (np.bincount(segments, pixels) / np.bincount(segments))[segments]


def count_connected_regions(segments):
    unvisited = set(np.ndindex(segments.shape))
    n_regions = 0
    while unvisited:
        frontier = [unvisited.pop()]
        n_regions = n_regions + 1
        for y, x in frontier:
            for neighbour in ((y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)):
                if neighbour in unvisited and segments[neighbour] == segments[y, x]:
                    unvisited.remove(neighbour)
                    frontier.append(neighbour)
    return n_regions


def build_top_regions_mask(row):
    top_regions = [
        index
        for index in np.argsort(np.negative(row.weights), kind="stable")[:5]
        if row.weights[index] > 0
    ]
    return np.isin(row.segments, top_regions).astype(int)


def test_scores_match_reference_forward_pass(spark, any_dir, side_outputs):
    images = scored_images(any_dir)
    expected = [
        (row.Index, row.prediction, row.probabilities.max(), row.probabilities)
        for row in images.itertuples()
    ]
    assert_same_rows(queries.image_score(spark, any_dir), expected)
    n_images = pq.read_metadata(f"{any_dir}/grain_images.parquet").num_rows
    assert side_outputs[0].read("unusable_images").count() == n_images - len(images)


def test_group_by_prediction_lists_smallest_ids(spark, any_dir):
    groups = scored_images(any_dir).groupby("prediction")
    expected = [
        (prediction, len(group), group.index[:10]) for prediction, group in groups
    ]
    assert_same_rows(queries.group_by_prediction(spark, any_dir), expected)


def test_superpixels_are_connected_bounded_and_reduce_intensity_variance(
    spark, varied_dir
):
    images = scored_images(varied_dir)
    rows = queries.image_superpixels(spark, varied_dir).collect()
    assert sorted(row.image_id for row in rows) == list(images.index)
    baseline_segments = Slic()(np.full((44, 44), -1.0)).ravel()
    segments_by_pixels = {}
    variance_reduction = 0.0
    for row in rows:
        pixels = images.pixels[row.image_id]
        sizes = np.bincount(row.segments)
        assert (
            9 <= row.n_segments == len(sizes) <= 36
            and 0 < sizes.min()
            and sizes.max() <= 1936 / 4
        )
        assert (
            count_connected_regions(np.reshape(row.segments, (44, 44)))
            == row.n_segments
        )
        assert (
            segments_by_pixels.setdefault(pixels.tobytes(), row.segments)
            == row.segments
        )
        variance_reduction += np.var(
            pixels - compute_region_means(pixels, baseline_segments)
        ) - np.var(pixels - compute_region_means(pixels, row.segments))
    assert variance_reduction > 0


def test_segment_weights_approximate_reference_with_more_perturbations(
    spark, varied_dir
):
    images = scored_images(varied_dir)
    rows = sorted(queries.explain_segments(spark, varied_dir).collect())
    assert [row[:2] for row in rows] == list(images.prediction.items())
    for row in rows[-3:]:
        pixels = images.pixels[row.image_id]
        n_segments = len(row.weights)
        masks = np.random.default_rng(0).integers(2, size=(3000, n_segments))
        perturbed = np.where(
            masks[:, row.segments], pixels, compute_region_means(pixels, row.segments)
        ).reshape(-1, 44, 44)
        tensors = read_sample_tensors(varied_dir)
        response = np.vstack(
            [
                predict_class_probabilities(tensors, batch)
                for batch in np.split(perturbed, 60)
            ]
        )[:, row.prediction]
        sqrt_weight = np.exp(-((1 - np.sqrt(masks.mean(axis=1))) ** 2) / 0.25)
        design_matrix = (
            np.column_stack([masks, np.ones(len(masks))]) * sqrt_weight[:, None]
        )
        assert row.weights == pytest.approx(
            np.linalg.lstsq(design_matrix, response * sqrt_weight)[0][:-1], abs=0.06
        )


def test_masks_select_top_five_regions_of_first_images_per_label(spark, any_dir):
    images = scored_images(any_dir)
    rows = sorted(queries.explanation_masks(spark, any_dir).collect())
    first_per_label = images.dropna(subset="label").groupby("label").head(10)
    assert [row[:3] for row in rows] == list(
        first_per_label[["label", "prediction"]].itertuples(name=None)
    )
    for row in rows:
        mask = build_top_regions_mask(row)
        assert row.mask == list(mask) and row.masked_pixels == list(
            images.pixels[row.image_id] * mask
        )


def test_importance_maps_equal_mean_of_saved_explanation_masks(
    spark, any_dir, side_outputs
):
    maps_df = queries.class_importance_maps(spark, any_dir)
    masks = {
        row.image_id: build_top_regions_mask(row)
        for row in side_outputs[0].read("explanations").collect()
    }
    expected = []
    for prediction, group in scored_images(any_dir).groupby("prediction"):
        for max_images in (10, 50, 100):
            ids = group.index[:max_images]
            mean = np.mean([masks[image_id] for image_id in ids], axis=0)
            cells = zip(np.ndindex(44, 44), mean, mean == mean.max(), strict=True)
            expected += [
                (max_images, prediction, *coords, len(ids), score, is_peak)
                for coords, score, is_peak in cells
            ]
    assert_same_rows(maps_df, expected)


def test_training_reduces_loss_and_saves_usable_weights(
    spark, varied_dir, side_outputs
):
    images = scored_images(varied_dir).query("0 <= label <= 4")
    history = sorted(queries.image_classifier_train(spark, varied_dir).collect())
    assert [row[:3] for row in history] == [
        (epoch, 7 * len(images) // 10, len(images) // 10) for epoch in range(1, 16)
    ]
    assert (
        history[-1].train_loss < history[0].train_loss
        and history[-1].train_accuracy >= 60
    )

    saved_network = Network.from_table(side_outputs[0].read("weights"), 44)
    predictions = predict_class_probabilities(
        saved_network.tensors, np.reshape(list(images.pixels), (-1, 44, 44))
    ).argmax(axis=1)
    assert (predictions == images.label).mean() >= 0.6


def test_finetuning_starts_from_pretrained_weights_and_reduces_loss(
    spark, small_dir, side_outputs
):
    rows = (
        queries.image_classifier_finetune(spark, small_dir)
        .toPandas()
        .set_index("image_id")
    )
    images = (
        pd.read_parquet(f"{small_dir}/grain_images.parquet")
        .set_index("image_id")
        .loc[rows.index]
    )
    pretrained_df = spark.read.parquet(f"{small_dir}/network_weights.parquet")
    weights_by_stage = {
        "before": pretrained_df,
        "after": side_outputs[0].read("weights"),
    }
    for stage, weights_df in weights_by_stage.items():
        probabilities = predict_class_probabilities(
            Network.from_table(weights_df, 44).tensors,
            np.reshape(list(images.pixels), (-1, 44, 44)),
        )
        assert np.array_equal(rows[f"prediction_{stage}"], probabilities.argmax(axis=1))
        assert np.allclose(
            rows[f"loss_{stage}"],
            -np.log(probabilities[range(len(rows)), rows.label]),
            atol=1e-5,
        )
    train = rows[rows.subset == "train"]
    assert (
        len(train) == 7 * len(rows) // 10
        and train.loss_after.mean() < train.loss_before.mean()
    )


def test_training_reports_every_epoch_on_degenerate_data(spark, degenerate_dir):
    assert queries.image_classifier_train(spark, degenerate_dir).count() == 15


def test_custom_model_training_matches_reference_rprop(spark, any_dir, side_outputs):
    rows = (
        queries.image_custom_model_train(spark, any_dir)
        .toPandas()
        .set_index("image_id")
        .sort_index()
    )
    images = scored_images(any_dir).query("0 <= label <= 4")
    assert (
        list(rows.index) == list(images.index)
        and (rows.subset == "train").sum() == 7 * len(rows) // 10
    )
    inputs = np.column_stack(
        [np.reshape(list(images.pixels), (-1, 1936)), np.ones(len(images))]
    )
    one_hot = np.eye(5)[rows.label]
    is_training = (rows.subset == "train").to_numpy()

    def compute_hinge_losses(weights):
        logits = inputs @ weights
        return np.maximum(
            1 + logits - (logits * one_hot).sum(axis=1, keepdims=True), 0
        ) * (1 - one_hot)

    weights, prev_gradient, step_sizes, train_losses = (
        np.zeros((1937, 5)),
        0.0,
        0.001,
        [],
    )
    for _ in range(15 * is_training.any()):
        hinge_losses = compute_hinge_losses(weights)
        logit_gradients = 2 * (
            hinge_losses - one_hot * hinge_losses.sum(axis=1, keepdims=True)
        )
        gradient = (
            inputs[is_training].T @ logit_gradients[is_training] / is_training.sum()
        )
        gradient[np.abs(gradient) <= 1e-9] = 0
        step_sizes = step_sizes * np.select(
            [gradient * prev_gradient > 0, gradient * prev_gradient < 0], [1.2, 0.5], 1
        )
        prev_gradient = np.where(gradient * prev_gradient < 0, 0, gradient)
        weights = weights - np.sign(prev_gradient) * step_sizes
        train_losses.append((hinge_losses[is_training] ** 2).sum(axis=1).mean())

    logits = np.reshape(list(rows.logits), (-1, 5))
    assert np.allclose(logits, inputs @ weights, atol=1e-6) and list(
        rows.prediction
    ) == list(logits.argmax(axis=1))
    assert np.allclose(rows.loss, (compute_hinge_losses(weights) ** 2).sum(axis=1))
    history = side_outputs[0].read("history").toPandas().sort_values("epoch")
    assert len(history) == 15 and np.allclose(history.train_loss.dropna(), train_losses)
