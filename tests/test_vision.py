"""Tests for image folders, tensors, network gradients and model explanations."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, reverse, sequence, sin, size, transform

from tallymill.cli import main
from tallymill.plans.grains.baseline import LinearPixelModel, squared_hinge
from tallymill.plans.grains.study import (
    SMALL_NETWORK,
    explain,
    run_grain_study,
    filter_valid_images,
)
from tallymill.runtime.arrays import BATCH_BYTES_SETTING
from tallymill.sources import images as image_source
from tallymill.sources.images import ImageFolder, to_rgb
from tallymill.sources.png import decode_png
from tallymill.sources.tables import read_table
from tallymill.vision import training
from tallymill.vision.explanations import with_masks
from tallymill.vision.losses import cross_entropy
from tallymill.vision.network import Architecture, Network
from tallymill.vision.scoring import with_predictions
from tallymill.vision.superpixels import with_segments
from tallymill.vision.tensors import create_tensor_extractor
from tallymill.vision.training import Schedule, train_model
from tests.brute_force import predict_class_probabilities
from tests.pictures import encode_jpeg, encode_png, resize_to_tensor
from tests.support import assert_same_rows


@pytest.fixture
def many_images(spark):
    """Return about 15 MB of constant-valued images in one partition, using Spark's default batch size."""
    spark.conf.unset(BATCH_BYTES_SETTING)
    columns = (
        "id AS image_id",
        "int(id % 5) AS label",
        "array_repeat(float(id % 5 / 5), 1936) AS pixels",
    )
    return spark.range(2000, numPartitions=1).selectExpr(*columns)


def write_files(root, contents):
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def make_random_tensors(architecture):
    rng = np.random.default_rng(0)
    return {
        name: (
            rng.uniform(0.5, 1.5, shape)
            if name.startswith("norm")
            else rng.normal(0, 0.2, shape)
        )
        for name, shape in architecture.shapes.items()
    }


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize(
    ("channels", "depth"), [(1, 1), (1, 2), (1, 4), *product((1, 2, 3, 4), (8, 16))]
)
def test_all_png_formats_decode_to_0_255_range(channels, depth, interlaced):
    for shape, n_filters in product([(1, 1), (11, 1), (1, 13), (19, 10)], (3, 5)):
        samples = np.random.default_rng(depth).integers(
            2**depth, size=(*shape, channels)
        )
        decoded = to_rgb(
            decode_png(encode_png(samples, depth, None, interlaced, n_filters))
        )
        assert np.allclose(
            decoded, samples[:, :, : 3 if channels > 2 else 1] * 255 / (2**depth - 1)
        )
        if channels == 1 and depth <= 8:
            palette = np.random.default_rng(0).integers(
                256, size=(2**depth, 3), dtype=np.uint8
            )
            decoded = decode_png(encode_png(samples, depth, palette, interlaced))
            assert np.array_equal(decoded, palette[samples[:, :, 0]])


def test_reads_jpegs_with_special_characters_in_path(spark, tmp_path, folder_path):
    valid_jpeg = encode_jpeg(spark, np.tile([200, 100, 20], (16, 24, 1)))
    names = ["a/_DSC 10:30.JPG", "a/[é] 1%+1:.jpeg"]
    write_files(
        tmp_path / "camera [1]",
        dict.fromkeys(names, valid_jpeg)
        | {"a/half.jpeg": valid_jpeg[:-20], "a/empty.jpg": b""},
    )
    accepted_df, rejected_df = ImageFolder(spark, f"{folder_path}/camera [1]").read()
    assert_same_rows(
        accepted_df.drop("samples"),
        [(name, "a", 0, 16, 24, 200, 100, 20, 3, 8) for name in names],
        0.1,
    )
    assert sorted(row.file_path for row in rejected_df.collect()) == [
        "a/empty.jpg",
        "a/half.jpeg",
    ]


def test_images_over_max_pixels_are_rejected_with_reason(spark, tmp_path):
    png_files = {
        f"a/{side}.png": encode_png(np.zeros((side, side, 1), int)) for side in (3, 4)
    }
    accepted_df, rejected_df = ImageFolder(
        spark, write_files(tmp_path, png_files), max_pixels=9
    ).read()
    assert accepted_df.count() == 1 and rejected_df.collect() == [
        ("a/4.png", "more than 9 pixels")
    ]


def test_image_folder_reads_valid_images_and_rejects_invalid_files(
    spark, tmp_path, folder_path, monkeypatch
):
    rng = np.random.default_rng(0)
    shapes = {"b/wide 1+1%.png": (9, 40, 3), "b/deep/grey.PNG": (30, 7, 1)}
    shapes |= {"é/alpha.png": (5, 5, 4), "é/dot.png": (1, 1, 2)}
    shapes |= dict.fromkeys(
        ["b/_DSC0001.png", "b/.hidden.png", "_/x.png", "b/scan 10:30.png", "b/16.png"],
        (3, 2, 1),
    )
    images = {
        name: rng.integers(256, size=shape, dtype=np.uint8)
        for name, shape in shapes.items()
    }
    valid_png = encode_png(images["é/alpha.png"])
    # The corrupt files are synthetic.
    invalid_files = {
        "B/notes.txt": b"text",
        "b/half.png": valid_png[:70],
        "b/endless.png": valid_png[:-4],
        "loose.png": valid_png,
    }
    invalid_files["b/hollow.png"] = valid_png[:50] + valid_png[-12:]
    invalid_files["b/empty.png"] = b""
    root = f"{folder_path}/a tree"
    write_files(
        tmp_path / "a tree",
        {name: encode_png(pixels) for name, pixels in images.items()} | invalid_files,
    )
    write_files(
        tmp_path / "a tree",
        {"b/16.png": encode_png(257 * images["b/16.png"].astype(int), depth=16)},
    )
    n_decodes = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        image_source, "decode_png", lambda *args: n_decodes.add(1) or decode_png(*args)
    )

    accepted_df, rejected_df = ImageFolder(spark, root).read()
    assert sorted(row.file_path for row in rejected_df.collect()) == sorted(
        invalid_files
    )
    rgb_images = {
        name: pixels[:, :, [0, 1, 2] if pixels.shape[2] > 2 else [0, 0, 0]]
        for name, pixels in images.items()
    }
    expected = [
        (name, name[0], "B_bé".index(name[0]), *rgb.shape[:2], *rgb.mean(axis=(0, 1)))
        for name, rgb in rgb_images.items()
    ]
    assert_same_rows(accepted_df.drop("channels", "bits", "samples"), expected)
    assert n_decodes.value == len(images | invalid_files) - len(
        ["B/notes.txt", "loose.png", "b/empty.png"]
    )
    tensors_df = (
        ImageFolder(spark, root)
        .read(create_tensor_extractor(12))
        .accepted.select("file_path", "pixels")
    )
    assert_same_rows(
        tensors_df,
        [(name, resize_to_tensor(rgb, 12)) for name, rgb in rgb_images.items()],
        1e-6,
    )


def test_trains_on_image_folder_with_multiple_steps_per_epoch_and_explains_predictions(
    spark, tmp_path, results
):
    rng = np.random.default_rng(0)

    def make_bar_png(is_vertical):
        pixels = rng.integers(60, size=(30, 30, 1), dtype=np.uint8)
        pixels[rng.integers(8, 20) :][:3] = 250
        return encode_png(pixels.transpose(1, 0, 2) if is_vertical else pixels)

    root = write_files(
        tmp_path / "bars",
        {
            f"{('flat', 'upright')[n % 2]}/{n}.png": make_bar_png(n % 2)
            for n in range(61)
        },
    )
    schedule = Schedule(epochs=4, batch_size=8, images_per_step=16)
    rows = run_grain_study(
        ImageFolder(spark, root), results.folder, 39, (3, 4, 5, 6), schedule
    ).collect()
    assert [
        sum(row.subset == name for row in rows)
        for name in ("train", "validation", "test")
    ] == [42, 6, 13]
    accuracies = {
        row.class_name: row.accuracy_percent
        for row in results.read("test_accuracy").collect()
    }
    assert accuracies.keys() == {"flat", "upright", None} and accuracies[None] > 80
    assert Network.from_table(results.read("weights"), 39).architecture == Architecture(
        39, (3, 4, 5, 6), 2
    )

    main(
        [
            "explain",
            *map(results.path, ["tensors", "weights", "maps"]),
            "--side",
            "39",
            "--key",
            "file_path",
        ]
    )
    main(
        [
            "classify",
            root,
            *map(results.path, ["weights", "classified"]),
            "--side",
            "39",
        ]
    )
    classified_df = (
        results.subfolder("classified")
        .read("predictions")
        .select("file_path", "prediction", "differs")
    )
    assert_same_rows(
        classified_df,
        [(row.file_path, row.prediction, row.prediction != row.label) for row in rows],
    )
    assert results.subfolder("maps").read("importance_maps").count() == 3 * 2 * 39 * 39


def test_pooling_drops_last_row_and_column_for_odd_sizes():
    architecture = Architecture(47, (2, 3, 4, 5), 3)
    tensors = make_random_tensors(architecture)
    images = np.random.default_rng(1).uniform(-1, 1, (3, 47, 47))
    exp_logits = np.exp(Network(architecture, tensors)(images))
    assert np.allclose(
        exp_logits / exp_logits.sum(axis=1, keepdims=True),
        predict_class_probabilities(tensors, images),
    )


@pytest.mark.parametrize("loss", [cross_entropy, squared_hinge])
@pytest.mark.parametrize("kind", [Network, LinearPixelModel])
def test_gradients_match_finite_differences(kind, loss):
    rng = np.random.default_rng(1)
    architecture = Architecture(47, (2, 3, 4, 5), 3)
    images = rng.uniform(-1, 1, (6, 47, 47))
    labels = np.arange(6) % 3
    images[:, :12] = -1
    if kind is Network:
        model = Network(architecture, make_random_tensors(architecture))
    else:
        model = LinearPixelModel(
            47, {"weight": rng.normal(0, 0.05, (3, 47, 47)), "bias": rng.normal(size=3)}
        )

    def compute_perturbed_loss(name, perturbation):
        perturbed_model = model.with_tensors(
            model.tensors | {name: model.tensors[name] + perturbation}
        )
        return loss(perturbed_model.differentiate(images)[0], labels)[0].sum()

    logits, backward = model.differentiate(images)
    gradients = backward(loss(logits, labels)[1])
    for name in (
        name for name in model.tensors if not name.endswith(("_mean", "_var"))
    ):
        perturbation = rng.normal(0, 1e-7, model.tensors[name].shape)
        central_diff = (
            compute_perturbed_loss(name, perturbation)
            - compute_perturbed_loss(name, -perturbation)
        ) / 2
        assert gradients[name].ravel() @ perturbation.ravel() == pytest.approx(
            central_diff, rel=1e-4, abs=1e-13
        )


def test_custom_loss_is_used_for_training_and_validation(spark, odd_dir):
    def next_class_squared_error(logits, labels):
        errors = logits - np.eye(5)[labels + 1]
        return (errors**2).sum(axis=1), 2 * errors

    images_df = filter_valid_images(
        read_table(spark, odd_dir, "grain_images"), 44
    ).where("label BETWEEN 0 AND 3")
    schedule = Schedule(epochs=12, loss=next_class_squared_error)
    model, history_df = train_model(
        images_df, images_df, "image_id", SMALL_NETWORK, schedule
    )
    scored_pdf, (first_epoch, *_, last_epoch) = (
        with_predictions(images_df, model).toPandas(),
        history_df.collect(),
    )
    losses, _ = next_class_squared_error(
        np.array(list(scored_pdf.logits)), scored_pdf.label
    )
    assert (
        last_epoch.validation_loss == pytest.approx(losses.mean())
        and last_epoch.train_loss < first_epoch.train_loss / 2
    )
    assert (scored_pdf.prediction == scored_pdf.label + 1).mean() > 0.6


def test_restoring_custom_model_rejects_mismatched_tensor_shapes(spark):
    with pytest.raises(ValueError, match="misshapen"):
        LinearPixelModel.zeros(4, 3).restored(
            LinearPixelModel.zeros(4, 2).to_table(spark)
        )


def test_full_size_network_trains_one_step_and_saves_with_bounded_row_size(
    spark, results
):
    pixels = transform(
        sequence(lit(1), lit(128 * 128)), lambda i: sin(i * col("id")).cast("float")
    )
    images_df = spark.range(1, 3).select(
        "id", col("id").cast("int").alias("label"), pixels.alias("pixels")
    )
    model = train_model(
        images_df, images_df.limit(0), "id", Architecture(), Schedule(epochs=1)
    ).model
    weights_df = results.write("weights", model.to_table(spark))
    loaded_tensors = Network.from_table(weights_df, 128).tensors
    assert (
        loaded_tensors["dense1_weight"].shape == (1024, 36_864)
        and weights_df.agg(F.max(size("weights"))).first()[0] <= 10**6
    )
    assert np.allclose(np.abs(loaded_tensors["dense2_bias"]), Schedule.initial_step)
    assert all(
        np.array_equal(loaded_tensors[name], tensor)
        for name, tensor in model.tensors.items()
    )


def test_training_for_zero_epochs_returns_initial_model(spark, small_dir):
    initial_model = Network.from_table(
        read_table(spark, small_dir, "network_weights"), SMALL_NETWORK.side
    )
    images_df = read_table(spark, small_dir, "grain_images")
    assert (
        train_model(
            images_df, images_df, "image_id", initial_model, Schedule(epochs=0)
        ).model
        is initial_model
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.where("tensor_name != 'norm2_var'"),
        lambda df: df.union(df.where("tensor_name = 'norm2_var'")),
        lambda df: df.withColumn("shape", reverse("shape")),
        lambda df: df.withColumn("weights", F.slice("weights", 2, 10_000)),
    ],
    ids=["missing", "repeated", "transposed", "short"],
)
def test_corrupt_weights_raise_value_error(spark, small_dir, damage):
    with pytest.raises(ValueError):
        Network.from_table(
            damage(read_table(spark, small_dir, "network_weights")), SMALL_NETWORK.side
        )


def test_segment_used_by_custom_model_gets_largest_weight(spark):
    class SinglePixelModel:
        side = 20

        def __call__(self, images):
            return np.column_stack([np.zeros(len(images)), 4 * images[:, 3, 13]])

    pixels = np.random.default_rng(0).uniform(-1, -0.5, 400)
    pixels[3 * 20 + 13] = 1
    images_df = spark.createDataFrame(
        [(1, pixels.tolist())], "image_id bigint, pixels array<float>"
    )
    row = explain(
        with_predictions(images_df, SinglePixelModel()), SinglePixelModel()
    ).first()
    assert row.prediction == 1 and np.flatnonzero(
        np.abs(row.weights) > 0.01
    ).tolist() == [row.segments[3 * 20 + 13]]


def test_masks_select_only_positive_weights_and_break_ties_by_segment(spark):
    weights_by_id = {
        1: [0.2, 0.5, 0.2, 0.2],
        2: [0.0, -1.0, 0.1, -0.0],
        3: [0.0, -1.0, -2.0, -3.0],
    }
    rows = [
        (image_id, [3, 2, 1, 0, 0], weights, [0.5] * 5)
        for image_id, weights in weights_by_id.items()
    ]
    explanations_df = spark.createDataFrame(
        rows, "id int, segments array<int>, weights array<double>, pixels array<float>"
    )
    masks_df = with_masks(explanations_df, n_regions=2).select("id", "mask")
    assert_same_rows(
        masks_df, [(1, [0, 0, 1, 1, 1]), (2, [0, 1, 0, 0, 0]), (3, [0] * 5)]
    )


def test_inference_batch_size_is_bounded(many_images):
    class BatchSizeProbe:
        side = 44

        def __call__(self, images):
            return np.full((len(images), 1), len(images))

    batch_sizes = [
        row.logits[0]
        for row in with_predictions(many_images, BatchSizeProbe())
        .select("logits")
        .collect()
    ]
    assert len(batch_sizes) == 2000 and max(batch_sizes) < 600


def test_segmentation_batch_size_is_bounded(many_images):
    def probe_batch_size(image):
        return np.full(image.shape, image.base.size // image.size - 1)

    batch_sizes = [
        row.n_segments
        for row in with_segments(many_images, 44, probe_batch_size)
        .select("n_segments")
        .collect()
    ]
    assert len(batch_sizes) == 2000 and 1 < max(batch_sizes) < 600


@pytest.mark.parametrize("kind", ["float", "double"])
def test_training_batches_store_exact_pixel_bytes(
    many_images, tmp_path, monkeypatch, kind
):
    images_df = many_images.limit(100).withColumn(
        "pixels", col("pixels").cast(f"array<{kind}>")
    )
    monkeypatch.setattr(
        training, "scratch_folder", lambda spark, purpose: str(tmp_path / purpose)
    )
    train_model(
        images_df,
        images_df.limit(0),
        "image_id",
        LinearPixelModel.zeros(44, 5),
        Schedule(epochs=1),
    )
    batches = images_df.sparkSession.read.parquet(str(tmp_path / "batches")).collect()
    assert sum(len(batch.labels) for batch in batches) == 100
    for batch in batches:
        assert (
            batch.pixels
            == np.float32(np.divide(batch.labels, 5))
            .repeat(1936)
            .astype(kind[0])
            .tobytes()
        )
