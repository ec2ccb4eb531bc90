"""Command-line interface with subcommands for batch jobs, streaming ingestion and individual reports."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.comoments import component_correlations
from tallymill.operators.formulas import FormulaModels
from tallymill.plans.fuel import queries as fuel_queries
from tallymill.plans.fuel.study import run_fuel_study
from tallymill.plans.grains import queries as grain_queries
from tallymill.plans.grains.study import (
    IMAGE_SCHEMA,
    KEY,
    SMALL_NETWORK,
    predict_folder,
    run_explanation_study,
    run_grain_study,
)
from tallymill.plans.music import queries as music_queries
from tallymill.plans.music.refresh import refresh_from_exports, refresh_warehouse
from tallymill.plans.music.schema import CATALOG_SCHEMA, PAGE_SCHEMA, RESPONSE_SCHEMA
from tallymill.plans.sleep import queries as sleep_queries
from tallymill.plans.sleep.chains import run_chains
from tallymill.plans.sleep.study import (
    run_model_selection,
    run_sleep_study,
    save_models,
    score_delivery,
)
from tallymill.plans.vectors import queries as vector_queries
from tallymill.runtime.session import create_cluster_session
from tallymill.sources.images import ImageFolder
from tallymill.sources.tables import Results
from tallymill.streaming.feed import read_parquet_stream
from tallymill.streaming.images import PredictionSink
from tallymill.streaming.music import ArtistCountryFeed, DailyGenreFeed, SongFeed
from tallymill.vision.network import Network
from tallymill.vision.training import Schedule

_REPORTS = {
    name: report
    for module in (
        music_queries,
        fuel_queries,
        sleep_queries,
        grain_queries,
        vector_queries,
    )
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}
_MUSIC_FEEDS = {
    "songs": (SongFeed, PAGE_SCHEMA),
    "daily-genres": (DailyGenreFeed, RESPONSE_SCHEMA),
    "artist-countries": (ArtistCountryFeed, CATALOG_SCHEMA),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    job(SparkSession.getActiveSession() or create_cluster_session(), **options).show(30)


def _grain_study(
    spark: SparkSession,
    image_folder: str,
    results_folder: str,
    side: int,
    widths: Sequence[int],
    epochs: int,
) -> DataFrame:
    """Train a network on an image directory with one subdirectory per class."""
    return run_grain_study(
        ImageFolder(spark, image_folder),
        results_folder,
        side,
        tuple(widths),
        Schedule(epochs),
    )


def _classify_pictures(
    spark: SparkSession, image_folder: str, weights: str, results_folder: str, side: int
) -> DataFrame:
    """Classify a directory of images with a saved network."""
    return predict_folder(
        ImageFolder(spark, image_folder), weights, results_folder, side
    )


def _explain(
    spark: SparkSession,
    images: str,
    weights: str,
    results_folder: str,
    side: int,
    key: str,
) -> DataFrame:
    """Compute pixel attribution maps for a saved network's predictions on a Parquet table of images."""
    network = Network.from_table(spark.read.parquet(weights), side)
    return run_explanation_study(
        spark.read.parquet(images), network, Results(spark, results_folder), key=key
    )


def _follow_music(
    spark: SparkSession, feed: str, arrivals: str, location: str
) -> DataFrame:
    """Incrementally update a table from the Parquet files that have arrived since the last run."""
    sink_cls, schema = _MUSIC_FEEDS[feed]
    return sink_cls(spark, location).catch_up(
        read_parquet_stream(spark, arrivals, schema)
    )


def _follow_images(
    spark: SparkSession, arrivals: str, weights: str, location: str, side: int
) -> DataFrame:
    """Classify the images that have arrived since the last run."""
    network = Network.from_table(spark.read.parquet(weights), side)
    return PredictionSink(spark, location, network).catch_up(
        read_parquet_stream(spark, arrivals, IMAGE_SCHEMA)
    )


def _regress(
    spark: SparkSession, table: str, results_folder: str, formulas: Sequence[str]
) -> DataFrame:
    """Fit regression formulas such as "y ~ a + a:b" to a Parquet table and save coefficients and fit statistics."""
    store = Results(spark, results_folder)
    FormulaModels.fit(spark.read.parquet(table), formulas).save(store)
    return store.read("figures")


def _correlate(
    spark: SparkSession, table: str, column: str, results_folder: str
) -> DataFrame:
    """Compute the correlation matrix of an array column in a Parquet table."""
    correlations_df = component_correlations(spark.read.parquet(table), column)
    return Results(spark, results_folder).write("correlations", correlations_df)


def _apply_chain(
    spark: SparkSession, chain: str, table: str, results_folder: str
) -> DataFrame:
    """Apply a saved PipelineModel to a Parquet table."""
    transformed_df = PipelineModel.load(chain).transform(spark.read.parquet(table))
    return Results(spark, results_folder).write("transformed", transformed_df)


def _report(
    spark: SparkSession, name: str, data_folder: str, results_folder: str
) -> DataFrame:
    """Run a built-in report on a directory of Parquet tables and write the result."""
    return Results(spark, results_folder).write(
        name, _REPORTS[name](spark, data_folder)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    arg_options = {
        "name": {"choices": sorted(_REPORTS)},
        "feed": {"choices": list(_MUSIC_FEEDS)},
        "formulas": {"nargs": "+"},
        "--database": {"default": "music"},
        "--key": {"default": KEY},
        "--side": {"type": int, "default": SMALL_NETWORK.side},
        "--widths": {"type": int, "nargs": 4, "default": SMALL_NETWORK.widths},
        "--epochs": {"type": int, "default": Schedule.epochs},
    }

    def add_command(name: str, job: Callable[..., DataFrame], *arg_names: str) -> None:
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_options.get(arg_name, {}))

    add_command(
        "refresh",
        refresh_warehouse,
        "pages_folder",
        "catalog_folder",
        "responses_folder",
        "location",
        "--database",
    )
    export_args = "pages_folder", "artists_folder", "responses_folder"
    add_command(
        "refresh-from-exports",
        refresh_from_exports,
        *export_args,
        "location",
        "--database",
    )
    add_command("fuel-study", run_fuel_study, "text_folder", "results_folder")
    add_command("sleep-study", run_sleep_study, "csv_folder", "results_folder")
    add_command("sleep-fit", save_models, "records", "model_folder")
    add_command(
        "sleep-score", score_delivery, "model_folder", "csv_folder", "results_folder"
    )
    add_command("sleep-select", run_model_selection, "records", "results_folder")
    add_command("sleep-chains", run_chains, "records", "results_folder")
    add_command("apply-chain", _apply_chain, "chain", "table", "results_folder")
    add_command("regress", _regress, "table", "results_folder", "formulas")
    add_command("correlate", _correlate, "table", "column", "results_folder")
    add_command(
        "classify",
        _classify_pictures,
        "image_folder",
        "weights",
        "results_folder",
        "--side",
    )
    add_command(
        "grain-study",
        _grain_study,
        "image_folder",
        "results_folder",
        "--side",
        "--widths",
        "--epochs",
    )
    add_command(
        "explain", _explain, "images", "weights", "results_folder", "--side", "--key"
    )
    add_command("follow-music", _follow_music, "feed", "arrivals", "location")
    add_command(
        "follow-images", _follow_images, "arrivals", "weights", "location", "--side"
    )
    add_command("report", _report, "name", "data_folder", "results_folder")
    return parser
