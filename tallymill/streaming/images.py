"""Streaming image classification."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallymill.plans.grains.study import KEY, filter_valid_images
from tallymill.sources.keyed_table import KeyedTable
from tallymill.streaming.feed import StreamingSink
from tallymill.vision.scoring import ImageModel, with_predictions
from tallymill.vision.tensors import validate_tensors

_COUNT_COLUMNS = ("n_images", "n_labelled", "n_correct")
_TOTALS_SCHEMA = "batch bigint, prediction int, n_images bigint, n_labelled bigint, n_correct bigint, confidence double"
_BATCHES_PER_COMPACTION = 16


@dataclass(frozen=True)
class PredictionSink(StreamingSink):
    """Scores images with ``model``, stores the predictions and maintains running totals per predicted class."""

    model: ImageModel

    @property
    def _tallies(self) -> KeyedTable:
        location = f"{self.location}/tallies"
        key = ["batch", "prediction"]
        return KeyedTable(
            self.spark,
            location,
            _TOTALS_SCHEMA,
            key,
            max_pending=_BATCHES_PER_COMPACTION,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append predictions and rejected images. Totals are keyed by batch ID, so replays are not double-counted."""
        scored_df = with_predictions(
            filter_valid_images(batch_df, self.model.side), self.model
        )
        predictions_df, _ = self._append(
            batch_id,
            predictions=scored_df.select(KEY, "label", "prediction", "confidence"),
            unusable_images=validate_tensors(batch_df, self.model.side).rejected,
        )
        totals_df = predictions_df.groupBy("prediction").agg(
            count("*").alias("n_images"),
            count("label").alias("n_labelled"),
            count_if(col("label") == col("prediction")).alias("n_correct"),
            F.sum("confidence").alias("confidence"),
        )
        self._tallies.upsert(totals_df.withColumn("batch", lit(batch_id)))

    def read(self) -> DataFrame:
        """Return the total counts and mean confidence per ``prediction``."""
        mean_confidence = (F.sum("confidence") / F.sum("n_images")).alias(
            "mean_confidence"
        )
        return (
            self._tallies.read()
            .groupBy("prediction")
            .agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS), mean_confidence)
        )
