"""Terminal pipeline stages that return summary statistics instead of the input rows."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame

from tallymill.operators.correlation import indicator_correlation_table
from tallymill.stages.base import Stage, param


class CorrelationMatrix(Transformer, Stage, HasInputCols):
    """Computes Pearson's ``r`` for each pair of inputs (``column_a``, ``column_b``) over pairwise-complete rows.

    ``categoryCols`` are dummy-encoded as ``column_value`` variables, dropping the first category of each.
    """

    categoryCols = param(
        "categoryCols",
        "text columns to correlate by their levels",
        TypeConverters.toListString,
    )
    defaults = {"categoryCols": []}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return indicator_correlation_table(
            dataset, self["inputCols"], self["categoryCols"]
        )
