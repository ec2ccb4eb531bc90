"""Feature engineering pipeline stages."""

from __future__ import annotations

import json
import math

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasInputCols,
    HasOutputCol,
    HasOutputCols,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit

from tallymill.functions.columns import as_column
from tallymill.operators.cleaning import split_to_columns
from tallymill.operators.encoding import RangeScaler, Vocabulary
from tallymill.runtime import files
from tallymill.sources.tables import Results
from tallymill.stages.base import Stage, param, with_vector

_VOCABULARY_TABLE = "vocabulary"
_RANGES_FILE = "ranges.json"


class ColumnSplitter(Transformer, Stage, HasInputCol, HasOutputCols):
    """Replaces a string such as ``120/80`` with one column per part. All are null if any is missing or malformed."""

    separator = param(
        "separator", "the text between two pieces", TypeConverters.toString
    )
    piecePattern = param(
        "piecePattern",
        "the regular expression that each piece must match",
        TypeConverters.toString,
    )
    pieceType = param(
        "pieceType", "the SQL type of the pieces", TypeConverters.toString
    )
    defaults = {"separator": "/", "piecePattern": "[0-9]+", "pieceType": "int"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_types = dict.fromkeys(self["outputCols"], self["pieceType"])
        return split_to_columns(
            dataset,
            self["inputCol"],
            self["separator"],
            output_types,
            self["piecePattern"],
        )


class _VocabularyModel(Model, Stage, HasInputCols):
    """Base encoder model. The vocabulary stays a table, in memory and when saved, so it can be as large as the data."""

    def __init__(self, vocabulary: Vocabulary | None = None):
        super().__init__()
        self.vocabulary = vocabulary

    @classmethod
    def fitted_by(cls, estimator: Stage, dataset: DataFrame) -> _VocabularyModel:
        """Fit a vocabulary on the estimator's input columns and return a model with the estimator's Params."""
        vocabulary_df = Vocabulary.fit(dataset, estimator["inputCols"]).table
        stored_df = Results.in_scratch(dataset.sparkSession, "stages").write(
            _VOCABULARY_TABLE, vocabulary_df
        )
        return estimator._copyValues(cls(Vocabulary(stored_df)))

    def save_fitted(self, store: Results) -> None:
        store.write(_VOCABULARY_TABLE, self.vocabulary.table)

    def load_fitted(self, store: Results) -> None:
        self.vocabulary = Vocabulary(store.read(_VOCABULARY_TABLE))


class _OrdinalParams(Stage, HasInputCols, HasOutputCols):
    codeMissing = param(
        "codeMissing",
        "whether null and unseen values share a last code",
        TypeConverters.toBoolean,
    )
    defaults = {"codeMissing": False}


class OrdinalEncoder(Estimator, _OrdinalParams):
    """Encodes strings as zero-based codes in code-point order. Null and unseen values map to null or one extra code."""

    def _fit(self, dataset: DataFrame) -> OrdinalEncoderModel:
        return OrdinalEncoderModel.fitted_by(self, dataset)


class OrdinalEncoderModel(_VocabularyModel, _OrdinalParams):
    """A fitted :class:`OrdinalEncoder`. An output column may overwrite its input column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        code_cols = {
            column: f"_code_{index}" for index, column in enumerate(self["inputCols"])
        }
        fallback_codes = (
            self.vocabulary.sizes(list(code_cols))
            if self["codeMissing"]
            else [None] * len(code_cols)
        )
        outputs = zip(
            self["outputCols"],
            map(coalesce, code_cols.values(), map(lit, fallback_codes)),
            strict=True,
        )
        encoded_df = self.vocabulary.encode(dataset, code_cols).withColumns(
            dict(outputs)
        )
        return encoded_df.select(
            *map(as_column, dict.fromkeys([*dataset.columns, *self["outputCols"]]))
        )


class _IndicatorParams(Stage, HasInputCols, HasOutputCol):
    namesCol = param(
        "namesCol",
        "the column for the names of the indicators that are 1",
        TypeConverters.toString,
    )
    levelsCol = param(
        "levelsCol",
        "the column for the place of the 1 within each input",
        TypeConverters.toString,
    )
    defaults = {
        "outputCol": "indicators",
        "namesCol": "hot_names",
        "levelsCol": "levels",
    }


class IndicatorEncoder(Estimator, _IndicatorParams):
    """One-hot encodes string columns into indicators named ``column_value``, using exact string matching.

    Outputs the one-hot vector, the names of the active indicators, and ``levelsCol``, which holds one category index
    per input and is used by the classifiers. Null and unseen values produce zeros, no name and a null index.
    """

    def _fit(self, dataset: DataFrame) -> IndicatorEncoderModel:
        return IndicatorEncoderModel.fitted_by(self, dataset)


class IndicatorEncoderModel(_VocabularyModel, _IndicatorParams):
    """A fitted :class:`IndicatorEncoder`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indexed_df, indicators = self.vocabulary.indicators(dataset, self["inputCols"])
        encoded_df = with_vector(
            indexed_df, self["outputCol"], indicators.values, indicators.size
        )
        array_cols = {
            self["namesCol"]: indicators.hot_names,
            self["levelsCol"]: indicators.levels,
        }
        columns = dict.fromkeys([*dataset.columns, self["outputCol"], *array_cols])
        return encoded_df.withColumns(array_cols).select(*map(as_column, columns))


class _ScalerParams(Stage, HasInputCols, HasOutputCol):
    defaults = {"outputCol": "scaled"}


class UnitScaler(Estimator, _ScalerParams):
    """Min-max scales numeric columns to [0, 1] and assembles them into a vector.

    Values outside the fitted range are not clipped, a zero range is treated as 1, and missing values become NaN.
    """

    def _fit(self, dataset: DataFrame) -> UnitScalerModel:
        return self._copyValues(
            UnitScalerModel(RangeScaler.fit(dataset, self["inputCols"]))
        )


class UnitScalerModel(Model, _ScalerParams):
    """A fitted :class:`UnitScaler`."""

    def __init__(self, scaler: RangeScaler | None = None):
        super().__init__()
        self.scaler = scaler

    def save_fitted(self, store: Results) -> None:
        store.write_text(_RANGES_FILE, json.dumps(self.scaler.ranges))

    def load_fitted(self, store: Results) -> None:
        self.scaler = RangeScaler(
            json.loads(files.read_text(store.spark, store.path(_RANGES_FILE)))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_cols = [
            coalesce(self.scaler.scaled(name), lit(math.nan))
            for name in self["inputCols"]
        ]
        return with_vector(
            dataset, self["outputCol"], array(*scaled_cols), len(scaled_cols)
        )
