"""Base class and helpers for pipeline stages: keyword params and persistence of params and fitted state."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any, ClassVar, Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame

from tallymill.sources.tables import Results


def param(name: str, doc: str, converter: Callable[[Any], Any]) -> Param:
    """Declare a class-level ``Param`` that also accepts None."""
    return Param(
        Params._dummy(),
        name,
        doc,
        lambda value: None if value is None else converter(value),
    )


class Stage(Params, MLReadable, MLWritable):
    """Base class for all stages. ``stage["name"]`` returns the value of a parameter."""

    defaults: ClassVar[Mapping[str, Any]] = {}

    def __init__(self, **values: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self.setParams(**values)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    def setParams(self, **values: Any) -> Self:
        """Set parameters by name."""
        return self._set(**values)

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)

    def save_fitted(self, store: Results) -> None:
        """Save the fitted state. This is a no-op for stages that are fully defined by their parameters."""

    def load_fitted(self, store: Results) -> None:
        """Restore the fitted state written by :meth:`save_fitted`."""


def with_vector(df: DataFrame, name: str, values: Column, size: int) -> DataFrame:
    """Add an array as a vector column with the size metadata that Spark's built-in stages expect."""
    return df.withColumn(name, array_to_vector(values)).withMetadata(
        name, {"ml_attr": {"num_attrs": size}}
    )


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_fitted(Results(self.sparkSession, path))


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> Stage:
        stage = super().load(path)
        stage.load_fitted(Results(self.sparkSession, path))
        return stage
