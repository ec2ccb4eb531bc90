"""Persist an index table and its settings to a directory so that downstream jobs can query it."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tallymill.runtime import files
from tallymill.sources.tables import Results

_TABLE, _SETTINGS = "table", "settings.json"


def write_index(index_dir: str, table: DataFrame, **settings: int | str) -> None:
    """Write the index table and its settings. Settings are written last, so a partial write cannot be read."""
    store = Results(table.sparkSession, index_dir)
    store.write(_TABLE, table)
    files.write_text(store.spark, store.path(_SETTINGS), json.dumps(settings))


def read_index(
    spark: SparkSession, index_dir: str
) -> tuple[DataFrame, dict[str, int | str]]:
    """Read the table and settings written by :func:`write_index`."""
    store = Results(spark, index_dir)
    settings = json.loads(files.read_text(spark, store.path(_SETTINGS)))
    return store.read(_TABLE), settings
