"""Individual reports on the vectors in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tallymill.sources.tables import read_table
