"""SparkSession factories for the CLI and local development."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_cluster_session(app_name: str = "tallymill") -> SparkSession:
    """Get or create a session whose master, resources and checkpoint directory come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS).getOrCreate()


def create_local_session(
    cores: int | str = "*",
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local-mode session for tests and experiments."""
    local_defaults = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": "8",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tallymill")
    spark = builder.config(
        map={**_SETTINGS, **local_defaults, **(settings or {})}
    ).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
