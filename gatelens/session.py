"""Spark session setup for the CLI and local development."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def open_session(
    app_name: str = "gatelens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master and resources come from ``spark-submit`` or from ``settings``.

    Results do not depend on session settings, so the library also works with any other session.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return builder.config(map=dict(settings or {})).getOrCreate()


def local_settings(
    cores: int | str = "*", memory: str = "8g", shuffle_partitions: int = 8
) -> dict[str, str]:
    """Return Spark settings tuned for local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.showConsoleProgress": "false",
        # Query planning and code generation dominate the runtime of small jobs.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
