"""SparkSession setup for local mode. On a cluster, pass in your existing session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with the Spark UI disabled. `settings` override the defaults."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        # Local files are cheap to open, so small inputs can be split across all cores.
        "spark.sql.files.openCostInBytes": "1m",
        # Jobs share most of their generated code, and build large expressions from Python.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tellerlake")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()
