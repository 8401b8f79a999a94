"""SparkSession builder with the default configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect performance only, not results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small writes to many partition directories are bound by file creation, so keep parallelism high.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Avoid launching a Spark job just to list a few dozen partition directories.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Repeated runs and micro-batches reuse their compiled code only if it stays cached and
    # their sessions share a class loader.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tierline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with ``DEFAULT_SETTINGS``, overridden by ``settings``.

    All other configuration, including the master if not specified, is left to spark-submit.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
