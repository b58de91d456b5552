"""SparkSession factory with defaults tuned for the jobs, which also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Enlarge the codegen cache: jobs run dozens of small plans, and streams rerun them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. Omit ``master`` with ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("wattledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()
