"""A Spark session tuned for these jobs. The settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation triples plan-building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Whole-stage codegen gives no speedup for the many checks and casts on a trip row, and the
    # JVM takes seconds to compile the generated method. Stages with few columns still use it.
    "spark.sql.codegen.maxFields": "12",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # 1 MB of Parquet holds about 45,000 trips; cleaning them costs far more than opening a file.
    "spark.sql.files.openCostInBytes": "1m",
    # A task usually writes one or two monthly partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("hailstar").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
