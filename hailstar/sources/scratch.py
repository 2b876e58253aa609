"""Materialize intermediate results in the cluster's shared checkpoint directory.

Data written there survives executor loss, so jobs use it to truncate lineage and avoid
recomputation.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from hailstar.sources import files
from hailstar.sources.table import Table

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_WORKSPACE_CONF = "hailstar.workspace"


def _application_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, initializing it on first use."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
        if not shared_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="hailstar-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active workspace or the application's checkpoint directory."""
    parent = spark.sparkContext.getLocalProperty(
        _WORKSPACE_CONF
    ) or _application_folder(spark)
    return files.join(parent, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Store a block's intermediate results in a temporary directory that is deleted on success.

    Results are read lazily from those files, so use or write them within the block.
    """
    sc = spark.sparkContext
    previous_workspace = sc.getLocalProperty(_WORKSPACE_CONF)
    with files.staging_folder(spark, _application_folder(spark)) as folder:
        sc.setLocalProperty(_WORKSPACE_CONF, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_WORKSPACE_CONF, previous_workspace)


def target_or_scratch(spark: SparkSession, target: str | None) -> str:
    """Return a job's output directory: ``target`` if given, otherwise a new scratch path."""
    return target or new_scratch_path(spark, "job")


def write_and_reload(rows: DataFrame, target: str | None, name: str) -> DataFrame:
    """Write ``rows`` as the table ``name`` in the job's output directory and read it back."""
    spark = rows.sparkSession
    return (
        Table(spark, files.join(target_or_scratch(spark, target), name))
        .overwrite(rows)
        .read()
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write and reload ``rows``, so they are computed once and the planner knows their size."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate results it created."""
    path = new_scratch_path(spark, "rows")
    with workspace(spark):
        rows = build_df()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result with its aggregate ``metrics``, keyed by name."""
    materialized_df = materialize(rows)
    # An ``Observation`` would avoid this extra scan, but in Spark 4.1 it leaves the session unable
    # to apply MLlib models.
    return materialized_df, dict(
        zip(metrics, materialized_df.select(*metrics.values()).head())
    )


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, so that every later pass sees the same partitions in the same order."""
    _application_folder(rows.sparkSession)
    return rows.checkpoint()
