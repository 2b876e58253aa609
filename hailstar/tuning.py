"""Temporary Spark config overrides for tuning a job on any session. None of them affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"

# Roughly 1-2 million trips, which take about 10x their on-disk size in memory.
_READ_PARTITION_BYTES = 32 << 20
_OPEN_FILES_PER_TASK = 16


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Apply ``settings`` to actions and streams started in the block, then restore the config."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if original_conf[key] != str(settings[key])]
    try:
        for key in changed_keys:
            spark.conf.set(key, str(settings[key]))
        yield
    finally:
        for key in changed_keys:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Skip whole-stage codegen for methods over 8,000 bytes, which the JVM won't JIT-compile.

    Cleaning all trip columns generates a method above this limit.
    """
    return configured(spark, {"spark.sql.codegen.hugeMethodLimit": 8000})


def small_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the input partition size, and size row groups so later reads can be split as finely."""
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    max_bytes = min(
        to_bytes(spark.conf.get(_MAX_PARTITION_BYTES_CONF)), _READ_PARTITION_BYTES
    )
    return configured(
        spark,
        {
            _MAX_PARTITION_BYTES_CONF: max_bytes,
            "parquet.block.size": _READ_PARTITION_BYTES,
        },
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Use concurrent output writers to avoid Spark's sort before a partitioned write.

    A task that exceeds the writer limit falls back to sorting its remaining rows. Don't use this
    for tables that must preserve a sort order.
    """
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_FILES_PER_TASK}
    with small_reads(spark), configured(spark, writer_conf):
        yield


def use_zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Compress Parquet files with Zstandard, unless a codec is already set on the session."""
    key = "spark.sql.parquet.compression.codec"
    return configured(spark, {key: spark.conf.get(key, None) or "zstd"})


def fixed_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Shuffle into exactly ``num_partitions`` partitions.

    AQE coalesces partitions by compressed size, which can put many millions of narrow rows in a
    single task.
    """
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    return configured(
        spark, {**no_coalesce_conf, "spark.sql.shuffle.partitions": num_partitions}
    )
