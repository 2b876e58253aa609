"""Task sizing and repartitioning helpers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

_INPUT_BYTES_PER_TASK = 32 << 20
_TASKS_PER_PARTITION = 4

# Full trip rows take 15 to 20 times their on-disk size during a sort.
SORTED_BYTES_PER_TASK = 8 << 20

_ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 10_000

# The size Spark reports for an input without statistics.
_UNKNOWN_SIZE = 2**63 - 1


def _input_sizes(rows: DataFrame, max_partition_bytes: int) -> Iterator[int]:
    """Yield the size in bytes of each leaf in the logical plan of ``rows``.

    A micro-batch or checkpoint only has an estimate, in which every join multiplies the sizes of
    its inputs. That estimate is capped at ``max_partition_bytes`` per partition.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        size = int(str(leaf.stats().sizeInBytes()))
        if leaf.nodeName() == "LogicalRDD" and size != _UNKNOWN_SIZE:
            size = min(size, leaf.rdd().getNumPartitions() * max_partition_bytes)
        yield size


def tasks_for(rows: DataFrame, bytes_per_task: int = _INPUT_BYTES_PER_TASK) -> int:
    """Return a task count based on the default parallelism and the input size of ``rows``."""
    spark = rows.sparkSession
    size = sum(_input_sizes(rows, _TASKS_PER_PARTITION * bytes_per_task))
    if size >= _UNKNOWN_SIZE:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, size // bytes_per_task)


def tasks_for_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that lets each task sort its share of ``row_count`` rows in memory."""
    min_tasks = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(min_tasks, row_count // _ROWS_PER_TASK + 1)


def repartition_for_write(rows: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``sort_cols`` into balanced partitions for a partitioned write.

    Rare values share a task and so get one file each. The input partition id breaks ties, so a
    skewed value is spread over many tasks even if its rows are exact duplicates.
    """
    num_tasks = tasks_for(rows, SORTED_BYTES_PER_TASK)
    return (
        rows.withColumn("input_partition", spark_partition_id())
        .repartitionByRange(
            num_tasks, *map(asc_nulls_last, sort_cols), "input_partition"
        )
        .drop("input_partition")
    )
