"""Global ranks, row numbers and running maxima without a single-partition window.

Rows are range-partitioned into sorted blocks, and only one aggregate row per block is collected
to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from hailstar.operators.layout import tasks_for
from hailstar.sources import scratch

# Number of low bits that ``monotonically_increasing_id`` uses for the row number in a partition.
_ROW_BITS = 33


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a file count based on input size, not on shuffle partitions."""
    return scratch.materialize(df.coalesce(tasks_for(df)))


def with_sparse_rank(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Materialize ``df`` with a unique, non-consecutive ``rank`` that follows ``order_by``."""
    sorted_df = df.orderBy(*order_by)
    return materialize_compacted(
        sorted_df.withColumn("rank", monotonically_increasing_id())
    )


def with_row_index(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort and materialize ``df``, adding a consecutive zero-based ``index`` and a ``block`` id."""
    ranked = with_sparse_rank(df, order_by).withColumn(
        "block", shiftright("rank", _ROW_BITS)
    )
    index_in_block = col("rank") % (1 << _ROW_BITS)
    return (
        _with_block_prefix_aggregate(ranked, count("*"), add)
        .withColumn("index", col("carry") + index_in_block)
        .drop("rank", "carry")
    )


def with_running_max(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add the running maximum of ``value``, with a lower bound of 0.

    ``df`` must be materialized and indexed by ``with_row_index``.
    """
    window = (
        Window.partitionBy("block")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _with_block_prefix_aggregate(df, F.max(value), max)
        .withColumn(output_col, greatest(F.max(value).over(window), "carry"))
        .drop("carry")
    )


def _with_block_prefix_aggregate(
    df: DataFrame, agg_expr: Column, combine: Callable[[int, int], int]
) -> DataFrame:
    """Add ``carry``: the aggregates of all preceding blocks, reduced with ``combine`` from 0."""
    aggregates = dict(df.groupBy("block").agg(agg_expr).collect())
    block_values = (
        aggregates.get(block) or 0 for block in range(max(aggregates, default=0))
    )
    prefix_csv = ",".join(map(str, accumulate(block_values, combine, initial=0)))
    # Pass one string, which Spark constant-folds into a single array literal regardless of length.
    prefix_array = split(lit(prefix_csv), ",").cast("array<bigint>")
    return df.withColumn("carry", get(prefix_array, col("block").cast("int")))
