"""Joins and window aggregations that handle data skew.

A key is hot if its row count exceeds the average per task. There are fewer hot keys than shuffle
partitions, which bounds the amount of data collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

_MIN_ROWS_PER_SALT = 100


def _target_rows_per_task(df: DataFrame, total_rows: Column) -> float:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        (df.select(total_rows).head()[0] or 0) / num_partitions, _MIN_ROWS_PER_SALT
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the distinct rows of a materialized table, with ``aggregates`` over all rows per key.

    Hot keys are pre-aggregated and broadcast, and their rows are salted with a hash of
    ``spread_by``. Other keys use a window aggregation.
    """
    agg_struct = struct(
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    hot_key_aggs = (
        df.groupBy(*keys)
        .agg(count("*").alias("size"), agg_struct.alias("hot"))
        .filter(col("size") > _target_rows_per_task(df, count("*")))
        .drop("size")
    )
    is_hot = col("hot").isNotNull()
    salted_window = Window.partitionBy(*keys, "salt")
    agg_columns = {
        name: when(is_hot, col("hot")[name]).otherwise(agg_expr.over(salted_window))
        for name, agg_expr in aggregates.items()
    }
    return (
        df.join(broadcast(hot_key_aggs), list(keys), "left")
        .withColumn("salt", when(is_hot, F.hash(*spread_by)))
        .withColumns(agg_columns)
        .drop("hot")
        .distinct()
        .drop("salt")
    )


def join_salted(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    count_col: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner join ``df`` with ``groups``, a materialized table with one row per join key.

    ``count_col`` names the column of ``groups`` that holds each key's row count in ``df``. Hot keys
    are salted with a hash of ``spread_by``, and their group rows are replicated for every salt.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    num_salts = lit(1)
    target_rows = _target_rows_per_task(groups, F.sum(count_col))
    hot_keys = groups.filter(col(count_col) > target_rows).selectExpr(
        f"ceil(log2({count_col} / {target_rows}))", key_hash
    )
    for exponent, key_rows in groupby(sorted(hot_keys.collect()), itemgetter(0)):
        hashes = ", ".join(f"{hash_value}L" for _, hash_value in key_rows)
        num_salts = when(expr(f"{key_hash} IN ({hashes})"), 2**exponent).otherwise(
            num_salts
        )
    salted_df = df.withColumn("salt", pmod(F.hash(*spread_by), num_salts))
    replicated_groups = groups.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_groups, [*keys, "salt"]).drop("salt")
