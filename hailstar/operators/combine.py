"""Union, aggregation and join helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, BinaryType, StringType

from hailstar.functions.quoting import quoted
from hailstar.sources import scratch

BROADCAST_LIMIT_BYTES = 256 << 20
_BYTES_PER_VALUE = 24


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def sum_by_keys(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that sums each non-key column by ``keys``, preserving its type."""

    def merge(df: DataFrame) -> DataFrame:
        sums = (
            expr(f"CAST(sum({name}) AS {dtype}) AS {name}")
            for name, dtype in df.dtypes
            if name not in keys
        )
        return df.groupBy(*keys).agg(*sums)

    return merge


def as_lookup(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Materialize the small side of a join, and broadcast it if it fits in ``limit_bytes``.

    The planner can't tell that an aggregate of all trips is small, and would shuffle the trips
    to join it. Above the limit this falls back to a shuffle join, with AQE splitting skewed keys.
    """
    if not all(isinstance(field.dataType, AtomicType) for field in rows.schema):
        raise TypeError("The size of nested columns can't be measured")
    lengths = [
        f"coalesce(octet_length({quoted(field.name)}), 0)"
        for field in rows.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    row_bytes = " + ".join([f"{_BYTES_PER_VALUE * len(rows.columns)}L", *lengths])
    lookup, metrics = scratch.materialize_with_metrics(
        rows, size=expr(f"sum({row_bytes})")
    )
    return broadcast(lookup) if (metrics["size"] or 0) <= limit_bytes else lookup
