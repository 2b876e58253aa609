"""Fingerprints for comparing large groups of rows without shuffling them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from hailstar.functions.quoting import quoted


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``row_count`` and an order-independent ``fingerprint`` of each group.

    The fingerprint holds the sums of two differently seeded 64-bit row hashes, so duplicates affect
    it. Null equals null, NaN equals NaN, and strings are compared exactly.
    """
    # xxhash64 skips nulls, so add a null flag per column to distinguish (null, 1) from (1, null).
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    hash_sums = (
        f"sum(CAST(xxhash64({seed}, {hash_args}) AS DECIMAL(28, 0)))" for seed in (1, 2)
    )
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        expr(f"array({', '.join(hash_sums)}) AS fingerprint"),
    )
