"""Top-N ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], measure: str, n: int
) -> DataFrame:
    """Add a ``rank`` column by descending ``measure`` per group and keep the top ``n`` ranks.

    Tied rows share a rank and are all kept. Spark prunes rows that cannot reach the top ``n``
    before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(measure)))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")
