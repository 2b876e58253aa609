"""The edges of the zone network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from hailstar.gold.star import filter_known_zones


def route_counts(fact: DataFrame) -> DataFrame:
    """Count ``trips`` per known ``origin`` and ``destination`` zone, including same-zone trips."""
    return (
        filter_known_zones(fact)
        .groupBy(
            col("pu_zone_sk").alias("origin"), col("do_zone_sk").alias("destination")
        )
        .agg(count("*").alias("trips"))
    )
