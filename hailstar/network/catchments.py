"""Catchment areas: connected components of the graph linking each zone to its main destination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from hailstar.sources import scratch


def main_destinations(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's most frequent destination other than itself; ties go to the lowest id."""
    top_destinations = (
        routes.filter("origin <> destination")
        .groupBy(col("origin").alias("zone_sk"))
        .agg(
            expr("min(struct(-trips, destination)).destination AS main_destination_sk")
        )
    )
    return zones.select("zone_sk").join(top_destinations, "zone_sk", "left")


def _with_terminal_cycle(edges: DataFrame) -> DataFrame:
    """Add ``loop``, the lowest zone id in the cycle that each zone eventually reaches.

    With one outgoing edge per zone, connected zones reach the same cycle. Pointer jumping doubles
    the distance to ``ahead`` on each pass, so a chain of n edges takes about log n passes.
    """
    state = scratch.materialize(
        edges.selectExpr(
            "*",
            "coalesce(main_destination_sk, zone_sk) AS ahead",
            "zone_sk AS lowest",
            "zone_sk AS loop",
        )
    )
    while True:
        jumps = state.selectExpr(
            "zone_sk AS ahead", "ahead AS further", "lowest AS lowest_ahead"
        )
        state, metrics = scratch.materialize_with_metrics(
            state.join(jumps, "ahead").selectExpr(
                *edges.columns,
                "further AS ahead",
                "least(lowest, lowest_ahead) AS lowest",
                "lowest_ahead AS loop",
                "lowest_ahead < lowest OR lowest_ahead <> loop AS changed",
            ),
            changed=count_if("changed"),
        )
        if not metrics["changed"]:
            return state.select(*edges.columns, "loop")


def find_catchments(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's main destination, catchment id (lowest member id) and catchment size."""
    members = _with_terminal_cycle(main_destinations(routes, zones))
    catchments = members.groupBy("loop").agg(
        F.min("zone_sk").alias("catchment_id"), count("*").alias("catchment_zones")
    )
    return members.join(catchments, "loop").drop("loop")
