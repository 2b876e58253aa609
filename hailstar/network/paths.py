"""All-pairs shortest paths between zones over observed routes, weighted by travel time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from hailstar.gold.star import filter_known_zones
from hailstar.operators.combine import as_lookup
from hailstar.operators.layout import tasks_for
from hailstar.operators.quantiles import exact_quantiles
from hailstar.reports.travel import filter_positive_duration
from hailstar.sources import scratch

_ITERATIONS_PER_PASS = 5

# Path cost is packed into one integer: half-seconds * radix + leg count. Minimizing it selects the
# fastest path and breaks ties by fewest legs, without rounding errors.
_LEG_COUNT_RADIX = 1 << 20


def median_leg_durations(fact: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the median ``seconds`` of each inter-zone route with at least ``min_trips`` trips."""
    trips = filter_positive_duration(filter_known_zones(fact)).filter(
        "pu_zone_sk <> do_zone_sk"
    )
    route_keys = ["pu_zone_sk", "do_zone_sk"]
    return (
        exact_quantiles(trips, route_keys, "trip_duration_seconds", {"seconds": 0.5})
        .filter(f"row_count >= {min_trips}")
        .selectExpr("pu_zone_sk AS origin", "do_zone_sk AS destination", "seconds")
    )


def _relax_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend newly improved paths by one leg and keep the lowest-cost path per pair of zones."""
    return (
        paths.join(edges, ["zone", "fresh"])
        .groupBy("start", expr("destination AS zone"))
        .agg(
            expr("min(cost + step_cost) AS cost"),
            expr(
                "NOT min(cost + step_cost) <=> min(IF(step_cost = 0, cost, NULL)) AS fresh"
            ),
        )
    )


def fastest_paths(legs: DataFrame) -> DataFrame:
    """Return the duration and leg count of the fastest path for every connected pair of zones.

    Leg durations must be positive multiples of half a second. Runs Bellman-Ford from all zones at
    once. Paths are partitioned by start zone, so relaxation needs no shuffle as long as the legs
    can be broadcast.
    """
    legs = scratch.materialize(legs)
    leg_edges = legs.selectExpr(
        "origin AS zone",
        "true AS fresh",
        "destination",
        f"CAST(seconds * 2 AS BIGINT) * {_LEG_COUNT_RADIX} + 1 AS step_cost",
    )
    # Zero-cost self-loops match every path, which carries known paths into the next iteration.
    self_loops = legs.select("destination").distinct()
    self_loops = self_loops.selectExpr(
        "destination AS zone",
        "explode(array(true, false)) AS fresh",
        "*",
        "0L AS step_cost",
    )
    edges = as_lookup(leg_edges.unionByName(self_loops))

    paths = leg_edges.selectExpr(
        "zone AS start", "destination AS zone", "step_cost AS cost", "fresh"
    )
    while True:
        paths = paths.repartition(tasks_for(paths), "start")
        for _ in range(_ITERATIONS_PER_PASS):
            paths = _relax_paths(paths, edges)
        paths, metrics = scratch.materialize_with_metrics(
            paths, improved=count_if("fresh")
        )
        if not metrics["improved"]:
            break

    join_keys = ["from_zone_sk", "to_zone_sk"]
    direct_legs = legs.select("origin", "destination", "seconds").toDF(
        *join_keys, "direct_seconds"
    )
    return (
        paths.filter("start <> zone")
        .selectExpr(
            "start AS from_zone_sk",
            "zone AS to_zone_sk",
            f"(cost DIV {_LEG_COUNT_RADIX}) / 2 AS fastest_seconds",
            f"CAST(cost % {_LEG_COUNT_RADIX} AS INT) AS legs",
        )
        .join(direct_legs, join_keys, "left")
    )
