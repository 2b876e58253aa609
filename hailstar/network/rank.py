"""PageRank of zones: the stationary distribution of a random walk weighted by trip counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from hailstar.operators.combine import as_lookup, union_all
from hailstar.sources import scratch

_ITERATIONS_PER_PASS = 16


def _transition_probabilities(
    routes: DataFrame, nodes: DataFrame, zone_count: int, damping: float
) -> DataFrame:
    """Return the transition probability (``chance``) from each ``origin`` to ``destination``.

    Teleports go through a virtual node with a null id. This needs two edges per zone instead of
    one per pair of zones, and leaves the zones' relative scores unchanged.
    """
    follow_prob = f"{damping!r}D"
    teleport_prob = f"(1 - {damping!r}D)"
    route_edges = routes.join(nodes, col("origin") == col("zone_sk")).selectExpr(
        "origin", "destination", f"{follow_prob} * trips / outgoing_trips AS chance"
    )
    # The virtual node has a self-loop with probability 0.5 to prevent endless oscillation.
    # Each zone's zero-probability self-loop only exposes its previous mass to the next iteration.
    teleport_edges = nodes.selectExpr(
        f"""stack(4, zone_sk, NULL, IF(outgoing_trips = 0, 1D, {teleport_prob}),
                     zone_sk, zone_sk, 0D,
                     NULL, zone_sk, 0.5D / {zone_count},
                     NULL, NULL, 0.5D / {zone_count})
            AS (origin, destination, chance)"""
    )
    return union_all([route_edges, teleport_edges])


def compute_pagerank(
    routes: DataFrame, zones: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each zone's ``outgoing_trips`` and PageRank ``score``.

    With probability ``damping`` the random walk follows an outgoing trip. Otherwise, or if there
    is none, it teleports to a random zone. Power iteration runs until the L1 change between
    iterations is below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    routes = scratch.materialize(routes)
    out_degrees = routes.groupBy(col("origin").alias("zone_sk")).agg(
        F.sum("trips").alias("outgoing_trips")
    )
    nodes, node_metrics = scratch.materialize_with_metrics(
        zones.select("zone_sk").join(out_degrees, "zone_sk", "left").fillna(0),
        zones=count("*"),
    )
    zone_count = max(node_metrics["zones"], 1)
    transitions = as_lookup(
        _transition_probabilities(routes, nodes, zone_count, damping)
    )

    join_condition = expr("zone_sk <=> origin")
    destination = expr("destination AS zone_sk")
    mass = expr("sum(mass * chance) AS mass")
    change = expr(
        "abs(sum(mass * chance) - max(IF(origin = destination, mass, NULL))) AS change"
    )
    state = nodes.selectExpr("zone_sk", f"1D / {zone_count} AS mass")
    while True:
        for _ in range(_ITERATIONS_PER_PASS):
            state = (
                state.join(transitions, join_condition)
                .groupBy(destination)
                .agg(mass, change)
            )
        state, metrics = scratch.materialize_with_metrics(
            state,
            moved=F.sum("change"),
            in_zones=expr("sum(IF(zone_sk IS NULL, 0, mass))"),
        )
        state = state.select("zone_sk", "mass")
        if (metrics["moved"] or 0) < tolerance:
            score = col("mass") / lit(metrics["in_zones"])
            return nodes.join(state, "zone_sk").withColumn("score", score).drop("mass")
