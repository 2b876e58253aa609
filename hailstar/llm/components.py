"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from hailstar.llm.skew import with_group_aggregates
from hailstar.sources import scratch


def _large_star(arcs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return arcs.filter("neighbour > node").selectExpr("neighbour AS a", "root AS b")


def _small_star(arcs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    return arcs.filter("neighbour < node").selectExpr(
        "if(neighbour = root, node, neighbour) AS a", "root AS b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of the undirected ``edges`` ``(a, b)``.

    ``root`` is the minimum node of the component. The edge count never grows, each step is
    materialized, and high-degree nodes are spread across tasks to limit skew. Iterates until every
    component is a star.
    """
    edges = scratch.materialize(edges.filter("a != b"))
    steps = cycle((_large_star, _small_star))
    while True:
        arcs, metrics = scratch.materialize_with_metrics(
            with_group_aggregates(
                edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)"),
                ["node"],
                spread_by=["neighbour"],
                root=F.min(least("node", "neighbour")),
            ),
            unsettled=expr("count_if(root NOT IN (node, neighbour))"),
        )
        if not metrics["unsettled"]:
            return arcs.filter("root < node").drop("neighbour")
        edges = next(steps)(arcs)
