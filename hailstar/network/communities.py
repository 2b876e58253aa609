"""Community detection: groups of zones that exchange more trips than expected by chance."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from hailstar.concurrency import run_concurrently
from hailstar.network.louvain import detect_communities
from hailstar.sources import scratch


class _CommunityAssignment(NamedTuple):
    """Zones with their current ``community``, ``best`` candidate and its modularity ``gain``."""

    zones: DataFrame
    modularity: float
    top_gain: float
    top_zone: int


def _evaluate_assignment(
    members: DataFrame, edges: DataFrame, total_degree: int
) -> _CommunityAssignment:
    """Compute the modularity of a community assignment and each zone's best single move."""
    volumes = members.groupBy(expr("community AS candidate")).agg(
        expr("sum(zone_trips) AS volume")
    )
    neighbours = members.selectExpr("zone_sk AS neighbour", "community AS candidate")
    degree_share = f"(zone_trips / {total_degree}D)"
    current_surplus = "max(IF(candidate = community, surplus, NULL))"
    scored_zones = (
        edges.join(neighbours, "neighbour")
        .groupBy("zone_sk", "candidate")
        .agg(expr("sum(trips) AS shared"))
        .join(members, "zone_sk")
        .join(volumes, "candidate")
        .withColumn(
            "surplus",
            expr(
                f"shared - {degree_share} * (volume - IF(candidate = community, zone_trips, 0))"
            ),
        )
        .groupBy("zone_sk", "zone_trips", "community")
        .agg(
            expr("max(struct(surplus, candidate)).candidate AS best"),
            expr(f"2 * (max(surplus) - {current_surplus}) / {total_degree} AS gain"),
            expr(
                f"{current_surplus} / {total_degree} - {degree_share} * {degree_share} AS contribution"
            ),
        )
    )
    zones, metrics = scratch.materialize_with_metrics(
        scored_zones,
        modularity=expr("coalesce(sum(contribution), 0)"),
        top_gain=expr("coalesce(max(gain), 0)"),
        top_zone=expr("max(struct(gain, zone_sk)).zone_sk"),
    )
    return _CommunityAssignment(zones, **metrics)


def _find_borough_communities(
    members: DataFrame, edges: DataFrame, total_degree: int
) -> DataFrame:
    """Detect communities within each borough, whose size is independent of trip volume."""
    blocks = members.selectExpr(
        "zone_sk", "community AS block", f"zone_trips / {total_degree} AS zone_share"
    )
    block_edges = (
        edges.join(blocks, "zone_sk")
        .join(
            blocks.selectExpr("zone_sk AS neighbour", "block"), ["neighbour", "block"]
        )
        .withColumn("edge_share", col("trips") / total_degree)
    )
    return members.drop("community").join(detect_communities(block_edges), "zone_sk")


def _optimize_modularity(
    assignment: _CommunityAssignment,
    edges: DataFrame,
    total_degree: int,
    min_gain: float,
) -> _CommunityAssignment:
    """Move zones to their best communities until no move gains more than ``min_gain``.

    Zones move simultaneously. If their moves conflict, the proposal is rejected and retried on ever
    smaller samples, down to the single highest-gain zone, so modularity increases monotonically.
    """
    num_buckets, attempts = 1, count()
    while assignment.top_gain > min_gain:
        is_sampled = f"pmod(xxhash64(zone_sk, {next(attempts)}), {num_buckets}) = 0"
        should_move = f"zone_sk = {assignment.top_zone} OR (gain > {min_gain!r}D AND {is_sampled})"
        members = assignment.zones.selectExpr(
            "zone_sk", "zone_trips", f"IF({should_move}, best, community) AS community"
        )
        proposal = _evaluate_assignment(members, edges, total_degree)
        if proposal.modularity > assignment.modularity + min_gain / 2:
            assignment = proposal
            num_buckets = max(num_buckets // 2, 1)
        else:
            num_buckets *= 4
    return assignment


def find_communities(
    routes: DataFrame, zones: DataFrame, min_gain: float = 1e-6
) -> DataFrame:
    """Assign zones that exchange trips to communities with locally optimal modularity.

    Communities are first detected per borough in parallel, then refined by moving zones across the
    whole city. The resulting modularity is never lower than that of grouping by borough.
    """
    # Add zero-weight self-loops so that a zone's current community is always a candidate.
    edges, metrics = scratch.materialize_with_metrics(
        routes.filter("origin <> destination")
        .selectExpr("""stack(4, origin, destination, trips, destination, origin, trips,
                        origin, origin, 0L, destination, destination, 0L)
               AS (zone_sk, neighbour, trips)""")
        .groupBy("zone_sk", "neighbour")
        .agg(F.sum("trips").alias("trips")),
        trip_ends=F.sum("trips"),
    )
    total_degree = metrics["trip_ends"] or 1
    boroughs = scratch.materialize(
        edges.groupBy("zone_sk")
        .agg(F.sum("trips").alias("zone_trips"))
        .join(
            zones.select("zone_sk", xxhash64("borough").alias("community")), "zone_sk"
        )
    )
    candidates = run_concurrently(
        routes.sparkSession,
        lambda members: _evaluate_assignment(
            scratch.materialize(members), edges, total_degree
        ),
        [boroughs, _find_borough_communities(boroughs, edges, total_degree)],
    )
    initial_assignment = max(candidates, key=lambda candidate: candidate.modularity)
    assignment = _optimize_modularity(initial_assignment, edges, total_degree, min_gain)

    labels = assignment.zones.groupBy("community").agg(
        F.min("zone_sk").alias("community_id")
    )
    return assignment.zones.join(labels, "community").select(
        "zone_sk",
        "zone_trips",
        "community_id",
        lit(assignment.modularity).alias("modularity"),
    )
