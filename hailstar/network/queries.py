"""Named network analyses over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailstar.dataset import Dataset
from hailstar.network.cab_runs import daily_runs
from hailstar.network.catchments import find_catchments
from hailstar.network.communities import find_communities
from hailstar.network.paths import fastest_paths, median_leg_durations
from hailstar.network.rank import compute_pagerank
from hailstar.network.routes import route_counts
from hailstar.sources.scratch import materialize_with_cleanup


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's PageRank, with routes weighted by trip count."""
    data = Dataset(spark, folder)
    return compute_pagerank(route_counts(data.fact), data.zones)


def zone_fastest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest travel time between all zone pairs, using median route durations."""
    return fastest_paths(median_leg_durations(Dataset(spark, folder).fact))


def zone_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Find the catchment areas formed by linking each zone to its main destination."""
    data = Dataset(spark, folder)
    return find_catchments(route_counts(data.fact), data.zones)


def zone_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of zones that exchange more trips than expected by chance."""
    data = Dataset(spark, folder)
    return find_communities(route_counts(data.fact), data.zones)


def trip_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Count runs of trips that one cab could drive back to back, per service and day."""
    return materialize_with_cleanup(
        spark, lambda: daily_runs(Dataset(spark, folder).trips)
    )
