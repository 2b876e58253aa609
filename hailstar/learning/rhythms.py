"""Cluster zones by their hourly pickup profile, such as commuting or nightlife."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from hailstar.gold.star import filter_known_pickup_zones
from hailstar.learning.features import NotConvergedError
from hailstar.sources import scratch

_HOURS = range(24)
_MAX_ITERATIONS = 1000
_SEEDS = range(50)


def hourly_profiles(fact: DataFrame, min_trips: int = 20) -> DataFrame:
    """Compute the share of pickups per hour (``profile``) for zones with at least ``min_trips``."""
    shares_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    return (
        filter_known_pickup_zones(fact)
        .groupBy("pu_zone_sk", col("pickup_time_sk").alias("hour"))
        .count()
        .groupBy("pu_zone_sk")
        .agg(
            F.sum("count").alias("total_trips"), expr(f"array({shares_sql}) AS profile")
        )
        .filter(f"total_trips >= {min_trips}")
    )


def _fit_predict_kmeans(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    if num_clusters <= 1:
        return profiles.withColumn("prediction", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    for seed in _SEEDS:
        model = KMeans(k=num_clusters, seed=seed, tol=0.0, maxIter=_MAX_ITERATIONS).fit(
            features_df
        )
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise NotConvergedError(
                f"Zones were still moving after {_MAX_ITERATIONS} iterations"
            )
        if all(model.summary.clusterSizes):
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"No start of k-means ended with {num_clusters} non-empty clusters"
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each zone's cluster and its squared distance to the centroid.

    The cluster ID is the minimum zone key in the cluster. Fewer than ``num_clusters`` clusters are
    returned only if there are fewer distinct profiles.
    """
    profiles = scratch.materialize(profiles)
    assignments = _fit_predict_kmeans(
        profiles, profiles.select("profile").distinct().limit(num_clusters).count()
    )
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids = assignments.groupBy("prediction").agg(
        F.min("pu_zone_sk").alias("cluster_id"), expr(f"array({means_sql}) AS centre")
    )
    squared_diffs_sql = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    return assignments.join(centroids, "prediction").selectExpr(
        "pu_zone_sk",
        "total_trips",
        "cluster_id",
        f"aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square) AS squared_distance",
    )
