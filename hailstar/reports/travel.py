"""Trip duration and speed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, expr

from hailstar.functions import clock, labels, numbers
from hailstar.gold.star import (
    filter_known_zones,
    filter_known_pickup_zones,
    join_dimension,
)
from hailstar.operators.quantiles import exact_quantiles

_DURATION_QUANTILES = {"p50_duration_seconds": 0.5, "p90_duration_seconds": 0.9}


def filter_positive_duration(fact: DataFrame) -> DataFrame:
    """Keep trips with a wall-clock duration of at least one second."""
    return fact.filter("trip_duration_seconds > 0")


def moving_trips(fact: DataFrame) -> DataFrame:
    """Keep trips with positive duration and distance, and add their speed as ``mph``."""
    speed = numbers.ratio(
        "trip_distance", "trip_duration_seconds", times=clock.SECONDS_PER_HOUR
    )
    return (
        filter_positive_duration(fact)
        .filter("trip_distance > 0")
        .withColumn("mph", speed)
    )


def speed_sums(fact: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``count`` of moving trips and their summed ``mph`` by pickup zone and hour."""
    grouped = moving_trips(filter_known_pickup_zones(fact)).groupBy(
        *group_cols, "pu_zone_sk", "pickup_time_sk"
    )
    return grouped.agg(count("*").alias("count"), F.sum("mph").alias("mph"))


def duration_counts(fact: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``count`` of positive-duration trips by pickup zone and duration."""
    trips = filter_positive_duration(filter_known_pickup_zones(fact))
    return trips.groupBy(*group_cols, "pu_zone_sk", "trip_duration_seconds").count()


def mean_speeds(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the unweighted mean trip speed by pickup borough and hour, labelled day or night."""
    return speeds_by_borough(speed_sums(fact), zones)


def speeds_by_borough(sums: DataFrame, zones: DataFrame) -> DataFrame:
    return (
        join_dimension(sums, "pu_zone_sk", zones, borough="borough")
        .groupBy("borough", col("pickup_time_sk").alias("hour_of_day"))
        .agg(expr("sum(mph) / sum(count) AS avg_mph"))
        .withColumn("day_night_band", labels.day_night_band("hour_of_day"))
        .select("borough", "day_night_band", "hour_of_day", "avg_mph")
        .orderBy(asc_nulls_last("borough"), "hour_of_day")
    )


def zone_durations(fact: DataFrame, zones: DataFrame, weight: str = "1") -> DataFrame:
    """Compute exact p50 and p90 trip durations by pickup zone, sorted by p90 descending.

    When passing ``duration_counts`` output as ``fact``, set ``weight`` to its count column.
    """
    trips = filter_positive_duration(filter_known_pickup_zones(fact))
    durations = exact_quantiles(
        trips,
        ["pu_zone_sk"],
        "trip_duration_seconds",
        _DURATION_QUANTILES,
        weight=weight,
    )
    return (
        join_dimension(
            durations, "pu_zone_sk", zones, zone_id="zone_id", borough="borough"
        )
        .select("pu_zone_sk", "zone_id", "borough", *_DURATION_QUANTILES)
        .orderBy(desc("p90_duration_seconds"), "pu_zone_sk")
    )


def route_durations(fact: DataFrame) -> DataFrame:
    """Compute exact p50 and p90 trip durations by route and time slot."""
    keys = ["pu_zone_sk", "do_zone_sk", "time_slot"]
    trips = filter_positive_duration(filter_known_zones(fact))
    labelled_trips = trips.withColumn("time_slot", labels.time_slot("pickup_time_sk"))
    durations = exact_quantiles(
        labelled_trips, keys, "trip_duration_seconds", _DURATION_QUANTILES
    )
    return durations.withColumnRenamed("row_count", "total_trips")


def day_night_slowdown(fact: DataFrame) -> DataFrame:
    """Compare median day and night speeds for routes with trips in both periods.

    A ``slowdown`` above 1 means the route is slower during the day.
    """
    route_key = ["pu_zone_sk", "do_zone_sk"]
    trips = moving_trips(filter_known_zones(fact))
    labelled_trips = trips.withColumn("by_day", labels.is_daytime("pickup_time_sk"))
    return (
        exact_quantiles(
            labelled_trips, [*route_key, "by_day"], "mph", {"median_mph": 0.5}
        )
        .groupBy(*route_key)
        .agg(
            expr("max(row_count) FILTER (WHERE by_day) AS day_trips"),
            expr("max(row_count) FILTER (WHERE NOT by_day) AS night_trips"),
            expr("max(median_mph) FILTER (WHERE by_day) AS day_mph"),
            expr("max(median_mph) FILTER (WHERE NOT by_day) AS night_mph"),
        )
        .dropna(subset=["day_trips", "night_trips"])
        .withColumn("slowdown", numbers.ratio("night_mph", "day_mph"))
    )
