"""Origin-destination flows between boroughs and net flows per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hailstar.functions import clock
from hailstar.gold.star import filter_known_zones, join_dimension


def borough_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate yearly trips and revenue per borough pair, with its share of the origin's trips."""
    trips = join_dimension(
        filter_known_zones(fact), "pu_zone_sk", zones, pickup_borough="borough"
    )
    trips = join_dimension(trips, "do_zone_sk", zones, dropoff_borough="borough")
    origin_total = F.sum("total_trips").over(
        Window.partitionBy("year", "pickup_borough")
    )
    year = clock.year_from_key("pickup_date_sk").alias("year")
    return (
        trips.groupBy(year, "pickup_borough", "dropoff_borough")
        .agg(
            count("*").alias("total_trips"),
            F.sum("total_amount").alias("total_revenue"),
        )
        .withColumn("origin_share", col("total_trips") / origin_total)
    )


def net_flows(fact: DataFrame) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) and its running total by zone and hour of day."""
    endpoints = filter_known_zones(fact).selectExpr(
        "stack(2, pu_zone_sk, pickup_time_sk, true, do_zone_sk, dropoff_time_sk, false)"
        " AS (zone_sk, hour_of_day, is_pickup)"
    )
    hour_window = Window.partitionBy("zone_sk").orderBy("hour_of_day")
    return (
        endpoints.groupBy("zone_sk", "hour_of_day")
        .agg(
            expr("count_if(is_pickup) AS pickups"),
            expr("count_if(NOT is_pickup) AS dropoffs"),
        )
        .withColumn("net_inflow", expr("dropoffs - pickups"))
        .withColumn("cumulative_inflow", F.sum("net_inflow").over(hour_window))
    )
