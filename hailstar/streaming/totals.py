"""Streaming aggregations for revenue, hourly demand, traffic speed and rejected rows.

Table sizes depend on the time range and the number of locations, not on the number of trips.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window, year
from pyspark.sql.streaming import StreamingQuery

from hailstar.functions import clock, numbers
from hailstar.gold.dimensions import zone_dimension
from hailstar.gold.fact import build_fact
from hailstar.gold.star import filter_known_pickup_zones, join_dimension
from hailstar.reports.revenue import (
    format_revenue_report,
    borough_month_sums,
    revenue_labels,
)
from hailstar.reports.travel import moving_trips
from hailstar.services import Service
from hailstar.silver import validity
from hailstar.silver.trips import Feeds, transform_and_union_feeds, unify_trips
from hailstar.sources.inputs import FILE_MONTH
from hailstar.streaming.job import StreamTarget, upsert_totals

# Each table's name and partition column.
_REVENUE_TABLE = ("borough_revenue", "year")
_DEMAND_TABLE = ("hourly_demand", "year")
_SPEED_TABLE = ("sliding_speed", "year")
_FILE_ALERTS_TABLE = ("file_alerts", "service_type")


def track_revenue(
    feeds: Feeds, zones: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Aggregate revenue and tips per pickup month and borough; late trips update past months."""
    table = target.table(*_REVENUE_TABLE)
    fact = build_fact(unify_trips(feeds), zones).select(
        "pickup_date_sk", "pu_zone_sk", "total_amount", "tip_amount", "fare_amount"
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        totals = borough_month_sums(batch, zone_dimension(zones))
        totals_with_year = totals.withColumn("year", expr("CAST(month DIV 12 AS INT)"))
        upsert_totals(
            table, batch_id, totals_with_year, ["month", "borough"], **revenue_labels()
        )

    return target.start(fact, "borough_revenue", apply_batch)


def read_revenue(target: StreamTarget) -> DataFrame:
    return format_revenue_report(target.table(*_REVENUE_TABLE).read())


def track_hourly_demand(feeds: Feeds, target: StreamTarget) -> StreamingQuery:
    """Aggregate pickups, passengers and revenue per location in hourly tumbling windows."""
    table = target.table(*_DEMAND_TABLE)
    keys = ["pu_location_id", "window_start"]
    pickups = unify_trips(feeds).select(
        "pu_location_id",
        window("pickup_datetime_utc", "1 hour").start.alias("window_start"),
        "passenger_count",
        "total_amount",
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_totals = batch.groupBy(*keys).agg(
            count("*").alias("total_trips"),
            F.sum("passenger_count").alias("passengers"),
            F.sum("total_amount").alias("total_revenue"),
        )
        upsert_totals(
            table,
            batch_id,
            hourly_totals.withColumn("year", year("window_start")),
            keys,
        )

    return target.start(pickups, "hourly_demand", apply_batch)


def read_hourly_demand(target: StreamTarget) -> DataFrame:
    return target.table(*_DEMAND_TABLE).read().drop("year")


def track_speed(
    feeds: Feeds,
    zones: DataFrame,
    target: StreamTarget,
    slide_minutes: int = 15,
    slides_per_window: int = 4,
) -> StreamingQuery:
    """Aggregate trip distance and duration per pickup borough in sliding windows of dropoff time.

    Trips are pre-aggregated per slide interval, so only those partial sums are expanded into the
    overlapping windows.
    """
    table = target.table(*_SPEED_TABLE)
    slide_duration = f"{slide_minutes} minutes"
    window_duration = f"{slide_minutes * slides_per_window} minutes"
    fact = build_fact(unify_trips(feeds), zones, keep=["dropoff_datetime_utc"])
    trips = moving_trips(filter_known_pickup_zones(fact))
    trips = join_dimension(
        trips, "pu_zone_sk", zone_dimension(zones), borough="borough"
    ).select(
        "borough",
        window("dropoff_datetime_utc", slide_duration).start.alias("slide_start"),
        "trip_distance",
        "trip_duration_seconds",
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        window_totals = (
            batch.groupBy("borough", "slide_start")
            .agg(
                count("*").alias("trips"),
                F.sum("trip_distance").alias("miles"),
                F.sum("trip_duration_seconds").alias("seconds"),
            )
            .groupBy(
                "borough",
                window("slide_start", window_duration, slide_duration).start.alias(
                    "window_start"
                ),
            )
            .agg(
                F.sum("trips").alias("total_trips"),
                F.sum("miles").cast("decimal(28,3)").alias("miles"),
                F.sum("seconds").alias("seconds"),
            )
            .withColumn("year", year("window_start"))
        )
        mph = numbers.ratio("miles", "seconds", times=clock.SECONDS_PER_HOUR)
        upsert_totals(
            table, batch_id, window_totals, ["borough", "window_start"], mph=mph
        )

    return target.start(trips, "sliding_speed", apply_batch)


def read_speed(target: StreamTarget) -> DataFrame:
    return (
        target.table(*_SPEED_TABLE)
        .read()
        .select("borough", "window_start", "total_trips", "mph")
    )


def track_rejections(
    feeds: Feeds, target: StreamTarget, threshold: Fraction = Fraction(1, 10)
) -> StreamingQuery:
    """Track each monthly file's row rejection rate and alert when it exceeds ``threshold``."""
    table = target.table(*_FILE_ALERTS_TABLE)
    rejection_rate = numbers.ratio("rejected_rows", "raw_rows")
    alert = expr(
        f"rejected_rows * {threshold.denominator} > raw_rows * {threshold.numerator}"
    )

    def flag_valid_rows(df: DataFrame, service: Service) -> DataFrame:
        is_valid = validity.is_valid(service.limits).alias("valid")
        return df.select("service_type", *FILE_MONTH, is_valid)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        row_counts = batch.groupBy("service_type", *FILE_MONTH).agg(
            count("*").alias("raw_rows"), expr("count_if(NOT valid) AS rejected_rows")
        )
        upsert_totals(
            table,
            batch_id,
            row_counts,
            FILE_MONTH,
            rejected_share=rejection_rate,
            alert=alert,
        )

    return target.start(
        transform_and_union_feeds(feeds, flag_valid_rows), "file_alerts", apply_batch
    )


def read_rejections(target: StreamTarget) -> DataFrame:
    return target.table(*_FILE_ALERTS_TABLE).read()
