"""Forecast daily pickups per zone from the recent demand level and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hailstar.functions import clock
from hailstar.gold.star import filter_known_pickup_zones
from hailstar.sources import scratch

_WEEKDAYS = range(7)


def forecast_pickups(
    fact: DataFrame,
    start_date: date,
    end_date: date,
    half_life_weeks: float = 6.0,
    prior_trips: float = 200.0,
) -> DataFrame:
    """Return forecast and actual daily pickups over an inclusive date range, per zone with history.

    History is the data before ``start_date``, with weights that decay exponentially by week. A
    zone's weekly level is distributed by its day-of-week shares, smoothed with a citywide prior
    worth ``prior_trips`` pickups. Low-volume zones therefore follow the citywide seasonality, while
    high-volume zones keep their own.
    """
    weekly_decay = 0.5 ** (1 / half_life_weeks)
    weeks_ago = f"(datediff(DATE '{start_date}', trip_date) - 1) DIV 7"
    weekday_totals = {
        f"on_{day}": expr(f"sum(IF(weekday(trip_date) = {day}, weighted, 0))")
        for day in _WEEKDAYS
    }
    daily_pickups, city_metrics = scratch.materialize_with_metrics(
        filter_known_pickup_zones(fact)
        .groupBy("pu_zone_sk", "pickup_date_sk")
        .agg(count("*").alias("actual_trips"))
        .withColumn("trip_date", clock.date_from_key("pickup_date_sk"))
        .withColumn(
            "weeks_ago", expr(f"IF(trip_date < DATE '{start_date}', {weeks_ago}, NULL)")
        )
        .withColumn(
            "weighted",
            expr(f"coalesce(actual_trips * pow({weekly_decay!r}D, weeks_ago), 0)"),
        ),
        oldest_week=F.max("weeks_ago"),
        total=F.sum("weighted"),
        **weekday_totals,
    )
    effective_weeks = sum(
        weekly_decay**week for week in range((city_metrics["oldest_week"] or 0) + 1)
    )

    def build_forecast_sql(weekday_col: str) -> str:
        city_share = (
            city_metrics[weekday_col] / city_metrics["total"]
            if city_metrics["total"]
            else 1 / len(_WEEKDAYS)
        )
        share_sql = f"({weekday_col} + {prior_trips * city_share!r}D) / (total + {prior_trips!r}D)"
        return f"total / {effective_weeks!r}D * {share_sql}"

    weekday_forecasts_sql = (
        f"array({', '.join(map(build_forecast_sql, weekday_totals))})"
    )
    return (
        daily_pickups.filter("weeks_ago IS NOT NULL")
        .groupBy("pu_zone_sk")
        .agg(
            F.sum("weighted").alias("total"),
            *(
                total.alias(weekday_col)
                for weekday_col, total in weekday_totals.items()
            ),
        )
        .withColumn(
            "trip_date",
            expr(f"explode(sequence(DATE '{start_date}', DATE '{end_date}'))"),
        )
        .join(
            daily_pickups.filter("weeks_ago IS NULL"),
            ["pu_zone_sk", "trip_date"],
            "left",
        )
        .selectExpr(
            "pu_zone_sk",
            "trip_date",
            "coalesce(actual_trips, 0) AS actual_trips",
            f"{weekday_forecasts_sql}[weekday(trip_date)] AS forecast_trips",
        )
    )
