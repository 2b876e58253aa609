"""Taxi demand reports by location and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    collect_set,
    date_from_unix_date,
    dayname,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    sort_array,
    unix_date,
    weekday,
    when,
)

from hailstar.functions import clock, numbers
from hailstar.gold.star import (
    filter_known_zones,
    filter_known_pickup_zones,
    join_dimension,
)
from hailstar.operators.ranking import top_n_per_group
from hailstar.sources import scratch


def route_counts(fact: DataFrame, *group_cols: str) -> DataFrame:
    """Count trips by pickup month, route and any additional ``group_cols``."""
    month = clock.month_number_from_key("pickup_date_sk").alias("month")
    return (
        filter_known_zones(fact)
        .groupBy(*group_cols, month, "pu_zone_sk", "do_zone_sk")
        .count()
    )


def zone_counts(fact: DataFrame, *group_cols: str) -> DataFrame:
    """Count pickups and dropoffs separately by pickup month, zone and any ``group_cols``."""
    endpoints = filter_known_zones(fact).select(
        *group_cols,
        clock.month_number_from_key("pickup_date_sk").alias("month"),
        col("pu_zone_sk").alias("PICKUP"),
        col("do_zone_sk").alias("DROPOFF"),
    )
    unpivoted = endpoints.unpivot(
        [*group_cols, "month"], ["PICKUP", "DROPOFF"], "type", "zone_sk"
    )
    return unpivoted.groupBy(unpivoted.columns).count()


def hour_counts(fact: DataFrame, *group_cols: str) -> DataFrame:
    """Count trips by pickup date, hour and any additional ``group_cols``."""
    return fact.groupBy(*group_cols, "pickup_date_sk", "pickup_time_sk").count()


def _order_by_rank(ranked: DataFrame, *location_cols: str) -> DataFrame:
    month = clock.month_label("month").alias("year_month_key")
    df = ranked.select("type", month, *location_cols, "total_trips", "rank")
    return df.orderBy(
        "year_month_key", "type", "rank", *map(asc_nulls_last, location_cols)
    )


def top_routes(fact: DataFrame, zones: DataFrame, ranks: int = 10) -> DataFrame:
    """Return each month's busiest routes, with one pickup row and one dropoff row per route.

    Locations with the same borough and zone name are grouped together.
    """
    return rank_routes(route_counts(fact), zones, ranks)


def rank_routes(counts: DataFrame, zones: DataFrame, ranks: int = 10) -> DataFrame:
    counts = join_dimension(
        counts, "pu_zone_sk", zones, pickup_borough="borough", pickup="zone_id"
    )
    counts = join_dimension(
        counts, "do_zone_sk", zones, dropoff_borough="borough", dropoff="zone_id"
    )
    routes = counts.groupBy(
        "month", "pickup_borough", "pickup", "dropoff_borough", "dropoff"
    ).agg(F.sum("count").alias("total_trips"))
    endpoints = top_n_per_group(routes, ["month"], "total_trips", ranks).selectExpr(
        "*", "stack(2, 'PICKUP', pickup, 'DROPOFF', dropoff) AS (type, zone)"
    )
    return _order_by_rank(endpoints, "zone")


def top_zones(fact: DataFrame, zones: DataFrame, ranks: int = 10) -> DataFrame:
    """Return the busiest zones per pickup month, ranked separately for pickups and dropoffs."""
    return rank_zones(zone_counts(fact), zones, ranks)


def rank_zones(counts: DataFrame, zones: DataFrame, ranks: int = 10) -> DataFrame:
    zone_totals = (
        counts.join(zones, "zone_sk")
        .groupBy("month", "type", "borough", col("zone_id").alias("zone"))
        .agg(F.sum("count").alias("total_trips"))
    )
    ranked = top_n_per_group(zone_totals, ["month", "type"], "total_trips", ranks)
    return _order_by_rank(ranked, "borough", "zone")


def weekday_hour_grid(fact: DataFrame) -> DataFrame:
    """Count trips by pickup weekday and hour, Monday first, omitting combinations with no trips."""
    return aggregate_by_weekday_hour(hour_counts(fact))


def aggregate_by_weekday_hour(hourly_counts: DataFrame) -> DataFrame:
    return (
        hourly_counts.withColumn("day", clock.date_from_key("pickup_date_sk"))
        .groupBy(
            clock.iso_weekday("day").alias("day_of_week_iso"),
            dayname("day").alias("day_of_week_name"),
            col("pickup_time_sk").alias("hour_of_day"),
        )
        .agg(F.sum("count").alias("total_trips"))
        .orderBy("day_of_week_iso", "hour_of_day")
    )


def peak_cells(fact: DataFrame, cells: int = 5) -> DataFrame:
    """Return the busiest weekday and hour combinations, breaking ties by earliest in the week."""
    return top_weekday_hours(hour_counts(fact), cells)


def top_weekday_hours(hourly_counts: DataFrame, cells: int = 5) -> DataFrame:
    return (
        aggregate_by_weekday_hour(hourly_counts)
        .orderBy(desc("total_trips"), "day_of_week_iso", "hour_of_day")
        .select("day_of_week_name", "hour_of_day", "total_trips")
        .limit(cells)
    )


def service_share(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Count yellow and green pickups for every zone in each year with trips, zero-filling gaps."""
    pickups = fact.groupBy(
        col("pu_zone_sk").alias("zone_sk"),
        clock.year_from_key("pickup_date_sk").alias("year"),
    ).agg(
        expr("count_if(service_type_sk = 'yellow') AS yellow_trips"),
        expr("count_if(service_type_sk = 'green') AS green_trips"),
    )
    pickups, metrics = scratch.materialize_with_metrics(
        pickups, years=collect_set("year")
    )
    years = lit(sorted(metrics["years"])).cast("array<int>")
    return (
        zones.withColumn("year", explode(years))
        .join(pickups, ["zone_sk", "year"], "left")
        .fillna(0, ["yellow_trips", "green_trips"])
        .withColumn(
            "green_share", numbers.ratio("green_trips", "yellow_trips + green_trips")
        )
    )


def daily_pickups(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Count daily pickups per borough, zero-filling gaps across the overall pickup date range."""
    daily_zone_counts = (
        filter_known_pickup_zones(fact).groupBy("pickup_date_sk", "pu_zone_sk").count()
    )
    daily_counts, bounds = scratch.materialize_with_metrics(
        join_dimension(daily_zone_counts, "pu_zone_sk", zones, borough="borough")
        .groupBy("borough", clock.date_from_key("pickup_date_sk").alias("trip_date"))
        .agg(F.sum("count").alias("total_trips")),
        first=F.min(unix_date("trip_date")),
        last=F.max(unix_date("trip_date")),
    )
    dates = sequence(
        *(date_from_unix_date(lit(bounds[key])) for key in ("first", "last"))
    )
    date_spine = (
        daily_counts.select("borough")
        .distinct()
        .select(
            "borough", explode(dates).alias("trip_date"), lit(0).alias("total_trips")
        )
    )
    return (
        daily_counts.unionByName(date_spine)
        .groupBy("borough", "trip_date")
        .agg(F.sum("total_trips").alias("total_trips"))
    )


def with_moving_means(
    daily: DataFrame, lengths: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Add ``mean_<n>d`` moving averages to ``daily_pickups``, null until the window is full."""
    date_window = Window.partitionBy("borough").orderBy("trip_date")
    means = {
        f"mean_{days}d": when(
            row_number().over(date_window) >= days,
            avg("total_trips").over(date_window.rowsBetween(1 - days, 0)),
        )
        for days in lengths
    }
    return daily.withColumns(means)


def unusual_days(daily: DataFrame, weeks: int = 8, factor: float = 2.0) -> DataFrame:
    """Return ``daily_pickups`` rows above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the median for the same weekday over the preceding ``weeks``. Days with
    insufficient history or a zero baseline are never flagged.
    """
    weekday_window = Window.partitionBy("borough", weekday("trip_date")).orderBy(
        "trip_date"
    )
    history = collect_list("total_trips").over(weekday_window.rowsBetween(-weeks, -1))
    trips = col("total_trips")
    baseline = col("baseline")
    direction = when(trips > baseline * factor, "spike").when(
        trips * factor < baseline, "drop"
    )
    median_sql = f"(get(history, {(weeks - 1) // 2}) + get(history, {weeks // 2})) / 2"
    return (
        daily.withColumn("history", sort_array(history))
        .withColumn("baseline", expr(median_sql))
        .withColumn("direction", direction)
        .filter(f"size(history) = {weeks} AND baseline > 0 AND direction IS NOT NULL")
        .drop("history")
    )
