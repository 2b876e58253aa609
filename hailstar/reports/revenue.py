"""Revenue, payment and tipping reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, expr, rank

from hailstar.functions import clock, labels, numbers
from hailstar.gold.star import (
    filter_known_zones,
    filter_known_pickup_zones,
    join_dimension,
)
from hailstar.operators.quantiles import exact_quantiles

# Maps each payment code to its count column in the payment mix report.
_PAYMENT_COLUMNS = {
    0: "flex_trips",
    1: "card_trips",
    2: "cash_trips",
    3: "no_charge_trips",
    4: "dispute_trips",
    5: "unknown_trips",
    6: "voided_trips",
}
_ROLLUP_LEVELS = {0: "zone", 1: "borough", 2: "month", 3: "year", 4: "all"}


def borough_month_sums(
    fact: DataFrame, zones: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum revenue, tips and fares by pickup ``month`` number and borough. Results are additive."""
    return (
        join_dimension(
            filter_known_pickup_zones(fact), "pu_zone_sk", zones, borough="borough"
        )
        .groupBy(
            *group_cols,
            clock.month_number_from_key("pickup_date_sk").alias("month"),
            "borough",
        )
        .agg(
            F.sum("total_amount").alias("total_revenue"),
            F.sum("tip_amount").alias("total_tips"),
            F.sum("fare_amount").alias("total_fares"),
        )
    )


def revenue_labels() -> dict[str, Column]:
    """Return the derived columns that the revenue report adds to ``borough_month_sums``."""
    return {
        "year_month_key": clock.month_label("month"),
        "tip_percentage": numbers.ratio("total_tips", "total_fares", times=100),
    }


def format_revenue_report(labelled_sums: DataFrame) -> DataFrame:
    report = labelled_sums.select(
        "year_month_key", "borough", "total_revenue", "total_tips", "tip_percentage"
    )
    return report.orderBy("year_month_key", asc_nulls_last("borough"))


def revenue_and_tips(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Return revenue, tips and tips as a percentage of fares, by pickup month and borough."""
    return format_revenue_report(
        borough_month_sums(fact, zones).withColumns(revenue_labels())
    )


def revenue_growth(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth for each borough.

    Growth is null if the comparison month has no revenue; there is no fallback to an earlier month.
    """
    month_window = Window.partitionBy("borough").orderBy("month")

    def lagged_revenue(months: int) -> Column:
        return F.max("total_revenue").over(month_window.rangeBetween(-months, -months))

    def growth_pct(base_col: str) -> Column:
        return numbers.ratio(f"total_revenue - {base_col}", base_col, times=100)

    return (
        borough_month_sums(fact, zones)
        .withColumns(
            {"month_before": lagged_revenue(1), "year_before": lagged_revenue(12)}
        )
        .select(
            clock.month_label("month").alias("year_month_key"),
            "borough",
            "total_revenue",
            growth_pct("month_before").alias("month_growth_pct"),
            growth_pct("year_before").alias("year_growth_pct"),
        )
    )


def revenue_subtotals(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips, revenue and tips to each ``level``: all time, year, month, borough, zone."""
    monthly_zone_totals = (
        filter_known_pickup_zones(fact)
        .groupBy(
            clock.year_from_key("pickup_date_sk").alias("year"),
            clock.month_from_key("pickup_date_sk").alias("month"),
            "pu_zone_sk",
        )
        .agg(
            count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum("tip_amount").alias("tips"),
        )
    )
    hierarchy = ("year", "month", "borough", "pu_zone_sk")
    return (
        join_dimension(monthly_zone_totals, "pu_zone_sk", zones, borough="borough")
        .rollup(*hierarchy)
        .agg(
            labels.decode("bit_count(grouping_id())", _ROLLUP_LEVELS).alias("level"),
            F.sum("trips").alias("total_trips"),
            F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
            F.sum("tips").cast("decimal(28,3)").alias("total_tips"),
        )
        .select("level", *hierarchy, "total_trips", "total_revenue", "total_tips")
    )


def route_concentration(fact: DataFrame) -> DataFrame:
    """Rank each year's routes by revenue and add the cumulative revenue share, including ties.

    Each window partition holds at most one row per pair of known zones, regardless of trip volume.
    """
    routes = (
        filter_known_zones(fact)
        .groupBy(
            clock.year_from_key("pickup_date_sk").alias("year"),
            "pu_zone_sk",
            "do_zone_sk",
        )
        .agg(F.sum("total_amount").alias("total_revenue"))
        .filter("total_revenue IS NOT NULL")
    )
    year_window = Window.partitionBy("year")
    rank_window = year_window.orderBy(desc("total_revenue"))
    return (
        routes.withColumns(
            {
                "rank": rank().over(rank_window),
                "so_far": F.sum("total_revenue").over(rank_window),
                "whole_year": F.sum("total_revenue").over(year_window),
            }
        )
        .withColumn("cumulative_share", numbers.ratio("so_far", "whole_year"))
        .drop("so_far", "whole_year")
    )


def payment_mix(fact: DataFrame) -> DataFrame:
    """Count trips by pickup month and service, pivoted to one column per payment type."""
    count_exprs = (
        expr(f"count_if(payment_type_sk = {code}) AS {name}")
        for code, name in _PAYMENT_COLUMNS.items()
    )
    payment_cols = _PAYMENT_COLUMNS.values()
    return (
        fact.groupBy(
            clock.month_number_from_key("pickup_date_sk").alias("month"),
            "service_type_sk",
        )
        .agg(*count_exprs, count("*").alias("total_trips"))
        .select(
            clock.month_label("month").alias("year_month_key"),
            col("service_type_sk").alias("service_type"),
            *payment_cols,
            expr(f"total_trips - ({' + '.join(payment_cols)}) AS other_trips"),
            "total_trips",
            numbers.ratio("card_trips", "total_trips").alias("card_share"),
        )
    )


def tipping(fact: DataFrame) -> DataFrame:
    """Compute the overall and median tip percentage by service, time slot and payment type."""
    keys = ["service_type", "time_slot", "payment_type_description"]
    fares = fact.filter("fare_amount > 0 AND tip_amount IS NOT NULL").select(
        col("service_type_sk").alias("service_type"),
        labels.time_slot("pickup_time_sk").alias("time_slot"),
        labels.payment_type("payment_type_sk").alias("payment_type_description"),
        "tip_amount",
        "fare_amount",
        expr("CAST(tip_amount > 0 AS INT) AS tipped_trips"),
        numbers.ratio("tip_amount", "fare_amount", times=100).alias("percentage"),
    )
    quantiles = {"median_tip_percentage": 0.5}
    sum_cols = ["tipped_trips", "tip_amount", "fare_amount"]
    return exact_quantiles(fares, keys, "percentage", quantiles, sums=sum_cols).select(
        *keys,
        col("row_count").alias("total_trips"),
        "tipped_trips",
        numbers.ratio("tip_amount", "fare_amount", times=100).alias("tip_percentage"),
        *quantiles,
    )
