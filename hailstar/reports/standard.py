"""Report registry. Each report takes the fact table and zone dimension, materialized or not."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hailstar.concurrency import run_concurrently
from hailstar.reports import demand, estimates, flows, revenue, travel
from hailstar.sources import csv_export

Report = Callable[[DataFrame, DataFrame], DataFrame]


def _wrap_fact_report(report: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda fact, zones: report(fact)


def _wrap_daily_pickups_report(report: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda fact, zones: report(demand.daily_pickups(fact, zones))


# The reports that are published after every build.
STANDARD_REPORTS: dict[str, Report] = {
    "top_zones_monthly": demand.top_zones,
    "top_routes_monthly": demand.top_routes,
    "revenue_tips_by_borough": revenue.revenue_and_tips,
    "speed_by_borough_hour": travel.mean_speeds,
    "duration_percentiles": travel.zone_durations,
    "trips_by_weekday_hour": _wrap_fact_report(demand.weekday_hour_grid),
    "peak_hours": _wrap_fact_report(demand.peak_cells),
}

FACT_REPORTS: dict[str, Report] = STANDARD_REPORTS | {
    "service_share_by_zone": demand.service_share,
    "daily_demand_trend": _wrap_daily_pickups_report(demand.with_moving_means),
    "unusual_demand_days": _wrap_daily_pickups_report(demand.unusual_days),
    "monthly_growth": revenue.revenue_growth,
    "revenue_rollup": revenue.revenue_subtotals,
    "route_revenue_concentration": _wrap_fact_report(revenue.route_concentration),
    "payment_mix_monthly": _wrap_fact_report(revenue.payment_mix),
    "tips_by_slot_and_payment": _wrap_fact_report(revenue.tipping),
    "route_travel_times": _wrap_fact_report(travel.route_durations),
    "route_day_night_slowdown": _wrap_fact_report(travel.day_night_slowdown),
    "borough_flow_matrix": flows.borough_flows,
    "zone_net_flow": _wrap_fact_report(flows.net_flows),
    "approx_duration_percentiles": _wrap_fact_report(estimates.duration_estimates),
}

_STANDARD_COLUMNS = (
    """type year_month_key borough zone pu_zone_sk zone_id day_night_band
    day_of_week_iso day_of_week_name hour_of_day total_trips rank total_revenue total_tips
    tip_percentage avg_mph p50_duration_seconds p90_duration_seconds""".split()
)


def build_reports(
    fact: DataFrame, zones: DataFrame, names: Collection[str]
) -> dict[str, DataFrame]:
    """Build each named report in full, in its own order. Unknown names raise ``ValueError``."""
    if unknown := [name for name in names if name not in FACT_REPORTS]:
        raise ValueError(
            f"No report is called {unknown[0]}; choose from {', '.join(FACT_REPORTS)}"
        )
    return {name: FACT_REPORTS[name](fact, zones) for name in names}


def union_reports(standard_reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the standard reports, adding a ``report`` name column. Missing columns are null."""
    combined, *remaining = (
        df.withColumn("report", lit(name)) for name, df in standard_reports.items()
    )
    for df in remaining:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.select("report", *_STANDARD_COLUMNS)


def export_reports(
    fact: DataFrame,
    zones: DataFrame,
    folder: str,
    names: Collection[str] = STANDARD_REPORTS,
) -> dict[str, DataFrame]:
    """Write each named report to ``<folder>/<name>.csv`` and return the reloaded DataFrames."""
    spark = fact.sparkSession
    reports = build_reports(fact, zones, names)

    def export(name: str) -> tuple[str, DataFrame]:
        path = csv_export.write_report(reports[name], folder, name)
        return name, csv_export.read_report(spark, path, reports[name].schema)

    return dict(run_concurrently(spark, export, reports))
