"""Named reports computed directly from a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailstar.dataset import Dataset
from hailstar.reports import demand, estimates, flows, occupancy, revenue, travel
from hailstar.reports.standard import export_reports, union_reports
from hailstar.reports.upkeep import MaterializedReports
from hailstar.services import YELLOW
from hailstar.sources.inputs import InputFolder, with_source_month
from hailstar.sources.scratch import target_or_scratch


def top_routes_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pickup and dropoff zones of each month's ten busiest routes, including ties."""
    dataset = Dataset(spark, folder)
    return demand.top_routes(dataset.fact, dataset.zones)


def top_zones_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten pickup zones and top ten dropoff zones, including ties."""
    dataset = Dataset(spark, folder)
    return demand.top_zones(dataset.fact, dataset.zones)


def trips_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips by pickup weekday and hour."""
    return demand.weekday_hour_grid(Dataset(spark, folder).trip_keys)


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five busiest hours of the week."""
    return demand.peak_cells(Dataset(spark, folder).trip_keys)


def service_share_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Compare yellow and green pickups per zone and year, including zones with no pickups."""
    dataset = Dataset(spark, folder)
    return demand.service_share(dataset.fact, dataset.zones)


def daily_demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count pickups per borough for every calendar day, with 7-day and 28-day moving averages."""
    dataset = Dataset(spark, folder)
    return demand.with_moving_means(demand.daily_pickups(dataset.fact, dataset.zones))


def unusual_demand_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a borough's pickups were over twice or under half its weekday baseline."""
    dataset = Dataset(spark, folder)
    return demand.unusual_days(demand.daily_pickups(dataset.fact, dataset.zones))


def revenue_tips_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue, tips and tips as a percentage of fares, per pickup month and borough."""
    dataset = Dataset(spark, folder)
    return revenue.revenue_and_tips(dataset.fact, dataset.zones)


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per borough."""
    dataset = Dataset(spark, folder)
    return revenue.revenue_growth(dataset.fact, dataset.zones)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up trips, revenue and tips from zone and month level to a grand total."""
    dataset = Dataset(spark, folder)
    return revenue.revenue_subtotals(dataset.fact, dataset.zones)


def route_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each year's routes by revenue, with cumulative shares."""
    return revenue.route_concentration(Dataset(spark, folder).fact)


def payment_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips by payment type, month and service."""
    return revenue.payment_mix(Dataset(spark, folder).trip_keys)


def tips_by_slot_and_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute overall and median tip percentage per service, time slot and payment type."""
    return revenue.tipping(Dataset(spark, folder).trip_keys)


def speed_by_borough_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean trip speed per pickup borough and hour, labeled as day or night."""
    dataset = Dataset(spark, folder)
    return travel.mean_speeds(dataset.fact, dataset.zones)


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact p50 and p90 trip duration per pickup zone."""
    dataset = Dataset(spark, folder)
    return travel.zone_durations(dataset.fact, dataset.zones)


def route_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact p50 and p90 trip duration per route and time slot."""
    return travel.route_durations(Dataset(spark, folder).fact)


def route_day_night_slowdown(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much faster the median trip on each route is at night than during the day."""
    return travel.day_night_slowdown(Dataset(spark, folder).fact)


def borough_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate yearly trips and revenue by origin and destination borough."""
    dataset = Dataset(spark, folder)
    return flows.borough_flows(dataset.fact, dataset.zones)


def zone_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour to show taxi surpluses and shortages."""
    return flows.net_flows(Dataset(spark, folder).fact)


def peak_concurrent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent trips per day."""
    return occupancy.daily_peak_concurrency(Dataset(spark, folder).trips)


def hourly_occupied_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute active trips and occupied seconds per service and clock hour."""
    return occupancy.hourly_occupancy(Dataset(spark, folder).trips)


def approx_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute nearest-rank p50, p90 and p99 trip duration per pickup zone."""
    return estimates.duration_estimates(Dataset(spark, folder).fact)


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly, yearly and overall distinct routes per service using HLL sketches."""
    return estimates.distinct_route_estimates(Dataset(spark, folder).trips)


def approx_frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find routes that account for at least 0.1% of trips, with approximate counts."""
    return estimates.frequent_route_estimates(Dataset(spark, folder).trips)


def sampled_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly revenue and its standard error per service from a 10% sample of trips."""
    return estimates.revenue_estimates(Dataset(spark, folder).trips)


def export_reports_csv(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export the speed, duration and weekday reports as CSV, and read the duration file back."""
    dataset = Dataset(spark, folder)
    names = ("speed_by_borough_hour", "duration_percentiles", "trips_by_weekday_hour")
    exported = export_reports(
        dataset.fact, dataset.zones, target_or_scratch(spark, target), names
    )
    return exported["duration_percentiles"]


def reports_refresh_months(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh the seven materialized standard reports from the reissued yellow files."""
    inputs = InputFolder(spark, folder)
    reports = MaterializedReports(spark, target_or_scratch(spark, target))
    reports.start(inputs.bronze_feeds(), inputs.zone_lookup())
    reports.apply_issues(YELLOW, with_source_month(inputs.reissues(YELLOW)))
    return union_reports(reports.read())
