"""Named queries for the star schema. Queries that build a table write it under ``target``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hailstar.dataset import Dataset
from hailstar.gold.clustering import (
    ClusteredFact,
    find_busiest_zone,
    compare_layouts,
    aggregate_daily_zone_totals,
)
from hailstar.gold.dimensions import TRIP_DIMENSIONS, zone_dimension
from hailstar.gold.history import FactHistory
from hailstar.gold.star import Star
from hailstar.services import YELLOW
from hailstar.sources import files
from hailstar.sources.inputs import with_source_month
from hailstar.sources.scratch import write_and_reload, target_or_scratch
from hailstar.tuning import limit_codegen_method_size, small_reads

# Default range for the date and zone queries: the last winter of the study period.
WINTER_DATE_RANGE = (date(2024, 12, 15), date(2025, 3, 14))


def _dimension(
    spark: SparkSession, folder: str, target: str | None, name: str
) -> DataFrame:
    return write_and_reload(
        TRIP_DIMENSIONS[name](Dataset(spark, folder).trip_keys), target, name
    )


def _write_clustered_fact(fact: DataFrame, target: str | None) -> ClusteredFact:
    spark = fact.sparkSession
    path = files.join(target_or_scratch(spark, target), "fact_trips")
    return ClusteredFact(spark, path).write(fact)


def dim_date(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the date dimension, covering the pickup and dropoff dates of valid trips."""
    return _dimension(spark, folder, target, "dim_date").orderBy("date_sk")


def dim_time(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the time dimension: pickup and dropoff hours of valid trips, with time slots."""
    return _dimension(spark, folder, target, "dim_time").orderBy("time_sk")


def dim_zones(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the validated zone lookup and the zone dimension derived from it."""
    target = target_or_scratch(spark, target)
    staged = write_and_reload(
        Dataset(spark, folder).staged_zones, target, "silver_zones"
    )
    return write_and_reload(zone_dimension(staged), target, "dim_zones")


def dim_vendor(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the vendor dimension: the code and name of each meter vendor with a valid trip."""
    return _dimension(spark, folder, target, "dim_vendor")


def dim_rate_code(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the rate codes found in valid trips, with their descriptions."""
    return _dimension(spark, folder, target, "dim_rate_code")


def dim_payment_type(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the payment types found in valid trips, with their descriptions."""
    return _dimension(spark, folder, target, "dim_payment_type")


def dim_trip_type(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the trip types found in valid trips, with their descriptions."""
    return _dimension(spark, folder, target, "dim_trip_type")


def dim_service_type(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the service types found in valid trips."""
    return _dimension(spark, folder, target, "dim_service_type")


def fact_trips(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the fact table of valid trips, clustered by pickup date and zone."""
    return _write_clustered_fact(Dataset(spark, folder).fact, target).read()


def fact_as_of_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the versioned fact table and return the monthly restatements for each version."""
    dataset = Dataset(spark, folder)
    history = FactHistory(
        spark, files.join(target_or_scratch(spark, target), "fact_history")
    )
    history.start(dataset.inputs.bronze_feeds(), dataset.staged_zones)
    history.add_issues(
        YELLOW, with_source_month(dataset.inputs.reissues(YELLOW)), dataset.staged_zones
    )
    return history.restatements()


def star_wide_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips between known zones, denormalized with their dimension attributes."""
    dataset = Dataset(spark, folder)
    return Star.around(dataset.fact, dataset.zones).flatten()


def fact_clustered_read(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    date_range: tuple[date, date] = WINTER_DATE_RANGE,
) -> DataFrame:
    """Write the clustered fact table and return the busiest zone's daily totals in a date range."""
    clustered = _write_clustered_fact(Dataset(spark, folder).fact, target)
    return aggregate_daily_zone_totals(
        clustered.read_range(*date_range, zone=find_busiest_zone(clustered.read()))
    )


def clustering_benefit_report(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    date_range: tuple[date, date] = WINTER_DATE_RANGE,
) -> DataFrame:
    """Compare scan metrics and runtime of a date and zone query with and without clustering."""
    target = target_or_scratch(spark, target)
    with limit_codegen_method_size(spark), small_reads(spark):
        unclustered = write_and_reload(
            Dataset(spark, folder).fact, target, "fact_unclustered"
        )
    clustered = _write_clustered_fact(unclustered, target)
    return compare_layouts(
        unclustered, clustered, *date_range, zone=find_busiest_zone(unclustered)
    )
