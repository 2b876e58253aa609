"""Named queries for the silver layer. Queries that build a table write it under ``target``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailstar.dataset import Dataset
from hailstar.months import SOURCE_MONTH
from hailstar.services import GREEN, YELLOW, Service
from hailstar.silver.codes import count_codes
from hailstar.silver.rides import RideTable
from hailstar.silver.trips import clean_trips, unify_trips
from hailstar.silver.zones import with_zone_names
from hailstar.sources import files
from hailstar.sources.inputs import InputFolder
from hailstar.sources.scratch import write_and_reload, target_or_scratch


def _write_silver_table(
    dataset: Dataset, service: Service, target: str | None
) -> DataFrame:
    trips = clean_trips(dataset.inputs.raw(service), service)
    return write_and_reload(
        with_zone_names(trips, dataset.staged_zones), target, f"silver_{service.name}"
    )


def silver_yellow(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the valid yellow trips, cast, decoded and enriched with zone names."""
    return _write_silver_table(Dataset(spark, folder), YELLOW, target)


def silver_green(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the valid green trips, cast, decoded and enriched with zone names."""
    return _write_silver_table(Dataset(spark, folder), GREEN, target)


def silver_trips(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the cleaned trips from both services to one table."""
    return write_and_reload(Dataset(spark, folder).silver, target, "silver_trips")


def rides_merge(
    spark: SparkSession, folder: str, target: str | None = None, first_year: int = 2025
) -> DataFrame:
    """Load deduplicated rides from files before ``first_year``, then upsert the remaining files."""
    dataset = Dataset(spark, folder)
    trips = unify_trips(dataset.inputs.bronze_feeds(), keep=SOURCE_MONTH)
    records = with_zone_names(trips, dataset.staged_zones)
    ride_table = RideTable(spark, files.join(target_or_scratch(spark, target), "rides"))
    ride_table.start(trips.filter(f"source_year < {first_year}"), dataset.staged_zones)
    ride_table.merge_by_month(records.filter(f"source_year >= {first_year}"))
    return ride_table.charges()


def trip_code_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Count and label every vendor, rate, payment type and trip type code in the raw data."""
    return count_codes(InputFolder(spark, folder).feeds())
