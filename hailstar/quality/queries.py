"""Named data-quality queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailstar.dataset import Dataset
from hailstar.gold.star import Star
from hailstar.quality import charges, keys, profiles, rejections, suite
from hailstar.services import YELLOW, Service
from hailstar.silver.trips import clean_trips
from hailstar.silver.zones import with_zone_names
from hailstar.sources.inputs import InputFolder
from hailstar.sources.scratch import write_and_reload


def _clean_feeds(dataset: Dataset) -> dict[Service, DataFrame]:
    return {
        service: clean_trips(raw_df, service)
        for service, raw_df in dataset.feeds.items()
    }


def silver_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Return failure counts and status for the 70 checks on the yellow and green silver tables."""
    return suite.check_silver(_clean_feeds(Dataset(spark, folder)))


def silver_check_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver trips that fail validation, with one row per trip and failed check."""
    dataset = Dataset(spark, folder)
    return with_zone_names(
        suite.silver_failures(_clean_feeds(dataset)), dataset.staged_zones
    )


def declared_rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run all ``quality_rules`` on the raw tables. An invalid rule does not block the others."""
    inputs = InputFolder(spark, folder)
    tables = {
        f"{service.name}_trips": raw_df for service, raw_df in inputs.feeds().items()
    }
    tables["taxi_zones"] = inputs.zone_lookup()
    return suite.run_rules(inputs.table("quality_rules"), tables)


def repeated_trip_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in cleaned trips and report whether their records differ."""
    return keys.find_duplicate_trips(Dataset(spark, folder).trips)


def star_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, orphan, duplicate and unused keys for each star schema relationship."""
    dataset = Dataset(spark, folder)
    return keys.check_relationships(Star.around(dataset.fact, dataset.zones))


def rejected_trips(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write rejected raw trips and all their rejection reasons to a quarantine table."""
    return write_and_reload(
        rejections.quarantine(InputFolder(spark, folder).feeds()), target, "quarantine"
    )


def cleaning_limit_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the trips and revenue rejected solely by each cleaning limit, per service and year."""
    return rejections.limit_impact(
        rejections.quarantine(InputFolder(spark, folder).feeds())
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows dropped at each cleaning stage and the rows retained, per monthly file."""
    dataset = Dataset(spark, folder)
    return rejections.reconcile_row_counts(dataset.inputs.feeds(), dataset.zones)


def vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid, store-and-forward and implausible records per meter vendor, service and year."""
    return rejections.vendor_scores(InputFolder(spark, folder).feeds())


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute null, NaN, negative and distinct counts and range per numeric raw column and year."""
    return profiles.column_profiles(InputFolder(spark, folder).feeds())


def misfiled_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Count each monthly file's trips by arrival lag in months (negative if early)."""
    return profiles.count_by_arrival_lag(InputFolder(spark, folder).feeds())


def reissue_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count unchanged, removed and added rows in each reissued yellow file."""
    inputs = InputFolder(spark, folder)
    return profiles.diff_file_versions(
        inputs.raw(YELLOW), inputs.reissues(YELLOW), YELLOW
    )


def charge_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Check that billed totals equal the sum of their charges, per monthly file and vendor."""
    return charges.total_mismatches(Dataset(spark, folder).feeds)


def reversed_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Match refunds to their original charges, which are still included in cleaned revenue."""
    return charges.match_reversals(InputFolder(spark, folder).feeds())


def net_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue per service before and after deducting duplicates and refunds."""
    return charges.net_revenue(InputFolder(spark, folder).feeds())


def route_fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find trips whose fare is an outlier relative to the quartiles for their route and year."""
    return charges.fare_outliers(Dataset(spark, folder).trips)
