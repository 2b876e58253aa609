"""Named queries that train and apply models on a folder of input tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hailstar.dataset import Dataset
from hailstar.learning import anomalies
from hailstar.learning.durations import DurationModel, drop_duration_outliers
from hailstar.learning.features import split_by_pickup_time
from hailstar.learning.forecast import forecast_pickups
from hailstar.learning.rhythms import cluster_profiles, hourly_profiles
from hailstar.learning.tariffs import fit_tariffs
from hailstar.learning.tips import GenerousTipModel, card_trips
from hailstar.months import Month
from hailstar.services import LAST_MONTH

# By default, models score the final year and are trained on the years before it.
SCORING_START = datetime(LAST_MONTH.year, 1, 1)


def trip_duration_model(
    spark: SparkSession, folder: str, scoring_start: datetime = SCORING_START
) -> DataFrame:
    """Train on trips before ``scoring_start`` and predict the duration of the rest."""
    train_df, test_df = split_by_pickup_time(
        drop_duration_outliers(Dataset(spark, folder).silver), scoring_start
    )
    scored_df = DurationModel.fit(train_df).predict(test_df)
    return scored_df.select(
        "service_type",
        "pickup_datetime_utc",
        "pu_location_id",
        "do_location_id",
        "trip_distance",
        "trip_duration_seconds",
        "predicted_seconds",
    )


def generous_tip_model(
    spark: SparkSession, folder: str, scoring_start: datetime = SCORING_START
) -> DataFrame:
    """Train on card trips before ``scoring_start``; score the rest for generous tip probability."""
    train_df, test_df = split_by_pickup_time(
        card_trips(Dataset(spark, folder).silver), scoring_start
    )
    scored_df = GenerousTipModel.fit(train_df).predict(test_df)
    return scored_df.select(
        "service_type",
        "vendor_id",
        "pickup_datetime_utc",
        "pu_location_id",
        "do_location_id",
        "fare_amount",
        "generous",
        "probability",
    )


def fare_tariff_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effective base fare, price per mile and price per minute by service and year."""
    return fit_tariffs(Dataset(spark, folder).trips)


def zone_demand_forecast(
    spark: SparkSession, folder: str, month: Month = LAST_MONTH
) -> DataFrame:
    """Forecast each zone's daily pickups for a month from its history, alongside the actuals."""
    start_date = month.start.date()
    end_date = month.plus(1).start.date() - timedelta(days=1)
    return forecast_pickups(Dataset(spark, folder).fact, start_date, end_date)


def zone_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup distribution."""
    return cluster_profiles(hourly_profiles(Dataset(spark, folder).fact))


def trip_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each trip by how far its distance, duration or charges deviate from its peer group."""
    trips = Dataset(spark, folder).silver
    return anomalies.score_trips(trips, anomalies.compute_peer_baselines(trips))
