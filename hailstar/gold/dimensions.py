"""Builders for the eight dimensions. Zones come from the lookup; the rest come from trips.

The trip-derived dimensions take ``keys``: any DataFrame with the fact table's key columns, such
as keyed trips, the fact table itself, or the small ``key_usage`` summary of either.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    day,
    dayname,
    explode,
    lit,
    month,
    year,
)

from hailstar.functions import clock, labels
from hailstar.services import SERVICES, Service
from hailstar.silver.trips import vendor_name

_DATE_KEYS = ("pickup_date_sk", "dropoff_date_sk")
_TIME_KEYS = ("pickup_time_sk", "dropoff_time_sk")
_CODE_KEYS = (
    "vendor_sk",
    "rate_code_sk",
    "payment_type_sk",
    "trip_type_sk",
    "service_type_sk",
)

# Fact table foreign key -> (dimension name, dimension key).
RELATIONSHIPS = {
    "pickup_date_sk": ("dim_date", "date_sk"),
    "dropoff_date_sk": ("dim_date", "date_sk"),
    "pickup_time_sk": ("dim_time", "time_sk"),
    "dropoff_time_sk": ("dim_time", "time_sk"),
    "pu_zone_sk": ("dim_zones", "zone_sk"),
    "do_zone_sk": ("dim_zones", "zone_sk"),
    "vendor_sk": ("dim_vendor", "vendor_sk"),
    "rate_code_sk": ("dim_rate_code", "rate_code_sk"),
    "payment_type_sk": ("dim_payment_type", "payment_type_sk"),
    "trip_type_sk": ("dim_trip_type", "trip_type_sk"),
    "service_type_sk": ("dim_service_type", "service_type_sk"),
}


def key_usage(keys: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the distinct date, time and code keys needed by the dimensions in one pass.

    Each row belongs to one of three grouping sets, with nulls in the columns of the other two.
    """
    grouping_sets = [
        [*by, *key_cols] for key_cols in (_DATE_KEYS, _TIME_KEYS, _CODE_KEYS)
    ]
    return keys.groupingSets(
        grouping_sets, *by, *_DATE_KEYS, *_TIME_KEYS, *_CODE_KEYS
    ).agg(count("*").alias("total_trips"))


def _distinct_pickup_dropoff_keys(
    keys: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    exploded = keys.select(explode(array(*columns)).alias(output_col))
    return exploded.filter(col(output_col).isNotNull()).distinct()


def _distinct_codes(keys: DataFrame, *columns: str) -> DataFrame:
    # Every trip has a service, which distinguishes real null codes from grouping set nulls.
    return keys.filter("service_type_sk IS NOT NULL").select(*columns).distinct()


def date_dimension(keys: DataFrame) -> DataFrame:
    """Build the date dimension from distinct pickup and dropoff dates, sorted by date."""
    dates = _distinct_pickup_dropoff_keys(keys, _DATE_KEYS, "date_sk").withColumns(
        {
            "date_key": clock.date_from_key("date_sk"),
            "month_number": clock.month_number_from_key("date_sk"),
        }
    )
    return dates.select(
        "date_key",
        "date_sk",
        year("date_key").alias("year"),
        month("date_key").alias("month"),
        clock.month_label("month_number").alias("year_month_key"),
        day("date_key").alias("day_of_month"),
        dayname("date_key").alias("day_of_week_name"),
        clock.iso_weekday("date_key").alias("day_of_week_iso"),
    ).orderBy("date_sk")


def time_dimension(keys: DataFrame) -> DataFrame:
    """Build the time dimension from distinct pickup and dropoff hours, sorted by hour."""
    hours = _distinct_pickup_dropoff_keys(keys, _TIME_KEYS, "time_sk")
    attributes = {
        "hour_of_day": col("time_sk"),
        "time_slot": labels.time_slot("time_sk"),
    }
    return hours.withColumns(attributes).orderBy("time_sk")


def zone_dimension(staged_zones: DataFrame) -> DataFrame:
    """Build the zone dimension from the lookup, including zones with no trips."""
    valid_zones = staged_zones.filter("taxi_zone_id IS NOT NULL")
    return valid_zones.selectExpr("taxi_zone_id AS zone_sk", "borough", "zone_id")


def vendor_dimension(
    keys: DataFrame, services: Sequence[Service] = SERVICES
) -> DataFrame:
    """Build one row per vendor code, preferring a mapped name when services disagree.

    Keeping both names would duplicate the dimension key and double-count its trips in joins.
    """
    name = vendor_name("vendor_sk", "service_type_sk", services)
    description = coalesce(F.min(name), lit(labels.OTHER))
    codes = _distinct_codes(keys, "vendor_sk", "service_type_sk")
    return codes.groupBy("vendor_sk").agg(description.alias("vendor_description"))


def rate_code_dimension(keys: DataFrame) -> DataFrame:
    codes = _distinct_codes(keys, "rate_code_sk")
    return codes.withColumn("rate_code_description", labels.rate_code("rate_code_sk"))


def payment_type_dimension(keys: DataFrame) -> DataFrame:
    codes = _distinct_codes(keys, "payment_type_sk")
    return codes.withColumn(
        "payment_type_description", labels.payment_type("payment_type_sk")
    )


def trip_type_dimension(keys: DataFrame) -> DataFrame:
    codes = _distinct_codes(keys, "trip_type_sk")
    return codes.withColumn("trip_type_description", labels.trip_type("trip_type_sk"))


def service_type_dimension(keys: DataFrame) -> DataFrame:
    return _distinct_codes(keys, "service_type_sk")


TRIP_DIMENSIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dim_date": date_dimension,
    "dim_time": time_dimension,
    "dim_vendor": vendor_dimension,
    "dim_rate_code": rate_code_dimension,
    "dim_payment_type": payment_type_dimension,
    "dim_trip_type": trip_type_dimension,
    "dim_service_type": service_type_dimension,
}
