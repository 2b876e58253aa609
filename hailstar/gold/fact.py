"""Trip fact table: eleven dimension keys and eleven measures per cleaned trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hour

from hailstar.functions import clock
from hailstar.silver.trips import DECIMAL_SCALES

KEYS = (
    "pickup_date_sk",
    "dropoff_date_sk",
    "pickup_time_sk",
    "dropoff_time_sk",
    "pu_zone_sk",
    "do_zone_sk",
    "vendor_sk",
    "rate_code_sk",
    "payment_type_sk",
    "trip_type_sk",
    "service_type_sk",
)
MEASURES = ("passenger_count", *DECIMAL_SCALES, "trip_duration_seconds")
FACT_COLUMNS = (*KEYS, *MEASURES)

_CODE_KEYS = {
    "vendor_id": "vendor_sk",
    "rate_code_id": "rate_code_sk",
    "payment_type_id": "payment_type_sk",
    "trip_type": "trip_type_sk",
    "service_type": "service_type_sk",
}


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration_seconds`` to cleaned trips; it can be zero or negative."""
    duration = clock.seconds_between("pickup_datetime_utc", "dropoff_datetime_utc")
    return trips.withColumn("trip_duration_seconds", duration)


def with_trip_keys(trips: DataFrame) -> DataFrame:
    """Add the nine dimension keys that can be derived directly from cleaned trips.

    The corresponding dimensions are built from the same trip values, so no lookup join is
    needed.
    """
    return trips.withColumnsRenamed(_CODE_KEYS).withColumns(
        {
            "pickup_date_sk": clock.date_key("pickup_datetime_utc"),
            "dropoff_date_sk": clock.date_key("dropoff_datetime_utc"),
            "pickup_time_sk": hour("pickup_datetime_utc"),
            "dropoff_time_sk": hour("dropoff_datetime_utc"),
        }
    )


def build_fact(
    trips: DataFrame, zones: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one fact row per cleaned trip; locations missing from ``zones`` get a null key."""
    fact = with_trip_keys(with_duration(trips))
    for prefix in ("pu", "do"):
        zone_keys = zones.selectExpr(f"taxi_zone_id AS {prefix}_zone_sk")
        fact = fact.join(
            zone_keys, expr(f"{prefix}_location_id = {prefix}_zone_sk"), "left"
        )
    return fact.selectExpr(*FACT_COLUMNS, *keep)
