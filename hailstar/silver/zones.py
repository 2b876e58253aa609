"""The zone lookup, which maps pickup and dropoff location IDs to borough and zone names.

Joins use no broadcast hint: the lookup is read directly from files, so Spark knows its size and
broadcasts it automatically as long as it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


class DuplicateZoneError(ValueError):
    """The lookup has a duplicate location ID, which would duplicate trips when joined."""


def stage_zones(lookup: DataFrame) -> DataFrame:
    """Return the lookup as ``(taxi_zone_id, borough, zone_id)``; ``zone_id`` is the zone name.

    Raises ``DuplicateZoneError`` on duplicate location IDs, before any trips are joined.
    """
    zones = lookup.selectExpr(
        "CAST(locationid AS BIGINT) AS taxi_zone_id",
        "CAST(borough AS STRING) AS borough",
        "CAST(zone AS STRING) AS zone_id",
    )
    id_counts = zones.filter("taxi_zone_id IS NOT NULL").groupBy("taxi_zone_id").count()
    duplicate = id_counts.filter("count > 1").head()
    if duplicate is not None:
        raise DuplicateZoneError(
            f"The zone lookup lists location {duplicate.taxi_zone_id} {duplicate['count']} times"
        )
    return zones


def with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join the pickup and dropoff borough and zone names. Unmatched locations get nulls."""
    columns = trips.columns
    for prefix, join_key in (
        ("pickup", "pu_location_id"),
        ("dropoff", "do_location_id"),
    ):
        zone_names = zones.selectExpr(
            f"taxi_zone_id AS {join_key}",
            f"borough AS {prefix}_borough",
            f"zone_id AS {prefix}_zone",
        )
        trips = trips.join(zone_names, join_key, "left")
        columns += [f"{prefix}_borough", f"{prefix}_zone"]
    return trips.selectExpr(*columns)
