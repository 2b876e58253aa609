"""Star schema: the fact table, its dimensions and the joins between them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hailstar.concurrency import run_concurrently
from hailstar.gold.dimensions import RELATIONSHIPS, TRIP_DIMENSIONS, key_usage
from hailstar.operators.combine import as_lookup
from hailstar.sources import scratch

# Fact table foreign key -> {output column: dimension attribute}.
_FLAT_ATTRIBUTES = {
    "pickup_date_sk": {
        "pickup_date": "date_key",
        "pickup_day_name": "day_of_week_name",
    },
    "pickup_time_sk": {"pickup_slot": "time_slot"},
    "dropoff_date_sk": {"dropoff_date": "date_key"},
    "dropoff_time_sk": {"dropoff_slot": "time_slot"},
    "pu_zone_sk": {"pickup_borough": "borough", "pickup_zone": "zone_id"},
    "do_zone_sk": {"dropoff_borough": "borough", "dropoff_zone": "zone_id"},
    "vendor_sk": {"vendor_description": "vendor_description"},
    "rate_code_sk": {"rate_code_description": "rate_code_description"},
    "payment_type_sk": {"payment_type_description": "payment_type_description"},
    "trip_type_sk": {"trip_type_description": "trip_type_description"},
}
_FLAT_MEASURES = (
    "passenger_count",
    "trip_distance",
    "tip_amount",
    "total_amount",
    "trip_duration_seconds",
)


def filter_known_pickup_zones(fact: DataFrame) -> DataFrame:
    """Keep trips whose pickup location is in the zone lookup."""
    return fact.filter("pu_zone_sk IS NOT NULL")


def filter_known_zones(fact: DataFrame) -> DataFrame:
    """Keep trips whose pickup and dropoff locations are both in the zone lookup."""
    return fact.filter("pu_zone_sk IS NOT NULL AND do_zone_sk IS NOT NULL")


def join_dimension(
    rows: DataFrame, key: str, dimension: DataFrame, **attributes: str
) -> DataFrame:
    """Left join ``dimension`` on the foreign ``key``, adding ``alias="attribute"`` columns.

    Rows with a null key are kept, with null attributes.
    """
    _, dimension_key = RELATIONSHIPS[key]
    aliased_cols = (
        f"{attribute} AS {alias}" for alias, attribute in attributes.items()
    )
    return rows.join(
        dimension.selectExpr(f"{dimension_key} AS {key}", *aliased_cols), key, "left"
    )


@dataclass(frozen=True)
class Star:
    fact: DataFrame
    dimensions: Mapping[str, DataFrame]

    @classmethod
    def around(cls, fact: DataFrame, zones: DataFrame) -> Star:
        """Build a star schema, deriving the seven non-zone dimensions in one pass over ``fact``."""
        usage = scratch.materialize(key_usage(fact))
        trip_dimensions = {
            name: build(usage) for name, build in TRIP_DIMENSIONS.items()
        }
        return cls(fact, {"dim_zones": zones, **trip_dimensions})

    def flatten(self) -> DataFrame:
        """Denormalize trips between known zones, joining each dimension once per role."""
        dimension_names = {RELATIONSHIPS[key][0] for key in _FLAT_ATTRIBUTES}
        lookup_dfs = run_concurrently(
            self.fact.sparkSession, as_lookup, map(self.dimensions.get, dimension_names)
        )
        lookups = dict(zip(dimension_names, lookup_dfs))
        trips = filter_known_zones(self.fact)
        for key, attributes in _FLAT_ATTRIBUTES.items():
            trips = join_dimension(
                trips, key, lookups[RELATIONSHIPS[key][0]], **attributes
            )
        attribute_cols = (
            name for attributes in _FLAT_ATTRIBUTES.values() for name in attributes
        )
        return trips.selectExpr(
            "service_type_sk AS service_type", *attribute_cols, *_FLAT_MEASURES
        )
