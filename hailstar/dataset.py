"""Silver and gold models as lazy views over an input folder, for read-only queries."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from hailstar.concurrency import run_concurrently
from hailstar.gold.dimensions import zone_dimension
from hailstar.gold.fact import build_fact, with_trip_keys
from hailstar.silver.trips import Feeds, unify_trips
from hailstar.silver.zones import stage_zones, with_zone_names
from hailstar.sources.inputs import InputFolder


class Dataset:
    """Lazy models whose plans are built on first access. Queries compute only required columns."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.inputs = InputFolder(spark, folder)

    @cached_property
    def feeds(self) -> Feeds:
        return self.inputs.feeds()

    @cached_property
    def staged_zones(self) -> DataFrame:
        return stage_zones(self.inputs.zone_lookup())

    @cached_property
    def zones(self) -> DataFrame:
        """The zone dimension."""
        return zone_dimension(self.staged_zones)

    @cached_property
    def trips(self) -> DataFrame:
        """Cleaned trips for all services, without zone names."""
        return unify_trips(self.feeds)

    @cached_property
    def silver(self) -> DataFrame:
        """Cleaned trips with pickup and dropoff borough and zone names."""
        return with_zone_names(*self._trips_and_zones())

    @cached_property
    def trip_keys(self) -> DataFrame:
        """Cleaned trips with all fact table keys that do not require the zone lookup."""
        return with_trip_keys(self.trips)

    @cached_property
    def fact(self) -> DataFrame:
        return build_fact(*self._trips_and_zones())

    def _trips_and_zones(self) -> list[DataFrame]:
        """Build the trips query plan while Spark validates the zone lookup."""
        return run_concurrently(
            self.inputs.spark, partial(getattr, self), ["trips", "staged_zones"]
        )
