"""Incremental refresh of the standard reports, without reprocessing historical trips.

Every report, including exact percentiles and rankings, is derived from additive partial
aggregates. These are stored per monthly source file, so a new revision of a file replaces only
that file's aggregates before the reports are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hailstar.bronze.deliveries import apply_new_revisions
from hailstar.concurrency import run_concurrently
from hailstar.gold.dimensions import zone_dimension
from hailstar.gold.fact import build_fact
from hailstar.months import SOURCE_MONTH, Month
from hailstar.operators.combine import sum_by_keys
from hailstar.reports import demand, revenue, travel
from hailstar.reports.standard import Report
from hailstar.services import Service
from hailstar.silver.trips import Feeds, unify_trips
from hailstar.silver.zones import stage_zones
from hailstar.sources import files
from hailstar.sources.table import Table, partition_filter

_SOURCE_FILE_KEY = ("service_type_sk", *SOURCE_MONTH)


def _revenue_report(sums: DataFrame, zones: DataFrame) -> DataFrame:
    totals = sum_by_keys(["month", "borough"])(sums.drop(*_SOURCE_FILE_KEY))
    return revenue.format_revenue_report(totals.withColumns(revenue.revenue_labels()))


_PARTIAL_AGGREGATES: dict[str, Report] = {
    "routes": lambda fact, zones: demand.route_counts(fact, *_SOURCE_FILE_KEY),
    "zones": lambda fact, zones: demand.zone_counts(fact, *_SOURCE_FILE_KEY),
    "hours": lambda fact, zones: demand.hour_counts(fact, *_SOURCE_FILE_KEY),
    "revenue": lambda fact, zones: revenue.borough_month_sums(
        fact, zones, *_SOURCE_FILE_KEY
    ),
    "speeds": lambda fact, zones: travel.speed_sums(fact, *_SOURCE_FILE_KEY),
    "durations": lambda fact, zones: travel.duration_counts(fact, *_SOURCE_FILE_KEY),
}

# Maps each report to its partial aggregate and final aggregation function.
_SUMMARIES: dict[str, tuple[str, Report]] = {
    "top_zones_monthly": ("zones", demand.rank_zones),
    "top_routes_monthly": ("routes", demand.rank_routes),
    "revenue_tips_by_borough": ("revenue", _revenue_report),
    "speed_by_borough_hour": ("speeds", travel.speeds_by_borough),
    "duration_percentiles": (
        "durations",
        partial(travel.zone_durations, weight="count"),
    ),
    "trips_by_weekday_hour": (
        "hours",
        lambda hours, zones: demand.aggregate_by_weekday_hour(hours),
    ),
    "peak_hours": ("hours", lambda hours, zones: demand.top_weekday_hours(hours)),
}


class MaterializedReports:
    """The standard reports, stored in one folder with their partial aggregates and zone lookup."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = files.join(folder, "stored_reports")
        self._zones = self._table("zones")

    def read(self) -> dict[str, DataFrame]:
        return {name: self._table(name).read() for name in _SUMMARIES}

    def start(self, bronze: Feeds, zone_lookup: DataFrame) -> None:
        """Aggregate the full history and write the reports, unless the initial load is complete."""
        marker_path = files.join(self.folder, "_started.json")
        if files.exists(self.spark, marker_path):
            return
        self._zones.overwrite(stage_zones(zone_lookup))
        self._update(
            bronze, lambda table, aggregate: table.overwrite(table.gather(aggregate))
        )
        files.write_json(self.spark, marker_path, {})

    def apply_issues(self, service: Service, revisions: DataFrame) -> None:
        """Refresh the months for which ``revisions`` has a newer revision than the last applied."""
        state_path = files.join(self.folder, f"_{service.name}_issues.json")
        apply_new_revisions(revisions, state_path, partial(self.refresh, service))

    def refresh(
        self, service: Service, bronze: DataFrame, months: Collection[Month]
    ) -> None:
        """Recompute a service's aggregates for the given source months and rebuild the reports.

        Idempotent: rerunning a completed or interrupted refresh produces the same reports.
        """
        month_filter = partition_filter(SOURCE_MONTH, months)

        def replace_months(table: Table, aggregate: DataFrame) -> None:
            table.recover()
            table.revise(
                {(service.name, month.year) for month in months},
                lambda existing: table.gather(
                    existing.filter(~month_filter).unionByName(aggregate)
                ),
            )

        self._update({service: bronze.filter(month_filter)}, replace_months)

    def _table(self, name: str, *partition_by: str) -> Table:
        return Table(self.spark, files.join(self.folder, name), partition_by)

    def _tally_table(self, name: str) -> Table:
        return self._table(f"tallies/{name}", "service_type_sk", "source_year")

    def _update(
        self, bronze: Feeds, write: Callable[[Table, DataFrame], object]
    ) -> None:
        staged_zones = self._zones.read()
        fact = build_fact(
            unify_trips(bronze, keep=SOURCE_MONTH), staged_zones, keep=SOURCE_MONTH
        )
        zones = zone_dimension(staged_zones)

        def update_aggregate(name: str) -> None:
            write(self._tally_table(name), _PARTIAL_AGGREGATES[name](fact, zones))

        def publish_report(name: str) -> None:
            source, summarise = _SUMMARIES[name]
            self._table(name).overwrite(
                summarise(self._tally_table(source).read(), zones)
            )

        run_concurrently(self.spark, update_aggregate, _PARTIAL_AGGREGATES)
        run_concurrently(self.spark, publish_report, _SUMMARIES)
