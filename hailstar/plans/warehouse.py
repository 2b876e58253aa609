"""Build the stored silver and gold models from bronze, and refresh them incrementally by month."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailstar.bronze.deliveries import apply_new_revisions
from hailstar.concurrency import run_concurrently
from hailstar.functions import clock
from hailstar.gold.clustering import ClusteredFact, with_pickup_month
from hailstar.gold.dimensions import (
    TRIP_DIMENSIONS,
    key_usage,
    vendor_dimension,
    zone_dimension,
)
from hailstar.gold.fact import build_fact, with_trip_keys
from hailstar.gold.star import Star
from hailstar.months import SOURCE_MONTH, Month
from hailstar.operators.combine import union_all
from hailstar.plans.progress import BuildProgress, has_finished_build
from hailstar.services import SERVICES, Service
from hailstar.silver.trips import Feeds, clean_trips
from hailstar.silver.zones import stage_zones, with_zone_names
from hailstar.sources import files
from hailstar.sources.table import Table, partition_filter
from hailstar.tuning import limit_codegen_method_size, small_reads, unsorted_writes

logger = logging.getLogger(__name__)

# The dimension keys (days, hours and codes) used by each monthly file. Dimensions are rebuilt from
# this small table, so refreshing them never scans trips from other months.
_KEY_USAGE = "key_usage"

# Columns used only for storage layout; they are not part of any model's schema.
_LAYOUT_COLUMNS = (*SOURCE_MONTH, "pickup_year", "pickup_month", "misfiled")

Stage = Mapping[str, Callable[[], DataFrame]]


class Warehouse:
    """The silver and gold models stored under one root folder.

    Silver is partitioned by source file month, and the fact table by pickup month. Within a
    pickup month, trips from another month's file go into a separate ``misfiled=1`` partition. A
    reissued file can contain trips for any month, so this layout limits the rewrite to those small
    partitions and the file's own month.

    Rows from a bronze table are already grouped by source file, so silver is written without a
    shuffle. For input in any other order, set ``regroup`` to repartition it after cleaning.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        services: Sequence[Service] = SERVICES,
        regroup: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.services = tuple(services)
        self.regroup = regroup
        self.fact = ClusteredFact(
            spark, files.join(folder, "fact_trips"), split_by=["misfiled"]
        )
        service_models = [f"silver_{service.name}" for service in services]
        self.layers = {
            **dict.fromkeys(
                ["silver_zones", *service_models, "silver_trips"], "silver"
            ),
            **dict.fromkeys(["dim_zones", *TRIP_DIMENSIONS, "fact_trips"], "gold"),
        }
        self._partitioning = {
            **dict.fromkeys(service_models, SOURCE_MONTH),
            "silver_trips": ("service_type", *SOURCE_MONTH),
            _KEY_USAGE: ("source_service",),
        }

    def table(self, name: str) -> Table:
        if name == "fact_trips":
            return self.fact.table
        return Table(
            self.spark, files.join(self.folder, name), self._partitioning.get(name, ())
        )

    def is_built(self) -> bool:
        return has_finished_build(self.spark, self.folder)

    def read(self, model: str) -> DataFrame:
        return self.table(model).read().drop(*_LAYOUT_COLUMNS)

    def silver(self) -> dict[Service, DataFrame]:
        return {
            service: self.read(f"silver_{service.name}") for service in self.services
        }

    def star(self) -> Star:
        dimensions = {name: self.read(name) for name in ("dim_zones", *TRIP_DIMENSIONS)}
        return Star(self.read("fact_trips"), dimensions)

    def register_views(self) -> dict[str, DataFrame]:
        """Register each model's current data as a temp view and return the DataFrames by name."""
        models = dict(
            zip(self.layers, run_concurrently(self.spark, self.read, self.layers))
        )
        for name, df in models.items():
            df.createOrReplaceTempView(name)
        return models

    def build(
        self, bronze: Feeds, zone_lookup: DataFrame, read_from: Sequence[str] = ()
    ) -> DataFrame:
        """Write all models in dependency order and return each model's layer and row count.

        ``bronze`` must include the source month columns. ``read_from`` lists the input paths.
        If it is given and the previous build was interrupted with the same input files, only the
        unfinished models are written.
        """
        zones = stage_zones(zone_lookup)
        settings = repr(
            [(service.name, service.limits, service.vendors) for service in bronze]
        )
        progress = BuildProgress.begin(self.spark, self.folder, read_from, settings)

        def write_model(step: tuple[str, Callable[[], DataFrame]]) -> None:
            name, build_model = step
            table = self.table(name)
            if not progress.has_built(table):
                logger.info("Building %s", name)
                progress.mark_built(table.overwrite(build_model()))

        for stage in self._stages(bronze, zones):
            has_sorted_table = any(self.table(name).sort_by for name in stage)
            tuning_context = small_reads if has_sorted_table else unsorted_writes
            with limit_codegen_method_size(self.spark), tuning_context(self.spark):
                run_concurrently(self.spark, write_model, stage.items())
        progress.finish()
        return union_all(
            df.selectExpr(
                f"'{name}' AS model",
                f"'{self.layers[name]}' AS layer",
                "count(*) AS row_count",
            )
            for name, df in self.register_views().items()
        )

    def refresh(
        self, service: Service, bronze: DataFrame, months: Collection[Month]
    ) -> None:
        """Refresh all models from the current ``bronze`` data for the given service and months.

        Trips are replaced or deleted by source file, regardless of pickup time. The refresh is
        idempotent, even after an interruption.
        """
        zones = self.read("silver_zones")
        service_table = self.table(f"silver_{service.name}")
        unified_table = self.table("silver_trips")
        service_table.replace_partitions(
            self._silver(
                bronze.filter(partition_filter(SOURCE_MONTH, months)), service, zones
            ),
            months,
        )
        trips = service_table.read(months)
        source_partitions = [(service.name, *month) for month in months]
        steps = (
            lambda: unified_table.replace_partitions(trips, source_partitions),
            lambda: self._refresh_fact(_fact(trips, zones), source_partitions),
            lambda: self._refresh_dimensions(
                _key_usage_by_file(trips), service, months
            ),
        )
        run_concurrently(self.spark, call, steps)
        self.register_views()

    def apply_issues(self, service: Service, revisions: DataFrame) -> None:
        """Refresh the months for which ``revisions`` has a newer revision than the last applied."""
        state_path = files.join(
            self.table(f"silver_{service.name}").path, "_issues.json"
        )
        apply_new_revisions(revisions, state_path, partial(self.refresh, service))

    def _silver(
        self, bronze: DataFrame, service: Service, zones: DataFrame
    ) -> DataFrame:
        trips = clean_trips(bronze, service, keep=SOURCE_MONTH)
        table = self.table(f"silver_{service.name}")
        return with_zone_names(table.gather(trips) if self.regroup else trips, zones)

    def _stages(self, bronze: Feeds, zones: DataFrame) -> list[Stage]:
        """Return the table builders, grouped into stages that depend only on earlier stages."""

        def read_table(name: str) -> DataFrame:
            return self.table(name).read()

        def build_silver(service: Service) -> DataFrame:
            return self._silver(bronze[service], service, read_table("silver_zones"))

        service_builders = {
            f"silver_{service.name}": partial(build_silver, service)
            for service in bronze
        }
        return [
            {"silver_zones": lambda: zones},
            {
                **service_builders,
                "dim_zones": lambda: zone_dimension(read_table("silver_zones")),
            },
            {"silver_trips": lambda: union_all(map(read_table, service_builders))},
            {
                "fact_trips": lambda: self.fact.arrange(
                    _fact(read_table("silver_trips"), read_table("silver_zones"))
                ),
                _KEY_USAGE: lambda: _key_usage_by_file(read_table("silver_trips")),
            },
            {name: partial(self._dimension, name) for name in TRIP_DIMENSIONS},
        ]

    def _dimension(self, name: str) -> DataFrame:
        build_vendor_dimension = partial(vendor_dimension, services=self.services)
        build_dimension = (TRIP_DIMENSIONS | {"dim_vendor": build_vendor_dimension})[
            name
        ]
        return build_dimension(self.table(_KEY_USAGE).read())

    def _refresh_fact(
        self, updates_df: DataFrame, source_partitions: Collection[tuple[str, int, int]]
    ) -> None:
        table = self.fact.table
        table.recover()
        is_replaced = partition_filter(
            ("service_type_sk", *SOURCE_MONTH), source_partitions
        )
        stale_misfiled_df = table.read().filter("misfiled = 1").filter(is_replaced)
        affected_partitions = table.partitions_of(
            with_pickup_month(updates_df).unionByName(stale_misfiled_df)
        )
        affected_partitions |= {
            (year, month, 0) for _, year, month in source_partitions
        }

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            return self.fact.arrange(
                existing_df.filter(~is_replaced).unionByName(
                    with_pickup_month(updates_df)
                )
            )

        table.revise(affected_partitions, apply_updates)

    def _refresh_dimensions(
        self, updates_df: DataFrame, service: Service, months: Collection[Month]
    ) -> None:
        usage_table = self.table(_KEY_USAGE)
        usage_table.recover()
        usage_table.revise(
            [(service.name,)],
            lambda existing_df: usage_table.gather(
                existing_df.filter(~partition_filter(SOURCE_MONTH, months)).unionByName(
                    updates_df
                )
            ),
        )
        run_concurrently(
            self.spark,
            lambda name: self.table(name).overwrite(self._dimension(name)),
            TRIP_DIMENSIONS,
        )


def _fact(trips: DataFrame, zones: DataFrame) -> DataFrame:
    is_misfiled = clock.month_number_from_key("pickup_date_sk") != clock.month_number(
        *SOURCE_MONTH
    )
    return build_fact(trips, zones, keep=SOURCE_MONTH).withColumn(
        "misfiled", is_misfiled.cast("int")
    )


def _key_usage_by_file(trips: DataFrame) -> DataFrame:
    keyed_trips = with_trip_keys(
        trips.withColumn("source_service", col("service_type"))
    )
    return key_usage(keyed_trips, by=("source_service", *SOURCE_MONTH))
