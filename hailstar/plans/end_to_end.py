"""End-to-end pipeline from monthly source files to validated models and CSV reports."""

from __future__ import annotations

from collections.abc import Sequence
from operator import call

from pyspark.sql import SparkSession

from hailstar.bronze.backfill import backfill
from hailstar.bronze.store import BronzeStore, Run
from hailstar.concurrency import run_concurrently
from hailstar.months import Month
from hailstar.plans.warehouse import Warehouse
from hailstar.quality.suite import check_silver
from hailstar.reports.standard import export_reports
from hailstar.services import SERVICES, Service
from hailstar.sources import files
from hailstar.sources.inputs import InputFolder
from hailstar.sources.monthly_files import get_available_month_range
from hailstar.tuning import use_zstd_compression

CHECK_RESULTS = "check_results"
REPORTS = "reports"


def run_all(
    spark: SparkSession,
    source: str,
    target: str,
    month_range: tuple[Month, Month] | None = None,
    services: Sequence[Service] = SERVICES,
    run: Run | None = None,
) -> Warehouse:
    """Load bronze, build the models, record check results and export the standard reports.

    ``source`` contains the monthly files and ``taxi_zones.parquet``. All available months are
    loaded unless an inclusive ``month_range`` is given. Bad files and failed checks are recorded
    without failing the run. Every step overwrites its own output, so reruns are idempotent: no
    trips are lost or duplicated, even after an interruption.
    """
    zone_lookup = InputFolder(spark, source).table("taxi_zones")
    start_month, end_month = month_range or get_available_month_range(
        spark, services, source
    )
    bronze = BronzeStore(spark, target)
    warehouse = Warehouse(spark, target, services)
    with use_zstd_compression(spark):
        backfill(spark, services, start_month, end_month, source, target, run=run)
        warehouse.build(
            {service: bronze.read(service) for service in services}, zone_lookup
        )

    fact = warehouse.read("fact_trips")
    zones = warehouse.read("dim_zones")
    steps = (
        lambda: warehouse.table(CHECK_RESULTS).overwrite(
            check_silver(warehouse.silver())
        ),
        lambda: export_reports(fact, zones, files.join(target, REPORTS)),
    )
    run_concurrently(spark, call, steps)
    return warehouse
