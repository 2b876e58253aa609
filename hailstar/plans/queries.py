"""Named warehouse jobs. They treat the input tables as bronze and build under ``target``.

All jobs except ``warehouse_build`` reuse the completed build in ``target``, if one exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailstar.plans.audit import map_rules_to_models, audit_models
from hailstar.plans.warehouse import Warehouse
from hailstar.reports.standard import STANDARD_REPORTS, build_reports, union_reports
from hailstar.services import YELLOW
from hailstar.sources.inputs import InputFolder, with_source_month
from hailstar.sources.scratch import target_or_scratch


def _open_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    return Warehouse(spark, target_or_scratch(spark, target), regroup=True)


def _build(warehouse: Warehouse, folder: str) -> DataFrame:
    inputs = InputFolder(warehouse.spark, folder)
    return warehouse.build(
        inputs.bronze_feeds(), inputs.zone_lookup(), read_from=[folder]
    )


def _ensure_warehouse_built(
    spark: SparkSession, folder: str, target: str | None
) -> Warehouse:
    warehouse = _open_warehouse(spark, target)
    if not warehouse.is_built():
        _build(warehouse, folder)
    return warehouse


def warehouse_build(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the 13 silver and gold models, register them as temp views and return row counts."""
    return _build(_open_warehouse(spark, target), folder)


def gold_refresh_months(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the models for reissued yellow months and return the fact table."""
    warehouse = _ensure_warehouse_built(spark, folder, target)
    warehouse.apply_issues(
        YELLOW, with_source_month(InputFolder(spark, folder).reissues(YELLOW))
    )
    return warehouse.read("fact_trips")


def stored_star_answers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Union the seven standard reports, using only the stored fact table and zone dimension."""
    star_tables = map(
        _ensure_warehouse_built(spark, folder, target).read, ("fact_trips", "dim_zones")
    )
    return union_reports(build_reports(*star_tables, STANDARD_REPORTS))


def stored_model_audit(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Run ``quality_rules`` on the stored models and persist each failing row with its rule ID."""
    rules = InputFolder(spark, folder).table("quality_rules")
    return audit_models(
        _ensure_warehouse_built(spark, folder, target), map_rules_to_models(rules)
    )
