"""Validate stored models against data quality rules and persist failing rows for inspection."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    map_from_arrays,
    try_element_at,
)

from hailstar.concurrency import run_concurrently
from hailstar.operators.combine import union_all
from hailstar.plans.warehouse import Warehouse
from hailstar.quality.checks import find_failing_rows
from hailstar.quality.suite import batch_rules_by_table, run_rules
from hailstar.services import SERVICES, Service
from hailstar.silver.trips import SILVER_NAMES
from hailstar.sources.table import Table
from hailstar.tuning import limit_codegen_method_size, small_reads

RULE_RESULTS = "rule_results"


def _raw_to_silver_columns(service: Service) -> dict[str, str]:
    """Return the raw-to-silver name mapping for columns that silver renames."""
    return {
        raw: name for raw, name in SILVER_NAMES.items() if raw in service.schema.names
    } | {
        service.pickup_column: "pickup_datetime_utc",
        service.dropoff_column: "dropoff_datetime_utc",
        "store_and_fwd_flag": "stored_and_forwarded",
    }


# Maps each raw table to its downstream model and that model's column renames.
_RAW_TABLE_TO_MODEL = {
    **{
        f"{service.name}_trips": (
            f"silver_{service.name}",
            _raw_to_silver_columns(service),
        )
        for service in SERVICES
    },
    "taxi_zones": ("dim_zones", {"locationid": "zone_sk", "zone": "zone_id"}),
}


def _lookup_or_default(
    key: Column, mapping: Mapping[str, str], default_col: str
) -> Column:
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(lookup, key), default_col)


def map_rules_to_models(rules: DataFrame) -> DataFrame:
    """Rewrite raw-table rules to target the downstream models, leaving other rules unchanged."""
    table_map = {table: model for table, (model, _) in _RAW_TABLE_TO_MODEL.items()}
    column_map = {
        f"{table}/{raw}": name
        for table, (_, renames) in _RAW_TABLE_TO_MODEL.items()
        for raw, name in renames.items()
    }
    mapped_columns = {
        name: _lookup_or_default(
            concat("table_name", lit("/"), lower(name)), column_map, name
        )
        for name in ("column_name", "argument")
    }
    return rules.withColumns(
        {
            **mapped_columns,
            "table_name": _lookup_or_default(
                col("table_name"), table_map, "table_name"
            ),
        }
    )


def offending_rows(warehouse: Warehouse, model: str) -> Table:
    """Return the table of a model's failing rows from the latest audit, tagged with ``rule_id``."""
    return warehouse.table(f"offending_rows/{model}")


def audit_models(warehouse: Warehouse, rules: DataFrame) -> DataFrame:
    """Run rules whose ``table_name`` is a model, and persist the results and failing rows.

    Returns each rule's ``model``, ``failures``, ``status`` and ``stored_rows`` (counted from the
    written output). An invalid rule does not block the others. The output overwrites all previous
    audit results, and the models are not modified.
    """
    with limit_codegen_method_size(warehouse.spark), small_reads(warehouse.spark):
        return _run_audit(warehouse, rules)


def _run_audit(warehouse: Warehouse, rules: DataFrame) -> DataFrame:
    models = warehouse.register_views()
    check_batches = defaultdict(list)
    for model, checks in batch_rules_by_table(rules, models):
        check_batches[model].append(checks)

    def write_failing_rows(model: str) -> DataFrame:
        failing_df = union_all(
            find_failing_rows(models[model], checks)
            for checks in check_batches[model] or [{}]
        )
        table = offending_rows(warehouse, model)
        return table.overwrite(
            failing_df.withColumnRenamed("check_id", "rule_id")
        ).read()

    written_dfs = run_concurrently(warehouse.spark, write_failing_rows, models)
    counts = (
        union_all(df.select("rule_id") for df in written_dfs).groupBy("rule_id").count()
    )
    results = (
        rules.selectExpr("rule_id", "table_name AS model")
        .join(run_rules(rules, models), "rule_id")
        .join(counts, "rule_id", "left")
        .selectExpr(
            "rule_id",
            "model",
            "failures",
            "status",
            "coalesce(count, 0) AS stored_rows",
        )
    )
    return warehouse.table(RULE_RESULTS).overwrite(results).read()
