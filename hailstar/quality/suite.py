"""Data-quality checks for each service's silver table, and a runner for table-driven rules."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hailstar.operators.combine import union_all
from hailstar.quality.checks import INVALID, Check, failing_rows, run_checks
from hailstar.services import Service
from hailstar.silver.trips import DECIMAL_SCALES

_TIMESTAMP_COLUMNS = ("pickup_datetime_utc", "dropoff_datetime_utc")
_CODE_COLUMNS = ("vendor_id", "rate_code_id", "pu_location_id", "do_location_id")

# Check thresholds. _LAST_DAY is compared as 00:00 on that date, so trips later that day are
# flagged. Silver has no airport_fee column yet, which the checks on that column report.
_FIRST_DAY = "2015-01-01"
_LAST_DAY = "2025-08-31"
_PLAUSIBLE_MAXIMUM = {
    "passenger_count": 10,
    "trip_distance": 100,
    "fare_amount": 500,
    "mta_tax": 60,
    "tolls_amount": 60,
    "improvement_surcharge": 60,
    "airport_fee": 150,
}

_RULES_PER_SCAN = 500


def silver_checks(service: Service) -> list[Check]:
    """Return the checks for a service's silver table."""
    code_cols = (
        (*_CODE_COLUMNS, "trip_type")
        if "trip_type" in service.schema.names
        else _CODE_COLUMNS
    )
    measure_cols = ("passenger_count", *DECIMAL_SCALES, "airport_fee")
    upper_bounds = _PLAUSIBLE_MAXIMUM.items()
    return [
        *(
            Check("not_null", column)
            for column in (*code_cols, "fare_amount", *_TIMESTAMP_COLUMNS)
        ),
        *(Check("non_negative", column) for column in (*code_cols, *measure_cols)),
        *(
            Check("max_less_than", column, str(bound), "warn")
            for column, bound in upper_bounds
        ),
        Check("column_a_lte_column_b", *_TIMESTAMP_COLUMNS),
        *(
            Check("max_timestamp_lte_fixed", column, _LAST_DAY)
            for column in _TIMESTAMP_COLUMNS
        ),
        *(
            Check("min_timestamp_gte_fixed", column, _FIRST_DAY)
            for column in _TIMESTAMP_COLUMNS
        ),
    ]


def check_silver(silver_dfs: Mapping[Service, DataFrame]) -> DataFrame:
    """Return the failure count and status of every check on each service's silver table."""
    results = union_all(
        run_checks(df, dict(enumerate(silver_checks(service)))).withColumn(
            "model", lit(f"silver_{service.name}")
        )
        for service, df in silver_dfs.items()
    )
    return results.select(
        "model", "column_name", "check_name", "severity", "failures", "status"
    )


def silver_failures(silver_dfs: Mapping[Service, DataFrame]) -> DataFrame:
    """Return the trips that fail ``check_silver``, with one row per trip and failed check."""
    return union_all(
        failing_rows(df, silver_checks(service)) for service, df in silver_dfs.items()
    )


def batch_rules_by_table(
    rules: DataFrame, tables: Collection[str]
) -> Iterator[tuple[str, dict[int, Check]]]:
    """Yield ``(table name, checks by rule ID)`` in batches of at most ``_RULES_PER_SCAN``."""
    matched_rules = rules.filter(col("table_name").isin(list(tables)))
    for batch in batched(matched_rules.toLocalIterator(), _RULES_PER_SCAN):
        checks_by_table: dict[str, dict[int, Check]] = defaultdict(dict)
        for rule in batch:
            severity = "warn" if rule.severity == "warn" else "error"
            check = Check(rule.check_name, rule.column_name, rule.argument, severity)
            checks_by_table[rule.table_name][rule.rule_id] = check
        yield from checks_by_table.items()


def run_rules(rules: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run rules against the given tables and return ``(rule_id, failures, status)`` for each.

    Each rule has a target ``table_name``, plus ``column_name``, ``check_name``, ``argument`` and
    ``severity``, which map to the fields of ``Check``.
    """
    unknown_table_results = rules.filter(
        ~col("table_name").isin(list(tables))
    ).selectExpr(
        "rule_id", "CAST(NULL AS BIGINT) AS failures", f"'{INVALID}' AS status"
    )
    results = (
        run_checks(tables[name], checks).selectExpr(
            "check_id AS rule_id", "failures", "status"
        )
        for name, checks in batch_rules_by_table(rules, tables)
    )
    return union_all([unknown_table_results, *results])
