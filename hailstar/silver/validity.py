"""Validation predicates for raw rows, built from a service's limits.

Cleaning, quarantine and audits share these predicates so that their results stay consistent.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from hailstar.functions import clock
from hailstar.services import Limit, Service


def align_columns(raw: DataFrame, service: Service) -> DataFrame:
    """Align raw rows to the column names shared by all services, leaving values unchanged."""
    renames = {
        service.pickup_column: "pickup_datetime",
        service.dropoff_column: "dropoff_datetime",
    }
    added_cols = {"service_type": lit(service.name)}
    if "trip_type" not in service.schema.names:
        added_cols["trip_type"] = expr("CAST(NULL AS DOUBLE)")
    return raw.withColumnsRenamed(renames).withColumns(added_cols)


def _comparison_sql(column: str, operator: str, bound: float | datetime | None) -> str:
    if bound is None:
        return "false"
    literal = clock.time_literal(bound) if isinstance(bound, datetime) else bound
    return f"{column} {operator} {literal}"


def _null_predicate(limit: Limit) -> str:
    return f"{limit.column} IS NULL"


def _below_minimum_predicate(limit: Limit) -> str:
    return _comparison_sql(
        limit.column, "<" if limit.low_inclusive else "<=", limit.low
    )


def _above_maximum_predicate(limit: Limit) -> str:
    return _comparison_sql(
        limit.column, ">" if limit.high_inclusive else ">=", limit.high
    )


_VIOLATION_PREDICATES = {
    "null": _null_predicate,
    "low": _below_minimum_predicate,
    "high": _above_maximum_predicate,
}


def violates_limits(limits: Iterable[Limit], *violations: str) -> Column:
    """Check whether any limit has one of the given violation types: 'null', 'low' or 'high'."""
    predicates = [
        _VIOLATION_PREDICATES[violation](limit)
        for limit in limits
        for violation in violations
    ]
    return expr(" OR ".join(predicates) or "false")


def is_valid(limits: Iterable[Limit]) -> Column:
    """Check whether an aligned row meets all limits. Never null; supports predicate pushdown."""
    return ~violates_limits(limits, *_VIOLATION_PREDICATES)


def reasons(limits: Iterable[Limit]) -> Column:
    """List an aligned row's violations as sorted, comma-separated ``column:violation`` entries."""
    case_exprs = []
    for limit in sorted(limits, key=lambda limit: f"{limit.column}:"):
        when_clauses = (
            f"WHEN {predicate(limit)} THEN '{limit.column}:{violation}'"
            for violation, predicate in _VIOLATION_PREDICATES.items()
        )
        case_exprs.append(f"CASE {' '.join(when_clauses)} END")
    return expr(f"concat_ws(',', {', '.join(case_exprs)})")
