"""Declarative data quality checks. All row-level checks on a table run in a single scan.

A failing or invalid check is reported through its status and never blocks other checks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from hailstar.functions import clock
from hailstar.functions.quoting import quoted
from hailstar.operators.combine import as_lookup, union_all
from hailstar.sources.literals import create_literal_df

INVALID = "invalid"
MISSING_COLUMN = "missing_column"

_NUMERIC_TYPES = (NumericType,)
_TEMPORAL_TYPES = (TimestampNTZType, TimestampType, DateType)
_DECIMAL_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)", re.ASCII)
_TIMESTAMP_PATTERN = re.compile(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", re.ASCII)
_FALSE_PREDICATE = "false"
_CHECK_METADATA_SCHEMA = "check_name STRING, column_name STRING, severity STRING"


@dataclass(frozen=True)
class Check:
    """A check on a single column, whose name is matched case-insensitively.

    ``name`` determines which rows fail. Nulls fail only ``not_null``, bounds are inclusive,
    and an unparseable bound fails no rows.

    - ``not_null``: nulls.
    - ``non_negative``: numbers below zero.
    - ``max_less_than``: numbers above ``argument``.
    - ``column_a_lte_column_b``: values above the column named by ``argument``.
    - ``max_timestamp_lte_fixed``, ``min_timestamp_gte_fixed``: timestamps after or before
      ``argument`` respectively, formatted as YYYY-MM-DD with an optional HH:MM:SS.
    - ``unique``: counts distinct duplicated values rather than rows.

    For a custom check, use any name and a SQL ``condition`` that is true for failing rows.
    """

    name: str
    column: str
    argument: str | None = None
    severity: str = "error"
    condition: str | None = None


class _UnrunnableCheckError(Exception):
    """Raised when a check cannot run on a table. The argument is the status to report."""


def _find_field(schema: StructType, name: str | None) -> StructField:
    for field in schema:
        if name is not None and field.name.lower() == name.lower():
            return field
    raise _UnrunnableCheckError(MISSING_COLUMN)


def _require_type(field: StructField, allowed_types: tuple[type, ...]) -> str:
    if not isinstance(field.dataType, allowed_types):
        raise _UnrunnableCheckError(INVALID)
    return quoted(field.name)


def _null_predicate(check: Check, schema: StructType) -> str:
    return f"{quoted(_find_field(schema, check.column).name)} IS NULL"


def _negative_predicate(check: Check, schema: StructType) -> str:
    return f"{_require_type(_find_field(schema, check.column), _NUMERIC_TYPES)} < 0"


def _above_maximum_predicate(check: Check, schema: StructType) -> str:
    field = _find_field(schema, check.column)
    column = _require_type(field, _NUMERIC_TYPES)
    if not _DECIMAL_PATTERN.fullmatch(check.argument or ""):
        return _FALSE_PREDICATE
    bound = Decimal(check.argument)
    if isinstance(field.dataType, IntegralType):
        bound = Decimal(math.floor(bound))
    is_exact = not isinstance(field.dataType, (FloatType, DoubleType))
    if is_exact and len(f"{bound:f}") <= 38:
        return f"{column} > {bound:f}BD"
    return f"{column} > CAST('{bound:f}' AS DOUBLE)"


def _above_column_predicate(check: Check, schema: StructType) -> str:
    left = _find_field(schema, check.column)
    right = _find_field(schema, check.argument)
    allowed_types = (
        _TEMPORAL_TYPES
        if isinstance(left.dataType, _TEMPORAL_TYPES)
        else _NUMERIC_TYPES
    )
    return (
        f"{_require_type(left, allowed_types)} > {_require_type(right, allowed_types)}"
    )


def _time_bound_predicate(check: Check, schema: StructType, operator: str) -> str:
    column = _require_type(_find_field(schema, check.column), _TEMPORAL_TYPES)
    if not _TIMESTAMP_PATTERN.fullmatch(check.argument or ""):
        return _FALSE_PREDICATE
    try:
        return f"{column} {operator} {clock.time_literal(datetime.fromisoformat(check.argument))}"
    except ValueError:
        return _FALSE_PREDICATE


_ROW_CHECKS = {
    "not_null": _null_predicate,
    "non_negative": _negative_predicate,
    "max_less_than": _above_maximum_predicate,
    "column_a_lte_column_b": _above_column_predicate,
    "max_timestamp_lte_fixed": lambda check, schema: _time_bound_predicate(
        check, schema, ">"
    ),
    "min_timestamp_gte_fixed": lambda check, schema: _time_bound_predicate(
        check, schema, "<"
    ),
}


def _failure_predicate(check: Check, df: DataFrame) -> str:
    """Return a SQL predicate matching failing rows. Custom conditions are validated separately."""
    if check.condition is not None:
        _find_field(df.schema, check.column)
        try:
            df.filter(check.condition).selectExpr(f"count_if({check.condition})")
        except AnalysisException as error:
            raise _UnrunnableCheckError(INVALID) from error
        return check.condition
    if check.name not in _ROW_CHECKS:
        raise _UnrunnableCheckError(INVALID)
    return _ROW_CHECKS[check.name](check, df.schema)


def _check_metadata(check: Check) -> tuple[str, str, str]:
    return check.name, check.column, check.severity


def _count_failures(df: DataFrame, predicates: Mapping[int, str]) -> DataFrame:
    count_exprs = (
        f"struct({check_id}L, count_if({predicate}))"
        for check_id, predicate in predicates.items()
    )
    return df.selectExpr(f"array({', '.join(count_exprs)}) AS counts").selectExpr(
        "inline(counts) AS (check_id, failures)"
    )


def _count_duplicates(df: DataFrame, check_id: int, column: str) -> DataFrame:
    duplicates = find_duplicate_values(df, column)
    return duplicates.selectExpr(f"{check_id}L AS check_id", "count(*) AS failures")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null ``value`` that fails a ``unique`` check, with its count as ``copies``."""
    values = df.selectExpr(f"{quoted(column)} AS value").filter("value IS NOT NULL")
    return values.groupBy("value").agg(count("*").alias("copies")).filter("copies > 1")


def run_checks(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    """Run the checks and return one row per check ID, with its ``failures`` and ``status``.

    The status is 'pass', or the check's severity if it fails. A check that cannot run has a null
    failure count and the status 'missing_column', or 'invalid' if it is unknown, malformed or
    incompatible with the column's type.
    """
    predicates, count_dfs, error_statuses = {}, [], {}
    for check_id, check in checks.items():
        try:
            if check.name == "unique":
                column = _find_field(df.schema, check.column).name
                count_dfs.append(_count_duplicates(df, check_id, column))
            else:
                predicates[check_id] = _failure_predicate(check, df)
        except _UnrunnableCheckError as status:
            error_statuses[check_id] = str(status)
    if predicates:
        count_dfs.append(_count_failures(df, predicates))

    spark = df.sparkSession
    metadata_df = create_literal_df(
        spark,
        [
            (key, *_check_metadata(check), error_statuses.get(key))
            for key, check in checks.items()
        ],
        f"check_id BIGINT, {_CHECK_METADATA_SCHEMA}, unusable STRING",
    )
    failure_counts = union_all(
        count_dfs or [create_literal_df(spark, [], "check_id BIGINT, failures BIGINT")]
    )
    status = expr("coalesce(unusable, IF(failures = 0, 'pass', severity))")
    return (
        metadata_df.join(failure_counts, "check_id", "left")
        .withColumn("status", status)
        .drop("unusable")
    )


def find_failing_rows(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    """Return each row once per check it fails, with ``check_id`` as the first column.

    ``unique`` fails every row with a duplicated value. Checks that cannot run are skipped.
    """
    columns = [quoted(name) for name in df.columns]
    predicates, duplicate_dfs = {}, []
    for check_id, check in checks.items():
        try:
            if check.name == "unique":
                column = _find_field(df.schema, check.column).name
                values = as_lookup(find_duplicate_values(df, column).select("value"))
                matched_df = df.join(
                    values, df[quoted(column)] == values["value"], "left_semi"
                )
                duplicate_dfs.append(
                    matched_df.selectExpr(f"{check_id}L AS check_id", *columns)
                )
            else:
                predicates[check_id] = _failure_predicate(check, df)
        except _UnrunnableCheckError:
            continue
    if not predicates:
        return union_all(
            [df.selectExpr("0L AS check_id", *columns).limit(0), *duplicate_dfs]
        )
    # A single filter on all the predicates would also work, but Spark takes minutes to plan it:
    # constraint propagation expands the filter for every combination of its aliased columns.
    results_if_failed = "IF(array_contains(verdicts, true), verdicts, NULL)"
    check_ids = ", ".join(f"{check_id}L" for check_id in predicates)
    failing_df = (
        df.selectExpr("*", f"array({', '.join(predicates.values())}) AS verdicts")
        .selectExpr("*", f"posexplode({results_if_failed}) AS (check_number, flagged)")
        .filter("flagged")
        .selectExpr(f"array({check_ids})[check_number] AS check_id", *columns)
    )
    return union_all([failing_df, *duplicate_dfs])


def failing_rows(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Like ``find_failing_rows``, but with the check's name, column and severity instead of its ID."""
    checks_by_id = dict(enumerate(checks))
    metadata_df = create_literal_df(
        df.sparkSession,
        [
            (check_id, *_check_metadata(check))
            for check_id, check in checks_by_id.items()
        ],
        f"check_id BIGINT, {_CHECK_METADATA_SCHEMA}",
    )
    failing_df = find_failing_rows(df, checks_by_id).join(metadata_df, "check_id")
    return failing_df.selectExpr(
        "check_name", "column_name", "severity", *map(quoted, df.columns)
    )
