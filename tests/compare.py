"""Helpers for comparing Spark and DuckDB results value by value."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``folder``."""
    conn = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        parquet_glob = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{parquet_glob}')")
    return conn


def run_sql(folder: str, sql: str) -> pa.Table:
    return connect(folder).sql(sql).to_arrow_table()


def records(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(record: Sequence) -> tuple:
    """Sort by non-float values first, so floating-point error can't reorder rows."""
    exact = [repr(value) for value in record if not isinstance(value, float)]
    rounded = [
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in record
    ]
    return exact, rounded


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_records(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    actual, expected = list(actual), list(expected)
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that both tables have the same column names, types and rows, including duplicates."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(c.name, c.type) for c in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, [
        pair for pair in zip(actual_schema, expected_schema) if pair[0] != pair[1]
    ]
    assert_same_records(records(actual), records(expected), ordered)


def assert_files_sorted(fact_folder: Path) -> None:
    for path in fact_folder.rglob("*.parquet"):
        keys = records(pq.read_table(path, columns=["pickup_date_sk", "pu_zone_sk"]))
        nulls_last = [(day, zone is None, zone) for day, zone in keys]
        assert nulls_last == sorted(nulls_last), path


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by AQE."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
