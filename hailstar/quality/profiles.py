"""Profiling of raw source files: column statistics, arrival lag and changes between versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lag, lit
from pyspark.sql.types import DoubleType, LongType

from hailstar.functions import clock
from hailstar.operators.combine import as_lookup, union_all
from hailstar.services import Service
from hailstar.silver.trips import Feeds, transform_and_union_feeds
from hailstar.sources.inputs import FILE_MONTH


def _profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile columns of the same type, pre-aggregating by value to get distinct counts."""
    stack_args = ", ".join(f"{i}, {name}" for i, name in enumerate(columns))
    return (
        df.selectExpr(
            "file_year", f"stack({len(columns)}, {stack_args}) AS (place, value)"
        )
        .groupBy("file_year", "place", "value")
        .count()
        .withColumn("number", expr("IF(isnan(value), NULL, value)"))
        .groupBy("file_year", get(lit(list(columns)), "place").alias("column_name"))
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            expr("sum(IF(isnan(value), count, 0)) AS nan_count"),
            expr("sum(IF(number < 0, count, 0)) AS negative_count"),
            expr("count(number) AS distinct_count"),
            expr("CAST(min(number) AS DOUBLE) AS min_value"),
            expr("CAST(max(number) AS DOUBLE) AS max_value"),
        )
    )


def column_profiles(feeds: Feeds) -> DataFrame:
    """Compute null, NaN, negative and exact distinct counts and range per numeric column and year.

    Integer columns are profiled separately because casting to double would collapse large IDs.
    """

    def profile_feed(df: DataFrame, service: Service) -> DataFrame:
        cols_by_type = (
            [field.name for field in service.schema if field.dataType == data_type]
            for data_type in (LongType(), DoubleType())
        )
        profiles = union_all(
            _profile_columns(df, columns) for columns in cols_by_type if columns
        )
        return profiles.select(lit(service.name).alias("service_type"), "*")

    return transform_and_union_feeds(feeds, profile_feed)


def count_by_arrival_lag(feeds: Feeds) -> DataFrame:
    """Count each monthly file's rows by the lag between pickup month and file month."""
    file_key = ("service_type", *FILE_MONTH)
    months_late = clock.month_number(*FILE_MONTH) - clock.month_number_from_timestamp(
        "pickup_datetime"
    )
    file_total = F.sum("total_trips").over(Window.partitionBy(*file_key))
    return (
        transform_and_union_feeds(
            feeds, lambda df, _: df.select(*file_key, months_late.alias("months_late"))
        )
        .groupBy(*file_key, "months_late")
        .agg(count("*").alias("total_trips"))
        .withColumn("file_share", col("total_trips") / file_total)
    )


def diff_file_versions(
    originals: DataFrame, reissues: DataFrame, service: Service
) -> DataFrame:
    """Count unchanged, removed and added rows in each reissued file versus its previous version.

    Trips have no primary key, so versions are compared as multisets and a corrected trip counts
    as one removal and one addition. Original files that were never reissued are not shuffled.
    """
    month_cols = list(FILE_MONTH)
    trip_cols = service.schema.names
    version_window = Window.partitionBy(*month_cols).orderBy("issued_at")
    versions = reissues.select(*month_cols, "issued_at").distinct()
    # Each version is compared with both the previous and the next. Originals have a null issued_at.
    comparisons = as_lookup(
        versions.withColumn(
            "previous", lag("issued_at").over(version_window)
        ).selectExpr(
            "file_year AS role_year",
            "file_month AS role_month",
            "issued_at AS comparison",
            "stack(2, issued_at, true, previous, false) AS (version, is_after)",
        )
    )
    join_condition = expr(
        "file_year = role_year AND file_month = role_month AND issued_at <=> version"
    )
    return (
        reissues.unionByName(originals, allowMissingColumns=True)
        .join(comparisons, join_condition)
        .groupBy(*month_cols, "comparison", *trip_cols)
        .agg(
            expr("count_if(NOT is_after) AS before"),
            expr("count_if(is_after) AS after"),
        )
        .groupBy(*month_cols, col("comparison").alias("issued_at"))
        .agg(
            expr("sum(before) AS rows_before"),
            expr("sum(after) AS rows_after"),
            expr("sum(least(before, after)) AS unchanged_rows"),
        )
        .selectExpr(
            "*",
            "rows_before - unchanged_rows AS removed_rows",
            "rows_after - unchanged_rows AS added_rows",
        )
    )
