"""Bronze audits: load history per month and gaps in monthly coverage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from hailstar.bronze.file_batch import LOAD_LOG
from hailstar.bronze.repair import RESUME_LOG
from hailstar.bronze.store import BronzeStore
from hailstar.months import SOURCE_MONTH, Month, month_range
from hailstar.operators.combine import union_all
from hailstar.services import FIRST_MONTH, LAST_MONTH, Service
from hailstar.silver.trips import Feeds, transform_and_union_feeds
from hailstar.sources.literals import create_literal_df


def audit_loads(bronze_df: DataFrame) -> DataFrame:
    """Summarize rows, batches, bytes and load times per month, counting each batch's size once."""
    return (
        bronze_df.groupBy(*SOURCE_MONTH, "run_id", "ingest_ts", "source_bytes")
        .count()
        .groupBy(*SOURCE_MONTH)
        .agg(
            F.sum("count").alias("bronze_rows"),
            count("*").alias("batches"),
            F.sum("source_bytes").alias("total_bytes"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
    )


def get_monthly_pickup_ranges(feeds: Feeds) -> DataFrame:
    """Return the row count and pickup range per service and source month, including outliers."""

    def aggregate_pickup_range(df: DataFrame, service: Service) -> DataFrame:
        return df.groupBy("service_type", *SOURCE_MONTH).agg(
            count("*").alias("bronze_rows"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )

    return transform_and_union_feeds(feeds, aggregate_pickup_range)


def summarize_load_status(
    bronze: BronzeStore, service: Service, count_columns: Mapping[str, str]
) -> DataFrame:
    """Return each month's latest load status, latest resume action and current bronze row count.

    ``count_columns`` adds non-null counts, mapping each output name to the column to count.
    """

    def get_latest_log_entries(log_name: str, *columns: str) -> DataFrame:
        if not bronze.log(log_name).exists():
            columns_ddl = ", ".join(f"{name} STRING" for name in columns)
            return create_literal_df(
                bronze.spark, [], f"source_year INT, source_month INT, {columns_ddl}"
            )
        log_df = bronze.log(log_name).read().filter(col("service_type") == service.name)
        latest_entry = max_by(struct(*columns), "ingest_ts").alias("entry")
        return (
            log_df.groupBy(*SOURCE_MONTH)
            .agg(latest_entry)
            .select(*SOURCE_MONTH, "entry.*")
        )

    bronze_df = bronze.read(service)
    non_null_counts = (
        count(column if column in bronze_df.columns else lit(None)).alias(name)
        for name, column in count_columns.items()
    )
    counts_df = bronze_df.groupBy(*SOURCE_MONTH).agg(
        count("*").alias("bronze_rows"), *non_null_counts
    )
    return (
        get_latest_log_entries(LOAD_LOG, "status")
        .join(
            get_latest_log_entries(RESUME_LOG, "action", "error_text"),
            list(SOURCE_MONTH),
            "full",
        )
        .join(counts_df, list(SOURCE_MONTH), "left")
        .fillna(0)
    )


def coverage(
    feeds: Feeds, first: Month = FIRST_MONTH, last: Month = LAST_MONTH
) -> DataFrame:
    """Report each service's loaded and missing months from ``first`` to ``last``."""
    loaded_df = union_all(
        df.groupBy(*SOURCE_MONTH).count().withColumn("service_type", lit(service.name))
        for service, df in feeds.items()
    )
    months = month_range(first, last)
    expected_df = create_literal_df(
        loaded_df.sparkSession,
        [(service.name, *month, str(month)) for service in feeds for month in months],
        "service_type STRING, source_year INT, source_month INT, label STRING",
    )
    present_month = when(col("count").isNotNull(), col("label"))
    missing_month = when(col("count").isNull(), col("label"))
    return (
        expected_df.join(loaded_df, ["service_type", *SOURCE_MONTH], "left")
        .groupBy("service_type")
        .agg(
            F.min(present_month).alias("first_month"),
            F.max(present_month).alias("last_month"),
            count("*").cast("int").alias("months_expected"),
            count(present_month).cast("int").alias("months_present"),
            coalesce(F.sum("count"), lit(0)).alias("total_rows"),
            array_join(sort_array(collect_list(missing_month)), ",").alias(
                "missing_months"
            ),
        )
    )
