"""Repair bronze tables after interrupted or duplicate loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from hailstar.bronze.deliveries import load_delivery
from hailstar.bronze.file_batch import FileBatch
from hailstar.bronze.store import BronzeStore, Run
from hailstar.functions.clock import SECONDS_PER_HOUR
from hailstar.months import SOURCE_MONTH, Month
from hailstar.operators.combine import as_lookup
from hailstar.operators.fingerprints import compute_fingerprints
from hailstar.operators.spells import sessionize
from hailstar.services import Service
from hailstar.sources import scratch
from hailstar.sources.literals import create_literal_df
from hailstar.sources.monthly_files import list_available_files
from hailstar.sources.table import partition_filter

RESUME_LOG = "resume"


def plan_resume(
    source_df: DataFrame, bronze_df: DataFrame, service: Service
) -> DataFrame:
    """Return the resume ``action`` and current bronze row count for each month in either input.

    The action is 'kept' if bronze matches the source, 'loaded' if bronze has no rows, 'reloaded' if
    the rows differ in any way, or 'no_source' (left unchanged) if the source file is missing.
    """

    def fingerprint_months(df: DataFrame, prefix: str) -> DataFrame:
        fingerprints_df = compute_fingerprints(df, SOURCE_MONTH, service.schema.names)
        return fingerprints_df.toDF(
            *SOURCE_MONTH, f"{prefix}_rows", f"{prefix}_fingerprint"
        )

    joined_df = fingerprint_months(source_df, "file").join(
        fingerprint_months(bronze_df, "stored"), list(SOURCE_MONTH), "full"
    )
    return joined_df.selectExpr(
        *SOURCE_MONTH,
        """CASE WHEN stored_rows IS NULL THEN 'loaded'
                WHEN file_rows IS NULL THEN 'no_source'
                WHEN file_rows = stored_rows AND file_fingerprint = stored_fingerprint THEN 'kept'
                ELSE 'reloaded' END AS action""",
        "coalesce(stored_rows, 0) AS rows_before",
    )


def resume_backfill(
    source_df: DataFrame,
    bronze: BronzeStore,
    service: Service,
    run: Run | None = None,
    unreadable: Mapping[Month, str] | None = None,
) -> DataFrame:
    """Load only the months that are missing from bronze or differ from the source.

    Returns and logs each month's action with its row counts before and after. The plan is derived
    from the data alone, so the job can be interrupted and restarted at any point. Months omitted
    from the source because they are ``unreadable`` are reported as such, with their ``error_text``.
    """
    run = run or Run()
    table = bronze.table(service)

    def read_bronze() -> DataFrame:
        return table.read() if table.exists() else source_df.limit(0)

    plan_df = scratch.materialize(plan_resume(source_df, read_bronze(), service))
    pending_months = table.partitions_of(
        plan_df.filter("action IN ('loaded', 'reloaded')")
    )
    if pending_months:
        load_delivery(
            source_df.filter(partition_filter(SOURCE_MONTH, pending_months)), table, run
        )
    written_counts_df = (
        read_bronze()
        .filter(partition_filter(SOURCE_MONTH, pending_months))
        .groupBy(*SOURCE_MONTH)
        .count()
    )
    errors_df = create_literal_df(
        bronze.spark,
        [(*month, error) for month, error in (unreadable or {}).items()],
        "source_year INT, source_month INT, error_text STRING",
    )
    report_df = scratch.materialize(
        plan_df.join(written_counts_df, list(SOURCE_MONTH), "left")
        .join(errors_df, list(SOURCE_MONTH), "full")
        .selectExpr(
            *SOURCE_MONTH,
            "IF(error_text IS NULL, action, 'unreadable') AS action",
            "coalesce(rows_before, 0) AS rows_before",
            "coalesce(count, rows_before, 0) AS rows_after",
            "error_text",
        )
    )
    bronze.record(
        RESUME_LOG, run, report_df.withColumn("service_type", lit(service.name))
    )
    return report_df


def resume_files(
    bronze: BronzeStore, service: Service, first: Month, last: Month, source_dir: str
) -> DataFrame:
    """Run ``resume_backfill`` on a source directory. Months with a corrupt file are unchanged."""
    available_files = list_available_files(bronze.spark, service, source_dir)
    batch = FileBatch(
        bronze,
        service,
        [file for file in available_files if first <= file.month <= last],
    )

    def resume() -> DataFrame:
        skipped_files = batch.set_aside.items()
        unreadable = {
            file.month: result.error_text
            for file, result in skipped_files
            if result.error_text
        }
        source_df = batch.read(
            [file for file in batch.footers if file.month not in unreadable]
        )
        return resume_backfill(source_df, bronze, service, unreadable=unreadable)

    return batch.attempt(resume)


def drop_repeated_loads(
    bronze_df: DataFrame, gap_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Keep the load with the most rows for each month, choosing the latest on a tie.

    Batches are sessionized into loads, with a new load starting after a gap of more than
    ``gap_seconds``. Unlike row-level deduplication, this preserves duplicates in the source data.
    """
    loads_df = sessionize(bronze_df, SOURCE_MONTH, "ingest_ts", gap_seconds)
    largest_loads_df = (
        loads_df.groupBy(*SOURCE_MONTH)
        .agg(F.max(struct("row_count", "first_at", "last_at")).alias("load"))
        .selectExpr("source_year AS load_year", "source_month AS load_month", "load.*")
    )
    join_condition = expr(
        "source_year = load_year AND source_month = load_month"
        " AND ingest_ts >= first_at AND ingest_ts <= last_at"
    )
    return bronze_df.join(as_lookup(largest_loads_df), join_condition, "left_semi")
