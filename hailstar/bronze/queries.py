"""Named jobs for the bronze layer. Output tables are stored under ``target``.

Jobs that update bronze seed the table on the first run only; later runs use the existing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from hailstar.bronze import audit, deliveries, repair
from hailstar.bronze.store import BronzeStore, Run
from hailstar.months import SOURCE_MONTH
from hailstar.services import GREEN, YELLOW
from hailstar.sources.inputs import InputFolder, with_source_month, with_file_metadata
from hailstar.sources.scratch import write_and_reload, target_or_scratch
from hailstar.sources.table import Table


def _prepare_delivery(df: DataFrame) -> DataFrame:
    return with_source_month(with_file_metadata(df))


def _load_yellow(inputs: InputFolder, target: str | None) -> Table:
    """Seed a new table with the original yellow files, setting ``issued_at`` to null."""
    table = BronzeStore(inputs.spark, target_or_scratch(inputs.spark, target)).table(
        YELLOW
    )
    null_issued_at = lit(None).cast("timestamp_ntz")

    def build_initial_load() -> DataFrame:
        df = _prepare_delivery(inputs.raw(YELLOW)).withColumn(
            "issued_at", null_issued_at
        )
        return Run().stamp(table.spread(df))

    return table.seed(build_initial_load)


def bronze_append_runs(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load yellow trips, append all revisions, and count rows and runs per month."""
    inputs = InputFolder(spark, folder)
    table = _load_yellow(inputs, target)
    deliveries.append_revisions(_prepare_delivery(inputs.reissues(YELLOW)), table)
    return (
        table.read()
        .groupBy(*SOURCE_MONTH)
        .agg(count("*").alias("bronze_rows"), count_distinct("run_id").alias("runs"))
    )


def bronze_reload_months(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load yellow trips, overwrite revised months with their latest revision, and return the table."""
    inputs = InputFolder(spark, folder)
    table = _load_yellow(inputs, target)
    deliveries.reload_revised_months(_prepare_delivery(inputs.reissues(YELLOW)), table)
    return table.read().select(*YELLOW.schema.names, *SOURCE_MONTH, "issued_at")


def backfill_resume(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Resume the interrupted green backfill on a copy of ``green_bronze``, and report per month."""
    inputs = InputFolder(spark, folder)
    bronze = BronzeStore(spark, target_or_scratch(spark, target))
    table = bronze.table(GREEN)
    table.seed(lambda: table.spread(inputs.table("green_bronze")))
    return repair.resume_backfill(
        _prepare_delivery(inputs.raw(GREEN)), bronze, GREEN
    ).drop("error_text")


def bronze_drop_repeated_loads(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write ``green_bronze``, keeping only the load with the most rows for each month."""
    table = BronzeStore(spark, target_or_scratch(spark, target)).table(GREEN)
    deduplicated_df = repair.drop_repeated_loads(
        InputFolder(spark, folder).table("green_bronze")
    )
    return table.overwrite(table.spread(deduplicated_df)).read()


def bronze_load_audit(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a monthly audit of ``green_bronze``: row and batch counts, bytes and load times."""
    bronze_df = InputFolder(spark, folder).table("green_bronze")
    return write_and_reload(audit.audit_loads(bronze_df), target, "load_audit")


def coverage_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each service's available and missing months over the study period."""
    return audit.coverage(InputFolder(spark, folder).bronze_feeds())
