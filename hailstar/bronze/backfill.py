"""Load monthly files into bronze, either as a backfill or incrementally as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hailstar.bronze.file_batch import LOAD_LOG, FileBatch
from hailstar.bronze.store import BronzeStore, Run
from hailstar.concurrency import run_concurrently
from hailstar.months import Month
from hailstar.operators.combine import union_all
from hailstar.services import Service
from hailstar.sources.monthly_files import MonthlyFile, build_manifest
from hailstar.tuning import unsorted_writes

_FILE_NAME = (
    "try_url_decode(replace(substring_index(source_path, '/', -1), '+', '%2B'))"
)


def backfill(
    spark: SparkSession,
    services: Sequence[Service],
    first: Month,
    last: Month,
    source: str,
    target: str,
    append: bool = False,
    run: Run | None = None,
) -> DataFrame:
    """Load the services' files for the months ``first`` to ``last`` from ``source`` into bronze.

    Returns each month's status, which is also appended to the load log: 'loaded', 'missing',
    'unreadable' or 'empty'. A loaded month overwrites its partition, or appends to it if ``append``
    is set; other partitions are unchanged. Files are split across tasks without a shuffle.
    """
    run = run or Run()
    bronze = BronzeStore(spark, target)
    manifest = build_manifest(services, first, last, source)

    def load_service(service: Service) -> DataFrame:
        table = bronze.table(service)
        batch = FileBatch(
            bronze, service, [file for file in manifest if file.service == service]
        )
        batch.load(table.append if append else table.replace_partitions, run)
        return batch.statuses()

    with unsorted_writes(spark):
        status_df = union_all(run_concurrently(spark, load_service, services))
    bronze.record(LOAD_LOG, run, status_df)
    return status_df


def ingest_new_files(
    bronze: BronzeStore, service: Service, incoming_files: Sequence[MonthlyFile]
) -> None:
    """Idempotently append files that are not yet in bronze, and log each file's status.

    Previously loaded files are detected from lineage, reading only the incoming files' partitions.
    If a file was partially loaded, e.g. by an interrupted run, its rows are deleted first.
    """
    run = Run()
    table = bronze.table(service)
    batch = FileBatch(bronze, service, incoming_files)
    if table.exists():
        table.recover()
        file_name_col = expr(_FILE_NAME)
        existing_df = table.read({file.month for file in batch.footers})
        loaded_counts = dict(existing_df.groupBy(file_name_col).count().collect())
        for file, footer in list(batch.footers.items()):
            if loaded_counts.get(file.name) == footer.rows:
                batch.skip_as_loaded(file)
        partial_loads = {
            file.name: file.month
            for file in batch.footers
            if file.name in loaded_counts
        }
        keep_condition = ~file_name_col.isin(list(partial_loads)).eqNullSafe(True)
        table.revise(set(partial_loads.values()), lambda df: df.filter(keep_condition))
    batch.load(table.append, run)
    bronze.record(LOAD_LOG, run, batch.statuses())
