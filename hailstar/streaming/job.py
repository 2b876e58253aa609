"""Shared streaming utilities: output and checkpoint locations, and idempotent batch merges."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hailstar.operators.combine import sum_by_keys
from hailstar.sources import files
from hailstar.sources.table import Partition, Table

Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamTarget:
    """A shared folder for the output tables and checkpoints of streaming jobs.

    Without a trigger ``interval``, such as "1 minute", a job processes all available data and
    stops. When restarted on the same folder, it resumes from its checkpoint.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def path(self, name: str) -> str:
        return files.join(self.folder, name)

    def table(self, name: str, *partition_by: str) -> Table:
        return Table(self.spark, self.path(name), partition_by)

    def writer(self, rows: DataFrame, job_name: str) -> DataStreamWriter:
        checkpoint_path = files.join(self.folder, "checkpoints", job_name)
        writer = rows.writeStream.option("checkpointLocation", checkpoint_path)
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)

    def start(
        self,
        rows: DataFrame,
        job_name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that runs ``process_batch`` on each micro-batch.

        Select the required columns first: column pruning doesn't apply across ``foreachBatch``.
        """
        return self.writer(rows, job_name).foreachBatch(process_batch).start()


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for one batch. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def merge_into(
    table: Table,
    batch_id: int,
    updates_df: DataFrame,
    merge: Merge,
    get_affected_partitions: Callable[[DataFrame], Collection[Partition]] | None = None,
) -> None:
    """Rewrite affected partitions by applying ``merge`` to their rows unioned with ``updates_df``.

    The merge is idempotent, so a replayed batch isn't applied twice. The affected partitions
    default to those present in ``updates_df``; pass ``get_affected_partitions`` to override this.
    """
    with reused(updates_df):
        table.revise(
            (get_affected_partitions or table.partitions_of)(updates_df),
            lambda existing_df: table.gather(
                merge(existing_df.unionByName(updates_df))
            ),
            change=f"batch-{batch_id}",
        )


def upsert_totals(
    table: Table,
    batch_id: int,
    totals_df: DataFrame,
    keys: Sequence[str],
    **derived_columns: Column,
) -> None:
    """Add one batch's totals, unique by partition and ``keys``, to the stored totals.

    ``derived_columns``, such as ratios, are also stored and are recomputed from the updated sums.
    """
    sum_totals = sum_by_keys([*table.partition_by, *keys])

    def merge_totals(rows: DataFrame) -> DataFrame:
        return sum_totals(rows.drop(*derived_columns)).withColumns(derived_columns)

    updates_df = totals_df.withColumns(derived_columns)
    if batch_id == 0:
        table.overwrite(table.gather(updates_df))
    else:
        merge_into(table, batch_id, updates_df, merge_totals)
