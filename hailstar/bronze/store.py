"""Bronze table access, load run metadata and lineage columns."""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from hailstar.functions import clock
from hailstar.functions.quoting import quoted
from hailstar.months import SOURCE_MONTH
from hailstar.services import Service
from hailstar.sources import files
from hailstar.sources.literals import create_literal_df
from hailstar.sources.table import Table

LINEAGE_COLUMNS = ("run_id", *SOURCE_MONTH, "ingest_ts", "source_bytes", "source_path")
_LINEAGE_SCHEMA = (
    "run_id STRING, source_year INT, source_month INT, ingest_ts TIMESTAMP_NTZ,"
    " source_bytes BIGINT, source_path STRING"
)

# All service streams share the log tables, which do not support concurrent writers.
_LOG_LOCK = threading.Lock()


def with_lineage(rows: DataFrame, run_id: Column, ingest_ts: Column) -> DataFrame:
    """Add run metadata to rows that already have file metadata, placing lineage columns last."""
    data_columns = (
        quoted(name) for name in rows.columns if name not in LINEAGE_COLUMNS
    )
    enriched_df = rows.withColumns({"run_id": run_id, "ingest_ts": ingest_ts})
    return enriched_df.selectExpr(*data_columns, *LINEAGE_COLUMNS)


@dataclass(frozen=True)
class Run:
    """A single load run. Its id and UTC start time are set once to stay stable on task retries."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    def columns(self) -> dict[str, Column]:
        started_at = expr(clock.time_literal(self.started_at))
        return {"run_id": lit(self.run_id), "ingest_ts": started_at}

    def stamp(self, rows: DataFrame) -> DataFrame:
        return with_lineage(rows, **self.columns())


@dataclass(frozen=True)
class BronzeStore:
    spark: SparkSession
    folder: str

    def table(self, service: Service) -> Table:
        """Return the service's bronze table, partitioned by source file month.

        Partitioning by pickup time would let one out-of-range trip overwrite another month.
        """
        return Table(
            self.spark, files.join(self.folder, f"bronze_{service.name}"), SOURCE_MONTH
        )

    def read(self, service: Service) -> DataFrame:
        """Read the service's bronze table, or return an empty DataFrame if it does not exist."""
        table = self.table(service)
        if table.exists():
            return table.read()
        return create_literal_df(
            self.spark, [], f"{service.schema.toDDL()}, {_LINEAGE_SCHEMA}"
        )

    def trip_schema(self, service: Service) -> StructType:
        """Return the service's declared schema plus any data columns added by earlier loads."""
        stored_schema = self.table(service).schema() or ()
        known_columns = {*service.schema.names, *LINEAGE_COLUMNS}
        return StructType(
            [
                *service.schema,
                *(f for f in stored_schema if f.name not in known_columns),
            ]
        )

    def log(self, name: str) -> Table:
        """Return the log table to which each run appends its per-month results."""
        return Table(self.spark, files.join(self.folder, f"{name}_log"))

    def record(self, log_name: str, run: Run, results_df: DataFrame) -> None:
        with _LOG_LOCK:
            self.log(log_name).append(results_df.withColumns(run.columns()).coalesce(1))
