"""Batch and streaming readers for the input tables of the named queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampNTZType

from hailstar.months import SOURCE_MONTH
from hailstar.services import SERVICES, Service
from hailstar.sources import files

# Columns that identify an input row's monthly source file.
FILE_MONTH = ("file_year", "file_month")

_ZONE_SCHEMA = "locationid BIGINT, borough STRING, zone STRING"

# Approximate input size limit per micro-batch when a stream is processing a backlog.
MAX_BATCH_BYTES = 256 << 30


def trips_schema(service: Service) -> StructType:
    """Return the service's file schema with the ``FILE_MONTH`` columns appended."""
    return StructType(
        [*service.schema, *(StructField(name, IntegerType()) for name in FILE_MONTH)]
    )


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a published zone lookup from Parquet or CSV with a header, without casting columns."""
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, multiLine=True, escape='"')
    return spark.read.parquet(path)


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add each row's source file size and path to a DataFrame read directly from files."""
    return df.withColumns(
        {
            "source_bytes": col("_metadata.file_size"),
            "source_path": col("_metadata.file_path"),
        }
    )


def with_source_month(df: DataFrame) -> DataFrame:
    """Rename the ``FILE_MONTH`` columns to the ``SOURCE_MONTH`` names used in stored tables."""
    return df.withColumnsRenamed(dict(zip(FILE_MONTH, SOURCE_MONTH)))


@dataclass(frozen=True)
class InputFolder:
    """A folder of input tables, each a Parquet file or directory named ``<name>.parquet``.

    ``<service>_trips`` holds the rows of a service's monthly files, ``<service>_reissues`` holds
    the rows of republished files, and ``taxi_zones`` holds the zone lookup.
    """

    spark: SparkSession
    folder: str
    services: tuple[Service, ...] = SERVICES

    def path(self, name: str) -> str:
        return files.join(self.folder, f"{name}.parquet")

    def table(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def raw(self, service: Service) -> DataFrame:
        return self.table(f"{service.name}_trips", trips_schema(service))

    def feeds(self) -> dict[Service, DataFrame]:
        return {service: self.raw(service) for service in self.services}

    def bronze_feeds(self) -> dict[Service, DataFrame]:
        """Return the feeds with their file month columns renamed to match the bronze schema."""
        return {
            service: with_source_month(raw_df)
            for service, raw_df in self.feeds().items()
        }

    def reissues(self, service: Service) -> DataFrame:
        schema = trips_schema(service).add("issued_at", TimestampNTZType())
        return self.table(f"{service.name}_reissues", schema)

    def zone_lookup(self) -> DataFrame:
        return self.spark.read.schema(_ZONE_SCHEMA).parquet(self.path("taxi_zones"))


@dataclass(frozen=True)
class InputStreams(InputFolder):
    """An ``InputFolder`` that reads trip tables as file streams; the zone lookup stays static."""

    max_batch_bytes: int = MAX_BATCH_BYTES

    def table(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        path = self.path(name)
        if not files.is_folder(self.spark, path):
            # File streams accept only directories and globs, so match a single file with a glob.
            path = files.join(self.folder, f"{{{name}}}.parquet")
        reader = self.spark.readStream.schema(schema or super().table(name).schema)
        return reader.option("maxBytesPerTrigger", self.max_batch_bytes).parquet(path)
