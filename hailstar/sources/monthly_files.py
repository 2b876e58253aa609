"""Discover and read the trip files published per service and month, handling schema drift."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, raise_error, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from hailstar.concurrency import run_concurrently
from hailstar.functions import clock
from hailstar.functions.quoting import quoted
from hailstar.months import SOURCE_MONTH, Month, month_range
from hailstar.operators.combine import union_all
from hailstar.services import Service
from hailstar.sources import files
from hailstar.sources.inputs import with_file_metadata

LINEAGE_COLUMNS = (*SOURCE_MONTH, "source_bytes", "source_path")


class EmptyManifestError(ValueError):
    """Raised when a load has no files to process."""


def name_prefix(service: Service) -> str:
    """Return the prefix before YYYY-MM in a service's file names."""
    return f"{service.name}_tripdata_"


@dataclass(frozen=True)
class MonthlyFile:
    """A monthly trip file. A ``suffix`` after YYYY-MM distinguishes files of the same month."""

    service: Service
    month: Month
    folder: str
    suffix: str = ""

    @classmethod
    def named(cls, name: str, service: Service, folder: str) -> MonthlyFile | None:
        """Parse a file name, returning ``None`` if it doesn't match the service's pattern."""
        month_re = r"\d{4}-(?:0[1-9]|1[0-2])"
        match = re.fullmatch(
            rf"{re.escape(name_prefix(service))}({month_re})(.*)\.parquet", name
        )
        return match and cls(service, Month.parse(match[1]), folder, match[2])

    @property
    def name(self) -> str:
        return f"{name_prefix(self.service)}{self.month}{self.suffix}.parquet"

    @property
    def path(self) -> str:
        return files.join(self.folder, self.name)


def build_manifest(
    services: Iterable[Service], first_month: Month, last_month: Month, folder: str
) -> list[MonthlyFile]:
    """List the files expected in ``folder`` from ``first_month`` to ``last_month`` inclusive."""
    months = month_range(first_month, last_month)
    manifest = [
        MonthlyFile(service, month, folder) for service in services for month in months
    ]
    if not manifest:
        raise EmptyManifestError(
            f"No service has a month from {first_month} to {last_month} to load"
        )
    return manifest


def list_available_files(
    spark: SparkSession, service: Service, folder: str
) -> list[MonthlyFile]:
    parsed = (
        MonthlyFile.named(name, service, folder)
        for name in files.list_names(spark, folder)
    )
    return [file for file in parsed if file]


def get_available_month_range(
    spark: SparkSession, services: Iterable[Service], folder: str
) -> tuple[Month, Month]:
    """Return the earliest and latest months with a file in ``folder`` for any of ``services``."""
    months = [
        file.month
        for service in services
        for file in list_available_files(spark, service, folder)
    ]
    if not months:
        raise EmptyManifestError(f"No monthly trip files in {folder}")
    return min(months), max(months)


def with_file_month(df: DataFrame, service: Service) -> DataFrame:
    """Add ``LINEAGE_COLUMNS`` to a file scan, parsing the source month from each file name."""
    start = len(name_prefix(service)) + 1
    month_columns = {
        "source_year": expr(f"CAST(substr(_metadata.file_name, {start}, 4) AS INT)"),
        "source_month": expr(
            f"CAST(substr(_metadata.file_name, {start + 5}, 2) AS INT)"
        ),
    }
    return with_file_metadata(df.withColumns(month_columns))


def _common_type(dtypes: set[DataType]) -> DataType:
    """Return a common type for an undeclared column, widened to accommodate future files."""
    dtypes = dtypes - {NullType()}
    if dtypes and all(isinstance(dtype, IntegralType) for dtype in dtypes):
        return LongType()
    if len(dtypes) == 1 and FloatType() not in dtypes:
        return next(iter(dtypes))
    if dtypes and all(isinstance(dtype, NumericType) for dtype in dtypes):
        return DoubleType()
    return StringType()


def unified_schema(
    base_schema: StructType, schemas: Iterable[StructType]
) -> StructType:
    """Return ``base_schema`` followed by any extra columns in ``schemas``, with lowercase names."""
    extra_types: dict[str, set[DataType]] = defaultdict(set)
    for schema in schemas:
        for field in schema:
            if field.name.lower() not in base_schema.names:
                extra_types[field.name.lower()].add(field.dataType)
    extra_fields = (
        StructField(name, _common_type(dtypes)) for name, dtypes in extra_types.items()
    )
    return StructType([*base_schema, *extra_fields])


def _cast_column(field: StructField | None, target_type: DataType) -> Column:
    """Cast a source column to ``target_type``, failing the file if a value would be lost."""
    if field is None:
        return lit(None).cast(target_type)
    value = col(quoted(field.name))
    if field.dataType == target_type:
        return value
    if (field.dataType, target_type) == (TimestampType(), TimestampNTZType()):
        return clock.to_utc_timestamp_ntz(quoted(field.name))
    converted = value.try_cast(target_type)
    is_valid = (
        converted == value
        if isinstance(target_type, IntegralType)
        else converted.isNotNull()
    )
    error_message = (
        f"Column {field.name} holds a value that is no {target_type.simpleString()}"
    )
    return when(value.isNull() | is_valid, converted).otherwise(
        raise_error(error_message)
    )


def read_files(
    spark: SparkSession,
    service: Service,
    path_groups: Iterable[Sequence[str]],
    base_schema: StructType,
) -> DataFrame:
    """Read one service's files into a unified schema, with ``LINEAGE_COLUMNS`` appended.

    Each path group lists files that share a schema and is read in one scan. Columns are matched by
    name, ignoring case and position. Missing columns are null, and unexpected columns are kept.
    """
    scans = run_concurrently(
        spark, lambda paths: spark.read.parquet(*paths), path_groups
    )
    schema = unified_schema(base_schema, (scan.schema for scan in scans))

    def conform_to_schema(scan: DataFrame) -> DataFrame:
        source_fields = {field.name.lower(): field for field in scan.schema}
        columns = (
            _cast_column(source_fields.get(field.name), field.dataType).alias(
                field.name
            )
            for field in schema
        )
        return with_file_month(scan, service).select(*columns, *LINEAGE_COLUMNS)

    return union_all(map(conform_to_schema, scans))
