"""Export reports as single, spreadsheet-compatible CSV files that round-trip without loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from hailstar.sources import files

# RFC 4180 quoting, preserving whitespace and line breaks within fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(report: DataFrame, folder: str, name: str) -> str:
    """Write ``<folder>/<name>.csv`` in the report's row order, and return its path.

    The header is uppercase. Nulls are written as empty fields and empty strings as ``""``. A single
    task writes the file, so this is intended for aggregated reports. Readers see the previous
    export until the new one is complete.
    """
    spark = report.sparkSession
    path = files.join(folder, f"{name}.csv")
    with files.staging_folder(spark, folder) as staging_dir:
        parts_dir = files.join(staging_dir, "parts")
        df = report.toDF(*map(str.upper, report.columns)).coalesce(1)
        df.write.csv(parts_dir, nullValue="", emptyValue='""', **_CSV_OPTIONS)
        [part] = (
            part
            for part in files.list_names(spark, parts_dir)
            if part.startswith("part-")
        )
        files.publish_file(spark, files.join(parts_dir, part), path)
    return path


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported report and prepend ``record_no``, the 1-based position in the file."""
    # Spark only distinguishes an empty field from "" if nullValue is a sentinel not in the data.
    df = spark.read.csv(
        path,
        schema,
        multiLine=True,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )
    # A multiLine file is read as a single partition, so the IDs are consecutive from zero.
    return df.select((monotonically_increasing_id() + 1).alias("record_no"), "*")
