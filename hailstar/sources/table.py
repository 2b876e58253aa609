"""Tables stored as directories of plain Parquet files that any engine can read."""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr, lit
from pyspark.sql.types import StructType

from hailstar.functions.quoting import literal, quoted
from hailstar.operators.layout import repartition_for_write
from hailstar.sources import files

Partition = tuple[int | str, ...]

_SCHEMA_FILE = "_schema.json"
_CHANGES = "_changes"
_STAGED_SUFFIX = ".staged"
_DONE_SUFFIX = ".done"

# About 128 MB of typical trip data. Spark sizes read tasks by bytes, so without a row limit a file
# of highly compressible duplicate trips would make a single task read billions of rows.
ROWS_PER_FILE = 5_000_000


def partition_filter(columns: Sequence[str], values: Collection[Partition]) -> Column:
    """Build an IN predicate matching ``columns`` to ``values`` that allows partition pruning."""
    if not values:
        return lit(False)
    tuples = ", ".join(f"({', '.join(map(literal, value))})" for value in values)
    return expr(f"({', '.join(columns)}) IN ({tuples})")


def _one_file_per_task(spark: SparkSession) -> SparkSession:
    """Return a session that reads one file per task, for copying sorted files.

    Combining sorted files in one task would produce files with overlapping sort key ranges.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 1 << 40)
    return session


@dataclass(frozen=True)
class Table:
    """A Parquet table, optionally partitioned by a few non-null, low-cardinality columns.

    The schema is stored in a sidecar file, so reads skip schema inference, an empty table keeps
    its columns, and columns added by later writes read as null in older files. With ``sort_by``,
    every file is sorted by those columns, nulls last.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def schema(self) -> StructType | None:
        """Return the schema (inferred if another tool wrote it), or ``None`` if no table exists."""
        schema_json = files.read_json(self.spark, files.join(self.path, _SCHEMA_FILE))
        if schema_json is not None:
            return StructType.fromJson(schema_json)
        if all(
            name.startswith(("_", "."))
            for name in files.list_names(self.spark, self.path)
        ):
            return None
        return self.spark.read.option("mergeSchema", True).parquet(self.path).schema

    def declare(self, incoming_schema: StructType) -> None:
        """Merge new columns into the table schema, raising ``ValueError`` on a type change."""
        table_schema = self.schema() or StructType()
        for field in incoming_schema:
            if field.name not in table_schema.names:
                table_schema.add(field)
            elif field.dataType != table_schema[field.name].dataType:
                raise ValueError(
                    f"Column {field.name} of {self.path} is"
                    f" {table_schema[field.name].dataType.simpleString()},"
                    f" not {field.dataType.simpleString()}"
                )
        self._note_schema(table_schema)

    def exists(self) -> bool:
        return self.schema() is not None

    def seed(self, build_initial_df: Callable[[], DataFrame]) -> Table:
        """Write the initial data if the table doesn't exist or a previous seed was interrupted."""
        marker_path = f"{self.path}.seed.json"
        if not self.exists() or files.read_json(self.spark, marker_path) == {
            "finished": False
        }:
            files.write_json(self.spark, marker_path, {"finished": False})
            self.overwrite(build_initial_df())
            files.write_json(self.spark, marker_path, {"finished": True})
        return self

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"No table at {self.path}")
        df = self.spark.read.schema(schema).parquet(self.path)
        if self.partition_by:
            df = df.selectExpr(*map(quoted, schema.names))
        return (
            df
            if partitions is None
            else df.filter(partition_filter(self.partition_by, partitions))
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return {
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        }

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition for balanced tasks and few files per partition. Scans ``df`` twice."""
        return repartition_for_write(df, self.partition_by)

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance like ``spread``, but in one pass: AQE splits only oversized partitions."""
        return df.hint("rebalance", *self.partition_by)

    def overwrite(self, df: DataFrame) -> Table:
        """Overwrite the entire table with ``df``."""
        self._writer(df, "overwrite").option("partitionOverwriteMode", "static").save()
        self._note_schema(df.schema)
        return self

    def append(self, df: DataFrame) -> None:
        self.declare(df.schema)
        # With a shared attempt ID, this job would also commit the completed tasks of a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df, "append").options(**attempt_options).save()

    def replace_partitions(
        self, df: DataFrame, covering: Collection[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched.

        Partitions in ``covering`` that have no rows in ``df`` are truncated.
        """
        partitions_to_truncate = (
            set(covering) - self.partitions_of(df) if covering else set()
        )
        self.declare(df.schema)
        self._writer(df, "overwrite").option("partitionOverwriteMode", "dynamic").save()
        for partition in partitions_to_truncate:
            path_parts = (
                f"{name}={value}" for name, value in zip(self.partition_by, partition)
            )
            folder = files.join(self.path, *path_parts)
            if files.exists(self.spark, folder):
                df.drop(*self.partition_by).limit(0).write.parquet(
                    folder, mode="overwrite"
                )

    def revise(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        change: str | None = None,
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform`` to their rows.

        The new rows depend on the old ones, so they are fully staged before being committed, and
        ``recover`` can complete an interrupted commit. Pass ``change`` as an idempotency key to
        apply the rewrite exactly once: a retry completes it if needed but never reapplies it.
        """
        change = change or uuid.uuid4().hex
        if not partitions or self._finish(change):
            return
        with files.staging_folder(self.spark, self.path) as folder:
            staging_table = replace(self, path=files.join(folder, "rows"))
            staging_table.overwrite(transform(self.read(partitions)))
            marker = {"rows": staging_table.path, "partitions": sorted(partitions)}
            files.write_json(
                self.spark, self._change_note(change, _STAGED_SUFFIX), marker
            )
            self._finish(change)

    def recover(self) -> None:
        """Complete any ``revise`` that was interrupted while committing."""
        markers = set(files.list_names(self.spark, files.join(self.path, _CHANGES)))
        for change in (
            name.removesuffix(_STAGED_SUFFIX)
            for name in markers
            if name.endswith(_STAGED_SUFFIX)
        ):
            if change + _DONE_SUFFIX not in markers:
                self._finish(change)

    def _finish(self, change: str) -> bool:
        """Commit ``change`` if it is staged, and return whether the table now includes it."""
        if files.exists(self.spark, self._change_note(change, _DONE_SUFFIX)):
            return True
        marker = files.read_json(self.spark, self._change_note(change, _STAGED_SUFFIX))
        if marker is None:
            return False
        spark = _one_file_per_task(self.spark) if self.sort_by else self.spark
        staging_table = replace(self, spark=spark, path=marker["rows"])
        self.replace_partitions(
            staging_table.read(), [tuple(values) for values in marker["partitions"]]
        )
        files.write_json(self.spark, self._change_note(change, _DONE_SUFFIX), {})
        return True

    def _change_note(self, change: str, suffix: str) -> str:
        return files.join(self.path, _CHANGES, change + suffix)

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        if self.sort_by:
            sort_order = map(asc_nulls_last, self.sort_by)
            df = df.sortWithinPartitions(*self.partition_by, *sort_order)
        writer = df.write.format("parquet").mode(mode).option("path", self.path)
        return writer.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
            *self.partition_by
        )

    def _note_schema(self, schema: StructType) -> None:
        files.write_json(
            self.spark, files.join(self.path, _SCHEMA_FILE), schema.jsonValue()
        )
