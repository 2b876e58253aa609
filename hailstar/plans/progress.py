"""Track build progress so that a restarted build can skip completed tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hailstar.sources import files
from hailstar.sources.table import Table

_BUILD_METADATA_FILE = "_build.json"


def _input_checksum(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the path, size and mtime of all files under ``paths``; return None if there are none."""
    existing_paths = [path for path in paths if files.exists(spark, path)]
    if not existing_paths:
        return None
    files_df = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).head()[0]


def has_finished_build(spark: SparkSession, folder: str) -> bool:
    metadata = files.read_json(spark, files.join(folder, _BUILD_METADATA_FILE))
    return metadata is not None and "unfinished" not in metadata


@dataclass(frozen=True)
class BuildProgress:
    """Records the build ID in the build folder, and in each table once it is fully written."""

    spark: SparkSession
    folder: str
    build_id: str

    @classmethod
    def begin(
        cls, spark: SparkSession, folder: str, input_paths: Sequence[str], settings: str
    ) -> BuildProgress:
        """Resume an unfinished build with the same input files and settings, or start a new one."""
        path = files.join(folder, _BUILD_METADATA_FILE)
        checksum = _input_checksum(spark, input_paths)
        fingerprint = {"inputs": checksum, "settings": settings}
        previous_build = files.read_json(spark, path) or {}
        if checksum is not None and previous_build.get("unfinished") == fingerprint:
            return cls(spark, folder, previous_build["build_id"])
        build_id = uuid.uuid4().hex
        files.write_json(spark, path, {"build_id": build_id, "unfinished": fingerprint})
        return cls(spark, folder, build_id)

    def has_built(self, table: Table) -> bool:
        metadata = files.read_json(
            self.spark, files.join(table.path, _BUILD_METADATA_FILE)
        )
        return metadata == {"build_id": self.build_id}

    def mark_built(self, table: Table) -> None:
        self._note_in(table.path)

    def finish(self) -> None:
        self._note_in(self.folder)

    def _note_in(self, folder: str) -> None:
        files.write_json(
            self.spark,
            files.join(folder, _BUILD_METADATA_FILE),
            {"build_id": self.build_id},
        )
