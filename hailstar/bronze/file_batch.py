"""Read batches of monthly files, skipping missing, corrupt or empty ones. Used by all file loads."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame

from hailstar.bronze.store import BronzeStore, Run
from hailstar.concurrency import run_concurrently
from hailstar.services import Service
from hailstar.sources import files
from hailstar.sources.damage import SPARK_ERRORS, describe_corruption
from hailstar.sources.literals import create_literal_df
from hailstar.sources.monthly_files import MonthlyFile, read_files

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

LOAD_LOG = "load"
_STATUS_SCHEMA = (
    "service_type STRING, source_year INT, source_month INT, file_name STRING,"
    " status STRING, rows_loaded BIGINT, error_text STRING"
)


class FileLoadResult(NamedTuple):
    status: str
    rows_loaded: int = 0
    error_text: str | None = None


class FileBatch:
    """A batch of monthly files for one service.

    ``footers`` holds the Parquet footers of files that have passed validation so far, and
    ``set_aside`` holds the load results of skipped files.
    """

    def __init__(
        self, bronze: BronzeStore, service: Service, expected: Sequence[MonthlyFile]
    ) -> None:
        self.bronze = bronze
        self.service = service
        self.expected = expected
        self.footers: dict[MonthlyFile, files.ParquetFooter] = {}
        self.set_aside: dict[MonthlyFile, FileLoadResult] = {}
        self._sift(
            expected, lambda file: files.read_parquet_footer(bronze.spark, file.path)
        )

    def read(self, valid_files: Iterable[MonthlyFile]) -> DataFrame:
        """Read the given valid files using the schema of the service's bronze table."""
        paths_by_layout = defaultdict(list)
        for file in valid_files:
            paths_by_layout[self.footers[file].layout].append(file.path)
        if not paths_by_layout:
            return self.bronze.read(self.service).limit(0)
        schema = self.bronze.trip_schema(self.service)
        return read_files(
            self.bronze.spark, self.service, paths_by_layout.values(), schema
        )

    def attempt(self, operation: Callable[[], Result]) -> Result:
        """Run an operation that reads the valid files, retrying once if any turn out to be corrupt.

        On corruption that the footer check missed, each file is fully scanned on its own and the
        corrupt ones are excluded from the retry. ``operation`` must leave no partial output if it
        fails.
        """
        try:
            return operation()
        except SPARK_ERRORS as error:
            if describe_corruption(error) is None:
                raise
        self._sift(list(self.footers), self._read_through)
        return operation()

    def load(self, write_fn: Callable[[DataFrame], None], run: Run) -> None:
        """Write the rows of all valid files, with lineage columns, in a single job."""

        def write_valid_files() -> None:
            if self.footers:
                write_fn(run.stamp(self.read(self.footers)))

        self.attempt(write_valid_files)

    def skip_as_loaded(self, file: MonthlyFile) -> None:
        self.set_aside[file] = FileLoadResult("loaded", self.footers.pop(file).rows)

    def statuses(self) -> DataFrame:
        """Return each file's status after a load: 'loaded', 'missing', 'unreadable' or 'empty'."""
        rows = []
        for file in self.expected:
            result = self.set_aside.get(file) or FileLoadResult(
                "loaded", self.footers[file].rows
            )
            logger.info("%s: %s", file.name, result)
            rows.append((self.service.name, *file.month, file.name, *result))
        return create_literal_df(self.bronze.spark, rows, _STATUS_SCHEMA)

    def _read_through(self, file: MonthlyFile) -> files.ParquetFooter:
        self.read([file]).write.format("noop").mode("overwrite").save()
        return self.footers[file]

    def _sift(
        self,
        candidates: Sequence[MonthlyFile],
        check_fn: Callable[[MonthlyFile], files.ParquetFooter],
    ) -> None:
        """Keep non-empty files that pass ``check_fn``; re-raise errors not caused by a bad file."""

        def validate_file(file: MonthlyFile) -> files.ParquetFooter | FileLoadResult:
            try:
                footer = check_fn(file)
            except FileNotFoundError as error:
                return FileLoadResult("missing", error_text=str(error))
            except SPARK_ERRORS as error:
                if (corruption_message := describe_corruption(error)) is None:
                    raise
                return FileLoadResult("unreadable", error_text=corruption_message)
            return footer if footer.rows else FileLoadResult("empty")

        results = dict(
            zip(
                candidates,
                run_concurrently(self.bronze.spark, validate_file, candidates),
            )
        )
        self.set_aside |= {
            file: result
            for file, result in results.items()
            if isinstance(result, FileLoadResult)
        }
        self.footers = {
            file: result
            for file, result in results.items()
            if file not in self.set_aside
        }
