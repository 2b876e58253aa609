"""Helpers for applying Python functions to Arrow batches of text in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from hailstar.llm.documents import text_bytes


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8, using replacement characters for malformed bytes so the task doesn't fail."""
    return data.decode(errors="replace")


def _record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def apply_text_udf(function: Callable[[bytes], Any], return_type: str) -> Column:
    """Apply ``function`` to each row's UTF-8 ``text``; all other columns stay in the JVM."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py()) for text in texts], arrow_type)

    return apply(text_bytes())


def _text_sizes(batch: pa.RecordBatch) -> pa.Array:
    return pc.binary_length(batch["text"])


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    size: int = 1 << 18,
    measure: Callable[[pa.RecordBatch], pa.Array] = _text_sizes,
) -> DataFrame:
    """Map each batch slice of about ``size`` bytes of text to output columns using ``function``.

    Slices are large enough to benefit from vectorisation, and small enough to fit in the CPU cache.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_ids = np.cumsum(measure(batch).to_numpy()) // size
            for start, stop in pairwise(
                np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
            ):
                yield _record_batch(function(batch[start:stop]), arrow_schema)

    return rows.mapInArrow(map_batches, schema)


def flat_map_rows(
    rows: DataFrame,
    function: Callable[..., Iterable[tuple]],
    schema: str,
    batch_size: int = 512,
) -> DataFrame:
    """Flat-map ``function`` over ``rows``, passing each row's columns as positional arguments.

    Only one input row and ``batch_size`` output rows exist as Python objects at a time.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (row for batch in batches for row in zip(*batch.columns))
        outputs = (
            result
            for row in inputs
            for result in function(*(cell.as_py() for cell in row))
        )
        for output_rows in batched(outputs, batch_size):
            yield _record_batch(zip(*output_rows), arrow_schema)

    return rows.mapInArrow(map_batches, schema)
