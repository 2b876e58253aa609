"""Distinguish corrupt files from other read failures.

A file is corrupt only if its bytes were fetched but could not be decoded or converted. Storage
throttling, permission errors and executor loss say nothing about the file and must fail the job.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (Py4JJavaError, PySparkException)

# Packages that decode and verify Parquet bytes, as opposed to fetching them.
_DECODER_PREFIXES = (
    "com.github.luben.zstd.",
    "io.airlift.compress.",
    "org.apache.hadoop.fs.FSInputChecker",
    "org.apache.hadoop.io.compress.",
    "org.apache.parquet.",
    "org.apache.spark.sql.execution.datasources.parquet.",
    "org.apache.spark.sql.execution.vectorized.",
    "org.xerial.snappy.",
    "shaded.parquet.",
)
_JAVA_RUNTIME_PREFIXES = ("java.", "jdk.", "sun.")

# Spark error conditions for a column or value that is incompatible with the table schema.
_CONVERSION_ERROR_CLASSES = (
    "COLUMN_ALREADY_EXISTS",
    "DATATYPE_MISMATCH",
    "PARQUET_TYPE_",
    "USER_RAISED_EXCEPTION",
)


def _thrown_by_decoder(cause: JavaObject) -> bool:
    classes = (frame.getClassName() for frame in cause.getStackTrace())
    throwing_class = next(
        (name for name in classes if not name.startswith(_JAVA_RUNTIME_PREFIXES)), ""
    )
    return throwing_class.startswith(
        _DECODER_PREFIXES
    ) and not cause.getClass().getName().endswith("Error")


def describe_corruption(error: Py4JJavaError | PySparkException) -> str | None:
    """Return the root cause message if file content caused ``error``, otherwise ``None``."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    if cause is None:
        return None
    while cause.getCause() is not None:
        cause = cause.getCause()
    message = cause.toString()
    is_conversion_error = any(
        f"[{error_class}" in message for error_class in _CONVERSION_ERROR_CLASSES
    )
    return message if is_conversion_error or _thrown_by_decoder(cause) else None
