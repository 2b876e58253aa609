"""File operations that use the Hadoop FileSystem API, so they work on any path Spark can read."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ParquetFooter:
    rows: int
    layout: str


def join(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsc.hadoopConfiguration()


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Like ``write_json``, but atomic: a crash leaves the previous document in place."""
    write_json(spark, f"{path}.new", content)
    publish_file(spark, f"{path}.new", path)


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON document, returning ``None`` if it is missing or was truncated by a crash."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def publish_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file to its final path, overwriting any previous version."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    rename_enum = _get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _get_java_class(spark, "org.apache.hadoop.fs.FileContext")
    file_context.getFileContext(fs.getUri(), _get_hadoop_conf(spark)).rename(
        source_path, target_path, options
    )


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent``, deleted on success and kept on failure."""
    folder = join(parent, f"_staging-{uuid.uuid4().hex}")
    yield folder
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_parquet_footer(spark: SparkSession, path: str) -> ParquetFooter:
    """Read a file's row count and Parquet schema from its footer, without scanning the data."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No such file: {path}")
    input_file = _get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file.fromPath(hadoop_path, _get_hadoop_conf(spark))
    )
    try:
        parquet_schema = reader.getFileMetaData().getSchema().toString()
        return ParquetFooter(reader.getRecordCount(), parquet_schema)
    finally:
        reader.close()
