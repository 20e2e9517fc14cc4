"""Path and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether an unpartitioned table was fully written, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def get_completion_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a table's ``_SUCCESS`` marker in epoch milliseconds."""
    file_system, marker_path = _resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    return file_system.getFileStatus(marker_path).getModificationTime()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file via rename. Return False and change nothing if ``path`` already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    )
    with closing(file_system.create(temp_path)) as file:
        file.write(text.encode())
    created = not file_system.exists(hadoop_path) and file_system.rename(
        temp_path, hadoop_path
    )
    if not created:
        file_system.delete(temp_path, False)
    return created


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
