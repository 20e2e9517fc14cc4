"""Distributed, breadth-first listing of a directory tree.

Unlike Spark's own file index, this includes empty files and names that start with ``_`` or ``.``, traverses only
the requested folders, and never collects the listing to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import names
from tideline.paths import qualify_path
from tideline.runtime import checkpoint
from tideline.sources.files import expand_rows
from tideline.sources.web import list_ftp_folder
from tideline.storage import list_folder

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, n_bytes long, modified_at timestamp"
)


def list_files(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    enter: Column | None = None,
    connections: int | None = None,
) -> DataFrame:
    """Recursively list the files under a shared storage folder or an FTP URL without opening them.

    ``pattern`` is a glob matched against base names. ``enter`` is a predicate on a subfolder's ``file_path``;
    subfolders that fail it are pruned. At most ``connections`` folders are listed concurrently. An unreadable
    folder raises an error, because a partial listing could be mistaken for a complete one.
    """
    root = str(root).rstrip("/") if _is_ftp(root) else qualify_path(spark, root)
    max_tasks = connections or spark.sparkContext.defaultParallelism
    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("folder"))
    n_folders = 1
    level_dfs = []
    while n_folders:
        partitioned_df = (
            folders_df.repartition(min(n_folders, max_tasks))
            if n_folders > 1
            else folders_df.coalesce(1)
        )
        level_dfs.append(
            checkpoint(
                expand_rows(
                    partitioned_df,
                    ["folder"],
                    partial(_list_entries, root, pattern),
                    _ENTRY_SCHEMA,
                )
            )
        )
        subfolders_df = level_dfs[-1].filter(
            F.col("is_folder") & (F.lit(True) if enter is None else enter)
        )
        folders_df = subfolders_df.select(F.col("file_path").alias("folder"))
        n_folders = folders_df.count()
    location = F.concat(F.lit(names.strip_credentials(root)), "file_path").alias(
        "location"
    )
    files_df = reduce(DataFrame.union, level_dfs).filter(~F.col("is_folder"))
    return files_df.select("file_path", "modified_at", "n_bytes", location)


def resolve_files(
    spark: SparkSession, source: DataFrame | str, pattern: str = "*"
) -> DataFrame:
    """List ``source`` if it is a folder path; otherwise return the file table or listing unchanged."""
    return list_files(spark, source, pattern) if isinstance(source, str) else source


def _is_ftp(root: str) -> bool:
    return str(root).startswith("ftp://")


def _list_entries(root: str, pattern: str, folder: str) -> Iterator[tuple]:
    for entry in (
        list_ftp_folder(root, folder) if _is_ftp(root) else list_folder(root + folder)
    ):
        if entry.is_folder or fnmatchcase(entry.name, pattern):
            yield f"{folder}/{entry.name}", entry.is_folder, entry.n_bytes, entry.modified_at
