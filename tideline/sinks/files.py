"""A whole-file sink that uses the same Spark commit protocol as table writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.jvm import add_jar


def save_files(files: DataFrame, output_dir: str, by_task: bool = False) -> None:
    """Write each row's ``content`` to its relative ``file_path``, overwriting ``output_dir``.

    As with a table write, the job owns the whole directory. Pass a materialized DataFrame so that the
    previous output is preserved if encoding fails.

    By default, the driver moves each top-level entry into place sequentially at job commit.
    With ``by_task``, each task commits its own files, which suits a flat directory with many files. Retries
    overwrite files by name, but a failed job leaves the output of its completed tasks behind.
    """
    add_jar(files.sparkSession)
    options = (
        {"mapreduce.fileoutputcommitter.algorithm.version": "2"} if by_task else {}
    )
    files.select("file_path", "content").write.mode("overwrite").format(
        "tideline.WholeFiles"
    ).save(output_dir, **options)


def escape_path_segment(name: Column | str) -> Column:
    """URL-encode text as one path segment, escaping a leading ``.`` or ``_`` to prevent traversal and hidden files."""
    return F.regexp_replace(
        F.regexp_replace(F.url_encode(name), r"\A\.", "%2E"), r"\A_", "%5F"
    )
