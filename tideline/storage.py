"""File access from Python tasks to shared mounts, HDFS, S3 and GCS, using Arrow filesystems.

A *location* is a path or a Hadoop-style URI, which is not percent-encoded.
"""

from __future__ import annotations

import re
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

_URI_PATTERN = re.compile(r"(?:([a-z][a-z0-9]*):(?://([^/]*))?)?(.*)", re.DOTALL)

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class Entry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    n_bytes: int | None
    modified_at: datetime | None


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its filesystem and the path within that filesystem."""
    scheme, authority, path = _URI_PATTERN.fullmatch(location).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _filesystem_cache[root_uri]
    return filesystem, base_path.rstrip("/") + path


def open_file(file: bytes | str) -> pa.NativeFile:
    """Open in-memory bytes or the file at a location for random-access reads."""
    if not isinstance(file, str):
        return pa.BufferReader(file)
    filesystem, path = resolve_filesystem(file)
    return filesystem.open_input_file(path)


def list_folder(location: str) -> list[Entry]:
    """List a directory non-recursively, including empty files and hidden entries."""
    filesystem, path = resolve_filesystem(location)
    file_infos = filesystem.get_file_info(fs.FileSelector(path))
    supported_types = (fs.FileType.File, fs.FileType.Directory)
    return [
        Entry(info.base_name, not info.is_file, info.size, info.mtime)
        for info in file_infos
        if info.type in supported_types
    ]
