"""Helpers for writing, reading and instrumenting test files."""

from pathlib import Path

import pyarrow as pa


class ByteCountingFile:
    """An in-memory file that counts the bytes requested through ``read_at``."""

    def __init__(self, content):
        self._file = pa.BufferReader(content)
        self.n_bytes = 0
        self.size, self.read = self._file.size, self._file.read

    def read_at(self, size, offset):
        self.n_bytes += size
        return self._file.read_at(size, offset)

    def __enter__(self):
        return self

    def __exit__(self, *error):
        return False


def write_files(folder, contents_by_path):
    """Write a mapping of paths to bytes under ``folder`` and return the folder path."""
    for path, content in contents_by_path.items():
        (file := Path(folder, path.lstrip("/"))).parent.mkdir(
            parents=True, exist_ok=True
        )
        file.write_bytes(content)
    return str(folder)


def read_folder_contents(folder):
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in Path(folder).rglob("*")
        if file.is_file()
    }
