"""Reader for the classic NetCDF file format (versions 1 and 2), following the Unidata specification."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

HDF5_SIGNATURE = b"\x89HDF\r\n\x1a\n"

# NetCDF type codes: byte, char, short, int, float and double.
_DTYPES = {
    code: np.dtype(name)
    for code, name in enumerate(["i1", "S1", ">i2", ">i4", ">f4", ">f8"], start=1)
}
_HEADER_CHUNK_BYTES = 4096


class Variable(NamedTuple):
    """A variable's metadata and file layout: data starts at byte offset ``begin``, with per-axis byte ``strides``."""

    dimensions: list[str]
    attributes: dict[str, np.ndarray]
    shape: list[int]
    dtype: np.dtype
    begin: int
    strides: list[int]

    def read(
        self, file: pa.NativeFile, index: Sequence[int], start: int, count: int
    ) -> np.ndarray:
        """Read ``count`` entries from ``start`` along the first axis not fixed by ``index``, as one byte range."""
        shape = [count, *self.shape[len(index) + 1 :]]
        strides = self.strides[len(index) :]
        offset = self.begin + sum(
            int(i) * stride for i, stride in zip([*index, start], self.strides)
        )
        return np.ndarray(
            shape,
            self.dtype,
            file.read_at(_byte_extent(shape, strides, self.dtype), offset),
            0,
            strides,
        )


def read_variables(file: pa.NativeFile) -> dict[str, Variable]:
    """Parse variable metadata from the header only. Raises ``ValueError`` if the file is invalid or truncated."""
    header = _HeaderReader(file)
    if header.signature not in (b"CDF\x01", b"CDF\x02"):
        raise ValueError("not a classic NetCDF file")
    try:
        variables = _read_variables(header)
    except (LookupError, TypeError, OverflowError) as error:
        raise ValueError("damaged NetCDF header") from error
    for variable in variables.values():
        size = _byte_extent(variable.shape, variable.strides, variable.dtype)
        if size and variable.begin + size > file.size():
            raise ValueError("shorter than its header declares")
    return variables


def _byte_extent(shape: Sequence[int], strides: Sequence[int], dtype: np.dtype) -> int:
    """Return the number of bytes from the start of a strided array's first element to the end of its last."""
    return (
        dtype.itemsize
        + sum((length - 1) * stride for length, stride in zip(shape, strides))
        if all(shape)
        else 0
    )


def _read_variables(header: _HeaderReader) -> dict[str, Variable]:
    n_records = header.number()
    dimensions = header.tagged_list(lambda: (header.name(), header.number()))
    header.attributes()
    declarations = header.tagged_list(lambda: header.variable(dimensions))
    record_variables = [
        variable for variable in declarations if variable.shape[:1] == [0]
    ]
    record_size = sum(variable.padded_size for variable in record_variables)
    variables = {}
    for name, dimension_names, shape, attributes, dtype, _, begin in declarations:
        strides = [
            dtype.itemsize * math.prod(shape[axis + 1 :]) for axis in range(len(shape))
        ]
        if shape[:1] == [0]:
            # Multiple record variables are interleaved and padded; a single one is stored without padding.
            shape = [n_records, *shape[1:]]
            strides[0] = record_size if len(record_variables) > 1 else strides[0]
        variables[name] = Variable(
            dimension_names, attributes, shape, dtype, begin, strides
        )
    return variables


class _VariableDeclaration(NamedTuple):
    name: str
    dimensions: list[str]
    shape: list[int]
    attributes: dict[str, np.ndarray]
    dtype: np.dtype
    padded_size: int
    begin: int


class _HeaderReader:
    """Sequential reader for NetCDF header fields."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._content = file.read_at(_HEADER_CHUNK_BYTES, 0)
        self._position = 4
        self.signature = self._content[:4]

    def take(self, size: int) -> bytes:
        start = self._position
        self._position += size + -size % 4
        if self._position > self._size:
            raise ValueError("truncated NetCDF header")
        if self._position > len(self._content):
            self._content = self._file.read_at(2 * self._position, 0)
        return self._content[start : start + size]

    def number(self, size: int = 4) -> int:
        return int.from_bytes(self.take(size), "big")

    def name(self) -> str:
        return self.take(self.number()).decode()

    def tagged_list(self, read_item: Callable[[], Any]) -> list:
        self.take(4)
        return [read_item() for _ in range(self.number())]

    def attributes(self) -> dict[str, np.ndarray]:
        return dict(self.tagged_list(self._attribute))

    def _attribute(self) -> tuple[str, np.ndarray]:
        name, dtype = self.name(), _DTYPES[self.number()]
        return name, np.frombuffer(self.take(self.number() * dtype.itemsize), dtype)

    def variable(self, dimensions: list[tuple[str, int]]) -> _VariableDeclaration:
        name = self.name()
        axes = [dimensions[self.number()] for _ in range(self.number())]
        return _VariableDeclaration(
            name,
            dimensions=[axis for axis, _ in axes],
            shape=[length for _, length in axes],
            attributes=self.attributes(),
            dtype=_DTYPES[self.number()],
            padded_size=self.number(),
            begin=self.number(4 * self.signature[3]),
        )
