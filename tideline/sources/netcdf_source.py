"""A Spark data source for classic NetCDF files of any size, read in parallel in blocks of rows.

::

    spark.dataSource.register(NetCdfSource)
    spark.read.format("netcdf").options(variables="no3,o2", bands="1,2", box="-10,35,5,45").load(path)

The scan is planned from the file headers. Variables, bands and rows excluded by the options are never read.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tideline.paths import qualify_path
from tideline.sources.netcdf import BLOCK_BYTES, PIXELS_PER_READ, Raster, open_rasters
from tideline.storage import resolve_filesystem

_PLANNING_THREADS = 16
_FILE_OPEN_COST_BYTES = 16 << 10


def read_pixels(
    spark: SparkSession,
    path: str,
    variables: Sequence[str] = (),
    bands: Sequence[int] = (),
    box: Sequence[float] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Register :class:`NetCdfSource` and use it to read a file or folder. An empty filter selects everything."""
    spark.dataSource.register(NetCdfSource)
    filters = {"variables": variables, "bands": bands, "box": box}
    filter_options = {
        name: ",".join(map(str, values)) for name, values in filters.items() if values
    }
    partition_options = {
        "blockBytes": block_bytes,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    return (
        spark.read.format(NetCdfSource.name())
        .options(**filter_options, **partition_options)
        .load(qualify_path(spark, path))
    )


class NetCdfSource(DataSource):
    """Reads a file, or all ``.nc`` files under a folder, into one row per variable, band and cell. No-data is null.

    Options: ``variables``; ``bands`` (1-based); ``box``, a (west, south, east, north) bounding box on
    cell centres; ``blockBytes``, the target bytes per task; and ``minPartitions``. Unreadable files are skipped;
    use :func:`tideline.sources.netcdf.describe_files` to identify them.
    """

    @classmethod
    def name(cls) -> str:
        return "netcdf"

    def schema(self) -> str:
        return "file_path string, variable string, band int, px int, py int, lon double, lat double, value double"

    def reader(self, schema: object) -> BlockReader:
        return BlockReader(self.options)


@dataclass(frozen=True)
class Block:
    """An input split with ``n_bytes`` to read: either a range of ``rows`` of one variable, or a whole small file."""

    file_path: str
    location: str
    n_bytes: int
    variable: str | None = None
    rows: range | None = None


class BlockReader(DataSourceReader):
    """Splits large files into blocks of rows, and bin-packs small files into partitions without opening them."""

    def __init__(self, options: Mapping[str, str]) -> None:
        def parse_list_option(name: str) -> list[str]:
            return [
                item.strip()
                for item in options.get(name, "").split(",")
                if item.strip()
            ]

        self._root = options["path"].rstrip("/")
        self._variables = list(dict.fromkeys(parse_list_option("variables"))) or None
        self._bands = set(map(int, parse_list_option("bands")))
        self._box = list(map(float, parse_list_option("box")))
        self._block_bytes = int(options.get("blockBytes", BLOCK_BYTES))
        self._min_partitions = int(options.get("minPartitions", 1))
        if len(self._box) not in (0, 4):
            raise ValueError("a box is four numbers: west, south, east and north")

    def partitions(self) -> list[InputPartition]:
        with ThreadPoolExecutor(_PLANNING_THREADS) as pool:
            blocks = list(chain.from_iterable(pool.map(self._cut, self._files())))
        costs = [block.n_bytes + _FILE_OPEN_COST_BYTES for block in blocks]
        max_partition_bytes = min(
            self._block_bytes, math.ceil(sum(costs) / self._min_partitions)
        )
        block_groups, current_bytes = [[]], 0
        for block, cost in zip(blocks, costs):
            if current_bytes and current_bytes + block.n_bytes > max_partition_bytes:
                block_groups.append([])
                current_bytes = 0
            block_groups[-1].append(block)
            current_bytes += cost
        return [InputPartition(group) for group in block_groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for block in partition.value:
            for name, raster in self._rasters(block):
                rows = block.rows or self._rows(raster)
                rows_per_read = max(1, PIXELS_PER_READ // len(raster.lons))
                for band in self._bands_of(raster):
                    for start in range(0, len(rows), rows_per_read):
                        yield self._batch(
                            block.file_path,
                            name,
                            raster,
                            band,
                            rows[start : start + rows_per_read],
                        )

    def _files(self) -> list[Block]:
        file_system, path = resolve_filesystem(self._root)
        if (info := file_system.get_file_info(path)).is_file:
            return [Block(f"/{info.base_name}", self._root, info.size)]
        file_infos = file_system.get_file_info(fs.FileSelector(path, recursive=True))
        sizes = {
            posixpath.relpath(info.path, path): info.size
            for info in file_infos
            if info.is_file
        }
        names = sorted(name for name in sizes if name.endswith(".nc"))
        return [
            Block(f"/{name}", f"{self._root}/{name}", sizes[name]) for name in names
        ]

    def _cut(self, file: Block) -> list[Block]:
        if file.n_bytes <= self._block_bytes:
            return [file]
        blocks = []
        for name, raster in self._rasters(file):
            row_bytes = (
                len(self._bands_of(raster))
                * len(raster.lons)
                * raster.variable.dtype.itemsize
            )
            if row_bytes:
                rows, rows_per_block = self._rows(raster), max(
                    1, self._block_bytes // row_bytes
                )
                row_ranges = [
                    rows[start : start + rows_per_block]
                    for start in range(0, len(rows), rows_per_block)
                ]
                blocks += [
                    Block(
                        file.file_path,
                        file.location,
                        len(row_range) * row_bytes,
                        name,
                        row_range,
                    )
                    for row_range in row_ranges
                ]
        return blocks

    def _rasters(self, block: Block) -> Iterator[tuple[str, Raster]]:
        rasters = open_rasters(
            block.location, [block.variable] if block.variable else self._variables
        )
        return ((name, raster) for _, name, raster in rasters if raster)

    def _bands_of(self, raster: Raster) -> list[int]:
        return [
            band
            for band in range(1, raster.n_bands + 1)
            if not self._bands or band in self._bands
        ]

    def _within(self, centres: np.ndarray, axis: int) -> np.ndarray:
        """Return the indices along an axis whose cell centres are within the bounding box."""
        mask = (
            (self._box[axis] <= centres) & (centres <= self._box[axis + 2])
            if self._box
            else np.ones(len(centres))
        )
        return np.flatnonzero(mask).astype(np.int32)

    def _rows(self, raster: Raster) -> range:
        row_indices = self._within(raster.lats, 1)
        return (
            range(row_indices[0], row_indices[-1] + 1) if len(row_indices) else range(0)
        )

    def _batch(
        self, file_path: str, name: str, raster: Raster, band: int, rows: range
    ) -> pa.RecordBatch:
        row_slice = slice(rows.start, rows.stop)
        row_indices = self._within(raster.lats[row_slice], 1)
        column_indices = self._within(raster.lons, 0)
        values = raster.band(band, row_slice)[
            np.ix_(row_indices, column_indices)
        ].ravel()
        px = np.tile(column_indices, len(row_indices))
        py = np.repeat(row_indices + rows.start, len(column_indices))
        return pa.record_batch(
            {
                "file_path": pa.repeat(file_path, len(values)),
                "variable": pa.repeat(name, len(values)),
                "band": np.full(len(values), band, np.int32),
                "px": px,
                "py": py,
                "lon": raster.lons[px],
                "lat": raster.lats[py],
                "value": pa.array(values, mask=np.isnan(values)),
            }
        )
