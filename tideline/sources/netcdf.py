"""Read classic NetCDF files into DataFrames of pixels.

Python only locates and decodes the arrays in a file and emits them as *strips* of complete pixel
rows, with NaN for no-data. Strips are compact to shuffle and to store, and Spark expressions convert them
into georeferenced pixels.

The functions take a file table or a listing (:mod:`tideline.sources.files`). A listed file may have any
size: its rows are split across tasks, each reading only the byte ranges of the requested variables and bands.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.formats.netcdf import HDF5_SIGNATURE, Variable, read_variables
from tideline.runtime import columns_except
from tideline.sources.files import (
    repartition_by_bytes,
    expand_rows,
    file_column,
    split_files,
)
from tideline.storage import open_file

READABLE_FORMATS = ("cdf1", "cdf2")
STRIP_PIXELS = 4096
BLOCK_BYTES = 16 << 20
PIXELS_PER_READ = 1 << 19
STRIP_COLUMNS = ("first_row", "lons", "lats", "by_band", "values", "sums")

ALIGNED_LEVELS = 4
"""Strips start at multiples of 2^4 rows, so blocks up to this overview level never span two strips."""

_GRID_SCHEMA = (
    "width int, height int, n_bands int, x0 double, y0 double, dx double, dy double"
)
_STRIP_SCHEMA = f"format string, variable string, {_GRID_SCHEMA}, first_row int, lons array<double>, lats array<double>"


@dataclass(frozen=True)
class Raster:
    """A gridded variable of an open file, and the cell centres along its axes."""

    file: pa.NativeFile
    variable: Variable
    lons: np.ndarray
    lats: np.ndarray

    @property
    def n_records(self) -> int:
        """The number of time steps."""
        shape = self.variable.shape
        return (
            shape[0]
            if len(shape) > 3
            or (len(shape) == 3 and self.variable.dimensions[0] == "time")
            else 1
        )

    @property
    def n_bands(self) -> int:
        """The number of depth levels."""
        return math.prod(self.variable.shape[:-2]) // self.n_records

    @property
    def grid(self) -> tuple:
        """The width, height, band count, origin (outer corner of the first cell) and step sizes.

        The origin and step are None for an axis with a single cell.
        """
        axes = (self.lons, self.lats)
        steps = [float(axis[1] - axis[0]) if len(axis) > 1 else None for axis in axes]
        origin = [
            None if step is None else float(axis[0]) - step / 2
            for axis, step in zip(axes, steps)
        ]
        return len(self.lons), len(self.lats), self.n_bands, *origin, *steps

    def band(self, number: int, rows: slice = slice(None)) -> np.ndarray:
        """Read and decode a band (1-based) as a (row, column) array, with NaN for no-data."""
        start_row, end_row, _ = rows.indices(len(self.lats))
        band_index = np.unravel_index(number - 1, self.variable.shape[:-2])
        return _unpack(
            self.variable.read(self.file, band_index, start_row, end_row - start_row),
            self.variable,
        )

    def values(self, max_bands: int, rows: slice = slice(None)) -> np.ndarray:
        """Read the first ``max_bands`` bands as a (band, row, column) array."""
        return np.stack(
            [self.band(i + 1, rows) for i in range(min(max_bands, self.n_bands))]
        )


class OpenFileCache:
    """Task-local cache that keeps the most recently used file open to avoid rereading its header."""

    def __init__(self) -> None:
        self._closing, self._location = ExitStack(), None

    def raster(self, location: str, name: str) -> Raster | None:
        """Return the named raster, or None if the file does not contain it.

        The raster may have any number of time records and remains readable until another file is opened.
        """
        if location != self._location:
            self._closing.close()
            _, self._source, self._variables = self._closing.enter_context(
                _open_netcdf(location)
            )
            self._location, self._rasters = location, {}
        if (
            name not in self._rasters
            and name in self._variables
            and _is_raster(self._variables[name])
        ):
            self._rasters[name] = _build_raster(
                self._source, self._variables[name], self._variables
            )
        return self._rasters.get(name)


def describe_files(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` or ``location`` with the file's ``format``, gridded ``variables`` and grid metadata.

    The format is ``cdf1``, ``cdf2``, ``hdf5``, ``damaged`` or ``missing``. No pixel data is read.
    """
    return expand_rows(
        files_df,
        [file_column(files_df)],
        _describe_file,
        f"format string, variables array<string>, {_GRID_SCHEMA}",
    )


def check_files(files_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return the ``format`` that :func:`read_strips` would report per file and ``variable``, without reading pixels."""

    def get_variable_formats(file: bytes | str | None) -> list[tuple]:
        return [
            (file_format, name)
            for file_format, name, _ in open_rasters(file, variables)
        ]

    return expand_rows(
        files_df,
        [file_column(files_df)],
        get_variable_formats,
        "format string, variable string",
    )


def read_strips(
    files_df: DataFrame,
    variables: Column,
    max_bands: int,
    strip_pixels: int = STRIP_PIXELS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read each file into strips of the first ``max_bands`` bands of each variable in the ``variables`` array.

    Every (file, variable) pair has exactly one row for which :func:`is_first_strip` is true. If the file is
    unreadable or lacks the variable, that is its only row, and its grid is null. A file represents one
    month, so a variable with multiple time records is rejected with the format ``time_series``. A listed
    file is split into one task per ``block_bytes``.
    """
    strip_reader = partial(
        _iter_strips,
        max_bands=max_bands,
        strip_pixels=strip_pixels,
        pack=_pack_all_bands,
    )
    return _read_file_splits(
        files_df, variables, block_bytes, strip_reader, "by_band array<array<double>>"
    )


def read_mean_strips(
    files_df: DataFrame,
    variables: Column,
    max_bands: int,
    strip_pixels: int = STRIP_PIXELS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like :func:`read_strips`, but average the bands into ``values``, with no-data wherever any band has no-data.

    Averaging while decoding avoids sending the individual bands to the JVM. ``sums`` holds each strip's
    valid pixel count and the sums of those pixels' values and coordinates.
    """
    strip_reader = partial(
        _iter_strips,
        max_bands=max_bands,
        strip_pixels=strip_pixels,
        pack=_pack_band_mean,
    )
    value_schema = "values array<double>, sums struct<n_valid:bigint,value:double,lon:double,lat:double>"
    return _read_file_splits(
        files_df, variables, block_bytes, strip_reader, value_schema
    )


def read_axes(listing_df: DataFrame, variables: Column) -> DataFrame:
    """Return ``n_bands``, ``lons`` and ``lats`` per listed file and readable ``variable`` in the ``variables`` array.

    No pixel data is read.
    """

    def read_file_axes(location: str, wanted: Sequence[str]) -> Iterator[tuple]:
        rasters = open_rasters(location, wanted)
        return (
            (location, name, raster.n_bands, raster.lons, raster.lats)
            for _, name, raster in rasters
            if raster
        )

    files_df = repartition_by_bytes(listing_df, F.lit(0)).withColumn(
        "_wanted", variables
    )
    schema = "location string, variable string, n_bands int, lons array<double>, lats array<double>"
    return expand_rows(
        files_df, ["location", "_wanted"], read_file_axes, schema, batch_rows=256
    )


def read_cells(reads: DataFrame, max_bands: int) -> DataFrame:
    """Read the requested cells from each ``location``, returning a ``place`` and ``value`` per valid cell.

    ``places`` must be a sorted array of row-major cell indices. The value is the mean of the first ``max_bands``
    bands of the row's ``variable``. Only the pixel rows from the first requested cell to the last are read.
    """

    def read_cell_means(
        location: str, variable: str, cell_indices: list[int]
    ) -> Iterator[tuple]:
        for _, _, raster in open_rasters(location, [variable]):
            if raster is None:
                raise RuntimeError(f"{location} changed while it was being read")
            rows, columns = np.divmod(cell_indices, len(raster.lons))
            means = raster.values(max_bands, slice(rows[0], rows[-1] + 1))[
                :, rows - rows[0], columns
            ].mean(axis=0)
            yield np.array(cell_indices)[~np.isnan(means)], means[~np.isnan(means)]

    input_columns = ["location", "_variable", "places"]
    schema = "place array<long>, value array<double>"
    requests_df = reads.withColumn("_variable", F.col("variable"))
    cells_df = expand_rows(
        requests_df,
        input_columns,
        read_cell_means,
        schema,
        weigh=lambda row: 1 + len(row[0]) / 256,
    )
    return cells_df.select(
        *columns_except(cells_df, "place", "value"),
        F.inline(F.arrays_zip("place", "value")),
    )


def open_rasters(
    file: bytes | str | None, wanted: Sequence[str] | None
) -> Iterator[tuple[str, str, Raster | None]]:
    """Yield (format, name, raster) per requested variable, with None for a missing or rejected raster.

    For use within a task. ``file`` is the file's content or location. If ``wanted`` is None, all gridded
    variables are yielded. Rasters remain readable until the iteration ends.
    """
    with _open_netcdf(file) as (file_format, source, variables):
        raster_names = [
            name for name, variable in variables.items() if _is_raster(variable)
        ]
        for name in raster_names if wanted is None else wanted:
            raster = (
                _build_raster(source, variables[name], variables)
                if name in raster_names
                else None
            )
            if raster and raster.n_records > 1:
                yield "time_series", name, None
            else:
                yield file_format, name, raster


def open_series(
    location: str, wanted: Sequence[str]
) -> Iterator[tuple[str, Raster, dict[str, Variable]]]:
    """Yield (name, raster, file variables) per requested raster, or for all rasters if ``wanted`` is empty.

    For use within a task. Rasters may have any number of time records.
    """
    with _open_netcdf(location) as (_, source, variables):
        for name, variable in variables.items():
            if _is_raster(variable) and (not wanted or name in wanted):
                yield name, _build_raster(source, variable, variables), variables


def is_readable() -> Column:
    """Return whether the ``format`` of a described file or strip indicates complete classic NetCDF."""
    return F.col("format").isin(*READABLE_FORMATS)


def is_first_strip() -> Column:
    """Return whether a row is the first strip, or the placeholder row, for its file and variable."""
    return F.coalesce("first_row", F.lit(0)) == 0


def unreadable_reason() -> Column:
    """Return an error message explaining why a file is unreadable."""
    return (
        F.when(F.col("format") == "missing", "the transfer failed")
        .when(
            F.col("format") == "hdf5",
            "NetCDF-4/HDF5 is not supported; convert the file to classic NetCDF",
        )
        .when(F.col("format") == "damaged", "not a complete classic NetCDF file")
        .when(
            F.col("format") == "time_series",
            "several time records; load the file with netcdf_series_ingest",
        )
    )


def explode_bands(strips_df: DataFrame) -> DataFrame:
    """Explode each strip into one row per ``band``, with that band's pixels in ``values``."""
    bands_df = strips_df.select(
        *columns_except(strips_df, "by_band"),
        F.posexplode("by_band").alias("band", "values"),
    )
    return bands_df.withColumn("band", F.col("band") + 1)


def pixels(strips_df: DataFrame) -> DataFrame:
    """Explode single-band strips into pixels: ``px``, ``py``, ``lon``, ``lat`` and ``value`` (null for no-data)."""
    px = F.col("_place") % F.col("width")
    row = F.floor(F.col("_place") / F.col("width")).cast("int")
    return strips_df.select(
        "*", F.posexplode("values").alias("_place", "_value")
    ).select(
        *columns_except(strips_df, *STRIP_COLUMNS),
        px.alias("px"),
        (F.col("first_row") + row).alias("py"),
        F.col("lons")[px].alias("lon"),
        F.col("lats")[row].alias("lat"),
        F.when(~F.isnan("_value"), F.col("_value")).alias("value"),
    )


def overviews(strips_df: DataFrame) -> DataFrame:
    """Compute ``n_valid`` and ``mean`` over the base pixels for each overview ``level`` and block.

    Expects single-band strips and does not require a shuffle.
    """
    schema = (
        "array<struct<level:int,block_x:int,block_y:int,n_valid:bigint,total:double>>"
    )
    blocks = F.inline(F.arrow_udf(_block_sums, schema)("width", "first_row", "values"))
    block_sums_df = strips_df.select(*columns_except(strips_df, *STRIP_COLUMNS), blocks)
    return block_sums_df.withColumn("mean", F.try_divide("total", "n_valid")).drop(
        "total"
    )


def _block_sums(widths: pa.Array, first_rows: pa.Array, values: pa.Array) -> pa.Array:
    """Index a batch's blocks by strip, level, row and column, then count and sum the valid pixels in each."""
    strip_widths = widths.to_numpy()
    strip_sizes = values.value_lengths().to_numpy()
    strip_ids = np.repeat(np.arange(len(strip_sizes)), strip_sizes)
    pixel_values = values.flatten().to_numpy()
    rows, columns = np.divmod(
        np.arange(len(pixel_values))
        - (np.cumsum(strip_sizes) - strip_sizes)[strip_ids],
        strip_widths[strip_ids],
    )
    levels = np.arange(1, ALIGNED_LEVELS + 1)
    n_blocks_x, n_blocks_y = (
        ((extent[:, None] - 1) >> levels) + 1
        for extent in (strip_widths, strip_sizes // strip_widths)
    )
    offsets = np.concatenate([[0], np.cumsum(n_blocks_x * n_blocks_y)])
    block_coords = np.zeros((3, offsets[-1]), np.int32)
    sums = np.zeros((2, offsets[-1]))
    for level_index, level in enumerate(levels):
        x, y = columns >> level, rows >> level
        block_ids = (
            offsets[strip_ids * len(levels) + level_index]
            + y * n_blocks_x[strip_ids, level_index]
            + x
        )
        (
            block_coords[0, block_ids],
            block_coords[1, block_ids],
            block_coords[2, block_ids],
        ) = (level, x, y + (first_rows.to_numpy()[strip_ids] >> level))
        sums += [
            np.bincount(block_ids, weights, offsets[-1])
            for weights in (~np.isnan(pixel_values), np.nan_to_num(pixel_values))
        ]
    field_names = ["level", "block_x", "block_y", "n_valid", "total"]
    blocks = pa.StructArray.from_arrays(
        [*block_coords, sums[0].astype(np.int64), sums[1]], field_names
    )
    return pa.ListArray.from_arrays(offsets[:: len(levels)].astype(np.int32), blocks)


@contextmanager
def _open_netcdf(
    file: bytes | str | None,
) -> Iterator[tuple[str, pa.NativeFile | None, dict[str, Variable]]]:
    if file is None:
        yield "missing", None, {}
        return
    with open_file(file) as source:
        signature = source.read_at(len(HDF5_SIGNATURE), 0)
        try:
            variables, file_format = read_variables(source), f"cdf{signature[3]}"
        except ValueError:
            variables, file_format = {}, (
                "hdf5" if signature == HDF5_SIGNATURE else "damaged"
            )
        yield file_format, source, variables


def _describe_file(file: bytes | str | None) -> list[tuple]:
    with _open_netcdf(file) as (file_format, source, variables):
        if file_format not in READABLE_FORMATS:
            return [(file_format,)]
        gridded_names = sorted(
            name for name, variable in variables.items() if len(variable.shape) >= 2
        )
        raster_variables = [
            variables[name] for name in gridded_names if _is_raster(variables[name])
        ]
        if not raster_variables:
            return [(file_format, gridded_names)]
        primary_variable = max(
            raster_variables,
            key=lambda raster: (
                raster.dimensions[-1] in variables,
                math.prod(raster.shape),
            ),
        )
        return [
            (
                file_format,
                gridded_names,
                *_build_raster(source, primary_variable, variables).grid,
            )
        ]


def _read_file_splits(
    files_df: DataFrame,
    variables: Column,
    block_bytes: int,
    cut: Callable,
    value_schema: str,
) -> DataFrame:
    splits_df = split_files(files_df, block_bytes).withColumn("_wanted", variables)
    input_columns = [file_column(files_df), "_wanted", "share", "n_shares"]
    return expand_rows(
        splits_df,
        input_columns,
        cut,
        f"{_STRIP_SCHEMA}, {value_schema}",
        batch_rows=512,
        weigh=_strip_weight,
    )


def _strip_weight(strip: tuple) -> float:
    """Return the number of batch rows a strip counts as, based on its pixel count.

    Strips of wide grids still span 16 pixel rows, so they can be much larger than ``STRIP_PIXELS``.
    """
    axis_lengths = [len(field) for field in strip if isinstance(field, np.ndarray)][:2]
    return max(1.0, math.prod(axis_lengths) / STRIP_PIXELS)


def _iter_strips(
    file: bytes | str | None,
    wanted: Sequence[str],
    share: int,
    n_shares: int,
    max_bands: int,
    strip_pixels: int,
    pack: Callable[..., tuple],
) -> Iterator[tuple]:
    for file_format, name, raster in open_rasters(file, wanted):
        if raster is None:
            yield from [(file_format, name)] if share == 0 else []
            continue
        lons, grid = raster.lons, raster.grid
        rows_per_strip = (
            max(1, strip_pixels // len(lons) >> ALIGNED_LEVELS) << ALIGNED_LEVELS
        )
        strip_starts = range(0, len(raster.lats), rows_per_strip)
        assigned_starts = strip_starts[
            len(strip_starts)
            * share
            // n_shares : len(strip_starts)
            * (share + 1)
            // n_shares
        ]
        strips_per_read = max(1, PIXELS_PER_READ // (rows_per_strip * len(lons)))
        for batch_starts in (
            assigned_starts[offset : offset + strips_per_read]
            for offset in range(0, len(assigned_starts), strips_per_read)
        ):
            values = raster.values(
                max_bands, slice(batch_starts[0], batch_starts[-1] + rows_per_strip)
            )
            for first_row in batch_starts:
                lats = raster.lats[first_row : first_row + rows_per_strip]
                strip = values[:, first_row - batch_starts[0] :][:, :rows_per_strip]
                yield file_format, name, *grid, first_row, lons, lats, *pack(
                    strip, lons, lats
                )


def _pack_all_bands(values: np.ndarray, *_: np.ndarray) -> tuple:
    return ([band.ravel() for band in values],)


def _pack_band_mean(values: np.ndarray, lons: np.ndarray, lats: np.ndarray) -> tuple:
    mean = values.mean(axis=0)
    rows, columns = np.nonzero(~np.isnan(mean))
    return mean.ravel(), (
        len(rows),
        mean[rows, columns].sum(),
        lons[columns].sum(),
        lats[rows].sum(),
    )


def _unpack(stored: np.ndarray, raster: Variable) -> np.ndarray:
    with np.errstate(invalid="ignore", over="ignore"):
        values = stored.astype(float) * _get_numeric_attribute(
            raster, "scale_factor", 1.0
        ) + _get_numeric_attribute(raster, "add_offset", 0.0)
        values[
            (stored == _get_numeric_attribute(raster, "_FillValue", np.nan))
            | np.isinf(values)
        ] = np.nan
    return values


def _is_raster(variable: Variable) -> bool:
    return (
        len(variable.shape) >= 2 and all(variable.shape) and variable.dtype.kind != "S"
    )


def _build_raster(
    file: pa.NativeFile, variable: Variable, variables: dict[str, Variable]
) -> Raster:
    """Build a raster with its coordinate axes, using NaN for cell centres the file does not provide."""
    lons, lats = (
        (
            variables[name].read(file, (), 0, length).astype(float)
            if name in variables and variables[name].dimensions == [name]
            else np.full(length, np.nan)
        )
        for name, length in zip(variable.dimensions[:-3:-1], variable.shape[:-3:-1])
    )
    return Raster(file, variable, lons, lats)


def _get_numeric_attribute(raster: Variable, attribute: str, default: float) -> float:
    values = raster.attributes.get(attribute)
    return (
        default
        if values is None or values.size == 0 or values.dtype.kind == "S"
        else float(values[0])
    )
