"""Query NetCDF archives as a table of *slices*, each a 2D grid of one variable at one time and depth.

::

    slices_df = list_slices(list_files(spark, folder, "*.nc"))
    read_slices(slices_df.where("variable = 'no3' AND depth < 10 AND month(time) = 7"))

Headers are read on the executors, so no single process holds the scan plan for a whole archive. Any filter, join
or window on the slices determines which bytes are read. A file may contain any number of time records.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.formats.netcdf import Variable
from tideline.runtime import checkpoint, columns_except
from tideline.sources import netcdf
from tideline.sources.files import repartition_by_bytes, expand_rows

# The CF convention time units and calendars that can be converted to real-world timestamps.
_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
_MIXED_CALENDARS = ("standard", "gregorian")
_PROLEPTIC_CALENDAR = "proleptic_gregorian"
_FIRST_GREGORIAN_YEAR = 1583
_TIME_UNITS_PATTERN = (
    r"(?i)^\s*([a-z]+?)s? +since +(\d{1,4})-(\d\d?)-(\d\d?)"
    r"(?:[ T]+(\d\d?):(\d\d?)(?::(\d\d?(?:\.\d+)?))?)? *(?:Z|UTC|([+-]\d\d?(?::?\d\d)?))?\s*$"
)

_STRIP_ROWS = 1 << netcdf.ALIGNED_LEVELS
_MAX_SLICES_PER_READ = 256
_HEADER_SCHEMA = (
    "location string, variable string, width int, height int, n_bands int, x0 double, y0 double, dx double, dy double,"
    " n_records int, row_bytes long, times array<double>, time_units string, calendar string, depths array<double>"
)
_STRIP_SCHEMA = "first_row int, first_column int, width int, lons array<double>, lats array<double>, values array<double>"


def list_slices(listing_df: DataFrame, variables: Sequence[str] = ()) -> DataFrame:
    """Return one row per listed file, gridded ``variable``, time ``record`` (0-based) and ``band`` (1-based).

    ``time`` and ``depth`` come from the file's coordinate variables and are null if those are missing. ``time`` is also
    null for units of months, model calendars such as ``360_day``, and Julian calendar reference dates. Each row includes
    the grid metadata and the file's ``n_records``. Unreadable files are skipped. No pixel data is read.
    """
    headers_df = expand_rows(
        repartition_by_bytes(listing_df, F.lit(0)),
        ["location"],
        partial(_read_headers, tuple(variables)),
        _HEADER_SCHEMA,
        256,
    )
    checkpointed_df = checkpoint(headers_df)
    passthrough_cols = columns_except(
        checkpointed_df, "times", "time_units", "calendar", "depths"
    )
    records_df = checkpointed_df.select(
        "*", F.posexplode("times").alias("record", "_count")
    )
    bands_df = records_df.select(
        *passthrough_cols,
        "record",
        _decode_timestamp().alias("time"),
        F.posexplode("depths").alias("band", "depth"),
    )
    return bands_df.withColumn("band", F.col("band") + 1)


def read_slices(
    slices_df: DataFrame,
    box: Sequence[float] = (),
    block_bytes: int = netcdf.BLOCK_BYTES,
) -> DataFrame:
    """Read each slice into one row per cell, with ``px``, ``py``, ``lon``, ``lat`` and ``value`` (null for no-data).

    ``box`` is a (west, south, east, north) bounding box on cell centres; pixel rows outside it are not read.
    Slices are split across tasks in blocks of about ``block_bytes``, and only block metadata is shuffled.
    Extra columns in ``slices_df`` are preserved.
    """
    single_slice_stacks_df = slices_df.withColumns(
        {"records": F.array("record"), "bands": F.array("band")}
    )
    cells_df = netcdf.pixels(
        read_stacks(checkpoint(single_slice_stacks_df), box, block_bytes)
    )
    cells_df = cells_df.withColumn("px", F.col("px") + F.col("first_column")).drop(
        "first_column", "width", "height"
    )
    return (
        cells_df.filter(
            F.col("lon").between(*box[0::2]) & F.col("lat").between(*box[1::2])
        )
        if len(box)
        else cells_df
    )


def stack(slices_df: DataFrame) -> DataFrame:
    """Group slices that differ only in time and depth into one row with ``records`` and ``bands`` arrays.

    Extra columns act as grouping keys: for example, add a month column first to get one stack per month.
    """
    index_arrays = [
        F.sort_array(F.collect_set(name)).alias(f"{name}s")
        for name in ("record", "band")
    ]
    return slices_df.groupBy(
        *columns_except(slices_df, "record", "time", "band", "depth")
    ).agg(*index_arrays)


def read_stacks(
    stacks_df: DataFrame,
    box: Sequence[float] = (),
    block_bytes: int = netcdf.BLOCK_BYTES,
) -> DataFrame:
    """Average each materialised :func:`stack` into single-band strips in the :mod:`tideline.sources.netcdf` format.

    Each cell is the mean over the records in which all its bands are valid. A task reads one block of rows from
    every slice of a stack and keeps only running sums, so individual records are never shuffled. Small stacks that
    are adjacent in a file are assigned to the same task, which opens the file only once.
    """
    if len(box) not in (0, 4):
        raise ValueError("a box is four numbers: west, south, east and north")
    row_bytes = F.col("row_bytes") * F.size("records") * F.size("bands")
    rows_per_block = _STRIP_ROWS * F.greatest(
        F.floor(block_bytes / _STRIP_ROWS / row_bytes), F.lit(1)
    )
    block_starts = F.explode(
        F.sequence(
            F.lit(0).cast("long"), F.col("height").cast("long") - 1, rows_per_block
        )
    )
    blocks_df = stacks_df.withColumn("_start", block_starts).withColumn(
        "_end", F.least(F.col("_start") + rows_per_block, "height")
    )
    partitioned_df = _repartition_by_file(
        blocks_df, (F.col("_end") - F.col("_start")) * row_bytes, block_bytes
    )
    requests_df = partitioned_df.withColumn(
        "_stack", F.struct("variable", "records", "bands")
    )
    input_cols = ["location", "_stack", "_start", "_end"]
    read_block = partial(block_strips, tuple(box), file=netcdf.OpenFileCache())
    return expand_rows(
        requests_df.drop("records", "bands", "width", "row_bytes"),
        input_cols,
        read_block,
        _STRIP_SCHEMA,
        512,
        _strip_weight,
    )


def block_strips(
    box: Sequence[float],
    location: str,
    wanted: dict,
    start: int,
    end: int,
    file: netcdf.OpenFileCache | None = None,
) -> Iterator[tuple]:
    """Yield the strips for rows ``[start, end)`` of the ``wanted`` stack. Intended for use on executors."""
    raster = (file or netcdf.OpenFileCache()).raster(location, wanted["variable"])
    records = wanted["records"]
    bands = wanted["bands"]
    if (
        raster is None
        or records[-1] >= raster.n_records
        or bands[-1] > raster.n_bands
        or end > len(raster.lats)
    ):
        raise RuntimeError(f"{location} changed while it was being read")
    rows = range(start, end)[_bounds_to_slice(raster.lats[start:end], box[1::2])]
    columns = _bounds_to_slice(raster.lons, box[0::2])
    lons = raster.lons[columns]
    width = len(raster.lons)
    rows_per_strip = _STRIP_ROWS * max(1, netcdf.STRIP_PIXELS // (_STRIP_ROWS * width))
    rows_per_read = rows_per_strip * max(
        1, netcdf.PIXELS_PER_READ // (rows_per_strip * width)
    )
    for first_row in rows[::rows_per_read] if len(lons) else ():
        chunk_rows = slice(first_row, min(first_row + rows_per_read, rows.stop))
        values = _mean_over_records(raster, records, bands, chunk_rows)[:, columns]
        for offset in range(0, len(values), rows_per_strip):
            strip_rows = slice(offset, offset + rows_per_strip)
            yield first_row + offset, columns.start, len(lons), lons, raster.lats[
                chunk_rows
            ][strip_rows], values[strip_rows].ravel()


def _repartition_by_file(
    blocks_df: DataFrame, n_bytes: Column, block_bytes: int
) -> DataFrame:
    """Repartition blocks in per-file batches that each read at most about ``block_bytes`` per variable."""
    slice_index = (
        F.col("records")[0].cast("long") * F.col("n_bands") + F.col("bands")[0] - 1
    )
    batch_id = F.floor(
        slice_index * F.greatest(n_bytes / block_bytes, F.lit(1 / _MAX_SLICES_PER_READ))
    ).alias("_visit")
    batches_df = blocks_df.groupBy("location", "_start", batch_id).agg(
        F.collect_list(F.struct(*columns_except(blocks_df, "location"))).alias(
            "_blocks"
        ),
        F.sum(n_bytes).alias("_bytes"),
    )
    return repartition_by_bytes(batches_df, F.col("_bytes"), block_bytes).select(
        "location", F.inline("_blocks")
    )


def _decode_timestamp() -> Column:
    """Convert ``_count`` to a timestamp using CF time units such as "hours since 1950-01-01 00:00:00"."""
    unit, *fields, zone = (
        F.nullif(F.regexp_extract("time_units", _TIME_UNITS_PATTERN, n), F.lit(""))
        for n in range(1, 9)
    )
    year, month, day, hour, minute = (
        F.zeroifnull(field.cast("int")) for field in fields[:5]
    )
    second = F.zeroifnull(fields[5].cast("decimal(16,6)"))
    epoch = F.try_make_timestamp(
        year, month, day, hour, minute, second, F.coalesce(zone, F.lit("Z"))
    )
    seconds_per_unit = F.map_from_arrays(
        F.lit(list(_UNIT_SECONDS)), F.lit(list(_UNIT_SECONDS.values()))
    )
    elapsed_seconds = F.col("_count") * F.try_element_at(
        seconds_per_unit, F.lower(unit)
    )
    calendar = F.coalesce(F.lower("calendar"), F.lit(_MIXED_CALENDARS[0]))
    is_gregorian = (calendar == _PROLEPTIC_CALENDAR) | (
        calendar.isin(*_MIXED_CALENDARS) & (year >= _FIRST_GREGORIAN_YEAR)
    )
    is_in_range = F.abs(elapsed_seconds) < 10_000 * 366 * _UNIT_SECONDS["day"]
    micros = F.unix_micros(epoch) + F.rint(elapsed_seconds * 1e6).cast("long")
    return F.when(is_gregorian & is_in_range, F.timestamp_micros(micros))


def _read_headers(wanted: Sequence[str], location: str) -> Iterator[tuple]:
    for name, raster, variables in netcdf.open_series(location, wanted):
        leading_dims = raster.variable.dimensions[:-2]
        has_time_dim = len(leading_dims) > 1 or leading_dims == ["time"]
        time_axis = variables.get(leading_dims[0] if has_time_dim else "time")
        depth_axis = (
            variables.get(leading_dims[-1])
            if len(leading_dims) == 1 + has_time_dim
            else None
        )
        time_fields = (
            _read_coordinates(raster, time_axis, raster.n_records),
            _get_text_attribute(time_axis, "units"),
            _get_text_attribute(time_axis, "calendar"),
        )
        layout_fields = (
            *raster.grid,
            raster.n_records,
            len(raster.lons) * raster.variable.dtype.itemsize,
        )
        yield location, name, *layout_fields, *time_fields, _read_coordinates(
            raster, depth_axis, raster.n_bands
        )


def _read_coordinates(
    raster: netcdf.Raster, axis: Variable | None, length: int
) -> list[float | None]:
    if axis is None or axis.shape != [length] or axis.dtype.kind == "S":
        return [None] * length
    values = axis.read(raster.file, (), 0, length).astype(float).tolist()
    return [value if math.isfinite(value) else None for value in values]


def _get_text_attribute(axis: Variable | None, attribute: str) -> str | None:
    chars = axis.attributes.get(attribute) if axis else None
    return (
        None
        if chars is None or chars.dtype.kind != "S"
        else chars.tobytes().rstrip(b"\0").decode("latin-1")
    )


def _mean_over_records(
    raster: netcdf.Raster, records: Sequence[int], bands: Sequence[int], rows: slice
) -> np.ndarray:
    totals = counts = 0
    for record in records:
        band_mean = sum(
            raster.band(record * raster.n_bands + band, rows) for band in bands
        ) / len(bands)
        totals = totals + np.nan_to_num(band_mean)
        counts = counts + ~np.isnan(band_mean)
    return totals / np.where(counts, counts, np.nan)


def _strip_weight(strip: tuple) -> float:
    return max(1.0, len(strip[-1]) / netcdf.STRIP_PIXELS)


def _bounds_to_slice(centres: np.ndarray, bounds: Sequence[float]) -> slice:
    """Return the slice from the first to the last cell centre within ``bounds``, or the whole axis without bounds."""
    indices = (
        np.flatnonzero((bounds[0] <= centres) & (centres <= bounds[1]))
        if bounds
        else range(len(centres))
    )
    return slice(int(indices[0]), int(indices[-1]) + 1) if len(indices) else slice(0, 0)
