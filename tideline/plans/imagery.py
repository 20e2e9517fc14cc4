"""Export the raster archive as GeoTIFFs for desktop GIS tools and raster services."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.formats import geotiff
from tideline.functions import names
from tideline.operators.rasters import SURFACE_BANDS
from tideline.paths import qualify_path
from tideline.plans.products import (
    NUTRIENTS,
    TSM_NETCDF_VARIABLE,
    is_netcdf_file,
    expected_variables,
)
from tideline.runtime import checkpoint
from tideline.sinks.files import escape_path_segment, save_files
from tideline.sinks.tables import rebalance_for_write, save_all
from tideline.sources import netcdf
from tideline.sources.files import repartition_by_bytes, expand_rows
from tideline.storage import open_file

_CONVERTED_SCHEMA = "format string, variable string, flaw string, content binary"
_RASTER_STATS_SCHEMA = (
    "width int, height int, west double, south double, east double, north double,"
    " n_valid long, mean_value double, top_row_mean double"
)


def export_geotiffs(archive: DataFrame, output: str) -> DataFrame:
    """Write a GeoTIFF per file and variable (TSM or surface nutrient), and return statistics read back from each.

    The output overwrites the previous run's in the ``geotiffs`` folder. Tiles from the same month share a name,
    so each source file gets a subfolder, and the ``rasters`` table records the mapping. Files and variables
    that produce no raster are listed in ``skipped``.

    Subfolders are sharded into 256 hash-prefix directories. Each task writes whole shards, so the commit moves
    directories instead of individual files. Tasks read the paths from ``rasters``, which avoids a directory listing.
    """
    files = archive.filter(is_netcdf_file()).select("file_path", "content")
    converted = expand_rows(
        files, ["content"], _convert_to_geotiffs, _CONVERTED_SCHEMA, batch_rows=32
    )
    name = names.base_name("file_path")
    variable = F.col("variable")
    has_content = F.col("content").isNotNull()
    tif_name = F.when(
        variable == TSM_NETCDF_VARIABLE,
        F.format_string("TSM_%s.tif", name.substr(5, 8)),
    ).otherwise(
        F.format_string("%s_%s_edit.tif", names.strip_extension(name), variable)
    )
    digest = F.sha2("file_path", 256)
    shard = digest.substr(1, 2)
    tif_path = F.format_string(
        "/%s/%s/%s", shard, digest.substr(1, 24), escape_path_segment(tif_name)
    )
    is_expected = (
        F.array_contains(expected_variables(TSM_NETCDF_VARIABLE), variable)
        | F.col("flaw").isNotNull()
    )
    # Names and paths derive from the source file and variable, so compute them after each shuffle to reduce its size.
    path_columns = {"tif_name": tif_name, "tif_path": tif_path}
    sharded = rebalance_for_write(
        converted.filter(has_content | is_expected).withColumn("shelf", shard),
        ["shelf"],
    )
    rasters = checkpoint(sharded.withColumns(path_columns)).withColumn(
        "n_bytes", F.length("content").cast("long")
    )
    save_files(
        rasters.filter(has_content).select(
            F.col("tif_path").alias("file_path"), "content"
        ),
        f"{output}/geotiffs",
    )

    reason = F.coalesce(
        netcdf.unreadable_reason(), "flaw", F.lit("the file lacks the variable")
    ).alias("reason")
    index, _ = save_all(
        output,
        rasters=rasters.filter(has_content).select(
            "tif_path", "file_path", "variable", "tif_name", "n_bytes"
        ),
        skipped=rasters.filter(~has_content).select("file_path", "variable", reason),
    )
    location = F.concat(
        F.lit(qualify_path(archive.sparkSession, f"{output}/geotiffs")), "tif_path"
    ).alias("location")
    exported = (
        repartition_by_bytes(index, F.col("n_bytes"))
        .withColumns(path_columns)
        .select("file_path", "variable", "tif_name", location)
    )
    return expand_rows(exported, ["location"], _describe_geotiff, _RASTER_STATS_SCHEMA)


def _convert_to_geotiffs(content: bytes | None) -> Iterator[tuple]:
    for file_format, name, raster in netcdf.open_rasters(
        content, [TSM_NETCDF_VARIABLE, *NUTRIENTS]
    ):
        n_bands = 1 if name == TSM_NETCDF_VARIABLE else len(SURFACE_BANDS)
        if raster is None:
            yield file_format, name
        elif raster.n_bands < n_bands:
            yield file_format, name, "too few bands"
        elif not all(
            len(axis) > 1 and np.isfinite(axis).all()
            for axis in (raster.lons, raster.lats)
        ):
            yield file_format, name, "no cell size can be told from the coordinates"
        else:
            lons, lats = raster.lons, raster.lats
            values = raster.values(n_bands).mean(axis=0)[np.argsort(-lats)][
                :, np.argsort(lons)
            ]
            dx, dy = (np.ptp(axis) / (len(axis) - 1) for axis in (lons, lats))
            yield file_format, name, None, geotiff.write_file(
                values, lons.min() - dx / 2, lats.max() + dy / 2, dx, dy
            )


def _describe_geotiff(location: str) -> Iterator[tuple]:
    with open_file(location) as file:
        values, west, north, dx, dy = geotiff.read_file(file.read())
    (height, width), valid = values.shape, [
        cells[~np.isnan(cells)] for cells in (values, values[0])
    ]
    means = [cells.mean() if cells.size else None for cells in valid]
    yield width, height, west, north - height * dy, west + width * dx, north, valid[
        0
    ].size, *means
