"""Windowed NetCDF reads that load only the raster rows covered by zones.

Beds lie along the coast, so a zonal analysis needs only a small part of a global raster. Reads are planned from
the file headers. Rasters with identical cell centres share one *lattice*, whose cells are assigned to zones once
and grouped into *windows*: row blocks of bounded size. A task then reads a window as one byte range per
band, and only the requested cells are loaded into Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions import geometry as geo
from tideline.operators.cells import CellGrid
from tideline.operators.spatial_join import join_points_in_polygons
from tideline.operators.tables import join_null_safe
from tideline.runtime import (
    broadcast_if_small,
    checkpoint,
    checkpoint_all,
    repartition_for_join,
)
from tideline.sinks.tables import materialize_to_scratch
from tideline.sources import netcdf


def values_in_zones(
    rasters: DataFrame,
    zones: DataFrame,
    max_bands: int,
    window_pixels: int = netcdf.PIXELS_PER_READ,
) -> DataFrame:
    """Return each valid ``value`` once per zone whose repaired geometry covers its cell centre, boundary included.

    ``rasters`` is the output of :func:`tideline.sources.netcdf.read_axes`. Each value is the mean of the
    first ``max_bands`` bands. The other columns of both inputs are preserved and must have distinct names.
    """
    headers = materialize_to_scratch(
        rasters.withColumn("lattice", F.sha2(F.to_json(F.array("lons", "lats")), 256))
    )
    zone_cells = checkpoint(
        cells_in_zones(headers.select("lattice", "lons", "lats"), zones, window_pixels)
    )
    windows = zone_cells.groupBy("lattice", "window").agg(
        F.sort_array(F.collect_set("place")).alias("places")
    )
    window_ids = zone_cells.groupBy("lattice").agg(
        F.collect_set("window").alias("window")
    )
    # All files may share one lattice, so repartition the reads by window before joining their cell lists.
    reads = join_null_safe(
        headers.drop("lons", "lats"), window_ids, ["lattice"]
    ).withColumn("window", F.explode("window"))
    values = netcdf.read_cells(
        repartition_for_join(reads, "lattice", "window").join(
            windows, ["lattice", "window"]
        ),
        max_bands,
    )
    cell_keys = ["lattice", "window", "place"]
    return values.join(broadcast_if_small(zone_cells), cell_keys).drop(*cell_keys)


def cells_in_zones(
    lattices: DataFrame, zones: DataFrame, window_pixels: int
) -> DataFrame:
    """Return zone attributes with the ``lattice``, ``window`` and row-major index (``place``) of each covered cell.

    Cells are generated only for the one-degree tiles that a zone overlaps, so the open sea is skipped.
    """
    grid = CellGrid.fit(zones)
    lattices, pieces = checkpoint_all(
        lattices.dropDuplicates(["lattice"]), grid.cut(zones)
    )
    zone_tiles = (
        pieces.select(_explode_box_degrees("x"), "box")
        .select("degree_x", _explode_box_degrees("y"))
        .distinct()
    )
    lon_strips = lattices.select(
        "lattice",
        "lats",
        F.size("lons").cast("long").alias("width"),
        _explode_centre_degrees("lons", "x"),
    )
    tiles = lon_strips.select(
        "lattice", "width", "degree_x", _explode_centre_degrees("lats", "y")
    ).join(zone_tiles, zone_tiles.columns)
    columns = _explode_centres(lattices, "lons", "x")
    rows = _explode_centres(lattices, "lats", "y")
    centres = tiles.join(columns, ["lattice", "degree_x"]).join(
        rows, ["lattice", "degree_y"]
    )
    window_id = F.expr(f"py div greatest(1, {int(window_pixels)} div width)").alias(
        "window"
    )
    cells = centres.select(
        "lattice", window_id, F.expr("py * width + px").alias("place"), "x", "y"
    )
    return join_points_in_polygons(cells, pieces, grid).drop("x", "y").distinct()


def _explode_box_degrees(axis: str) -> Column:
    low = F.col(f"box.{axis}min") - geo.CONTACT_TOLERANCE
    high = F.col(f"box.{axis}max") + geo.CONTACT_TOLERANCE
    return F.explode(F.sequence(F.floor(low), F.floor(high))).alias(f"degree_{axis}")


def _explode_centre_degrees(centres_column: str, axis: str) -> Column:
    return F.explode(
        F.array_distinct(F.transform(centres_column, _floor_to_degree))
    ).alias(f"degree_{axis}")


def _explode_centres(lattices: DataFrame, centres_column: str, axis: str) -> DataFrame:
    indexed = lattices.select(
        "lattice", F.posexplode(centres_column).alias(f"p{axis}", axis)
    )
    return indexed.withColumn(f"degree_{axis}", _floor_to_degree(F.col(axis)))


def _floor_to_degree(centre: Column) -> Column:
    """Floor a centre coordinate to a whole degree, or return null if it is missing or a no-data sentinel."""
    return F.when(F.abs(centre) < 1e6, F.floor(centre))
