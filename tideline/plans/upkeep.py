"""Polygon layer maintenance: validation, repair, dissolve, simplification and overlap detection."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions import boxes
from tideline.functions import geometry as geo
from tideline.operators import layers, overlay
from tideline.operators.cells import CellGrid
from tideline.operators.components import with_connected_component
from tideline.operators.spatial_join import (
    find_candidate_pairs,
    join_points_in_polygons,
    total_overlap_area,
)
from tideline.operators.tables import create_df_from_values
from tideline.plans.protection import is_full
from tideline.runtime import (
    checkpoint,
    checkpoint_all,
    repartition_for_join,
    with_columns_evaluated_once,
)
from tideline.sinks.tables import save, save_all

MAX_COORDS = 1000
"""Maximum number of coordinates per feature accepted by map and statistics services."""

_PAIRS_PER_SALT = 128


def quality_report(layers_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Count each layer's coordinates and its null, empty, invalid, duplicate and globe-spanning geometries.

    Each distinct geometry is validated once, regardless of how many duplicates it has.
    """
    all_layers = reduce(
        DataFrame.union,
        [
            layer.select(F.lit(name).alias("layer_name"), "geometry")
            for name, layer in layers_by_name.items()
        ],
    )
    geometries = all_layers.groupBy("layer_name", "geometry").agg(
        F.count("*").alias("copies")
    )
    state = F.col("state")
    stats = F.col("size")
    copies = F.col("copies")
    metrics = (
        with_columns_evaluated_once(
            geometries, state=geo.state("geometry"), size=geo.shape_stats("geometry")
        )
        .groupBy("layer_name")
        .agg(
            F.sum(copies).alias("n_rows"),
            *[
                F.sum(F.when(state == name, copies)).alias(f"n_{name}")
                for name in ("null", "empty", "invalid")
            ],
            F.sum(F.when(stats.n_coords > 0, copies - 1)).alias("n_repeated"),
            F.sum(F.when(stats.box.xmax - stats.box.xmin > 180, copies)).alias(
                "n_wide"
            ),
            F.sum(stats.n_coords * copies).alias("total_coords"),
            F.max(stats.n_coords).alias("max_coords"),
        )
    )
    return (
        create_df_from_values(all_layers.sparkSession, "layer_name", layers_by_name)
        .join(metrics, "layer_name", "left")
        .fillna(0)
    )


def repair_layer(layer: DataFrame, output: str) -> DataFrame:
    """Repair invalid geometries and save the layer as ``repaired``, recording each original ``state``."""
    return save(layers.repair_geometries(layer), f"{output}/repaired")


def dissolve_regions(layer: DataFrame, key: str, output: str) -> DataFrame:
    """Dissolve geometries by non-null key, save them as ``regions`` and return ``n_parts`` and ``area_km2`` per key."""
    regions = save(
        layers.dissolve(layer.dropna(subset=[key, "geometry"]), [key]),
        f"{output}/regions",
    )
    return regions.groupBy(key).agg(
        F.count("*").alias("n_parts"), F.sum(geo.area_km2("geometry")).alias("area_km2")
    )


def dissolve_to_polygons(layer: DataFrame, output: str) -> DataFrame:
    """Dissolve an entire layer, saving it as ``mask`` and its per-polygon statistics as ``mask_totals``.

    The union is computed per grid cell. The resulting patches are then connected wherever they share an
    edge on a cell boundary, so even a globe-spanning polygon never has to fit in one task. Each polygon
    is identified by ``first_fid``, the lowest fid of its ``n_sources`` source rows, and by ``polygon_no``,
    assigned from west to east.
    """
    grid = CellGrid.fit(layer)
    pieces = checkpoint(
        grid.cut(layers.deduplicate_geometries(layer, "fid").drop("shape_key"))
    )
    patches = checkpoint(
        layers.dissolve_to_patches(pieces, grid).withColumn(
            "patch", F.monotonically_increasing_id()
        )
    )
    patches, patch_sources = checkpoint_all(
        _merge_across_cells(patches, grid),
        _map_shapes_to_patches(pieces, patches, grid),
    )
    source_stats = (
        patch_sources.join(patches.select("patch", "polygon"), "patch")
        .select("polygon", "fid", "n_copies")
        .distinct()
        .groupBy("polygon")
        .agg(F.min("fid").alias("first_fid"), F.sum("n_copies").alias("n_sources"))
    )
    extents = patches.groupBy("polygon").agg(
        F.sum("area").alias("area"), boxes.envelope_agg(F.col("box")).alias("box")
    )
    # Window partitions stay small: each is bounded by the number of polygons in its first_fid source row.
    polygon_no = (
        F.row_number().over(
            Window.partitionBy("first_fid").orderBy("box.xmin", "box.ymin", "area")
        )
        - 1
    )
    polygon_stats = checkpoint(
        extents.join(source_stats, "polygon").withColumn("polygon_no", polygon_no)
    )
    mask = polygon_stats.join(
        overlay.assemble_features(patches, ["polygon"]), "polygon"
    )
    totals = polygon_stats.select(
        "first_fid", "polygon_no", "n_sources", "area", "box.*"
    )
    return save_all(
        output,
        mask=mask.select("first_fid", "polygon_no", "part_no", "geometry"),
        mask_totals=totals,
    )[1]


def _merge_across_cells(patches: DataFrame, grid: CellGrid) -> DataFrame:
    """Add a ``polygon`` ID to each patch: its connected component across cell boundaries."""
    candidate_pairs = find_candidate_pairs(
        patches, patches.withColumnRenamed("patch", "other_patch"), grid
    )
    adjacent_pairs = candidate_pairs.filter(
        (F.col("cell") < F.col("other_cell"))
        & geo.share_edge("geometry", "other_geometry")
    )
    return with_connected_component(
        patches, "patch", adjacent_pairs.select("patch", "other_patch"), "polygon"
    )


def _map_shapes_to_patches(
    pieces: DataFrame, patches: DataFrame, grid: CellGrid
) -> DataFrame:
    """Map each source geometry to the patches it was dissolved into.

    Each polygon of a piece lies entirely within one patch, so joining on one interior point is enough.
    """
    parts = layers.explode_polygons(pieces).filter(geo.area("geometry") >= geo.MIN_AREA)
    interior_points = with_columns_evaluated_once(
        parts, marker=geo.interior_point("geometry")
    ).select("fid", "n_copies", "marker.*")
    return join_points_in_polygons(interior_points, patches, grid)


def simplify_for_maps(layer: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Repair and simplify every geometry with non-zero area, preserving validity and all polygons and holes.

    A geometry that cannot be simplified under these constraints keeps all its coordinates.
    """
    repaired = layers.repair_and_filter_polygons(
        layer.select("fid", "geometry"), "area_before"
    )
    return with_columns_evaluated_once(
        repaired, geometry=F.coalesce(geo.simplify("geometry", tolerance), "geometry")
    ).select(
        "fid",
        "area_before",
        geo.area("geometry").alias("area_after"),
        geo.shape_stats("geometry").n_coords.alias("n_coords"),
        "geometry",
    )


def split_oversized(zones: DataFrame, max_coords: int = MAX_COORDS) -> DataFrame:
    """Subdivide zones into pieces of at most ``max_coords`` coordinates. Unlike simplification, this preserves area."""
    repaired = layers.repair_and_filter_polygons(
        zones.select("zone_id", "geometry"), "zone_area"
    )
    pieces = F.posexplode(geo.subdivide("geometry", max_coords)).alias(
        "piece_no", "geometry"
    )
    return repaired.select("zone_id", "zone_area", pieces).select(
        "zone_id",
        "piece_no",
        "zone_area",
        geo.area("geometry").alias("piece_area"),
        geo.shape_stats("geometry").n_coords.alias("n_coords"),
        "geometry",
    )


def find_overlapping_protected_areas(mpa: DataFrame) -> DataFrame:
    """Find pairs of protected areas that overlap or touch, to identify sources of double counting.

    Only distinct geometries whose bounding boxes intersect within a cell are compared. The matches are
    then expanded to row pairs with salted joins, to avoid skew from heavily duplicated geometries.
    """
    grid = CellGrid.fit(mpa)
    pieces = checkpoint(grid.cut(layers.deduplicate_geometries(mpa, "fid").drop("fid")))
    geometry_stats = pieces.groupBy("shape_key").agg(
        F.sum("area").alias("area"), F.max("n_copies").alias("n_copies")
    )
    duplicate_pairs = geometry_stats.filter(F.col("n_copies") > 1).select(
        "shape_key", "shape_key", "n_copies", "area"
    )
    geometry_pairs = _find_intersecting_shapes(pieces, grid).union(duplicate_pairs)
    features = mpa.select(
        layers.geometry_key(), "fid", "iso3", is_full().alias("full")
    ).join(geometry_stats, "shape_key")
    a, b = F.col("a"), F.col("b")
    return _expand_to_row_pairs(
        geometry_pairs, features, ["fid", "iso3", "full", "area"]
    ).select(
        F.least(a.fid, b.fid).alias("fid_a"),
        F.greatest(a.fid, b.fid).alias("fid_b"),
        "shared_area",
        (F.col("shared_area") / F.least(a.area, b.area)).alias("share_of_smaller"),
        F.coalesce(a.iso3 == b.iso3, F.lit(False)).alias("same_code"),
        (a.full != b.full).alias("mixed_class"),
    )


def _find_intersecting_shapes(pieces: DataFrame, grid: CellGrid) -> DataFrame:
    """Return intersecting (``shape_a``, ``shape_b``) pairs with ``shared_area`` and the ``n_copies`` of ``shape_b``."""
    left = pieces.drop("n_copies").withColumnRenamed("shape_key", "shape_a")
    return (
        find_candidate_pairs(
            left, pieces.withColumnRenamed("shape_key", "shape_b"), grid
        )
        .filter(
            (F.col("shape_a") < F.col("shape_b"))
            & geo.within("geometry", "other_geometry")
        )
        .groupBy("shape_a", "shape_b", "n_copies")
        .agg(total_overlap_area().alias("shared_area"))
    )


def _expand_to_row_pairs(
    geometry_pairs: DataFrame, features: DataFrame, fields: list[str]
) -> DataFrame:
    """Expand geometry pairs into unique row pairs, held in the structs ``a`` and ``b``."""
    n_salts = F.ceil(F.col("n_copies") / _PAIRS_PER_SALT)
    salt = F.pmod(F.xxhash64("fid"), n_salts).alias("salt")
    left = features.select(
        F.col("shape_key").alias("shape_a"), F.struct(*fields).alias("a")
    )
    right = features.select(
        F.col("shape_key").alias("shape_b"), salt, F.struct(*fields).alias("b")
    )
    salted = geometry_pairs.join(left, "shape_a").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        repartition_for_join(salted, "shape_b", "salt")
        .join(right, ["shape_b", "salt"])
        .filter(
            (F.col("shape_a") != F.col("shape_b")) | (F.col("a.fid") < F.col("b.fid"))
        )
    )
