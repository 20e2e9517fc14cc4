"""Build the seagrass zones used to measure pollution, from hand-drawn outlines or raw beds."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions import boxes
from tideline.functions import geometry as geo
from tideline.operators import layers
from tideline.operators.cells import CellGrid
from tideline.operators.proximity import cluster_by_distance
from tideline.operators.ranking import with_group_index, with_global_index
from tideline.operators.spatial_join import join_points_in_polygons
from tideline.operators.tables import create_df_from_values, join_null_safe
from tideline.plans.seagrass import deduplicate_by_area, filter_by_countries
from tideline.plans.upkeep import MAX_COORDS
from tideline.runtime import checkpoint, run_concurrently, with_columns_evaluated_once
from tideline.sinks.tables import ResumableSteps, publish, save, save_all
from tideline.sinks.vector import write_shapefiles

_EDITOR_METADATA_COLUMNS = ("layer", "path")


def merge_zone_layer(
    drawn_zones: DataFrame, beds: DataFrame, passthrough_countries: Collection[str]
) -> DataFrame:
    """Union drawn zones with the bed polygons of ``passthrough_countries``, adding a ``zone_index`` per ``source``."""
    file_zones = drawn_zones.drop(*_EDITOR_METADATA_COLUMNS).withColumnsRenamed(
        {"source_file": "source", "zone_id": "fid"}
    )
    raw_beds = filter_by_countries(beds, passthrough_countries).select(
        F.concat(F.lit("raw:"), "iso3").alias("source"), "fid", "iso3", "geometry"
    )
    all_zones = file_zones.unionByName(
        layers.explode_polygons(raw_beds), allowMissingColumns=True
    )
    return with_group_index(
        all_zones, ["source"], ["fid", "polygon_no"], "zone_index"
    ).drop("fid", "polygon_no")


def publish_zone_layer(
    drawn_zones: DataFrame,
    beds: DataFrame,
    passthrough_countries: Collection[str],
    output: str,
    max_coords: int = MAX_COORDS,
    tolerance: float = 1.0,
    resume: bool = False,
) -> DataFrame:
    """Merge the zones, simplify those above ``max_coords``, and publish and export ``seagrass_zone_layer``.

    The merged layer is saved first, so ``resume`` can reuse it with a different limit or tolerance.
    Zones that could not be simplified are listed in ``unsimplified_zones``.
    """
    merged = ResumableSteps(drawn_zones.sparkSession, output, resume).run(
        "merged_zones",
        lambda: merge_zone_layer(drawn_zones, beds, passthrough_countries),
    )
    layer = publish(
        layers.simplify(merged, tolerance, max_coords), "seagrass_zone_layer", output
    )
    return _export_simplified(
        layer, output, order=["source", "zone_index"], attributes=merged.columns
    )


def export_large_countries(
    drawn_zones: DataFrame,
    countries: Collection[str],
    output: str,
    tolerance: float = 1.0,
) -> DataFrame:
    """Export one Shapefile layer per country, with a zone index and simplified geometries.

    Saves ``zones``, and lists those that could not be simplified in ``unsimplified_zones``.
    """
    country_zones = filter_by_countries(drawn_zones, countries).drop(
        *_EDITOR_METADATA_COLUMNS
    )
    indexed = with_group_index(country_zones, ["iso3"], ["zone_id"], "zone_index")
    zones = save(layers.simplify(indexed, tolerance), f"{output}/zones")
    return _export_simplified(
        zones,
        output,
        by="iso3",
        order=["zone_index"],
        attributes=["zone_index", "iso3"],
    )


def _export_simplified(
    zones: DataFrame, output: str, **write_options: str | list[str]
) -> DataFrame:
    run_concurrently(
        zones.sparkSession,
        lambda: write_shapefiles(zones, f"{output}/shapefiles", **write_options),
        lambda: save(
            zones.filter("resisted").drop("geometry"), f"{output}/unsimplified_zones"
        ),
    )
    return zones.drop("resisted")


def vertex_count_report(
    drawn_zones: DataFrame, max_coords: int = MAX_COORDS
) -> DataFrame:
    """Report each zone's global and per-file index, its polygon, hole and vertex counts, and an ``oversized`` flag."""
    stats = F.col("size")
    zone_stats = with_columns_evaluated_once(
        drawn_zones, size=geo.shape_stats("geometry")
    ).select(
        "zone_id",
        "source_file",
        "size.n_polygons",
        "size.n_holes",
        stats.n_outer_coords.alias("n_coords"),
    )
    indexed = with_global_index(
        zone_stats.fillna(0), ["source_file", "zone_id"], "row_no"
    )
    file_offsets = indexed.groupBy("source_file").agg(
        F.min("row_no").alias("file_start")
    )
    return join_null_safe(indexed, file_offsets, ["source_file"]).select(
        "zone_id",
        "source_file",
        "row_no",
        (F.col("row_no") - F.col("file_start")).alias("zone_index"),
        "n_polygons",
        "n_holes",
        "n_coords",
        (F.col("n_coords") > max_coords).alias("oversized"),
    )


def build_zones_from_beds(
    beds: DataFrame,
    countries: Collection[str],
    passthrough_countries: Collection[str],
    output: str,
    cell_size: float = 0.25,
) -> DataFrame:
    """Build and publish ``habitat_zones`` by dissolving polygons by country and the grid cell of their centre.

    In ``passthrough_countries``, each polygon becomes its own zone and duplicates are kept. Also saves
    ``countries_without_zones``, and returns ``habitat_zone_totals``.
    """
    spark = beds.sparkSession
    beds = filter_by_countries(beds, countries).select(
        "fid", "iso3", "gis_area_k", "geometry"
    )
    is_passthrough = F.col("iso3").isin(list(passthrough_countries))
    selected_beds = beds.filter(is_passthrough).unionByName(
        deduplicate_by_area(beds.filter(~is_passthrough)).drop("n_copies")
    )
    dissolve_keys = ["iso3", "major", "minor"]
    polygons = checkpoint(
        polygons_with_centres(selected_beds).select(
            "iso3",
            F.when(is_passthrough, F.col("fid"))
            .otherwise(F.floor(F.col("x") / cell_size))
            .alias("major"),
            F.when(is_passthrough, F.col("polygon_no"))
            .otherwise(F.floor(F.col("y") / cell_size))
            .alias("minor"),
            "geometry",
        )
    )
    polygon_counts = polygons.groupBy(*dissolve_keys).agg(
        F.count("*").alias("n_polygons")
    )
    indexed, dissolved = run_concurrently(
        spark,
        lambda: with_group_index(
            polygon_counts, ["iso3"], ["major", "minor"], "zone_index"
        ),
        lambda: layers.dissolve(polygons, dissolve_keys),
    )
    zone_keys = ["iso3", "zone_index"]
    zones = publish(
        indexed.join(dissolved, dissolve_keys).select(
            *zone_keys, "part_no", "geometry"
        ),
        "habitat_zones",
        output,
    )
    totals = indexed.select(*zone_keys, "n_polygons").join(
        layers.feature_areas(zones, zone_keys), zone_keys
    )
    missing_countries = create_df_from_values(spark, "iso3", countries).join(
        zones.select("iso3").distinct(), "iso3", "left_anti"
    )
    return save_all(
        output, habitat_zone_totals=totals, countries_without_zones=missing_countries
    )[0]


def polygons_with_centres(beds: DataFrame) -> DataFrame:
    """Explode beds into one row per polygon, adding its bounding ``box`` and the box centre as ``x`` and ``y``."""
    x, y = boxes.centre(F.col("box"))
    polygons = with_columns_evaluated_once(
        layers.explode_polygons(beds), box=geo.shape_stats("geometry").box
    )
    return polygons.withColumns({"x": x, "y": y})


def assign_to_drawn_zones(polygons: DataFrame, drawn_zones: DataFrame) -> DataFrame:
    """Assign each polygon the lowest ``zone_id`` among its country's zones containing its centre, or null if none."""
    grid = CellGrid.fit(drawn_zones)
    zone_pieces = grid.cut(
        layers.deduplicate_geometries(drawn_zones, "zone_id", ["iso3"])
    )
    matches = join_points_in_polygons(
        polygons.select("fid", "polygon_no", "iso3", "x", "y"),
        zone_pieces,
        grid,
        ["iso3"],
    )
    assignments = matches.groupBy("fid", "polygon_no").agg(
        F.min("zone_id").alias("zone_id")
    )
    return polygons.join(assignments, ["fid", "polygon_no"], "left")


def dissolve_beds_by_zone(
    beds: DataFrame, drawn_zones: DataFrame, output: str
) -> DataFrame:
    """Per drawn zone, its polygons, beds and real cover. Saves ``dissolved_beds`` and ``unassigned_polygons``."""
    polygons = checkpoint(
        assign_to_drawn_zones(
            polygons_with_centres(beds.select("fid", "iso3", "geometry")), drawn_zones
        )
    )
    assigned = polygons.filter(F.col("zone_id").isNotNull())
    unassigned = polygons.filter(F.col("zone_id").isNull()).select(
        "fid", "polygon_no", "iso3", "geometry"
    )
    dissolved = layers.dissolve(assigned, ["zone_id"])
    saved_beds, _ = save_all(
        output, dissolved_beds=dissolved, unassigned_polygons=unassigned
    )
    counts = assigned.groupBy("zone_id").agg(
        F.count("*").alias("n_polygons"), F.count_distinct("fid").alias("n_beds")
    )
    bed_areas = layers.feature_areas(saved_beds, ["zone_id"], "bed_area")
    return (
        drawn_zones.select("zone_id", "iso3")
        .join(counts, "zone_id", "left")
        .join(bed_areas, "zone_id", "left")
        .fillna(0)
    )


def cluster_beds(beds: DataFrame, distance: float = 0.01) -> DataFrame:
    """Cluster each country's beds into regions, transitively linking beds at most ``distance`` degrees apart.

    Returns one row per bed with non-zero area, with its ``region_id`` (the lowest fid in the region),
    the region's ``n_beds``, and the region's ``zone_index`` within the country.
    """
    beds = beds.filter(F.col("iso3").isNotNull())
    geometries = checkpoint(layers.deduplicate_geometries(beds, "fid", ["iso3"]))
    clusters = cluster_by_distance(
        geometries, "fid", distance, ["iso3"]
    ).withColumnRenamed("cluster", "region_id")
    assignments = checkpoint(geometries.drop("geometry").join(clusters, "fid"))
    bed_counts = assignments.groupBy("iso3", "region_id").agg(
        F.sum("n_copies").alias("n_beds")
    )
    return (
        beds.select("fid", "iso3", layers.geometry_key())
        .join(
            assignments.select("iso3", "shape_key", "region_id"), ["iso3", "shape_key"]
        )
        .join(
            with_group_index(bed_counts, ["iso3"], ["region_id"], "zone_index"),
            ["iso3", "region_id"],
        )
        .select("fid", "iso3", "region_id", "n_beds", "zone_index")
    )
