"""Protection coverage by site, sea region, year, map cell and habitat.

Unlike the territory study, these jobs include every marine protected area (MPA), regardless of location or
country code. An EBSA is an ecologically or biologically significant area.
Areas are in planar square degrees unless the name says otherwise, and overlaps are counted once.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions import geometry as geo
from tideline.operators import layers, overlay
from tideline.operators.cells import CellGrid, get_base_cell_position
from tideline.operators.sampling import sample_points
from tideline.operators.spatial_join import (
    join_points_in_polygons,
    compute_intersection_areas,
)
from tideline.operators.tables import TOTAL, create_df_from_values, with_total_rows
from tideline.plans.protection import is_full
from tideline.plans.territories import filter_exclusive_zones, select_territory_zones
from tideline.runtime import checkpoint, checkpoint_all, with_columns_evaluated_once
from tideline.sinks.tables import publish, save

UNKNOWN_REGION = "UNKNOWN"


def compute_site_protection(
    ebsa: DataFrame, eez: DataFrame, mpa: DataFrame
) -> DataFrame:
    """Compute each EBSA's national, high-seas and protected area, and the number of overlapping MPAs."""
    exclusive_zones = filter_exclusive_zones(eez).select("geometry")
    grid = CellGrid.fit(ebsa, exclusive_zones, mpa)
    reserves = layers.deduplicate_geometries(
        mpa.withColumnRenamed("fid", "reserve"), "reserve", ["no_take"]
    )
    sites, reserves = checkpoint_all(
        grid.cut(ebsa.select("fid", "name", "geometry")), grid.cut(reserves)
    )
    national_masks = overlay.masks(
        grid.cut(exclusive_zones), grid, national_area=F.lit(True)
    )
    masks = national_masks.join(_build_protection_masks(reserves, grid), "cell", "full")
    mpa_counts = (
        compute_intersection_areas(
            sites, reserves, grid, ["fid", "reserve", "n_copies"]
        )
        .groupBy("fid")
        .agg(F.sum("n_copies").alias("n_mpa"))
    )
    return (
        overlay.compute_covered_areas(sites, masks, ["fid", "name"])
        .join(mpa_counts, "fid", "left")
        .select(
            "fid",
            "name",
            "area",
            "national_area",
            geo.area_or_zero(F.col("area") - F.col("national_area")).alias(
                "high_seas_area"
            ),
            "full_area",
            "any_area",
            F.try_divide("any_area", "area").alias("any_frac"),
            F.coalesce("n_mpa", F.lit(0)).alias("n_mpa"),
        )
    )


def compute_km2_by_region(ebsa: DataFrame, mpa: DataFrame) -> DataFrame:
    """Compute EBSA and protected square kilometres per sea region and in total, accurate at all latitudes."""
    grid = CellGrid.fit(ebsa, mpa)
    regions = overlay.dissolve(
        grid.cut(ebsa.select(_region_column(), "geometry")), "region", grid=grid
    )
    total = overlay.dissolve(regions).withColumn("region", F.lit(TOTAL))
    masks = _build_protection_masks(grid.cut(mpa), grid)
    return (
        overlay.compute_covered_areas(
            regions.unionByName(total), masks, ["region"], geo.area_km2
        )
        .toDF("region", "ebsa_km2", "full_km2", "any_km2")
        .withColumn("any_frac", F.try_divide("any_km2", "ebsa_km2"))
    )


def estimate_protection_by_region(
    ebsa: DataFrame, mpa: DataFrame, n_points: int = 12_000
) -> DataFrame:
    """Estimate the protected fractions per sea region and in total by point sampling, avoiding a polygon overlay.

    With the default sample size, Hoeffding's inequality puts the probability of an error above 0.02 below
    1 in 7,000. In practice it is far lower, as only points near a boundary are uncertain.
    """
    grid = CellGrid.fit(ebsa, mpa)
    sites = with_total_rows(
        checkpoint(grid.cut(ebsa.select("fid", _region_column(), "geometry"))), "region"
    )
    sample, reserves = checkpoint_all(
        sample_points(sites, "region", n_points, grid),
        grid.cut(layers.deduplicate_geometries(mpa, "fid", ["no_take"])),
    )
    protected_points = (
        join_points_in_polygons(sample, reserves, grid)
        .groupBy(*sample.columns)
        .agg(F.bool_or(is_full()).alias("full"))
    )
    fractions = (
        sample.join(protected_points, sample.columns, "left")
        .groupBy("region")
        .agg(
            (F.count("full") / F.count("*")).alias("any_frac"),
            (F.count_if("full") / F.count("*")).alias("full_frac"),
        )
    )
    return (
        sites.groupBy("region")
        .agg(F.count_distinct("fid").alias("n_ebsa"))
        .join(fractions, "region")
    )


def unprotected_gaps(
    eez: DataFrame, ebsa: DataFrame, mpa: DataFrame, output: str
) -> DataFrame:
    """Find the parts of each EBSA in each territory that no MPA covers.

    Publishes the ``unprotected_gaps`` layer, and saves and returns ``unprotected_gap_totals``.
    """
    keys = ["iso_ter1", "ebsa_fid"]
    territory_zones = select_territory_zones(eez).select("iso_ter1", "geometry")
    grid = CellGrid.fit(territory_zones, ebsa, mpa)
    sites = grid.cut(ebsa.select(F.col("fid").alias("ebsa_fid"), "geometry"))
    clipped_sites = overlay.clip(
        sites, overlay.dissolve(grid.cut(territory_zones), "iso_ter1", grid=grid)
    )
    sites_with_masks = overlay.join_cell_masks(
        clipped_sites, overlay.masks(grid.cut(mpa), grid, protected=F.lit(True))
    )
    sites_with_gaps = with_columns_evaluated_once(
        sites_with_masks, gap=geo.difference("geometry", "protected")
    )
    pieces = checkpoint(
        sites_with_gaps.select(
            *keys,
            "cell",
            "area",
            F.col("gap").alias("geometry"),
            geo.area("gap").alias("gap_area"),
        )
    )
    areas = (
        pieces.groupBy(*keys)
        .agg(F.sum("area").alias("shared_area"), F.sum("gap_area").alias("gap_area"))
        .filter(F.col("gap_area") >= geo.MIN_AREA)
        .withColumn("gap_frac", F.col("gap_area") / F.col("shared_area"))
    )
    totals = save(areas, f"{output}/unprotected_gap_totals")
    gaps = overlay.assemble_features(pieces.filter(F.col("gap_area") > 0), keys).join(
        totals, keys, "left_semi"
    )
    publish(gaps, "unprotected_gaps", output)
    return totals


def compute_growth_by_year(mpa: DataFrame, ebsa: DataFrame) -> DataFrame:
    """Compute the cumulative MPA count and covered EBSA area per country code and designation year.

    Unknown years become 0 and sort first. A running union per cell gives each year's increment, so
    redesignated waters are counted once and the overlay is not recomputed for every year.
    """
    keys = ["iso3", "status_yr"]
    designations = mpa.filter(F.col("iso3").isNotNull()).select(
        "iso3", F.greatest("status_yr", F.lit(0)).alias("status_yr"), "geometry"
    )
    grid = CellGrid.fit(designations, ebsa)
    dissolved_ebsa = overlay.dissolve(grid.cut(ebsa), grid=grid)
    cell_window = Window.partitionBy("iso3", "cell").orderBy("status_yr")
    gains = (
        overlay.clip(
            overlay.dissolve(grid.cut(designations), *keys, grid=grid), dissolved_ebsa
        )
        .withColumn("covered", geo.area(geo.union_agg("geometry").over(cell_window)))
        .withColumn(
            "gain",
            F.greatest(
                F.col("covered") - F.lag("covered", 1, 0.0).over(cell_window),
                F.lit(0.0),
            ),
        )
        .groupBy(*keys)
        .agg(F.sum("gain").alias("gain"))
    )
    cumulative_window = Window.partitionBy("iso3").orderBy("status_yr")
    return (
        designations.groupBy(*keys)
        .agg(F.count("*").alias("n_designated"))
        .join(gains, keys, "left")
        .withColumn("n_so_far", F.sum("n_designated").over(cumulative_window))
        .withColumn(
            "covered_area", geo.area_or_zero(F.sum("gain").over(cumulative_window))
        )
        .drop("gain")
    )


def compute_map_cell_coverage(
    ebsa: DataFrame, mpa: DataFrame, size: float = 0.25
) -> DataFrame:
    """Compute EBSA and protected area per map cell of ``size`` degrees, which must be a power of two."""
    grid = CellGrid.fit(ebsa, mpa, size=size)
    x, y = get_base_cell_position(F.col("cell"))
    dissolved_ebsa = overlay.dissolve(grid.cut(ebsa), grid=grid).withColumns(
        {"cell_x": x, "cell_y": y}
    )
    return (
        overlay.compute_covered_areas(
            dissolved_ebsa,
            _build_protection_masks(grid.cut(mpa), grid),
            ["cell_x", "cell_y"],
        )
        .withColumnRenamed("area", "ebsa_area")
        .filter(F.col("ebsa_area") > 0)
        .withColumn("any_frac", F.col("any_area") / F.col("ebsa_area"))
    )


def compute_habitat_protection(
    seagrass: DataFrame, mpa: DataFrame, ebsa: DataFrame, countries: Collection[str]
) -> DataFrame:
    """Compute each country's seagrass area and how much of it is covered by MPAs and by EBSAs."""
    seagrass = seagrass.filter(F.col("iso3").isin(list(countries))).select(
        "iso3", "geometry"
    )
    grid = CellGrid.fit(seagrass, mpa, ebsa)
    ebsa_masks = overlay.masks(grid.cut(ebsa), grid, ebsa_area=F.lit(True))
    masks = _build_protection_masks(grid.cut(mpa), grid).join(
        ebsa_masks, "cell", "full"
    )
    areas = overlay.compute_covered_areas(
        overlay.dissolve(grid.cut(seagrass), "iso3", grid=grid), masks, ["iso3"]
    )
    return (
        create_df_from_values(seagrass.sparkSession, "iso3", countries)
        .join(areas.withColumnRenamed("area", "bed_area"), "iso3", "left")
        .fillna(0.0)
        .withColumn("any_frac", F.try_divide("any_area", "bed_area"))
    )


def compute_zone_coverage(
    zones: DataFrame, mpa: DataFrame, ebsa: DataFrame
) -> DataFrame:
    """Compute ``protected_frac`` and ``ebsa_frac`` for each zone with non-zero area."""
    grid = CellGrid.fit(zones, mpa, ebsa)
    mpa_masks = overlay.masks(grid.cut(mpa), grid, protected=F.lit(True))
    masks = mpa_masks.join(
        overlay.masks(grid.cut(ebsa), grid, ebsa=F.lit(True)), "cell", "full"
    )
    return overlay.compute_covered_areas(grid.cut(zones), masks, ["zone_id"]).select(
        "zone_id",
        *[
            F.try_divide(name, "area").alias(f"{name}_frac")
            for name in ("protected", "ebsa")
        ],
    )


def _build_protection_masks(reserves: DataFrame, grid: CellGrid) -> DataFrame:
    return overlay.masks(reserves, grid, full_area=is_full(), any_area=F.lit(True))


def _region_column() -> Column:
    return F.coalesce("workshop", F.lit(UNKNOWN_REGION)).alias("region")
