"""Select each territory's maritime zones and overlay them with other layers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions import boxes
from tideline.functions import geometry as geo
from tideline.operators import layers, overlay
from tideline.operators.cells import CellGrid
from tideline.operators.spatial_join import (
    join_within_distance,
    compute_intersection_areas,
    total_overlap_area,
)
from tideline.operators.tables import (
    exclude,
    fill_from_lookup,
    first_non_null,
    create_df_from_values,
    join_null_safe,
)
from tideline.runtime import checkpoint, checkpoint_all
from tideline.sinks.tables import save, save_all
from tideline.sources.tables import StudySettings

EXCLUSIVE_ZONE = "200NM"


def filter_exclusive_zones(eez: DataFrame) -> DataFrame:
    """Return the 200-mile zones, excluding territorial seas, joint regimes and disputed areas."""
    return eez.filter(F.col("pol_type") == EXCLUSIVE_ZONE)


def select_territory_zones(
    eez: DataFrame, settings: StudySettings = StudySettings()
) -> DataFrame:
    """Return non-excluded 200-mile zones with a territory code. ``patched`` flags codes filled from the settings."""
    return _with_patched_codes(eez, settings).filter(F.col("iso_ter1").isNotNull())


def find_zones_without_code(eez: DataFrame, settings: StudySettings) -> DataFrame:
    """Return the zones that are dropped because of a missing territory code and need a patch."""
    return (
        _with_patched_codes(eez, settings)
        .filter(F.col("iso_ter1").isNull())
        .select("fid", "geoname")
    )


def _with_patched_codes(eez: DataFrame, settings: StudySettings) -> DataFrame:
    included_zones = exclude(filter_exclusive_zones(eez), "geoname", settings.exclude)
    flagged_zones = included_zones.withColumn("patched", F.col("iso_ter1").isNull())
    return fill_from_lookup(flagged_zones, "iso_ter1", "geoname", settings.patches)


def dissolve_territories(
    eez: DataFrame, settings: StudySettings, output: str
) -> DataFrame:
    """Dissolve zones by territory, taking the first non-null value of each attribute in layer order.

    Saves the ``territories`` layer and ``uncoded_zones``. Returns ``territory_totals``: the attributes
    with ``n_rows``, ``n_patched`` and the planar ``area``.
    """
    territory_zones = select_territory_zones(eez, settings)
    attributes = territory_zones.groupBy("iso_ter1").agg(
        F.count("*").alias("n_rows"),
        F.count_if("patched").alias("n_patched"),
        *[
            first_non_null(name, "fid")
            for name in eez.drop("fid", "iso_ter1", "geometry").columns
        ],
    )
    dissolved = join_null_safe(
        _drop_additive_attributes(attributes),
        layers.dissolve(territory_zones, ["iso_ter1"]),
        ["iso_ter1"],
    )
    territories, _ = save_all(
        output,
        territories=dissolved,
        uncoded_zones=find_zones_without_code(eez, settings),
    )
    areas = layers.feature_areas(territories, ["iso_ter1"])
    return save(attributes.join(areas, "iso_ter1"), f"{output}/territory_totals")


def _drop_additive_attributes(attributes: DataFrame) -> DataFrame:
    """Drop additive measures, keeping only the attributes that apply to every part of a feature."""
    return attributes.drop("n_rows", "n_patched", "n_ebsa", "area_km2")


def clip_to_significant_areas(
    eez: DataFrame, ebsa: DataFrame, output: str
) -> DataFrame:
    """Clip maritime zones to the significant areas they intersect, and save them as ``clipped_zones``.

    Returns ``clipped_zone_totals``: their attributes with ``n_ebsa`` and ``clipped_area``. Zones flagged
    ``border_only`` touch a significant area without overlapping it and are candidates for the study's exclusion list.
    """
    grid = CellGrid.fit(eez, ebsa)
    zones, sites = checkpoint_all(
        grid.cut(eez.select("fid", "geometry")),
        grid.cut(
            layers.deduplicate_geometries(ebsa, "fid").select(
                F.col("fid").alias("site"), "n_copies", "geometry"
            )
        ),
    )
    intersecting_pairs = (
        join_within_distance(zones, sites, grid)
        .select("fid", "site", "n_copies")
        .distinct()
    )
    site_counts, clipped_pieces = checkpoint_all(
        intersecting_pairs.groupBy("fid").agg(F.sum("n_copies").alias("n_ebsa")),
        overlay.clip(zones, overlay.dissolve(sites, grid=grid)),
    )
    matched_zones = eez.drop("geometry").join(site_counts, "fid")
    clipped_zones = (
        _drop_additive_attributes(matched_zones)
        .join(overlay.assemble_features(clipped_pieces, ["fid"]), "fid", "left")
        .withColumn("geometry", F.coalesce("geometry", geo.empty()))
        .fillna({"part_no": 0})
    )
    areas = layers.feature_areas(
        save(clipped_zones, f"{output}/clipped_zones"), ["fid"], "clipped_area"
    )
    totals = matched_zones.join(areas, "fid").withColumn(
        "border_only", F.col("clipped_area") == 0
    )
    return save(totals, f"{output}/clipped_zone_totals")


def find_shared_borders(eez: DataFrame, ebsa: DataFrame, output: str) -> DataFrame:
    """Find the lines and points where significant areas touch a 200-mile zone, and save them as ``shared_borders``.

    Returns ``shared_border_totals``: the border length, point count and bounds for each zone with such contacts,
    plus a ``border_only`` flag for zones with no overlapping area.
    """
    zones = filter_exclusive_zones(eez)
    zone_attributes = zones.select("fid", "geoname", "iso_ter1")
    intersections = checkpoint(layers.clip(zones, "fid", ebsa))
    is_contact = F.col("dimension") < 2
    border_stats = intersections.groupBy("fid").agg(
        F.zeroifnull(F.sum("length")).alias("border_length"),
        F.sum("n_points").alias("n_points"),
        boxes.envelope_agg(F.when(is_contact, F.col("box"))).alias("box"),
        (geo.area_or_zero(F.sum("area")) == 0).alias("border_only"),
    )
    bordering_zones = zone_attributes.join(
        border_stats.filter(F.col("n_points").isNotNull()), "fid"
    )
    contact_type = (
        F.when(F.col("dimension") == 1, "border")
        .otherwise("touch_points")
        .alias("kind")
    )
    return save_all(
        output,
        shared_borders=zone_attributes.join(
            intersections.filter(is_contact).select(
                "fid", contact_type, "cell", "geometry"
            ),
            "fid",
        ),
        shared_border_totals=bordering_zones.select(
            *zone_attributes.columns,
            "border_length",
            "n_points",
            "box.*",
            "border_only",
        ),
    )[1]


def audit_exclusions(
    eez: DataFrame, ebsa: DataFrame, excluded_names: Collection[str]
) -> DataFrame:
    """Audit the manually maintained list of 200-mile zones excluded for only bordering a significant area.

    For each listed or border-only name, the ``verdict`` is ``justified`` (listed and border-only), ``loses_area``
    (overlaps a significant area), ``needless`` (intersects none) or ``unlisted`` (border-only but not listed).
    """
    zones = (
        filter_exclusive_zones(eez)
        .filter(F.col("geoname").isNotNull())
        .select("geoname", "geometry")
    )
    grid = CellGrid.fit(zones, ebsa)
    significant_areas = overlay.dissolve(grid.cut(ebsa.select("geometry")), grid=grid)
    overlap_areas = (
        join_within_distance(
            overlay.dissolve(grid.cut(zones), "geoname", grid=grid),
            significant_areas,
            grid,
        )
        .groupBy("geoname")
        .agg(total_overlap_area().alias("ebsa_area"))
    )
    area = F.col("ebsa_area")
    is_excluded = F.col("geoname").isin(list(excluded_names))
    verdict = (
        F.when(~is_excluded, "unlisted")
        .when(area > 0, "loses_area")
        .when(area == 0, "justified")
    )
    return (
        overlap_areas.join(
            create_df_from_values(eez.sparkSession, "geoname", excluded_names),
            "geoname",
            "full",
        )
        .filter(is_excluded | (area == 0))
        .withColumn("verdict", verdict.otherwise("needless"))
        .fillna(0.0)
    )


def check_territory_codes(beds: DataFrame, eez: DataFrame) -> DataFrame:
    """Match each bed with nonzero area to the coded 200-mile zone it overlaps most, and compare their codes.

    Overlap shares are rounded to six decimals for ranking, and ties are broken by the zones' layer order.
    """
    territory_zones = select_territory_zones(eez).withColumnsRenamed(
        {"fid": "eez_fid", "iso_ter1": "located_in"}
    )
    grid = CellGrid.fit(beds, territory_zones)
    bed_pieces, zone_pieces = checkpoint_all(
        grid.cut(beds.select("fid", "iso3", "geometry")),
        grid.cut(
            layers.deduplicate_geometries(territory_zones, "eez_fid", ["located_in"])
        ),
    )
    overlap_share = F.col("shared_area") / F.col("area")
    candidate = F.struct(
        -F.round(overlap_share, 6),
        "eez_fid",
        "located_in",
        overlap_share.alias("share"),
    )
    verdict = (
        F.when(F.col("eez_fid").isNull(), "outside")
        .when(F.col("iso3") == F.col("located_in"), "agrees")
        .otherwise("differs")
    )
    return (
        bed_pieces.groupBy("fid", "iso3")
        .agg(F.sum("area").alias("area"))
        .join(
            compute_intersection_areas(
                bed_pieces, zone_pieces, grid, ["fid", "eez_fid", "located_in"]
            ),
            "fid",
            "left",
        )
        .groupBy("fid", "iso3")
        .agg(F.min(candidate).alias("best"))
        .select("fid", "iso3", "best.eez_fid", "best.located_in", "best.share")
        .withColumn("verdict", verdict)
    )
