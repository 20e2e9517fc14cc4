"""Queries on the protection coverage of significant marine areas, by territory and other dimensions."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import layers
from tideline.operators.proximity import nearest
from tideline.plans import coverage, editions, protection, studies, territories
from tideline.plans.protection import IncrementalProtectionStore, ProtectionStudy
from tideline.queries.registry import area_catalog_ingest
from tideline.runtime import new_scratch_path, run_concurrently
from tideline.sinks.vector import layer_folder
from tideline.sources.tables import Tables
from tideline.sources.vector import is_shapefile_member


def protected_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the protected fraction of significant waters per territory and overall."""
    return _prepare_study(Tables(spark, data_dir)).fractions()


def protection_overlay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    resume: bool = False,
    hide_patched: bool = False,
) -> DataFrame:
    """Publish each territory's fully and partly protected significant waters."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark)
    return protection.publish_protection_overlay(
        *_load_layers(tables), tables.settings(), output, resume, hide_patched
    )


def protection_study_from_gis_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    eez_folder: str | None = None,
    ebsa_folder: str | None = None,
    mpa_folder: str | None = None,
) -> DataFrame:
    """Run the protection study on significant-area Shapefiles. Any layer can be read from a folder of GIS files."""
    tables = Tables(spark, data_dir)
    shapefiles = tables["source_files"].filter(is_shapefile_member())
    sources = (
        eez_folder or tables["eez"],
        ebsa_folder or shapefiles,
        mpa_folder or tables["mpa"],
    )
    return studies.run_protection_study(
        spark, *sources, tables.settings(), output or new_scratch_path(spark)
    )


def protection_study_from_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None, live: bool = False
) -> DataFrame:
    """Merge the registry's documents into Shapefiles and run the protection study on them."""
    output = output or new_scratch_path(spark)
    area_catalog_ingest(spark, data_dir, f"{output}/catalog", live=live)
    merged_folder = layer_folder(f"{output}/catalog/shapefiles")
    return protection_study_from_gis_files(
        spark, data_dir, output, ebsa_folder=merged_folder
    )


def significant_area_change(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    old_edition: str | None = None,
    new_edition: str | None = None,
    since: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Compute area gained and lost per territory between two GeoJSON folders, by default two crawl snapshots."""
    tables, output = Tables(spark, data_dir), output or new_scratch_path(spark)

    def prepare_edition(folder: str | None, name: str, cutoff: datetime | None) -> str:
        if not folder:
            editions.write_edition_snapshot(
                tables["web_responses"], f"{output}/editions/{name}", cutoff
            )
        return folder or f"{output}/editions/{name}"

    folders = run_concurrently(
        spark,
        partial(prepare_edition, old_edition, "old", since),
        partial(prepare_edition, new_edition, "new", None),
    )
    shared_inputs = tables.spread("eez"), tables.spread("mpa"), tables.settings()
    return editions.compare_editions(spark, *folders, *shared_inputs, output)


def mpa_zone_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each protected area's class and whether it intersects its own territory's significant waters."""
    tables = Tables(spark, data_dir)
    return _prepare_study(tables).match_report(tables["mpa"])


def protection_class_masks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dissolve the matched protected areas per territory and class, and per class worldwide."""
    return _prepare_study(Tables(spark, data_dir)).class_masks(
        output or new_scratch_path(spark)
    )


def protection_incremental_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = datetime(2023, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Store baseline protection, merge in the areas listed on or after ``since``, and report the change."""
    tables = Tables(spark, data_dir)
    eez, ebsa, mpa = _load_layers(tables)
    is_new = (F.col("listed_at") >= since).eqNullSafe(True)
    store = IncrementalProtectionStore.create(
        eez,
        ebsa,
        mpa.filter(~is_new),
        tables.settings(),
        output or new_scratch_path(spark),
    )
    batch_id = f"since-{since:%Y%m%d}"
    store.apply(mpa.filter(is_new), batch_id)
    return store.effect_of(batch_id)


def counted_waters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's maritime zones after exclusions, with their original or patched territory code."""
    tables = Tables(spark, data_dir)
    included_zones = territories.select_territory_zones(
        tables["eez"], tables.settings()
    )
    return included_zones.select("fid", "geoname", "iso_ter1", "patched")


def exclusion_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that excluded maritime zones only touch significant areas, and find other zones that only touch them."""
    tables = Tables(spark, data_dir)
    return territories.audit_exclusions(
        tables.spread("eez"), tables.spread("ebsa"), tables.settings().exclude
    )


def territory_dissolve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dissolve the maritime zones into one geometry per territory, after exclusions and code patches."""
    tables = Tables(spark, data_dir)
    dissolved = territories.dissolve_territories(
        tables.spread("eez"), tables.settings(), output or new_scratch_path(spark)
    )
    return dissolved.select(
        "iso_ter1",
        "n_rows",
        "n_patched",
        "geoname",
        "territory1",
        "sovereign1",
        "iso_ter2",
        "area",
    )


def eez_ebsa_clip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clip maritime zones to the significant areas they intersect, and flag zones that only touch a boundary."""
    eez, ebsa, _ = _load_layers(Tables(spark, data_dir))
    clipped = territories.clip_to_significant_areas(
        eez, ebsa, output or new_scratch_path(spark)
    )
    return clipped.select(
        "fid",
        "geoname",
        "pol_type",
        "iso_ter1",
        "n_ebsa",
        "clipped_area",
        "border_only",
    )


def eez_ebsa_shared_borders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract and measure the lines and points where significant areas touch a maritime zone without overlap."""
    tables = Tables(spark, data_dir)
    return territories.find_shared_borders(
        tables.spread("eez"), tables["ebsa"], output or new_scratch_path(spark)
    )


def ebsa_site_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each significant area lies in national waters, the high seas and protected areas."""
    eez, ebsa, mpa = _load_layers(Tables(spark, data_dir))
    return coverage.compute_site_protection(ebsa, eez, mpa)


def protected_km2_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute significant and protected area in square kilometres, per sea region and overall."""
    tables = Tables(spark, data_dir)
    return coverage.compute_km2_by_region(tables.spread("ebsa"), tables.spread("mpa"))


def protected_fraction_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the protected fraction per sea region by point sampling, without an overlay."""
    tables = Tables(spark, data_dir)
    return coverage.estimate_protection_by_region(
        tables.spread("ebsa"), tables.spread("mpa")
    )


def unprotected_gap_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the unprotected part of each significant area in each territory's waters."""
    return coverage.unprotected_gaps(
        *_load_layers(Tables(spark, data_dir)), output or new_scratch_path(spark)
    )


def protection_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative significant area under protection by territory and designation year."""
    tables = Tables(spark, data_dir)
    return coverage.compute_growth_by_year(tables.spread("mpa"), tables.spread("ebsa"))


def protection_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute protected fractions on a quarter-degree grid for a world map."""
    tables = Tables(spark, data_dir)
    return coverage.compute_map_cell_coverage(
        tables.spread("ebsa"), tables.spread("mpa")
    )


def seagrass_protection_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each panel country's seagrass lies in protected areas and in significant areas."""
    tables = Tables(spark, data_dir)
    beds, mpa, ebsa = (tables.spread(name) for name in ("seagrass", "mpa", "ebsa"))
    return coverage.compute_habitat_protection(beds, mpa, ebsa, tables.settings().panel)


def nearest_no_take_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest fully protected area to each seagrass zone, with no distance limit."""
    tables = Tables(spark, data_dir)
    no_take_areas = (
        tables["mpa"]
        .filter(protection.is_full())
        .withColumnsRenamed({"fid": "mpa_fid", "iso3": "mpa_iso3"})
    )
    nearest_matches = nearest(
        tables.spread("seagrass_zones"),
        "zone_id",
        layers.deduplicate_geometries(no_take_areas, "mpa_fid"),
        "mpa_fid",
    )
    return nearest_matches.join(no_take_areas, "mpa_fid", "left").select(
        "zone_id", "mpa_fid", "mpa_iso3", "distance"
    )


def _load_layers(tables: Tables) -> list[DataFrame]:
    return [tables.spread(name) for name in ("eez", "ebsa", "mpa")]


def _prepare_study(tables: Tables) -> ProtectionStudy:
    return ProtectionStudy.prepare(*_load_layers(tables), tables.settings())
