"""Clean raw seagrass records.

The provider lists a bed once per set of metadata. *Area deduplication* removes these duplicates by keeping
the first row for each country and reported area. Rows without a reported area are dropped.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions import geometry as geo
from tideline.operators import layers
from tideline.operators.ranking import with_group_index
from tideline.operators.tables import create_df_from_values, keep_first
from tideline.runtime import run_concurrently
from tideline.sinks.tables import save
from tideline.sinks.vector import write_shapefiles

_AREA_KEY = ["iso3", "gis_area_k"]


def filter_by_countries(layer: DataFrame, countries: Collection[str]) -> DataFrame:
    """Return the rows whose ``iso3`` exactly matches one of the country codes."""
    return layer.filter(F.col("iso3").isin(list(countries)))


def deduplicate_by_area(beds: DataFrame) -> DataFrame:
    """Keep the first row per country and reported area, with the group's row count in ``n_copies``."""
    return keep_first(
        beds.filter(F.col("iso3").isNotNull() & _has_area()), _AREA_KEY, "fid"
    )


def rank_by_frequency(beds: DataFrame) -> DataFrame:
    """Deduplicate by area and add a per-country ``frequency_rank``, with the most duplicated rows first."""
    return with_group_index(
        deduplicate_by_area(beds),
        ["iso3"],
        [F.desc("n_copies"), "fid"],
        "frequency_rank",
        start=1,
    )


def stage_counts(beds: DataFrame, countries: Collection[str]) -> DataFrame:
    """Count raw rows, rows without an area, and retained rows with their polygons and coordinates, per country."""
    geometry_stats = geo.shape_stats("geometry")
    bed_stats = filter_by_countries(beds, countries).select(
        "fid", *_AREA_KEY, geometry_stats.alias("size")
    )
    has_area = _has_area()
    counts = (
        keep_first(bed_stats, _AREA_KEY, "fid")
        .groupBy("iso3")
        .agg(
            F.sum("n_copies").alias("n_raw"),
            F.sum(F.when(~has_area, F.col("n_copies"))).alias("n_no_area"),
            F.count_if(has_area).alias("n_kept"),
            F.sum(F.when(has_area, F.col("size.n_polygons"))).alias("n_polygons"),
            F.sum(F.when(has_area, F.col("size.n_outer_coords"))).alias("n_coords"),
        )
    )
    return (
        create_df_from_values(beds.sparkSession, "iso3", countries)
        .join(counts, "iso3", "left")
        .fillna(0)
    )


def export_country_polygons(
    beds: DataFrame, countries: Collection[str], output: str
) -> DataFrame:
    """Export each country's deduplicated beds as a Shapefile layer of single-part polygons for manual merging.

    Also saves ``polygons``, ``stage_counts`` and ``countries_without_polygons``. Returns the polygons
    with their ``row_no`` in the country's layer.
    """

    def export_polygons() -> DataFrame:
        deduplicated = deduplicate_by_area(
            filter_by_countries(beds, countries).select("fid", *_AREA_KEY, "geometry")
        )
        sort_order = [F.desc("n_copies"), "fid", "polygon_no"]
        numbered = with_group_index(
            layers.explode_polygons(deduplicated), ["iso3"], sort_order, "row_no"
        )
        saved = save(
            numbered.select("iso3", "fid", "polygon_no", "row_no", "geometry"),
            f"{output}/polygons",
        )
        write_shapefiles(
            saved,
            f"{output}/shapefiles",
            by="iso3",
            order=["row_no"],
            attributes=["iso3"],
        )
        return saved

    def save_reports() -> None:
        # Deduplication keeps one row per distinct area, so the two counts are equal.
        counts = stage_counts(beds, countries).withColumn(
            "n_distinct_areas", F.col("n_kept")
        )
        counts = save(counts, f"{output}/stage_counts")
        save(
            counts.filter(F.col("n_polygons") == 0).select("iso3"),
            f"{output}/countries_without_polygons",
        )

    polygons, _ = run_concurrently(beds.sparkSession, export_polygons, save_reports)
    return polygons


def audit_area_deduplication(beds: DataFrame) -> DataFrame:
    """Count the distinct geometries that area deduplication drops entirely or keeps more than once, per country.

    Geometries are considered equal if they have the same set of coordinates.
    """
    fingerprints = beds.filter(F.col("iso3").isNotNull()).select(
        "fid", *_AREA_KEY, geo.vertex_fingerprint("geometry").alias("shape")
    )
    retained_ids = deduplicate_by_area(fingerprints.drop("shape")).select(
        "fid", F.lit(True).alias("kept")
    )
    has_shape = F.col("shape").isNotNull()
    return (
        fingerprints.join(retained_ids, "fid", "left")
        .groupBy("iso3", "shape")
        .agg(F.count("*").alias("rows"), F.count("kept").alias("kept"))
        .groupBy("iso3")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum("kept").alias("n_kept"),
            F.count_if(has_shape).alias("n_shapes"),
            F.count_if(has_shape & (F.col("kept") == 0)).alias("n_lost"),
            F.count_if(has_shape & (F.col("kept") > 1)).alias("n_doubled"),
        )
    )


def _has_area() -> Column:
    return F.col("gis_area_k").isNotNull() & ~F.isnan("gis_area_k")
