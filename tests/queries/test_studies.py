"""Test the studies that read GIS files, and the schema and keys of the layers that jobs write."""

import json
import sqlite3
from contextlib import closing, suppress

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.dataset import Dataset
from tests.support.frames import create_df, create_layer_df, write_tables
from tests.support.shapes import box
from tideline.functions import geometry as geo
from tideline.operators import overlay
from tideline.plans import studies, zones
from tideline.plans.protection import ProtectionStudy
from tideline.queries import archive, exposure, layers, protection
from tideline.sinks.vector import (
    read_exported_files,
    write_geopackages,
    write_shapefiles,
)
from tideline.sources.tables import StudySettings, Tables
from tideline.sources.vector import read_shapefiles


def test_zone_study_matches_reference_sql_trends(
    spark, data_dir, data, plane, tmp_path, output
):
    features = []
    for file_no, file in enumerate(
        file for file in data["source_files"] if file.file_path.endswith(".gpkg")
    ):
        (gpkg_path := tmp_path / f"{file_no}.gpkg").write_bytes(file.content)
        with closing(sqlite3.connect(gpkg_path)) as connection, suppress(
            sqlite3.DatabaseError
        ):
            for table, column in connection.execute(
                "SELECT table_name, column_name FROM gpkg_geometry_columns"
            ):
                for index, (code, blob) in enumerate(
                    connection.execute(f'SELECT iso3, "{column}" FROM "{table}"')
                ):
                    wkb = blob and blob[8 + 8 * (0, 4, 6, 6, 8)[blob[3] % 16 // 2] :]
                    features.append(((file.file_path, table, index), code, wkb))
    rasters = {
        name: list(map(vars, data[name]))
        for name in ("grids", "tsm_pixels", "nutrient_pixels")
    }
    zone_rows = [
        {"zone_id": zone_id, "geometry": wkb}
        for zone_id, (*_, wkb) in enumerate(features)
    ]
    reference_data = Dataset(
        write_tables(tmp_path, seagrass_zones=zone_rows, **rasters), plane
    )
    trends_table = reference_data.select(
        "SELECT zone_id, variable, n_months, mean_level, slope FROM zone_trends"
    )
    trends = {row[:2]: row[2:] for row in collect_rows(trends_table)}
    expected = [
        (*key, variable, code, *trends.get((zone_id, variable), (0, None, None)))
        for zone_id, (key, code, _) in enumerate(features)
        for variable in ("tsm", "no3")
    ]
    assert_rows_equal(
        exposure.zone_study_from_gis_files(spark, data_dir, output), expected
    )
    exported_df = read_shapefiles(read_exported_files(spark, f"{output}/shapefiles"))
    assert spark.table("study_zones").count() == exported_df.count() == len(features)


def test_protection_study_from_gis_files_matches_study_on_ingested_sites(
    spark, data_dir, output
):
    layers.shapefile_ingest(spark, data_dir, f"{output}/sites")
    tables = Tables(spark, data_dir)
    sites_df = spark.read.parquet(f"{output}/sites/features")
    expected = ProtectionStudy.prepare(
        tables["eez"], sites_df, tables["mpa"], tables.settings()
    ).fractions()
    fractions_df = protection.protection_study_from_gis_files(spark, data_dir, output)
    assert_rows_equal(fractions_df, expected.filter("iso_ter1 != 'TOTAL'"))
    assert_rows_equal(
        *[
            spark.read.parquet(f"{output}/{name}/unreadable_files")
            for name in ("inputs/ebsa", "sites")
        ]
    )


def test_shapefile_range_ingest_matches_whole_file_ingest(spark, data_dir, output):
    expected = layers.shapefile_ingest(spark, data_dir, f"{output}/whole")
    assert_rows_equal(
        layers.shapefile_range_ingest(
            spark, data_dir, f"{output}/ranges", range_bytes=20_000
        ),
        expected,
    )
    assert_rows_equal(
        *[
            spark.read.parquet(f"{output}/{name}/unreadable_files")
            for name in ("whole", "ranges")
        ]
    )


def test_protection_study_from_catalog_matches_study_on_published_layer(
    spark, data_dir, output
):
    fractions_df = protection.protection_study_from_catalog(spark, data_dir, output)
    tables = Tables(spark, data_dir)
    sites_df = spark.table("significant_areas").filter("geometry_type LIKE '%Polygon'")
    expected = ProtectionStudy.prepare(
        tables["eez"], sites_df, tables["mpa"], tables.settings()
    ).fractions()
    assert_rows_equal(fractions_df, expected.filter("iso_ter1 != 'TOTAL'"))
    assert (
        spark.table("fully_protected_zones").columns == ["iso_ter1", "geometry"]
        and fractions_df.count() > 0
    )


def test_protection_study_accepts_gis_directory_for_every_layer(
    spark, tmp_path, output
):
    eez_df = create_df(
        spark,
        "POL_TYPE string, ISO_TER1 string, geometry binary",
        [("200NM", "AAA", box(0, 0, 4, 4))],
    )
    mpa_rows = [("AAA", "All", box(0, 0, 2, 1)), ("AAA", None, box(1, 0, 4, 1))]
    write_shapefiles(eez_df, f"{tmp_path}/eez")
    write_shapefiles(create_layer_df(spark, [box(0, 0, 9, 1)]), f"{tmp_path}/ebsa")
    shape = {
        "type": "Polygon",
        "coordinates": [[[0, 1], [9, 1], [9, 2], [0, 2], [0, 1]]],
    }
    (tmp_path / "ebsa/_more.geojson").write_text(
        json.dumps({"type": "Feature", "geometry": shape})
    )
    write_geopackages(
        create_df(spark, "iso3 string, no_take string, geometry binary", mpa_rows),
        f"{tmp_path}/mpa",
        "sites",
    )
    input_dirs = [f"{tmp_path}/{name}" for name in ("eez", "ebsa", "mpa")]
    assert_rows_equal(
        studies.run_protection_study(spark, *input_dirs, StudySettings(), output),
        [("AAA", 8.0, 2.0, 3.0, 4.0, 0.5)],
    )


def test_nutrient_download_lists_and_fetches_files_from_url(spark, tmp_path, output):
    for path in (
        "hindcast/2022/a_202201.nc",
        "hindcast/2022/a_latest.nc",
        "hindcast/2022/ab.txt",
        "hindcast/2021/b",
    ):
        (file := tmp_path / "remote/nutrients" / path).parent.mkdir(
            parents=True, exist_ok=True
        )
        file.write_bytes(b"abc")
    report_df = archive.nutrient_download(
        spark, str(tmp_path), output, None, [2022], f"file://{tmp_path}/remote"
    )
    expected = {"2022/a_202201.nc": 3, "late/a_latest.nc": None, "a/ab.txt": None}
    sizes = dict(report_df.select("remote_path", "n_bytes").collect())
    assert sizes == {
        f"/nutrients/hindcast/{path}": size for path, size in expected.items()
    }


@pytest.mark.parametrize(
    ("job", "name", "key"),
    [
        (protection.protection_overlay, "territory_zones", ["iso_ter1"]),
        (
            protection.protection_class_masks,
            "class_masks",
            ["iso3", "protection_class"],
        ),
        (protection.eez_ebsa_clip, "clipped_zones", ["fid"]),
        (
            protection.unprotected_gap_layer,
            "unprotected_gaps",
            ["iso_ter1", "ebsa_fid"],
        ),
        (layers.ebsa_dissolve, "mask", ["first_fid", "polygon_no"]),
    ],
)
def test_layers_preserve_key_when_features_exceed_max_part_bytes(
    spark, data_dir, output, monkeypatch, job, name, key
):
    expected = job(spark, data_dir, f"{output}/whole")
    monkeypatch.setattr(overlay, "MAX_PART_BYTES", 200)
    assert_rows_equal(job(spark, data_dir, f"{output}/parted"), expected)
    unsplit_df, split_df = (
        spark.read.parquet(f"{output}/{subdir}/{name}")
        for subdir in ("whole", "parted")
    )
    assert unsplit_df.columns == split_df.columns
    assert not any(
        column.startswith("n_") or "area" in column for column in split_df.columns
    )
    assert (
        unsplit_df.select(*key).distinct().count()
        == unsplit_df.count()
        < split_df.count()
    )
    part_numbers_df = split_df.groupBy(*key).agg(
        F.sort_array(F.collect_list("part_no")).alias("numbers")
    )
    assert all(
        row.numbers == list(range(len(row.numbers)))
        for row in part_numbers_df.collect()
    )


def test_reports_zones_that_fail_simplification(spark, output, monkeypatch):
    original_simplify = geo.simplify
    monkeypatch.setattr(
        geo,
        "simplify",
        lambda *args: F.when(F.col("zone_id") == 1, original_simplify(*args)),
    )
    zone_rows = [
        {"zone_id": zone_id, "iso3": "AAA", "geometry": box(0, 0, 0.5, 0.5)}
        for zone_id in (1, 2)
    ]
    exported_df = zones.export_large_countries(
        create_df(spark, "seagrass_zones", zone_rows), ["AAA"], output
    )
    assert_rows_equal(
        exported_df.select("zone_id", "simplified", "coords_after"),
        [(1, True, 4), (2, False, 5)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/unsimplified_zones").select("zone_id"), [(2,)]
    )
