"""Tests for table and export sinks: lossless round trips, reruns and failure recovery."""

import json
import sqlite3
import struct
from contextlib import closing
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df, create_layer_df, write_tables
from tests.support.netcdf import build_tsm_file
from tests.support.shapes import BOW_TIE, EMPTY, box, polygon, rectangle_ring
from tideline.formats import geopackage
from tideline.functions import geometry as geo
from tideline.functions import names
from tideline.plans import exchange, imagery, registry
from tideline.queries import layers, seagrass
from tideline.sinks import tables
from tideline.sinks.vector import (
    read_exported_files,
    write_geopackages,
    write_shapefiles,
)
from tideline.sources.files import read_files
from tideline.sources.listing import list_files
from tideline.sources.vector import read_shapefiles, scan_geopackages

SCHEMA = "fid long, name string, depth double, open boolean, day date, seen timestamp, geometry binary"
TIMESTAMP = datetime(2021, 4, 3, 13, 30, 0, 123000, UTC)
ROWS = [
    (
        2**63 - 1,
        " 海草 é",
        1.25e-300,
        True,
        date(2020, 2, 29),
        TIMESTAMP,
        polygon(rectangle_ring(0, 0, 4, 4), rectangle_ring(1, 1, 2, 2)),
    ),
    (-7, "a/b", -12345678.9, False, None, None, BOW_TIE),
    (0, None, None, None, None, None, EMPTY),
    (1, None, 0.0, None, None, None, None),
]


def test_geopackage_export_round_trips_and_conforms_to_spec(spark, output):
    assert_rows_equal(
        exchange.export_geopackages(
            create_df(spark, SCHEMA, ROWS), output, 'odd "name"', by="name"
        ),
        ROWS,
    )
    (path,) = Path(output).glob("layer/name=a%2Fb/*.gpkg")
    with closing(sqlite3.connect(path)) as connection:
        assert connection.execute("PRAGMA application_id").fetchall() == [
            (int.from_bytes(b"GPKG"),)
        ]
        assert connection.execute("PRAGMA foreign_key_check").fetchall() == []
        extent_query = """SELECT organization, organization_coordsys_id, min_x, max_y
                    FROM gpkg_contents JOIN gpkg_spatial_ref_sys USING (srs_id)"""
        assert connection.execute(extent_query).fetchall() == [("EPSG", 4326, 0, 2)]
    for size in (0, 50, 4096, path.stat().st_size - 1):
        with pytest.raises(ValueError, match="GeoPackage|shorter"):
            geopackage.read_features(path.read_bytes()[:size])


def test_large_geopackage_is_read_in_parallel_ranges(spark, tmp_path, output):
    rows = [(3 * i - 20, f"bed {i}", box(0, 0, i + 1, 1)) for i in range(25)]
    write_geopackages(
        create_df(spark, "fid long, name string, geometry binary", rows).coalesce(1),
        output,
        "beds",
        key="fid",
    )
    (path,) = Path(output).glob("layer/*.gpkg")
    (truncated_path := tmp_path / "cut.gpkg").write_bytes(path.read_bytes()[:5000])
    paths_df = create_df(
        spark,
        "file_path string",
        [(str(file),) for file in (path, truncated_path, tmp_path / "absent.gpkg")],
    )
    features_df = scan_geopackages(paths_df, features_per_range=10)
    expected = [
        (position, fid, [("name", name)], wkb)
        for position, (fid, name, wkb) in enumerate(rows)
    ]
    assert_rows_equal(
        features_df.filter("problem IS NULL").select(
            "position", "fid", "attributes", "geometry"
        ),
        expected,
    )
    assert (
        features_df.filter("problem IS NOT NULL").count() == 2
        and not (tmp_path / "absent.gpkg").exists()
    )


def test_shapefile_export_round_trips_and_truncates_text_at_character_boundary(
    spark, output
):
    rows = [*ROWS, (2, "x" + "é" * 200, *[None] * 5)]
    round_trip_df = exchange.export_shapefiles(
        create_df(spark, SCHEMA, rows), output
    ).withColumn("geometry", geo.area("geometry"))
    expected = [
        (*row[:-1], False, area) for row, area in zip(ROWS, [15.0, 2.0, None, None])
    ]
    assert_rows_equal(
        round_trip_df, [*expected, (2, "x" + "é" * 126, *[None] * 4, True, None)]
    )


def test_shapefile_has_all_sidecars_clockwise_exterior_rings_and_unique_field_names(
    spark, output
):
    write_shapefiles(
        create_df(
            spark,
            "long_name_one int, long_name_two int, geometry binary",
            [(1, 2, box(0, 0, 2, 1))],
        ),
        output,
    )
    content_by_suffix = {
        path.suffix: path.read_bytes() for path in Path(output).glob("layer/part-*")
    }
    assert content_by_suffix.keys() == {".shp", ".shx", ".dbf", ".prj", ".cpg"}
    assert list(struct.iter_unpack("<2d", content_by_suffix[".shp"][-80:])) == [
        (0, 0),
        (0, 1),
        (2, 1),
        (2, 0),
        (0, 0),
    ]
    assert struct.unpack_from("<11s21x11s", content_by_suffix[".dbf"], 32) == (
        b"long_name_\0",
        b"long_nam_1\0",
    )


def test_large_export_is_split_into_files_and_overwritten_on_rerun(spark, output):
    layer_df = create_layer_df(spark, [box(0, 0, 1, 1)] * 100).coalesce(1)
    listing_df = write_shapefiles(layer_df, output, max_bytes=2000).filter(
        F.col("file_path").endswith(".shp")
    )
    assert (
        listing_df.count() > 3
        and read_shapefiles(read_exported_files(spark, output)).count() == 100
    )
    (user_file := Path(output) / "notes.txt").write_text("kept by a user")
    write_shapefiles(layer_df.limit(2), output)
    assert (
        read_shapefiles(read_files(spark, output)).count() == 2 and user_file.exists()
    )


@pytest.mark.parametrize(
    "export",
    [
        layers.shapefile_export,
        layers.geopackage_export,
        seagrass.seagrass_country_export,
        seagrass.large_country_zone_export,
    ],
)
def test_export_rerun_removes_stale_files_and_keeps_user_files(
    spark, tmp_path, output, export
):
    study_lists = [
        (name, code) for name in ("panel", "large") for code in ("AAA", "BBB")
    ]
    (user_file := Path(output, "notes.txt")).parent.mkdir()
    user_file.write_text("kept by a user")
    for codes in (["AAA", "BBB"] * 4, ["AAA"] * 3):
        rows = [
            {
                "fid": n,
                "zone_id": n,
                "iso3": code,
                "gis_area_k": n,
                "geometry": box(n, 0, n + 1, 1),
            }
            | {"source_file": "drawn.gpkg", "no_take": "All" if code == "BBB" else None}
            for n, code in enumerate(codes)
        ]
        inputs = dict.fromkeys(["ebsa", "mpa", "seagrass", "seagrass_zones"], rows)
        export(spark, write_tables(tmp_path, study_lists=study_lists, **inputs), output)
    n_shapefile_records = sum(
        (path.stat().st_size - 100) // 8 for path in Path(output).rglob("*.shx")
    )
    n_geopackage_features = sum(
        len(geopackage.read_features(path.read_bytes()))
        for path in Path(output).rglob("*.gpkg")
    )
    assert (
        n_shapefile_records + n_geopackage_features == 3
        and user_file.read_text() == "kept by a user"
    )


def test_300_properties_become_typed_columns_and_round_trip_through_export(
    spark, output
):
    geometry = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}
    properties = {f"p{i}": i + 0.5 for i in range(300)}
    document = json.dumps(
        {"type": "Feature", "geometry": geometry, "properties": properties}
    ).encode()
    responses = [
        (1, "host/page", TIMESTAMP, 200, b"<a href=/a.geojson>"),
        (2, "host/a.geojson", TIMESTAMP, 200, document),
    ]
    manifests_df = create_df(
        spark, "source_files", [("list.csv", b"Title,CHM Url\nA,host/page")]
    )
    registry.ingest_catalog(
        manifests_df, create_df(spark, "web_responses", responses * 2), "host", output
    )
    assert (
        spark.table("significant_areas").select(*properties).first().asDict()
        == properties
    )
    records = [
        row.attributes
        for row in read_shapefiles(
            read_exported_files(spark, f"{output}/shapefiles")
        ).collect()
    ]
    assert [(record["file_name"], record["feature_no"]) for record in records] == [
        ("a.geojson", "0")
    ] * 2
    assert {
        name: float((records[0] | records[1])[name]) for name in properties
    } == properties


def test_ingest_skips_only_geopackage_with_corrupt_geometry(spark, tmp_path, output):
    bounds = dict.fromkeys(["xmin", "ymin", "xmax", "ymax"], 0.0)
    # The last geometry in the second file is deliberately truncated.
    for name, geometries in {"good": [BOW_TIE], "bad": [BOW_TIE, BOW_TIE[:30]]}.items():
        (tmp_path / f"{name}.gpkg").write_bytes(
            geopackage.write_file("beds", {}, [(wkb, bounds) for wkb in geometries])
        )
    for features_df in (
        exchange.ingest_geopackages(read_files(spark, str(tmp_path)), f"{output}/0"),
        exchange.ingest_geopackages(list_files(spark, str(tmp_path)), f"{output}/1"),
    ):
        assert_rows_equal(
            features_df.select(names.base_name("file_path"), "geometry"),
            [("good.gpkg", BOW_TIE)],
        )
    unreadable_df = spark.read.parquet(
        f"{output}/0/unreadable_files", f"{output}/1/unreadable_files"
    )
    assert_rows_equal(
        unreadable_df.select(names.base_name("file_path")), [("bad.gpkg",)] * 2
    )


def test_geotiff_export_conforms_to_spec_and_overwrites_on_rerun(spark, output):
    def export(values):
        tile = build_tsm_file(values, lons=(10.5, 11.5), lats=(0.25, 0.75))
        contents = {
            "/tsm/a/MON_20210101.nc": tile,
            "/tsm/b/MON_20210101.nc": tile,
            "/tsm/c.nc": build_tsm_file([1, 2]),
        }
        files_df = create_df(
            spark,
            "file_path string, content binary",
            [*contents.items(), ("/tsm/d.nc", None)],
        )
        return imagery.export_geotiffs(files_df, output).drop("file_path")

    export([9, 9, 9, 9])
    expected_summary = (
        "TSM_mean",
        "TSM_20210101.tif",
        2,
        2,
        10.0,
        0.0,
        12.0,
        1.0,
        3,
        3.0,
        6.0,
    )
    assert_rows_equal(export([1, 2, -999, 6]), [expected_summary] * 2)
    assert_rows_equal(
        spark.read.parquet(f"{output}/skipped").select("file_path"),
        [("/tsm/c.nc",), ("/tsm/d.nc",)],
    )
    content, other_content = (
        path.read_bytes() for path in Path(output).rglob("TSM_20210101.tif")
    )
    magic, ifd_offset = struct.unpack_from("<4sI", content)
    ifd_entries = list(
        struct.iter_unpack(
            "<HHII", content[ifd_offset + 2 : ifd_offset + 2 + 12 * content[ifd_offset]]
        )
    )
    tag_values = {tag: value for tag, _, _, value in ifd_entries}
    assert (
        content == other_content
        and magic == b"II*\0"
        and ifd_entries == sorted(ifd_entries)
    )
    assert [tag_values[tag] for tag in (256, 257, 258, 259, 277, 339)] == [
        2,
        2,
        32,
        1,
        1,
        3,
    ]
    assert struct.unpack_from("<3d", content, tag_values[33550]) == (1, 0.5, 0)
    assert struct.unpack_from("<6d", content, tag_values[33922]) == (0, 0, 0, 10, 1, 0)
    assert struct.unpack_from("<16H", content, tag_values[34735])[12:] == (
        2048,
        0,
        1,
        4326,
    )
    nodata = float(content[tag_values[42113] :].rstrip(b"\0"))
    assert struct.unpack_from(
        "<4f", content, *struct.unpack_from("<I", content, tag_values[273])
    ) == (nodata, 6, 1, 2)


def test_geotiff_export_limits_directory_count_and_writes_no_sidecar_files(
    spark, output
):
    tiles = [
        (
            f"/tsm/{n}/MON_20210101.nc",
            build_tsm_file([n] * 4, lons=(0.5, 1.5), lats=(0.5, 1.5)),
        )
        for n in range(400)
    ]
    summary_df = imagery.export_geotiffs(
        create_df(spark, "file_path string, content binary", tiles), output
    )
    assert_rows_equal(
        summary_df.select("file_path", "mean_value"),
        [(path, float(n)) for n, (path, _) in enumerate(tiles)],
    )
    bucket_dirs = [path for path in Path(output, "geotiffs").iterdir() if path.is_dir()]
    file_names = [
        path.name
        for bucket_dir in bucket_dirs
        for path in bucket_dir.rglob("*")
        if path.is_file()
    ]
    assert len(bucket_dirs) <= 256 and file_names == ["TSM_20210101.tif"] * 400
    assert not any(path.endswith(".tif") for path in summary_df.inputFiles())


def test_failed_export_preserves_previous_export(spark, output):
    write_geopackages(create_layer_df(spark, [BOW_TIE]), output, "shapes")
    with pytest.raises(Exception, match="WKB"):
        write_geopackages(create_layer_df(spark, [b"made-up damage"]), output, "shapes")
    assert (
        read_exported_files(spark, output).filter(F.length("content") > 0).count() == 1
    )


def test_publish_overwrites_existing_table(spark, output):
    tables.publish(spark.range(5), "Some Layer", output)
    tables.publish(spark.range(2).toDF("other"), "Some Layer", output)
    assert_rows_equal(spark.table("some_layer").select("other"), [(0,), (1,)])


def upsert(spark, path, rows):
    schema = "key int, version int, part int"
    tables.upsert(create_df(spark, schema, rows), path, ["key"], ["version"], ["part"])
    return tables.load(spark, path, schema)


def test_upsert_keeps_latest_version_and_rewrites_only_affected_partitions(
    spark, output
):
    upsert(spark, output, [(1, 5, 0), (2, 5, 0), (3, 5, 1)])
    unaffected_files = sorted(Path(output).glob("part=1/*"))
    assert_rows_equal(
        upsert(spark, output, [(1, 4, 0), (2, 6, 0), (2, 6, 0), (4, 1, 2)]),
        [(1, 5, 0), (2, 6, 0), (3, 5, 1), (4, 1, 2)],
    )
    assert sorted(Path(output).glob("part=1/*")) == unaffected_files
    assert upsert(spark, output, []).count() == 4


def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, output, monkeypatch
):
    upsert(spark, output, [(1, 1, 0), (2, 1, 0)])
    replace_partitions = tables.replace_partitions

    def replace_partially_then_fail(df, *args):
        replace_partitions(df.filter("key = 1"), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "replace_partitions", replace_partially_then_fail)
        upsert(spark, output, [(1, 2, 0)])
    assert_rows_equal(upsert(spark, output, [(1, 2, 0)]), [(1, 2, 0), (2, 1, 0)])


def test_resume_reuses_steps_only_if_upstream_steps_are_unchanged(spark, output):
    def run_steps(n_rows, step_names, resume):
        steps = tables.ResumableSteps(spark, output, resume)
        return [
            steps.run(name, lambda: spark.range(n_rows)).count() for name in step_names
        ]

    assert run_steps(1, "ab", resume=True) == [1, 1]
    assert run_steps(2, "abc", resume=True) == [1, 1, 2]
    assert run_steps(3, "a", resume=False) == [3]
    assert run_steps(4, "abc", resume=True) == [3, 4, 4]
