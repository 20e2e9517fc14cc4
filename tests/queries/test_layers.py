"""Test layer maintenance, import and export against brute-force implementations and exact round trips."""

import sqlite3
import struct
from contextlib import closing
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.dataset import group_by
from tests.support.shapes import parse_rings
from tests.support.thinning import assert_valid_simplification
from tideline.functions import geometry as geo
from tideline.queries import layers


def get_validity_status(row):
    if row.stored.box is None:
        return "null" if row.geometry is None else "empty"
    return "valid" if row.stored.valid else "invalid"


def test_layer_quality_report(spark, data_dir, data):
    expected = []
    for name in ("eez", "ebsa", "mpa", "seagrass", "seagrass_zones"):
        statuses, non_empty = [get_validity_status(row) for row in data[name]], [
            row for row in data[name] if row.stored.box
        ]
        coord_counts = [row.stored.n_coords for row in non_empty]
        n_duplicates = len(non_empty) - len({row.geometry for row in non_empty})
        n_wide = sum(row.stored.box[2] - row.stored.box[0] > 180 for row in non_empty)
        issue_counts = [
            statuses.count(status) for status in ("null", "empty", "invalid")
        ]
        expected.append(
            (
                name,
                len(statuses),
                *issue_counts,
                n_duplicates,
                n_wide,
                sum(coord_counts),
                max(coord_counts),
            )
        )
    assert_rows_equal(layers.layer_quality_report(spark, data_dir), expected)


def test_mpa_repair(spark, data_dir, data, plane, output):
    expected = [
        (
            row.fid,
            get_validity_status(row),
            *(
                (None, None)
                if row.geometry is None
                else (len(row.shape.polygons), row.shape.area)
            ),
        )
        for row in data["mpa"]
    ]
    assert_rows_equal(layers.mpa_repair(spark, data_dir, output), expected)
    saved = dict(
        collect_rows(spark.read.parquet(f"{output}/repaired").select("fid", "geometry"))
    )
    for row in data["mpa"]:
        assert (
            saved[row.fid] == row.geometry
            if row.stored.valid
            else plane.read(saved[row.fid]).valid
        )


def test_ebsa_dissolve(spark, data_dir, data, plane, output):
    dissolved = []
    for polygon in data.union(data["ebsa"]).polygons:
        source_fids = [
            site.fid
            for site in data["ebsa"]
            if polygon.meets(site.shape) and (polygon & site.shape).area
        ]
        dissolved.append(
            (
                min(source_fids),
                *polygon.box[:2],
                polygon.area,
                len(source_fids),
                polygon.box,
            )
        )
    expected = [
        (first_fid, polygon_no, n_sources, area, *bbox)
        for polygons in group_by(sorted(dissolved), lambda row: row[0]).values()
        for polygon_no, (first_fid, _, _, area, n_sources, bbox) in enumerate(polygons)
    ]
    assert_rows_equal(layers.ebsa_dissolve(spark, data_dir, output), expected)
    mask_df, totals_df = (
        spark.read.parquet(f"{output}/{name}") for name in ("mask", "mask_totals")
    )
    for area, wkb in collect_rows(
        mask_df.join(totals_df, ["first_fid", "polygon_no"]).select("area", "geometry")
    ):
        assert [polygon.area for polygon in plane.read(wkb).polygons] == [
            pytest.approx(area)
        ]


def test_ebsa_by_region(spark, data_dir, data, output):
    regions = group_by(
        [site for site in data["ebsa"] if None not in (site.workshop, site.geometry)],
        lambda site: site.workshop,
    )
    summary_df = layers.ebsa_by_region(spark, data_dir, output)
    saved_df = spark.read.parquet(f"{output}/regions")
    assert_rows_equal(
        summary_df,
        saved_df.select("workshop", F.col("part_no") + 1, geo.area_km2("geometry")),
    )
    areas_df = saved_df.select("workshop", geo.area("geometry"))
    assert_rows_equal(
        areas_df, [(name, data.union(sites).area) for name, sites in regions.items()]
    )


def test_mpa_overlap_pairs(spark, data_dir, data):
    expected = []
    for a, b in combinations([mpa for mpa in data["mpa"] if mpa.shape.area], 2):
        if a.shape.meets(b.shape):
            overlap_area = (a.shape & b.shape).area
            flags = a.iso3 is not None and a.iso3 == b.iso3, (a.no_take == "All") != (
                b.no_take == "All"
            )
            expected.append(
                (
                    a.fid,
                    b.fid,
                    overlap_area,
                    overlap_area / min(a.shape.area, b.shape.area),
                    *flags,
                )
            )
    assert_rows_equal(layers.mpa_overlap_pairs(spark, data_dir), expected)


def test_mpa_map_simplify(spark, data_dir, data, plane):
    shapes = {mpa.fid: mpa.shape for mpa in data["mpa"] if mpa.shape.area}
    valid_fids = {mpa.fid for mpa in data["mpa"] if mpa.stored.valid}
    rows = collect_rows(layers.mpa_map_simplify(spark, data_dir))
    assert sorted(row[0] for row in rows) == list(shapes)
    reference_n_coords = 0
    for fid, area_before, area_after, n_coords, wkb in rows:
        before, after = shapes[fid], plane.read(wkb)
        assert (area_before, area_after, n_coords) == pytest.approx(
            (before.area, after.area, after.n_coords)
        )
        assert after.valid and sorted(map(len, parse_rings(wkb))) == sorted(
            map(len, parse_rings(before.wkb))
        )
        if fid in valid_fids:
            assert_valid_simplification(before, after, 0.001)
        for points in (points for rings in parse_rings(before.wkb) for points in rings):
            line = plane.text(f"LINESTRING({','.join(f'{x} {y}' for x, y in points)})")
            reference_n_coords += max(
                5, plane.douglas_peucker.simplify(line.java, 0.001).getNumPoints()
            )
    assert sum(row[3] for row in rows) <= 1.2 * reference_n_coords


def test_oversized_zone_split(spark, data_dir, data, plane):
    shapes = {
        zone.zone_id: zone.shape for zone in data["seagrass_zones"] if zone.shape.area
    }
    by_zone = group_by(
        sorted(collect_rows(layers.oversized_zone_split(spark, data_dir))),
        lambda row: row[0],
    )
    assert list(by_zone) == list(shapes)
    for zone_id, rows in by_zone.items():
        zone, pieces = shapes[zone_id], [plane.read(row[-1]) for row in rows]
        assert (
            len(pieces) == 1
            if zone.n_coords <= 1000
            else len(pieces) <= zone.n_coords / 50
        )
        for index, (row, piece) in enumerate(zip(rows, pieces)):
            assert row[1:5] == pytest.approx(
                (index, zone.area, piece.area, piece.n_coords)
            )
            assert piece.valid and piece.area > 0 and piece.n_coords <= 1000
        assert sum(piece.area for piece in pieces) == pytest.approx(zone.area, rel=1e-9)
        assert (plane.union(pieces) & zone).area == pytest.approx(zone.area, rel=1e-9)


def read_geopackage_rows(plane, path):
    with closing(sqlite3.connect(path)) as connection:
        connection.row_factory = sqlite3.Row
        for table, column in connection.execute(
            "SELECT table_name, column_name FROM gpkg_geometry_columns"
        ).fetchall():
            for index, row in enumerate(
                map(dict, connection.execute(f'SELECT * FROM "{table}" ORDER BY fid'))
            ):
                blob, metrics = row[column], (None, None)
                if blob is not None:
                    shape = plane.read(
                        blob[8 + 8 * (0, 4, 6, 6, 8)[blob[3] % 16 // 2] :]
                    )
                    metrics = len(shape.polygons), shape.repaired.area
                yield table, row["fid"], index, row.get("iso3"), row.get(
                    "layer"
                ), *metrics


def test_geopackage_ingest(spark, data_dir, data, plane, tmp_path, output):
    expected, unreadable = [], []
    for index, file in enumerate(
        file for file in data["source_files"] if file.file_path.endswith(".gpkg")
    ):
        (local_path := tmp_path / f"{index}.gpkg").write_bytes(file.content)
        try:
            expected += [
                (file.file_path, *row)
                for row in read_geopackage_rows(plane, local_path)
            ]
        except sqlite3.DatabaseError:
            unreadable.append((file.file_path,))
    assert_rows_equal(layers.geopackage_ingest(spark, data_dir, output), expected)
    assert_rows_equal(
        spark.read.parquet(f"{output}/unreadable_files").select("file_path"), unreadable
    )


def read_shapefile_measures(shp):
    """Yield (exterior ring count, hole count, area) per record, scanning sequentially without the .shx index."""
    offset = 100
    while offset < len(shp):
        record = shp[
            offset + 8 : offset + 8 + 2 * int.from_bytes(shp[offset + 4 : offset + 8])
        ]
        offset += 8 + len(record)
        if record[0] == 0:
            yield None, None, None
            continue
        n_rings, n_points = struct.unpack_from("<ii", record, 36)
        starts = struct.unpack_from(f"<{n_rings}i", record, 44)
        points = list(struct.iter_unpack("<dd", record[44 + 4 * n_rings :]))
        rings = [
            points[start:end] for start, end in zip(starts, [*starts[1:], n_points])
        ]
        signed_areas = [
            sum(
                (x1 - x0) * (y1 + y0 - 2 * ring[0][1])
                for (x0, y0), (x1, y1) in zip(ring, ring[1:])
            )
            / 2
            for ring in rings
        ]
        yield sum(area > 0 for area in signed_areas), sum(
            area < 0 for area in signed_areas
        ), sum(signed_areas)


def read_dbase_records(dbf, encoding):
    n_records, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    for index in range(n_records):
        record = dbf[header_size + index * record_size :]
        fields = {}
        deleted, record = record[:1] == b"*", record[1:]
        for offset in range(32, header_size - 1, 32):
            raw_value = record[: dbf[offset + 16]]
            record = record[dbf[offset + 16] :]
            fields[dbf[offset : offset + 11].strip(b"\0").decode()] = (
                raw_value.decode(encoding).rstrip(" ") or None
            )
        yield (
            None
            if deleted
            else (fields["NAME"], fields["DEPTH_M"] and float(fields["DEPTH_M"]))
        )


def test_shapefile_ingest(spark, data_dir, data, output):
    files = {file.file_path: file.content for file in data["source_files"]}
    expected, incomplete = [], []
    for path, shp in (
        (path, content) for path, content in files.items() if path.endswith(".shp")
    ):
        shx, dbf, cpg = (
            files.get(path[:-3] + extension) for extension in ("shx", "dbf", "cpg")
        )
        if shx is None or dbf is None or len(shp) < 2 * int.from_bytes(shp[24:28]):
            incomplete.append((path,))
            continue
        records = zip(
            read_dbase_records(dbf, (cpg or b"latin-1").decode()),
            read_shapefile_measures(shp),
        )
        expected += [
            (path, record_no, *fields, *metrics)
            for record_no, (fields, metrics) in enumerate(records)
            if fields
        ]
    assert_rows_equal(layers.shapefile_ingest(spark, data_dir, output), expected)
    assert_rows_equal(
        spark.read.parquet(f"{output}/unreadable_files").select("file_path"), incomplete
    )


def test_shapefile_region_extract(spark, data_dir, data, plane, tmp_path):
    all_rows = layers.shapefile_ingest(spark, data_dir, str(tmp_path)).collect()
    features = spark.read.parquet(f"{tmp_path}/features").collect()
    shapes = {
        (row.file_path, row.record_no): plane.read(row.geometry).repaired
        for row in features
    }
    zones = [zone for zone in data["eez"] if zone.pol_type == "200NM" and zone.iso_ter1]
    codes = sorted({zone.iso_ter1 for zone in zones})[::2]
    region = data.union(zone for zone in zones if zone.iso_ter1 in codes)
    expected = [
        tuple(row)
        for row in all_rows
        if shapes[row.file_path, row.record_no].meets(region)
    ]
    assert 0 < len(expected) < len(all_rows)
    assert_rows_equal(
        layers.shapefile_region_extract(spark, data_dir, codes=codes), expected
    )


def test_shapefile_index_refresh(spark, data_dir, tmp_path, output):
    layers.shapefile_ingest(spark, data_dir, str(tmp_path))
    first_run, second_run = (
        sorted(layers.shapefile_index_refresh(spark, data_dir, output).collect())
        for _ in range(2)
    )
    assert all(row.reindexed for row in first_run)
    assert list(map(tuple, second_run)) == [
        (path, False, *rest) for path, _, *rest in first_run
    ]
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_files").select(
        "file_path"
    )
    assert_rows_equal(
        unreadable_df, [(row.file_path,) for row in first_run if row.problem]
    )
    index_by_path = {row.file_path: row for row in first_run}
    for feature in (
        spark.read.parquet(f"{tmp_path}/features").dropna(subset="geometry").collect()
    ):
        bounds, points = index_by_path[feature.file_path], [
            xy for rings in parse_rings(feature.geometry) for xy in rings[0]
        ]
        assert all(
            bounds.xmin <= x <= bounds.xmax and bounds.ymin <= y <= bounds.ymax
            for x, y in points
        )


def test_geopackage_export_round_trips(spark, data_dir, data):
    expected = []
    for row in data["mpa"]:
        listed_at = row.listed_at and row.listed_at.replace(
            microsecond=row.listed_at.microsecond // 1000 * 1000
        )
        points = [
            point
            for rings in parse_rings(row.stored.wkb)
            for ring in rings
            for point in ring
        ]
        counts = (
            (None, None)
            if row.geometry is None
            else (len(row.stored.polygons), len(points))
        )
        top_left = min((x for x, _ in points), default=None), max(
            (y for _, y in points), default=None
        )
        protection = "full" if row.no_take == "All" else "partial"
        expected.append(
            (
                row.fid,
                protection,
                row.name,
                row.desig,
                row.iso3,
                row.status_yr,
                listed_at,
                *counts,
                *top_left,
            )
        )
    assert_rows_equal(layers.geopackage_export(spark, data_dir), expected)


def test_shapefile_export_truncates_text_to_field_width(spark, data_dir, data):
    def truncate_text(text):
        text = text[:254]
        while len(text.encode()) > 254:
            text = text[:-1]
        return text.rstrip(" ") or None

    expected = []
    for site in data["ebsa"]:
        texts = [text or "" for text in (site.name, site.workshop, site.notes)]
        expected.append(
            (
                site.fid,
                *map(truncate_text, texts),
                any(len(text.encode()) > 254 for text in texts),
                site.shape.area or None,
            )
        )
    assert_rows_equal(layers.shapefile_export(spark, data_dir), expected)
