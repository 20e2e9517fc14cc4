"""Test the protection queries against reference overlays of the full, untiled geometries."""

import math
from datetime import UTC, datetime
from itertools import product
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.queries.test_registry import validate_document
from tests.support.borders import find_contacts
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.dataset import group_by
from tests.support.shapes import multipolygon, polygon, parse_rings
from tideline.functions import geometry as geo
from tideline.queries import layers, protection
from tideline.sinks.vector import read_exported_files
from tideline.sources.vector import read_geopackages


@pytest.fixture(scope="module")
def masks(data):
    no_take_mpas = [area for area in data["mpa"] if area.no_take == "All"]
    return SimpleNamespace(
        ebsa=data.union(data["ebsa"]),
        full=data.union(no_take_mpas),
        any=data.union(data["mpa"]),
    )


@pytest.fixture(scope="module")
def waters(data):
    included = [
        row
        for row in data["eez"]
        if row.pol_type == "200NM" and row.geoname not in data.listed("exclude")
    ]
    return group_by(
        included,
        lambda row: (
            data.listed("patch").get(row.geoname)
            if row.iso_ter1 is None
            else row.iso_ter1
        ),
    )


@pytest.fixture(scope="module")
def zones(data, waters, masks):
    clipped = {
        code: data.union(rows) & masks.ebsa
        for code, rows in waters.items()
        if code is not None
    }
    return {code: zone for code, zone in clipped.items() if zone.area}


@pytest.fixture(scope="module")
def matched(data, zones):
    return [
        area
        for area in data["mpa"]
        if area.iso3 in zones and area.shape.meets(zones[area.iso3])
    ]


@pytest.fixture(scope="module")
def regions(data):
    sites = [site for site in data["ebsa"] if site.shape.area]
    return {
        **group_by(
            sites, lambda site: "UNKNOWN" if site.workshop is None else site.workshop
        ),
        "TOTAL": sites,
    }


def class_of(area):
    return 2 if area.no_take == "All" else 1


def test_protected_fraction(spark, data_dir, data, plane, zones, matched):
    by_class = group_by(matched, class_of)
    class_masks = [data.union(mpas) for mpas in (by_class[2], by_class[1], matched)]
    expected = []
    for code, zone in {**zones, "TOTAL": plane.union(zones.values())}.items():
        covered_areas = [(zone & mask).area for mask in class_masks]
        expected.append((code, zone.area, *covered_areas, covered_areas[2] / zone.area))
    assert_rows_equal(protection.protected_fraction(spark, data_dir), expected)


def test_protection_overlay_publishes_and_exports(
    spark, data_dir, data, waters, zones, matched, output
):
    class_masks = {
        ("partial", "full")[key - 1]: data.union(mpas)
        for key, mpas in group_by(matched, class_of).items()
    }
    areas = [
        (code, level, (zone & mask).area)
        for (code, zone), (level, mask) in product(zones.items(), class_masks.items())
    ]
    expected = [row for row in areas if row[2]]
    assert_rows_equal(protection.protection_overlay(spark, data_dir, output), expected)
    expected_layers = {
        "fully_protected_zones": [
            (code, area) for code, level, area in expected if level == "full"
        ],
        "partly_protected_zones": [
            (code, area) for code, level, area in expected if level == "partial"
        ],
        "territory_zones": [(code, zone.area) for code, zone in zones.items()],
    }
    for name, rows in expected_layers.items():
        assert_rows_equal(
            spark.table(name).select("iso_ter1", geo.area("geometry")), rows
        )
        exported_df = read_geopackages(
            read_exported_files(spark, f"{output}/{name}_geopackage")
        )
        assert_rows_equal(
            exported_df.select(F.col("attributes")["iso_ter1"], geo.area("geometry")),
            rows,
        )
    assert_rows_equal(
        spark.read.parquet(f"{output}/uncoded_zones"),
        [(row.fid, row.geoname) for row in waters.get(None, [])],
    )


def test_mpa_zone_match(spark, data_dir, data, zones):
    expected = []
    for mpa in data["mpa"]:
        matched_codes = {code for code, zone in zones.items() if mpa.shape.meets(zone)}
        expected.append(
            (
                mpa.fid,
                mpa.iso3,
                class_of(mpa),
                mpa.iso3 in zones,
                mpa.iso3 in matched_codes,
                len(matched_codes - {mpa.iso3}),
            )
        )
    assert_rows_equal(protection.mpa_zone_match(spark, data_dir), expected)


def test_protection_class_masks(spark, data_dir, data, matched):
    groups = group_by(matched, lambda mpa: (mpa.iso3, class_of(mpa)))
    groups |= group_by(matched, lambda mpa: ("TOTAL", class_of(mpa)))
    expected = [
        (*key, len(mpas), data.union(mpas).area) for key, mpas in groups.items()
    ]
    assert_rows_equal(protection.protection_class_masks(spark, data_dir), expected)


def test_incremental_update_matches_full_run_and_is_idempotent(
    spark, data_dir, data, zones, matched, output
):
    by_age = group_by(
        matched,
        lambda mpa: mpa.listed_at is None
        or mpa.listed_at < datetime(2023, 1, 1, tzinfo=UTC),
    )
    before = data.union(by_age[True])
    after = data.union(matched)
    expected = [
        (
            code,
            (zone & before).area,
            (zone & after).area,
            sum(mpa.iso3 == code for mpa in by_age[False]),
        )
        for code, zone in zones.items()
    ]
    for _ in range(2):
        assert_rows_equal(
            protection.protection_incremental_update(spark, data_dir, output), expected
        )


def test_territory_dissolve(spark, data_dir, data, waters):
    def first_non_null(rows, name):
        return next(
            (getattr(row, name) for row in rows if getattr(row, name) is not None), None
        )

    expected = [
        (
            code,
            len(rows),
            sum(row.iso_ter1 is None for row in rows),
            *[
                first_non_null(rows, name)
                for name in ("geoname", "territory1", "sovereign1", "iso_ter2")
            ],
            data.union(rows).area,
        )
        for code, rows in waters.items()
        if code is not None
    ]
    assert_rows_equal(protection.territory_dissolve(spark, data_dir), expected)


def test_eez_ebsa_clip(spark, data_dir, data):
    expected = []
    for zone in data["eez"]:
        if matched_sites := [
            site for site in data["ebsa"] if zone.shape.meets(site.shape)
        ]:
            area = (zone.shape & data.union(matched_sites)).area
            expected.append(
                (
                    zone.fid,
                    zone.geoname,
                    zone.pol_type,
                    zone.iso_ter1,
                    len(matched_sites),
                    area,
                    area == 0,
                )
            )
    assert_rows_equal(protection.eez_ebsa_clip(spark, data_dir), expected)


def test_exclusion_list_audit(spark, data_dir, data, masks):
    zones_by_name = group_by(
        [row for row in data["eez"] if row.pol_type == "200NM"], lambda row: row.geoname
    )
    expected = []
    for name in (zones_by_name.keys() | data.listed("exclude").keys()) - {None}:
        shape = data.union(zones_by_name[name])
        area = (shape & masks.ebsa).area
        verdict = (
            "loses_area"
            if area
            else "justified" if shape.meets(masks.ebsa) else "needless"
        )
        if name in data.listed("exclude"):
            expected.append((name, area, verdict))
        elif verdict == "justified":
            expected.append((name, area, "unlisted"))
    assert_rows_equal(protection.exclusion_list_audit(spark, data_dir), expected)


def test_ebsa_site_protection(spark, data_dir, data, masks):
    eez_mask = data.union(row for row in data["eez"] if row.pol_type == "200NM")
    expected = []
    for site in data["ebsa"]:
        if (shape := site.shape).area:
            eez_area, no_take_area, protected_area = (
                (shape & mask).area for mask in (eez_mask, masks.full, masks.any)
            )
            n_mpa = sum(
                shape.meets(mpa.shape) and (shape & mpa.shape).area > 0
                for mpa in data["mpa"]
            )
            areas = (
                shape.area,
                eez_area,
                (shape - eez_mask).area,
                no_take_area,
                protected_area,
            )
            expected.append(
                (site.fid, site.name, *areas, protected_area / shape.area, n_mpa)
            )
    assert_rows_equal(protection.ebsa_site_protection(spark, data_dir), expected)


def area_km2(shape):
    """Return the spherical area in km² by numerically integrating longitude * cos(latitude) along each ring."""
    nodes, weights = np.polynomial.legendre.leggauss(6)
    total = 0.0
    for rings in parse_rings(shape.wkb):
        for ring_index, points in enumerate(rings):
            x, y = np.radians(points).T
            samples = [
                axis[:-1, None] + np.diff(axis)[:, None] * (nodes + 1) / 2
                for axis in (x - x[0], y)
            ]
            total += (-1 if ring_index else 1) * abs(
                (samples[0] * np.cos(samples[1])) @ weights @ np.diff(y) / 2
            )
    return float(total * 6371.0088**2)


def test_protected_km2_by_region(spark, data_dir, data, regions, masks):
    expected = []
    for region, sites in regions.items():
        shape = data.union(sites)
        areas = [
            area_km2(part) for part in (shape, shape & masks.full, shape & masks.any)
        ]
        expected.append((region, *areas, areas[2] / areas[0]))
    assert_rows_equal(protection.protected_km2_by_region(spark, data_dir), expected)


def test_protected_fraction_estimate_is_within_tolerance_and_deterministic(
    spark, data_dir, data, regions, masks
):
    expected = []
    for region, sites in regions.items():
        shape = data.union(sites)
        expected.append(
            (
                region,
                len(sites),
                *[(shape & mask).area / shape.area for mask in (masks.any, masks.full)],
            )
        )
    estimates = collect_rows(protection.protected_fraction_estimate(spark, data_dir))
    assert_rows_equal(estimates, expected, tolerance=0.01)
    assert sorted(
        collect_rows(protection.protected_fraction_estimate(spark, data_dir))
    ) == sorted(estimates)


def test_unprotected_gap_layer(spark, data_dir, data, masks):
    coded_zones = [
        row
        for row in data["eez"]
        if row.pol_type == "200NM" and row.iso_ter1 is not None
    ]
    expected = []
    for site in data["ebsa"]:
        for code, rows in group_by(
            [row for row in coded_zones if row.shape.meets(site.shape)],
            lambda row: row.iso_ter1,
        ).items():
            overlap = data.union(rows) & site.shape
            if gap_area := (overlap - masks.any).area:
                expected.append(
                    (code, site.fid, overlap.area, gap_area, gap_area / overlap.area)
                )
    assert_rows_equal(protection.unprotected_gap_layer(spark, data_dir), expected)
    published_df = spark.table("unprotected_gaps").select(
        "iso_ter1", "ebsa_fid", geo.area("geometry")
    )
    assert_rows_equal(
        published_df, [(code, fid, gap_area) for code, fid, _, gap_area, _ in expected]
    )


def test_protection_growth_by_year(spark, data_dir, data, masks):
    expected = []
    for code, mpas in group_by(
        [mpa for mpa in data["mpa"] if mpa.iso3 is not None], lambda mpa: mpa.iso3
    ).items():
        cumulative = []
        for year, added in sorted(
            group_by(mpas, lambda mpa: max(mpa.status_yr or 0, 0)).items()
        ):
            cumulative += added
            expected.append(
                (
                    code,
                    year,
                    len(added),
                    len(cumulative),
                    (data.union(cumulative) & masks.ebsa).area,
                )
            )
    assert_rows_equal(protection.protection_growth_by_year(spark, data_dir), expected)


def test_protection_map_cells(spark, data_dir, plane, masks):
    cells = set()
    for polygon in masks.ebsa.polygons:
        west, south, east, north = (math.floor(4 * bound) for bound in polygon.box)
        cells.update(product(range(west, east + 1), range(south, north + 1)))
    expected = []
    for x, y in cells:
        if (
            shape := masks.ebsa
            & plane.rectangle(x / 4, y / 4, (x + 1) / 4, (y + 1) / 4)
        ).area:
            protected_area = (shape & masks.any).area
            expected.append(
                (
                    x,
                    y,
                    shape.area,
                    (shape & masks.full).area,
                    protected_area,
                    protected_area / shape.area,
                )
            )
    assert_rows_equal(protection.protection_map_cells(spark, data_dir), expected)


def test_seagrass_protection_by_country(spark, data_dir, data, masks):
    expected = []
    for code in data.listed("panel"):
        beds = data.union(bed for bed in data["seagrass"] if bed.iso3 == code)
        covered_areas = [
            (beds & mask).area for mask in (masks.full, masks.any, masks.ebsa)
        ]
        expected.append(
            (
                code,
                beds.area,
                *covered_areas,
                covered_areas[1] / beds.area if beds.area else None,
            )
        )
    assert_rows_equal(
        protection.seagrass_protection_by_country(spark, data_dir), expected
    )


def test_nearest_no_take_area(spark, data_dir, data):
    reserves = [mpa for mpa in data["mpa"] if mpa.no_take == "All" and mpa.shape.area]
    expected = []
    for zone in (zone for zone in data["seagrass_zones"] if zone.shape.area):
        radius = (
            zone.shape.distance(
                min(reserves, key=lambda mpa: zone.shape.box_gap(mpa.shape)).shape
            )
            + 1e-6
        )
        candidates = [
            (zone.shape.distance(mpa.shape), mpa)
            for mpa in reserves
            if zone.shape.box_gap(mpa.shape) <= radius
        ]
        distance, nearest = min(candidates, key=lambda pair: round(pair[0], 9))
        expected.append((zone.zone_id, nearest.fid, nearest.iso3, distance))
    assert_rows_equal(protection.nearest_no_take_area(spark, data_dir), expected)


def test_eez_ebsa_shared_borders(spark, data_dir, data, plane, masks, output):
    expected = []
    for zone in (row for row in data["eez"] if row.pol_type == "200NM"):
        site_wkbs = [
            site.shape.wkb for site in data["ebsa"] if site.shape.meets(zone.shape)
        ]
        border, points = (
            find_contacts(zone.shape.wkb, site_wkbs) if site_wkbs else ([], [])
        )
        if len(
            coords := np.array(
                [*points, *(end for segment in border for end in segment)], float
            )
        ):
            metrics = (
                float(sum(math.dist(*segment) for segment in border)),
                len(points),
                *coords.min(0),
                *coords.max(0),
            )
            expected.append(
                (
                    zone.fid,
                    zone.geoname,
                    zone.iso_ter1,
                    *metrics,
                    not (zone.shape & masks.ebsa).area,
                )
            )
    assert expected
    assert_rows_equal(
        protection.eez_ebsa_shared_borders(spark, data_dir, output), expected
    )
    saved = spark.read.parquet(f"{output}/shared_borders").collect()
    assert sum(
        plane.read(row.geometry).java.getLength() for row in saved
    ) == pytest.approx(sum(r[3] for r in expected))


def test_eez_ebsa_clip_export(spark, data_dir, data, masks, output):
    expected = []
    for zone in (row for row in data["eez"] if row.pol_type == "200NM"):
        site_wkbs = [
            site.shape.wkb for site in data["ebsa"] if site.shape.meets(zone.shape)
        ]
        border, points = (
            find_contacts(zone.shape.wkb, site_wkbs) if site_wkbs else ([], [])
        )
        metrics = (
            len(points),
            float(sum(math.dist(*segment) for segment in border)),
            float((zone.shape & masks.ebsa).area),
        )
        expected += (
            [(zone.fid, zone.geoname, zone.iso_ter1, *metrics)] if any(metrics) else []
        )
    assert_rows_equal(layers.eez_ebsa_clip_export(spark, data_dir, output), expected)


def test_significant_area_change(spark, data_dir, data, plane, waters, masks, output):
    def build_snapshot(cutoff_year):
        attempts = sorted(
            data["web_responses"], key=lambda row: (row.fetched_at, row.response_id)
        )
        latest = {
            row.url: row
            for row in attempts
            if row.status in (200, 404, 410) and row.fetched_at.year < cutoff_year
        }
        responses = [
            row
            for url, row in latest.items()
            if row.status == 200 and url.endswith("geojson")
        ]
        validated = [validate_document(row.body or b"") for row in responses]
        shapes = [
            feature["geometry"]
            for _, features in validated
            for feature in features
            if feature.get("geometry")
        ]
        coords = [
            [shape["coordinates"]] for shape in shapes if shape["type"] == "Polygon"
        ]
        coords += [
            shape["coordinates"] for shape in shapes if shape["type"] == "MultiPolygon"
        ]
        coords_2d = [
            [[[point[:2] for point in ring[:-1]] for ring in part] for part in parts]
            for parts in coords
        ]
        mask = plane.union(
            plane.read(multipolygon(*[polygon(*part) for part in parts])).repaired
            for parts in coords_2d
        )
        return mask, sum(verdict != "ok" for verdict, _ in validated)

    (old_mask, _), (new_mask, n_unreadable) = build_snapshot(2024), build_snapshot(9999)
    expected = []
    for code, rows in waters.items():
        old, new = data.union(rows) & old_mask, data.union(rows) & new_mask
        if code is not None and (old.area or new.area):
            expected.append(
                (
                    code,
                    *[
                        shape.area
                        for shape in (
                            old,
                            new,
                            new - old,
                            old - new,
                            new - old - masks.any,
                        )
                    ],
                )
            )
    assert_rows_equal(
        protection.significant_area_change(spark, data_dir, output), expected
    )
    assert (
        spark.read.parquet(f"{output}/inputs/new/unreadable_files").count()
        == n_unreadable
    )
    for name, column_index in (("gained", 3), ("lost", 4)):
        published_df = spark.table(f"{name}_significant_areas").select(
            "iso_ter1", geo.area("geometry")
        )
        assert_rows_equal(
            published_df,
            [(row[0], row[column_index]) for row in expected if row[column_index]],
        )
