"""Test the seagrass queries against row-by-row reference implementations."""

import math
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.dataset import group_by, mean
from tests.support.graphs import connected_component_labels
from tests.support.thinning import assert_valid_simplification
from tideline.functions import geometry as geo
from tideline.queries import seagrass
from tideline.sinks.vector import read_exported_files
from tideline.sources.files import typed_attributes
from tideline.sources.vector import read_shapefiles


@pytest.fixture(scope="module")
def polygons(data):
    """Return every stored polygon with the first hand-drawn zone in its country that contains its centre."""
    zones_by_country = group_by(
        [zone for zone in data["seagrass_zones"] if zone.iso3 is not None],
        lambda zone: zone.iso3,
    )
    return [
        SimpleNamespace(
            bed=bed,
            stored=polygon,
            shape=polygon.repaired,
            zone_id=next(
                (
                    zone.zone_id
                    for zone in zones_by_country[bed.iso3]
                    if zone.shape.holds(*polygon.centre)
                ),
                None,
            ),
        )
        for bed in data["seagrass"]
        for polygon in bed.stored.polygons
    ]


def deduplicate_beds(data, iso3):
    """Return a country's first bed for each reported area, ordered by descending duplicate count."""
    beds = [
        bed
        for bed in data["seagrass"]
        if bed.iso3 == iso3
        and bed.gis_area_k is not None
        and not math.isnan(bed.gis_area_k)
    ]
    return [
        group[0]
        for group in sorted(
            group_by(beds, lambda bed: bed.gis_area_k).values(), key=len, reverse=True
        )
    ]


def read_exported_shapefiles(spark, output):
    return read_shapefiles(read_exported_files(spark, f"{output}/shapefiles"))


def test_bed_territory_check(spark, data_dir, data):
    eez_zones = [
        zone
        for zone in data["eez"]
        if zone.pol_type == "200NM" and zone.iso_ter1 is not None
    ]
    expected = []
    for bed in (bed for bed in data["seagrass"] if bed.shape.area):
        overlaps = [
            ((bed.shape & zone.shape).area / bed.shape.area, zone)
            for zone in eez_zones
            if not bed.shape.box_gap(zone.shape)
        ]
        fraction, zone = max(
            (pair for pair in overlaps if pair[0]),
            key=lambda pair: round(pair[0], 6),
            default=(None, None),
        )
        verdict = (
            "outside"
            if zone is None
            else "agrees" if zone.iso_ter1 == bed.iso3 else "differs"
        )
        expected.append(
            (
                bed.fid,
                bed.iso3,
                zone and zone.fid,
                zone and zone.iso_ter1,
                fraction,
                verdict,
            )
        )
    assert_rows_equal(seagrass.bed_territory_check(spark, data_dir), expected)


def test_seagrass_polygons(spark, data_dir, data):
    expected = [
        (bed.fid, polygon_no, bed.iso3, polygon.n_outer_coords, polygon.wkb)
        for bed in data["seagrass"]
        for polygon_no, polygon in enumerate(bed.stored.polygons)
    ]
    assert_rows_equal(seagrass.seagrass_polygons(spark, data_dir), expected)


def test_beds_in_significant_areas(spark, data_dir, data):
    expected = [
        (bed.fid,)
        for bed in data["seagrass"]
        if any(bed.shape.meets(site.shape) for site in data["ebsa"])
    ]
    assert_rows_equal(
        seagrass.beds_in_significant_areas(spark, data_dir).select("fid"), expected
    )


def test_beds_in_national_reserves(spark, data_dir, data):
    reserves = group_by(
        [mpa for mpa in data["mpa"] if mpa.iso3 is not None], lambda mpa: mpa.iso3
    )
    expected = [
        (bed.fid,)
        for bed in data["seagrass"]
        if any(bed.shape.meets(mpa.shape) for mpa in reserves[bed.iso3])
    ]
    assert_rows_equal(
        seagrass.beds_in_national_reserves(spark, data_dir).select("fid"), expected
    )


def test_seagrass_country_export(spark, data_dir, data, output):
    expected = []
    for code in data.listed("panel"):
        parts = [
            (bed.fid, *part)
            for bed in deduplicate_beds(data, code)
            for part in enumerate(bed.stored.polygons)
        ]
        expected += [
            (
                code,
                fid,
                polygon_no,
                row_no,
                polygon.n_outer_coords,
                polygon.repaired.area,
            )
            for row_no, (fid, polygon_no, polygon) in enumerate(parts)
        ]
    assert_rows_equal(
        seagrass.seagrass_country_export(spark, data_dir, output), expected
    )
    partition_value = F.regexp_extract("file_path", r"iso3=(\w+)/", 1)
    exported_df = read_exported_shapefiles(spark, output).select(
        partition_value,
        F.map_values("attributes"),
        "record_no",
        geo.count_outer_coords("geometry"),
    )
    assert_rows_equal(
        exported_df,
        [
            (code, [code], row_no, n_coords)
            for code, _, _, row_no, n_coords, _ in expected
        ],
    )
    missing_countries = [
        (code,) for code in data.listed("panel").keys() - {row[0] for row in expected}
    ]
    assert_rows_equal(
        spark.read.parquet(f"{output}/countries_without_polygons"), missing_countries
    )


def test_seagrass_zone_layer(spark, data_dir, data, plane, polygons, output):
    zones = [
        (zone.source_file, zone.iso3, zone.stored) for zone in data["seagrass_zones"]
    ]
    zones += [
        (f"raw:{part.bed.iso3}", part.bed.iso3, part.stored)
        for part in polygons
        if part.bed.iso3 in data.listed("as_is")
    ]
    zones_by_source = group_by(zones, lambda zone: zone[0])
    rows = collect_rows(seagrass.seagrass_zone_layer(spark, data_dir, output))
    assert len({row[:2] for row in rows}) == len(rows) == len(zones)
    for source, index, iso3, coords_before, simplified, coords_after, wkb in rows:
        (_, code, before), after = zones_by_source[source][index], plane.read(wkb)
        assert (iso3, coords_before, simplified) == (
            code,
            before.n_outer_coords,
            before.n_outer_coords > 1000,
        )
        assert coords_after == after.n_outer_coords <= 1000
        if simplified:
            assert_valid_simplification(before, after, 1)
        else:
            assert after.wkb == before.wkb
    exported_df = read_exported_shapefiles(spark, output).select(
        *typed_attributes({"source": "string", "zone_index": "long", "iso3": "string"})
    )
    assert_rows_equal(
        exported_df,
        [(source, index, iso3 and iso3.rstrip()) for source, index, iso3, *_ in rows],
    )
    assert not {"layer", "path"} & set(spark.table("seagrass_zone_layer").columns)


def test_large_country_zone_export(spark, data_dir, data, plane, output):
    zones = group_by(
        [zone for zone in data["seagrass_zones"] if zone.iso3 in data.listed("large")],
        lambda zone: zone.iso3,
    )
    rows = collect_rows(seagrass.large_country_zone_export(spark, data_dir, output))
    assert len({row[:2] for row in rows}) == len(rows) == sum(map(len, zones.values()))
    for iso3, index, zone_id, coords_before, coords_after, wkb in rows:
        zone, after = zones[iso3][index], plane.read(wkb)
        assert (zone_id, coords_before, wkb is None) == (
            zone.zone_id,
            zone.stored.n_outer_coords,
            zone.geometry is None,
        )
        assert coords_after == after.n_outer_coords <= coords_before
        assert_valid_simplification(zone.stored, after, 1)
        if (
            len(after.polygons) == 1
            and after.n_coords == coords_after
            and zone.stored.valid
        ):
            assert (
                coords_after <= 5
                or math.dist(zone.stored.box[:2], zone.stored.box[2:]) >= 1
            )
    exported_df = read_exported_shapefiles(spark, output).select(
        *typed_attributes({"iso3": "string", "zone_index": "long"})
    )
    assert_rows_equal(exported_df, [row[:2] for row in rows])


def test_habitat_zones_from_beds(spark, data_dir, data, polygons, output):
    expected = []
    for code in data.listed("panel"):
        if code in data.listed("as_is"):
            zones = [[part] for part in polygons if part.bed.iso3 == code]
        else:
            deduplicated_fids = {bed.fid for bed in deduplicate_beds(data, code)}
            parts = [part for part in polygons if part.bed.fid in deduplicated_fids]
            cells = group_by(
                parts,
                lambda part: tuple(
                    math.floor(4 * coord) for coord in part.stored.centre
                ),
            )
            zones = [cells[cell] for cell in sorted(cells)]
        expected += [
            (code, index, len(parts), data.union(parts).area)
            for index, parts in enumerate(zones)
        ]
    assert_rows_equal(
        seagrass.habitat_zones_from_beds(spark, data_dir, output), expected
    )
    missing_countries = [
        (code,) for code in data.listed("panel").keys() - {row[0] for row in expected}
    ]
    assert_rows_equal(
        spark.read.parquet(f"{output}/countries_without_zones"), missing_countries
    )


def test_beds_dissolved_by_zone(spark, data_dir, data, polygons, output):
    polygons_by_zone = group_by(polygons, lambda part: part.zone_id)
    expected = [
        (
            zone.zone_id,
            zone.iso3,
            len(parts),
            len({part.bed.fid for part in parts}),
            data.union(parts).area,
        )
        for zone in data["seagrass_zones"]
        for parts in [polygons_by_zone[zone.zone_id]]
    ]
    assert_rows_equal(
        seagrass.beds_dissolved_by_zone(spark, data_dir, output), expected
    )
    assert spark.read.parquet(f"{output}/unassigned_polygons").count() == len(
        polygons_by_zone[None]
    )


def test_seagrass_region_clusters(spark, data_dir, data):
    expected = []
    eligible_beds = [
        bed for bed in data["seagrass"] if bed.iso3 is not None and bed.shape.area
    ]
    for code, beds in group_by(eligible_beds, lambda bed: bed.iso3).items():
        candidate_pairs = [
            (a, b) for a, b in combinations(beds, 2) if a.shape.box_gap(b.shape) <= 0.01
        ]
        labels = connected_component_labels(
            [bed.fid for bed in beds],
            [
                (a.fid, b.fid)
                for a, b in candidate_pairs
                if a.shape.distance(b.shape) <= 0.01
            ],
        )
        sizes = Counter(labels.values())
        expected += [
            (fid, code, label, sizes[label], sorted(sizes).index(label))
            for fid, label in labels.items()
        ]
    assert_rows_equal(seagrass.seagrass_region_clusters(spark, data_dir), expected)


def b_cubed(predicted, reference):
    pair_counts = Counter(zip(predicted, reference))
    predicted_counts = Counter(predicted)
    reference_counts = Counter(reference)
    precision = mean(
        pair_counts[pair] / predicted_counts[pair[0]]
        for pair in zip(predicted, reference)
    )
    recall = mean(
        pair_counts[pair] / reference_counts[pair[1]]
        for pair in zip(predicted, reference)
    )
    return 2 * precision * recall / (precision + recall)


def test_analyst_style_regions_agree_with_held_out_zones(
    spark, data_dir, plane, polygons
):
    proposals = group_by(
        seagrass.analyst_style_regions(spark, data_dir).collect(), lambda row: row.iso3
    )
    polygons_by_country = group_by(
        [part for part in polygons if part.bed.iso3 is not None],
        lambda part: part.bed.iso3,
    )
    assert proposals.keys() == polygons_by_country.keys()
    all_label_pairs = []
    for code, parts in polygons_by_country.items():
        zones = sorted(proposals[code], key=lambda row: row.zone_index)
        cells = [
            tuple(math.floor(coord / zones[0].reach) for coord in part.stored.centre)
            for part in parts
        ]
        labels = connected_component_labels(
            cells,
            [(a, b) for a, b in combinations(set(cells), 2) if math.dist(a, b) < 1.5],
        )
        regions = group_by(zip(cells, parts), lambda pair: labels[pair[0]]).values()
        assert [(zone.zone_index, zone.n_polygons) for zone in zones] == list(
            enumerate(map(len, regions))
        )
        for zone, members in zip(zones, regions):
            outline = plane.read(zone.geometry)
            assert outline.valid and all(
                outline.java.covers(part.shape.java)
                for _, part in members
                if part.shape.area
            )
        label_pairs = [
            ((code, labels[cell]), part.zone_id)
            for cell, part in zip(cells, parts)
            if part.zone_id is not None
        ]
        assert zones[0].agreement == (
            pytest.approx(b_cubed(*zip(*label_pairs))) if label_pairs else None
        )
        all_label_pairs += label_pairs
    assert b_cubed(*zip(*all_label_pairs)) > 0.75
