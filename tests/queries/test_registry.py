"""Test the registry queries against reference implementations built on Python's csv, html and json modules."""

import csv
import io
import json
from html.parser import HTMLParser

import pytest

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.dataset import group_by
from tests.support.shapes import multipolygon, polygon
from tideline.queries import registry
from tideline.sinks.vector import read_exported_files
from tideline.sources.vector import read_shapefiles

POLYGON_TYPES = ("Polygon", "MultiPolygon")


@pytest.fixture(scope="module")
def attempts(data):
    deduplicated = {row.response_id: row for row in data["web_responses"]}.values()
    return group_by(
        sorted(deduplicated, key=lambda row: (row.fetched_at, row.response_id)),
        lambda row: row.url,
    )


@pytest.fixture(scope="module")
def bodies(attempts):
    return {
        url: row.body or b""
        for url, rows in attempts.items()
        for row in rows
        if row.status == 200
    }


@pytest.fixture(scope="module")
def listed(data):
    manifests = [
        file
        for file in data["source_files"]
        if file.file_path.startswith("/manifests/records/")
    ]
    rows = [
        row
        for file in manifests
        for row in csv.DictReader(
            io.StringIO(file.content.decode("latin-1"), newline="")
        )
    ]
    return [
        (url, row["Title"] or None)
        for row in rows
        if (url := (row["CHM Url"] or "").strip(" "))
    ]


def extract_geojson_links(html):
    hrefs = []

    class LinkParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            hrefs.append(tag == "a" and dict(reversed(attributes)).get("href") or "")

    LinkParser().feed(html.decode())
    return [registry.HOST + href for href in hrefs if href.endswith("geojson")]


def validate_document(body):
    """Parse a GeoJSON response body and return its validation verdict and features."""
    if body is None:
        return "not_fetched", []
    try:
        document = json.loads(body)
    except ValueError:
        return "bad_json", []
    match document:
        case {"type": "Feature"}:
            return "ok", [document]
        case {"type": "FeatureCollection", "features": list(features)}:
            return "ok", features
    return "not_geojson", []


def positions(nested):
    if nested and not isinstance(nested[0], list):
        return [nested[:2]]
    return [point for part in nested for point in positions(part)]


def merge_properties(feature):
    merged = {}
    for key, value in (feature.get("properties") or {}).items():
        if merged.get(name := key.lower().replace(" ", "_")) is None:
            merged[name] = value
    return merged


def test_record_manifest_rows(spark, data_dir, listed):
    assert [
        row[2:]
        for row in sorted(collect_rows(registry.record_manifest_rows(spark, data_dir)))
    ] == listed


def test_geojson_features(spark, data_dir, plane, bodies):
    features = {
        (url, feature_no): feature
        for url, body in bodies.items()
        if url.endswith("geojson")
        for feature_no, feature in enumerate(validate_document(body)[1])
    }
    rows = collect_rows(registry.geojson_features(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(features)
    for url, feature_no, geometry_type, wkb, properties in rows:
        shape = features[url, feature_no].get("geometry") or {
            "type": None,
            "coordinates": [],
        }
        assert (geometry_type, plane.read(wkb).n_coords) == (
            shape["type"],
            len(positions(shape["coordinates"])),
        )
        non_null_keys = {
            name
            for name, value in merge_properties(features[url, feature_no]).items()
            if value is not None
        }
        assert json.loads(properties or "{}").keys() == non_null_keys


def test_record_page_fetch(spark, data_dir, listed, attempts, bodies):
    expected = []
    for url, rows in group_by(listed, lambda row: row[0]).items():
        responses = attempts.get(url, [])
        outcome = (
            responses[-1].status if responses else None,
            url in bodies,
            len(bodies[url]) if url in bodies else None,
        )
        expected.append((url, rows[0][1], len(rows), len(responses), *outcome))
    assert_rows_equal(registry.record_page_fetch(spark, data_dir), expected)


def test_geojson_link_extract(spark, data_dir, bodies):
    expected = [
        (page_url, link_no, url, url.rpartition("/")[2])
        for page_url, body in bodies.items()
        if page_url.startswith(f"{registry.HOST}/record")
        for link_no, url in enumerate(extract_geojson_links(body))
    ]
    assert_rows_equal(registry.geojson_link_extract(spark, data_dir), expected)


def test_geojson_document_validation(spark, data_dir, attempts, bodies, output):
    expected, rejected = [], []
    for url in (url for url in attempts if url.endswith("geojson")):
        verdict, features = validate_document(bodies.get(url))
        shapes = [
            feature["geometry"]
            for feature in features
            if feature.get("geometry") is not None
        ]
        axes = list(
            zip(
                *[
                    map(float, point)
                    for shape in shapes
                    for point in positions(shape["coordinates"])
                ]
            )
        )
        counts = (
            len(features),
            sum(shape["type"] in POLYGON_TYPES for shape in shapes),
            len(features) - len(shapes),
        )
        bounds = [*map(min, axes), *map(max, axes)] or [None] * 4
        expected.append(
            (url, verdict, *(counts if verdict == "ok" else [None] * 3), *bounds)
        )
        rejected += [] if verdict == "ok" else [(url, bodies.get(url), verdict)]
    assert_rows_equal(
        registry.geojson_document_validation(spark, data_dir, output), expected
    )
    assert_rows_equal(spark.read.parquet(f"{output}/quarantine"), rejected)


def test_geojson_property_union(spark, data_dir, bodies, output):
    features = {
        (url, feature_no): feature
        for url, body in bodies.items()
        if url.endswith("geojson")
        for feature_no, feature in enumerate(validate_document(body)[1])
    }
    keys = sorted(
        {
            key
            for feature in features.values()
            for key in feature.get("properties") or {}
        }
    )
    merged = {
        feature_key: merge_properties(feature)
        for feature_key, feature in features.items()
    }
    expected = []
    for name, raw_keys in group_by(
        keys, lambda key: key.lower().replace(" ", "_")
    ).items():
        values = [row[name] for row in merged.values() if row.get(name) is not None]
        dtypes = {
            {int: "double", float: "double", bool: "boolean"}.get(type(value), "string")
            for value in values
        }
        dtype = dtypes.pop() if len(dtypes) == 1 else "string"
        expected.append(
            (name, "|".join(raw_keys), len(values), len(features) - len(values), dtype)
        )
    assert_rows_equal(
        registry.geojson_property_union(spark, data_dir, output), expected
    )
    features_df = spark.read.parquet(f"{output}/features")
    assert {(row[0], row[-1]) for row in expected} <= set(features_df.dtypes)
    for row in features_df.collect():
        for name, *_ in expected:
            value = merged[row.url, row.feature_no].get(name)
            assert row[name] == value or json.loads(row[name]) == value


def test_area_catalog_ingest(spark, data_dir, plane, listed, bodies, output):
    documents = {}
    failures = {
        (page_url, "not_fetched") for page_url, _ in listed if page_url not in bodies
    }
    for url in (
        url
        for page_url, _ in listed
        for url in extract_geojson_links(bodies.get(page_url, b""))
    ):
        verdict, features = validate_document(bodies.get(url))
        if verdict in ("ok", "not_geojson"):
            documents[url.rpartition("/")[2]] = url, verdict, features
        else:
            failures.add((url, verdict))
    failures |= {
        (url, verdict) for url, verdict, _ in documents.values() if verdict != "ok"
    }
    expected = []
    for file_name, (url, _, features) in documents.items():
        for feature_no, feature in enumerate(features):
            shape = feature.get("geometry") or {"type": None}
            parts = {
                "Polygon": [shape.get("coordinates")],
                "MultiPolygon": shape.get("coordinates"),
            }.get(shape["type"], [])
            area = plane.read(
                multipolygon(*[polygon(*map(positions, rings)) for rings in parts])
            ).repaired.area
            expected.append(
                (
                    file_name,
                    feature_no,
                    url,
                    merge_properties(feature).get("name"),
                    shape["type"],
                    area,
                )
            )
    assert_rows_equal(registry.area_catalog_ingest(spark, data_dir, output), expected)
    assert_rows_equal(
        spark.table("significant_areas").select(
            "file_name", "feature_no", "url", "name"
        ),
        [row[:4] for row in expected],
    )
    assert_rows_equal(spark.read.parquet(f"{output}/failures"), failures)
    assert_rows_equal(
        spark.read.parquet(f"{output}/documents"),
        [(name, url, bodies[url]) for name, (url, *_) in documents.items()],
    )
    exported_df = read_shapefiles(
        read_exported_files(spark, f"{output}/shapefiles")
    ).filter("problem IS NULL")
    assert exported_df.count() == sum(row[4] in POLYGON_TYPES for row in expected)
