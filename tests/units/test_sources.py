"""Edge-case tests for source readers. All pages, credentials and corrupt files are synthetic test data."""

import csv
import io
import json
import math
import struct
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df
from tests.support.netcdf import build_netcdf_file, build_tsm_file
from tideline.functions import geometry as geo
from tideline.functions import names
from tideline.operators import rasters
from tideline.plans import products, registry
from tideline.sources import files, geojson, manifests, netcdf, vector, web
from tideline.sources.listing import list_files


def create_source_files_df(spark, contents):
    return create_df(spark, "source_files", list(contents.items()))


def create_documents_df(spark, bodies_by_url):
    return create_df(
        spark,
        "url string, body binary",
        [
            (url, body.encode() if isinstance(body, str) else body)
            for url, body in bodies_by_url.items()
        ],
    )


def test_lists_and_reads_files_recursively(spark, tmp_path):
    (tmp_path / "tsm" / "a b").mkdir(parents=True)
    (tmp_path / "tsm" / "a b" / "one.nc").write_bytes(b"123")
    (tmp_path / "notes.txt").write_bytes(b"x")
    listing_df = list_files(spark, str(tmp_path))
    assert_rows_equal(
        listing_df.select("file_path", "n_bytes"),
        [("/tsm/a b/one.nc", 3), ("/notes.txt", 1)],
    )
    assert_rows_equal(
        files.with_content(listing_df).select("content"), [(b"123",), (b"x",)]
    )
    assert_rows_equal(
        files.read_files(spark, str(tmp_path), "*.nc").drop("modified_at"),
        [("/tsm/a b/one.nc", b"123")],
    )


def test_manifest_columns_are_resolved_from_each_file_header(spark):
    contents = {
        "a": 'Title,"CHM Url"\r\n"Récif, ""nord""\nbis",u1\r\n\r\n5" reef\r\n'.encode(
            "latin-1"
        ),
        "b": b"CHM Url,Other\n u2 ,x",
        "c": b"",
    }
    result_df = manifests.read_columns(
        create_source_files_df(spark, contents),
        {"url": "CHM Url", "title": "Title"},
        "ISO-8859-1",
    )
    assert_rows_equal(
        result_df,
        [
            ("a", 1, "u1", 'Récif, "nord"\nbis'),
            ("a", 2, None, '5" reef'),
            ("b", 1, " u2 ", None),
        ],
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.text('a,"\r\n \\$é', max_size=6)] * 2), min_size=10, max_size=40
    )
)
def test_arbitrary_csv_round_trips(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("A", "B"), *rows])
    files_df = create_source_files_df(spark, {"f": buffer.getvalue().encode()})
    expected = [
        ("f", row_no, a or None, b or None)
        for row_no, (a, b) in enumerate(rows, start=1)
    ]
    assert_rows_equal(manifests.read_columns(files_df, {"a": "A", "b": "B"}), expected)
    assert_rows_equal(
        manifests.read_first_fields(files_df, "a"),
        [("A",)] + [(a,) for a, _ in rows if a],
    )


def test_extract_links_matches_only_anchor_hrefs(spark):
    page = """
        <!-- <a href="/comment.geojson"> --> <script>w('<a href="/script.geojson">')</SCRIPT >
        <area href="/area.geojson"> <abbr href="/abbr.geojson"> <img alt='<a href="/alt.geojson">'> 1 < 2
        <A title="a > b" HREF = '/a.geojson'> <a href=/bgeojson>it's</a> <a\nhref="/a.geojson">
        <a href="/c.GEOJSON"> <a href="/d.geojson?x=1"> <a data-href="/data.geojson"> <a hreflang="geojson"> <a>
        <a title='href="/title.geojson"' download href="/r&amp;b&period;geojso&#110;" href="/second.geojson">
    """
    padding = "<p class='x'>text</p>" * 50_000 + f'<img src="{"y" * 500_000}">'
    links_df = web.extract_links(
        create_documents_df(spark, {"p": padding + page, "empty": "", "null": None}),
        "geojson",
    )
    assert_rows_equal(
        links_df,
        [
            ("p", *link)
            for link in enumerate(
                ["/a.geojson", "/bgeojson", "/a.geojson", "/r&b.geojson"]
            )
        ],
    )


def test_download_reports_failures_and_redacts_credentials(spark, tmp_path):
    (tmp_path / "here").write_bytes(b"body")
    urls = [f"file://{tmp_path}/here"] * 2 + [
        f"file://{tmp_path}/gone",
        "nosuchscheme://someone:made-up@host.example/a",
    ]
    responses_df = web.download(
        create_df(spark, "url string", [(url,) for url in urls]),
        connections=2,
        attempts=1,
    )
    (tmp_path / "here").write_bytes(b"fetched a second time")
    assert_rows_equal(
        responses_df.select("url", "status", "body", "error"),
        [
            (urls[0], 200, b"body", None),
            (urls[2], 404, None, "URLError"),
            ("nosuchscheme://host.example/a", None, None, "URLError"),
        ],
    )


def test_crawls_and_ingests_local_site(spark, tmp_path, output):
    host = f"file://{tmp_path}"
    (tmp_path / "page").write_text(
        '<a href="/reef.geojson"></a><a href="/lost.geojson"></a>'
    )
    (tmp_path / "reef.geojson").write_text(
        '{"type": "Feature", "properties": {"NAME": "Reef"}, "geometry": null}'
    )
    manifests_df = create_source_files_df(
        spark, {"m": f"CHM Url\n{host}/page\n".encode()}
    )
    features_df = registry.ingest_catalog(
        manifests_df, registry.crawl(manifests_df, host, connections=1), host, output
    )
    assert_rows_equal(
        registry.summarize_features(features_df),
        [("reef.geojson", 0, f"{host}/reef.geojson", "Reef", None, 0.0)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/failures"),
        [(f"{host}/lost.geojson", "not_fetched")],
    )


def test_parse_documents_classifies_valid_and_invalid_input(spark):
    cases = {
        "ok": [
            '{"type": "Feature"}',
            ' {"features": [], "type": "FeatureCollection"}\n',
            '\N{BYTE ORDER MARK}{"type": "Feature"}',
        ],
        "bad_json": [
            "",
            " ",
            '{"type": "Feature"} x',
            '{"type": "Feature"}{}',
            "{'type': 'Feature'}",
            "[1,]",
            '"open',
            b'"\xff"',
        ],
        "not_geojson": [
            "5",
            "null",
            '[{"type": "Feature"}]',
            '{"type": "FeatureCollection", "features": {}}',
            '{"type": "Point"}',
        ],
        "not_fetched": [None],
    }
    bodies_by_url = {
        f"{status} {i}": body
        for status, bodies in cases.items()
        for i, body in enumerate(bodies)
    }
    assert_rows_equal(
        geojson.parse_documents(create_documents_df(spark, bodies_by_url)).select(
            "url", "verdict"
        ),
        [(url, url.split()[0]) for url in bodies_by_url],
    )


def test_properties_are_merged_by_normalized_name_with_inferred_types(spark):
    document = """{"type": "FeatureCollection", "features": [
        {"properties": {"Site No": null, "SITE NO": 1.5, "site_no": "loses", "Ok": true,
                        "URL": "u", "Élan": [1], "gap": null}},
        {"properties": {"site no": 2, "ok": "yes"}}, {"properties": []}, null]}"""
    features_df = geojson.explode_features(
        geojson.parse_documents(create_documents_df(spark, {"d": document}))
    ).select("url", "feature_no", "properties")
    property_schema_df = geojson.describe_properties(features_df)
    assert_rows_equal(
        property_schema_df,
        [
            ("site_no", "SITE NO|Site No|site no|site_no", 2, "double"),
            ("ok", "Ok|ok", 2, "string"),
            ("url", "URL", 1, "string"),
            ("élan", "Élan", 1, "string"),
            ("gap", "gap", 0, "string"),
        ],
    )
    pivoted_df = geojson.pivot_properties(features_df, property_schema_df).filter(
        "feature_no < 2"
    )
    assert pivoted_df.columns == [
        "url",
        "feature_no",
        "gap",
        "ok",
        "site_no",
        "property_url",
        "élan",
    ]
    assert_rows_equal(
        pivoted_df,
        [
            ("d", 0, None, "true", 1.5, "u", "[1]"),
            ("d", 1, None, "yes", 2.0, None, None),
        ],
    )


def test_keeps_first_non_null_value_per_name_with_thousands_of_properties(spark):
    properties = [(f"k {n}", None if n % 2 else "a") for n in range(4000)] + [
        (f"K_{n}", "b") for n in range(4000)
    ]
    body = json.dumps(
        {"type": "Feature", "geometry": None, "properties": dict(properties)}
    ).encode()
    features_df = geojson.explode_features(
        geojson.parse_documents(create_df(spark, "body binary", [(body,)]))
    )
    expected = properties[:4000] + [
        (f"K_{n}", "b" if n % 2 else None) for n in range(4000)
    ]
    assert [
        (entry.key, entry.value) for entry in features_df.first().properties
    ] == expected


def test_netcdf_unpacks_record_variables_and_averages_bands(spark):
    packing_attrs = {"_FillValue": -32768, "scale_factor": 0.5, "add_offset": 10.0}
    variables = {
        "lat": (["lat"], "d", [5.0, 4.0, 3.0], {}),
        "lon": (["lon"], "f", [7.0], {}),
        "time": (["time"], "d", [0.0], {}),
        "v": (
            ["time", "depth", "lat", "lon"],
            "h",
            [1, -32768, 3, 5, 6, 7, 100, 100, 100],
            packing_attrs,
        ),
    }
    files_df = create_source_files_df(
        spark,
        {
            "f": build_netcdf_file(
                {"time": 1, "depth": 3, "lat": 3, "lon": 1}, variables, version=2
            )
        },
    )
    assert_rows_equal(
        netcdf.describe_files(files_df),
        [("f", "cdf2", ["v"], 1, 3, 3, None, 5.5, None, -1.0)],
    )
    strips_df = netcdf.read_strips(files_df, F.lit(["v", "absent"]), max_bands=2)
    assert_rows_equal(
        strips_df.filter(netcdf.is_first_strip()).select("variable", "n_bands"),
        [("v", 3), ("absent", None)],
    )
    mean_strips_df = netcdf.read_mean_strips(
        files_df, F.lit(["v", "absent"]), max_bands=2
    )
    assert_rows_equal(
        mean_strips_df.select("sums.*"), [(2, 24.0, 14.0, 8.0), (None,) * 4]
    )
    mean_pixels_df = netcdf.pixels(mean_strips_df).select(
        "px", "py", "lon", "lat", "value"
    )
    assert_rows_equal(
        mean_pixels_df,
        [(0, 0, 7.0, 5.0, 11.5), (0, 1, 7.0, 4.0, None), (0, 2, 7.0, 3.0, 12.5)],
    )


def test_netcdf_with_multiple_time_records_is_rejected_with_reason(spark):
    one_record = build_netcdf_file(
        {"time": 1, "lat": 1, "lon": 2},
        {"v": (["time", "lat", "lon"], "f", [1, 2], {})},
    )
    three_records = (
        one_record[:4]
        + struct.pack(">i", 3)
        + one_record[8:]
        + struct.pack(">4f", 3, 4, 5, 6)
    )
    strips_df = netcdf.read_strips(
        create_source_files_df(spark, {"single": one_record, "triple": three_records}),
        F.lit(["v"]),
        5,
    )
    result_df = strips_df.select(
        "file_path",
        netcdf.is_readable(),
        netcdf.unreadable_reason().contains("time records"),
        "by_band",
    )
    assert_rows_equal(
        result_df, [("single", True, None, [[1.0, 2.0]]), ("triple", False, True, None)]
    )


def test_strip_overviews_match_pixel_mean_pyramid(spark):
    values = [-999 if n % 7 == 0 or n < 100 else n for n in range(37 * 53)]
    files_df = create_source_files_df(
        spark,
        {
            "large": build_tsm_file(values, range(37), range(53)),
            "small": build_tsm_file([1, 2]),
        },
    )
    strips_df = netcdf.read_mean_strips(
        files_df.coalesce(1), F.lit(["TSM_mean"]), 5, strip_pixels=100
    )
    pixels_df = netcdf.pixels(strips_df)
    assert strips_df.count() == 5
    assert pixels_df.filter(
        "value = lat * 37 + lon AND px = lon AND py = lat"
    ).count() == len(values) - values.count(-999)
    pyramid_df = rasters.build_mean_pyramid(pixels_df, ["file_path"], "value", 4)
    assert_rows_equal(
        netcdf.overviews(strips_df).select(*pyramid_df.columns), pyramid_df
    )


def test_netcdf_scan_tolerates_truncated_and_corrupt_files(spark):
    intact = build_tsm_file([1.0, math.inf])
    truncated = {f"cut {size}": intact[:size] for size in range(len(intact))}
    corrupted = {
        f"flip {offset}": intact[:offset] + b"\xff" + intact[offset + 1 :]
        for offset in range(len(intact))
    }
    strips_df = netcdf.read_strips(
        create_source_files_df(spark, {**truncated, **corrupted, "whole": intact}),
        F.lit(["TSM_mean"]),
        5,
    )
    assert_rows_equal(
        strips_df.filter("file_path LIKE 'cut%'").select("format"),
        [("damaged",)] * len(truncated),
    )
    assert (
        netcdf.pixels(netcdf.explode_bands(strips_df)).filter("value = 1").count() > 1
    )
    assert_rows_equal(
        netcdf.pixels(netcdf.explode_bands(strips_df))
        .filter("file_path = 'whole'")
        .select("px", "value"),
        [(0, 1.0), (1, None)],
    )


def test_reads_handcrafted_shapefile_and_reports_incomplete_files(spark):
    exterior = [(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)]
    hole = [(1, 1), (2, 1), (2, 2), (1, 1)]
    polygon_record = struct.pack("<i4d4i", 5, 0, 0, 4, 4, 2, 9, 0, 4) + b"".join(
        struct.pack("<2d", *point) for point in hole + exterior
    )
    shp = shx = b""
    for record_no, record in enumerate(
        [polygon_record, polygon_record, struct.pack("<i", 0)], start=1
    ):
        shx += struct.pack(">2i", 50 + len(shp) // 2, len(record) // 2)
        shp += struct.pack(">2i", record_no, len(record) // 2) + record
    shp, shx = (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, 5)
        + body
        for body in (shp, shx)
    )
    dbf = (
        struct.pack("<4xIHH20x11sc4xB15x", 3, 65, 5, b"NAME", b"C", 4)
        + b"\r"
        + b"  \x80a "
        + b"*gone"
        + b"     "
    )
    intact = {"shp": shp, "shx": shx, "dbf": dbf, "cpg": b"1252"}
    shapefiles = {"v1.0": intact, "no_table": {"shp": shp, "shx": shx}}
    shapefiles |= {
        f"short_{ext}": intact | {ext: intact[ext][:-1]}
        for ext in ("shp", "shx", "dbf")
    }
    files_df = create_source_files_df(
        spark,
        {
            f"{name}.{ext}": content
            for name, components in shapefiles.items()
            for ext, content in components.items()
        },
    )
    records_df = vector.read_shapefiles(files_df).select(
        "file_path", "record_no", F.col("attributes")["name"], geo.area("geometry")
    )
    unreadable_rows = [
        (f"{name}.shp", None, None, None) for name in list(shapefiles)[1:]
    ]
    assert_rows_equal(
        records_df,
        [("v1.0.shp", 0, " €a", 15.5), ("v1.0.shp", 2, None, None), *unreadable_rows],
    )


def test_parses_month_and_stem_from_file_name(spark):
    cases = {
        "/tsm/x/L3m_20020401-20020430_x.nc": date(2002, 4, 1),
        "/nutrients/hindcast/bgc_0.25_200212.nc": date(2002, 12, 1),
        "/nutrients/hindcast/bgc_200213.nc": None,
        "/tsm/x/MON_+20201.nc": None,
        "/tsm/a.nc": None,
    }
    product_files_df = products.select_product_files(
        create_source_files_df(spark, dict.fromkeys([*cases, "/other/200204.nc"]))
    )
    assert_rows_equal(
        product_files_df.select(names.strip_extension("file_path"), "month_start"),
        [(path[:-3], month) for path, month in cases.items()],
    )
