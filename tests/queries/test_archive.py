"""Test the archive queries against reference results computed cell by cell from every file."""

import csv
import hashlib
import io
import re
import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import groupby, product
from types import SimpleNamespace

import numpy as np
import pytest

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.dataset import group_by, mean
from tests.support.files import read_folder_contents
from tests.support.netcdf import extract_cells, read_netcdf
from tideline.queries import archive, exposure, streams
from tideline.sinks.collection import RasterCollection

NUTRIENTS = ("no3", "po4", "o2")


def parse_month(digits):
    return (
        date(int(digits[:4]), int(digits[4:]), 1)
        if re.fullmatch(r"\d{4}(0[1-9]|1[0-2])", digits)
        else None
    )


def build_archive_path(name):
    return f"/tsm/month/{name[4:8]}/{name[8:10]}/01/{name}"


def surface(content, month, variable_name, n_bands):
    """Return a raster's load status and its (lon, lat, value) cells, averaged over the first `n_bands` bands."""
    variables = read_netcdf(content)
    checks = {
        "bad_name": month,
        "missing": content,
        "unreadable": variables,
        "no_variable": (variables or {}).get(variable_name),
    }
    if failed := [status for status, required in checks.items() if required is None]:
        return failed[0], []
    cells_by_centre = group_by(
        extract_cells(variables, variable_name), lambda cell: cell[3:5]
    )
    band_values = {
        centre: [cell[-1] for cell in cells[:n_bands]]
        for centre, cells in cells_by_centre.items()
    }
    if any(len(values) < n_bands for values in band_values.values()):
        return "few_bands", []
    return "loaded", [
        (*centre, None if None in values else mean(values))
        for centre, values in band_values.items()
    ]


@pytest.fixture(scope="module")
def files(data):
    return [file for file in data["raster_files"] if file.file_path.endswith(".nc")]


@pytest.fixture(scope="module")
def rasters(files):
    records = []
    for file in files:
        _, folder, source, *_, name = file.file_path.split("/")
        month = parse_month(name[4:10] if folder == "tsm" else name[-9:-3])
        for variable in ["tsm"] if folder == "tsm" else NUTRIENTS:
            status, pixels = surface(
                file.content,
                month,
                *(("TSM_mean", 1) if folder == "tsm" else (variable, 5)),
            )
            valid = [pixel for pixel in pixels if pixel[2] is not None]
            pixel_fields = {
                "n_pixels": len(pixels),
                "valid": valid,
                "values": [pixel[2] for pixel in valid],
            }
            records.append(
                SimpleNamespace(
                    **vars(file),
                    **pixel_fields,
                    name=name,
                    source=source,
                    month=month,
                    variable=variable,
                    status=status,
                )
            )
    return records


@pytest.fixture(scope="module")
def loaded(rasters):
    return [raster for raster in rasters if raster.status == "loaded"]


@pytest.fixture(scope="module")
def listed(data):
    manifests = [
        file
        for file in data["source_files"]
        if file.file_path.startswith("/manifests/tsm/")
    ]
    return Counter(
        row[0]
        for file in manifests
        for row in csv.reader(io.StringIO(file.content.decode(), newline=""))
        if any(row[:1])
    )


def test_tsm_manifest_names(spark, data_dir, listed):
    expected = [
        (name, n, build_archive_path(name), parse_month(name[4:10]))
        for name, n in listed.items()
    ]
    assert_rows_equal(archive.tsm_manifest_names(spark, data_dir), expected)


def test_tsm_download_is_idempotent(spark, data_dir, data, listed, output):
    contents = {file.file_path: file.content for file in data["raster_files"]}
    downloaded = {
        name: content
        for name in listed
        if (content := contents.get(build_archive_path(name))) is not None
    }
    digests = {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in downloaded.items()
    }
    expected = [
        (
            name,
            n,
            build_archive_path(name),
            name in downloaded,
            *digests.get(name, (None, None)),
        )
        for name, n in listed.items()
    ]
    for _ in range(2):
        assert_rows_equal(archive.tsm_download(spark, data_dir, output), expected)
    assert read_folder_contents(f"{output}/landed/files") == downloaded
    assert spark.read.parquet(f"{output}/failed_downloads").count() == len(
        listed
    ) - len(downloaded)


def test_tsm_ingest_is_idempotent(spark, data_dir, rasters, listed, output):
    by_path = {raster.file_path: raster for raster in rasters}
    expected = []
    for name in listed:
        raster, month = by_path.get(build_archive_path(name)), parse_month(name[4:10])
        status = raster.status if raster else "missing" if month else "bad_name"
        summary = [None] * 6
        if status == "loaded":
            means = [mean(pixel[axis] for pixel in raster.valid) for axis in (2, 0, 1)]
            summary = f"TSM_{name[4:12]}", raster.n_pixels, len(raster.valid), *means
        expected.append((name, month, status, *summary))
    for _ in range(2):
        assert_rows_equal(archive.tsm_ingest(spark, data_dir, output), expected)
    collection = RasterCollection(spark, output)
    loaded_rows = [row for row in expected if row[2] == "loaded"]
    assert_rows_equal(
        collection.assets().select("asset", "crs", "bands.tileset_id"),
        [(row[3], "EPSG:4326", [row[3]]) for row in loaded_rows],
    )
    n_valid = sum(row[5] for row in loaded_rows)
    assert_rows_equal(
        collection.overviews().groupBy("level").sum("n_valid"),
        [(level, n_valid) for level in (1, 2, 3, 4)],
    )


def test_nutrient_ingest(spark, data_dir, rasters):
    expected = []
    for raster in (raster for raster in rasters if raster.variable in NUTRIENTS):
        summary = (
            f"{raster.name[:-3]}_{raster.variable}_edit",
            raster.n_pixels,
            len(raster.values),
            mean(raster.values),
        )
        summary = summary if raster.status == "loaded" else [None] * 4
        expected.append(
            (raster.file_path, raster.variable, raster.month, raster.status, *summary)
        )
    assert_rows_equal(archive.nutrient_ingest(spark, data_dir), expected)


def test_archive_folder_ingest(spark, data_dir, rasters, loaded, output):
    report_df = archive.archive_folder_ingest(spark, data_dir, output)
    expected = [
        (raster.file_path, raster.variable, raster.status)
        for raster in rasters
        if raster.content is not None
    ]
    assert_rows_equal(report_df.select("file_path", "variable", "status"), expected)
    stored_df = (
        RasterCollection(spark, output)
        .pixels()
        .dropna()
        .select("file_path", "variable", "lon", "lat", "value")
    )
    assert_rows_equal(
        stored_df,
        [
            (raster.file_path, raster.variable, *pixel)
            for raster in loaded
            for pixel in raster.valid
        ],
    )


def test_tsm_batch_resume(spark, data_dir, rasters):
    expected = [
        (
            raster.file_path,
            1 if index < 24 else 2,
            raster.status == "loaded",
            len(raster.values),
            float(sum(raster.values)),
        )
        for index, raster in enumerate(
            raster for raster in rasters if raster.variable == "tsm"
        )
    ]
    assert_rows_equal(archive.tsm_batch_resume(spark, data_dir), expected)


def test_collection_month_replace(spark, data_dir, data, loaded):
    before = dict(
        collect_rows(
            data.select(
                "SELECT month_start, list(tsm) FROM tsm_readings JOIN grids USING (grid_id) GROUP BY ALL"
            )
        )
    )
    incoming = group_by(
        [raster for raster in loaded if raster.variable == "tsm"],
        lambda raster: raster.month,
    )
    expected = []
    for month in before.keys() | incoming.keys():
        after = (
            [value for raster in incoming[month] for value in raster.values]
            if month in incoming
            else before[month]
        )
        action = (
            "kept"
            if month not in incoming
            else "replaced" if month in before else "added"
        )
        if after or month in before:
            expected.append(
                (month, action, len(before.get(month, [])), len(after), mean(after))
            )
    assert_rows_equal(archive.collection_month_replace(spark, data_dir), expected)


def test_hindcast_forecast_merge(spark, data_dir, loaded):
    values = defaultdict(dict)
    for raster in sorted(
        loaded, key=lambda raster: (raster.modified_at, raster.file_path)
    ):
        for lon, lat, value in (
            raster.valid if raster.source in ("hindcast", "forecast") else ()
        ):
            values[raster.variable, raster.month, lon, lat][raster.source] = value
    expected = []
    for cell, by_source in values.items():
        source = "hindcast" if "hindcast" in by_source else "forecast"
        expected.append(
            (*cell, by_source.pop(source), source, by_source.get("forecast"))
        )
    assert_rows_equal(archive.hindcast_forecast_merge(spark, data_dir), expected)


@pytest.mark.parametrize("scan", [archive.netcdf_pixel_scan, archive.netcdf_block_scan])
def test_netcdf_pixel_scan(spark, data_dir, files, output, scan):
    files = [
        file
        for file in files
        if file.content is not None or scan is archive.netcdf_pixel_scan
    ]
    variables_by_path = {file.file_path: read_netcdf(file.content) for file in files}
    expected = [
        (path, name, *cell)
        for path, variables in variables_by_path.items()
        for name in {"TSM_mean", *NUTRIENTS} & (variables or {}).keys()
        for cell in extract_cells(variables, name)
        if cell[0] <= 5
    ]
    assert_rows_equal(scan(spark, data_dir, output), expected)
    rejected = [
        (file.file_path, (file.content or b"")[1:4] == b"HDF")
        for file in files
        if variables_by_path[file.file_path] is None
    ]
    assert_rows_equal(
        spark.read.parquet(f"{output}/refused_files").selectExpr(
            "file_path", "reason LIKE '%HDF5%'"
        ),
        rejected,
    )


def test_netcdf_grid_catalog(spark, data_dir, files):
    expected = []
    for file in files:
        content, variables = file.content, read_netcdf(file.content)
        if variables is None:
            kind = (
                "missing"
                if content is None
                else "hdf5" if content[1:4] == b"HDF" else "damaged"
            )
            expected.append(
                (
                    file.file_path,
                    None if content is None else len(content),
                    kind,
                    *[None] * 8,
                )
            )
            continue
        gridded = sorted(
            name for name, variable in variables.items() if len(variable.axes) >= 2
        )
        axes = [variables[axis].values for axis in variables[gridded[0]].axes[:-3:-1]]
        steps = [axis[1] - axis[0] if len(axis) > 1 else None for axis in axes]
        origin = [step and axis[0] - step / 2 for axis, step in zip(axes, steps)]
        size = *map(len, axes), max(
            cell[0] for cell in extract_cells(variables, gridded[0])
        )
        expected.append(
            (
                file.file_path,
                len(content),
                f"cdf{content[3]}",
                ",".join(gridded),
                *size,
                *origin,
                *steps,
            )
        )
    assert_rows_equal(archive.netcdf_grid_catalog(spark, data_dir), expected)


def test_raster_asset_catalog_writes_one_record_per_asset(spark, data_dir, output):
    catalog_df = archive.raster_asset_catalog(spark, data_dir, output)
    assert_rows_equal(
        spark.read.json(f"{output}/asset_manifests", catalog_df.schema), catalog_df
    )


def test_archive_gap_report(spark, data_dir, rasters, loaded, listed):
    def parse_tile_months(names):
        name_months = [
            (name, parse_month(name[4:10]))
            for name in names
            if name.endswith(".nc") and "_" in name
        ]
        return {
            (name[:-3].rpartition("_")[2], month)
            for name, month in name_months
            if month
        }

    listed_keys = parse_tile_months(listed)
    loaded_keys = parse_tile_months(
        raster.name for raster in loaded if raster.variable == "tsm"
    )
    tiles, months = zip(
        *listed_keys
        | parse_tile_months(
            raster.name for raster in rasters if raster.variable == "tsm"
        )
    )
    first, last = min(months), max(months)
    calendar = [
        date(year, month, 1)
        for year in range(first.year, last.year + 1)
        for month in range(1, 13)
    ]
    expected = []
    for tile in set(tiles):
        runs = groupby(
            [month for month in calendar if first <= month <= last],
            lambda month: (tile, month) in loaded_keys,
        )
        for gap in (list(run) for present, run in runs if not present):
            expected.append(
                (
                    tile,
                    gap[0],
                    gap[-1],
                    len(gap),
                    sum((tile, month) in listed_keys for month in gap),
                )
            )
    assert_rows_equal(archive.archive_gap_report(spark, data_dir), expected)


def test_stream_raster_file_ingest(spark, data_dir, loaded):
    expected = []
    for key, group in group_by(
        loaded, lambda raster: (raster.variable, raster.month)
    ).items():
        values = [value for raster in group for value in raster.values]
        expected.append((*key, len(group), len(values), mean(values)))
    assert_rows_equal(streams.stream_raster_file_ingest(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job", [exposure.zonal_series_from_files, exposure.zonal_series_from_blocks]
)
def test_zonal_series_from_files(job, spark, data_dir, data, loaded):
    centres = {pixel[:2] for raster in loaded for pixel in raster.valid}
    zone_ids_by_centre = {
        centre: [
            zone.zone_id for zone in data["seagrass_zones"] if zone.shape.holds(*centre)
        ]
        for centre in centres
    }
    values = defaultdict(list)
    for raster in loaded:
        for lon, lat, value in raster.valid:
            for zone_id in zone_ids_by_centre[lon, lat]:
                values[zone_id, raster.source, raster.variable, raster.month].append(
                    value
                )
    expected = [(*key, len(group), mean(group)) for key, group in values.items()]
    assert_rows_equal(job(spark, data_dir), expected)


def test_nutrient_download_is_idempotent(spark, data_dir, data, output):
    contents = {file.file_path: file.content for file in data["raster_files"]}
    expected = []
    downloaded = {}
    for path in contents:
        if match := re.fullmatch(
            r"/nutrients/(hindcast|forecast)/(\d{4})/([^/]+)", path
        ):
            source, year, name = match.groups()
            content = contents.get(
                remote_path := f"/nutrients/{source}/{name[-9:-5]}/{name}"
            )
            digests = (
                (None, None)
                if content is None
                else (len(content), hashlib.sha256(content).hexdigest())
            )
            expected.append(
                (
                    path,
                    source,
                    int(year),
                    name,
                    remote_path,
                    content is not None,
                    *digests,
                )
            )
            downloaded |= {} if content is None else {f"{source}/{name}": content}
    for _ in range(2):
        assert_rows_equal(archive.nutrient_download(spark, data_dir, output), expected)
    assert read_folder_contents(f"{output}/landed/files") == downloaded


def test_raster_geotiff_export(spark, data_dir, files):
    expected = []
    for file, (variable, n_bands) in product(
        files, [("TSM_mean", 1), *((name, 5) for name in NUTRIENTS)]
    ):
        pixels, name = (
            surface(file.content, "any month", variable, n_bands)[1],
            file.file_path.rpartition("/")[2],
        )
        lons, lats = (sorted({pixel[axis] for pixel in pixels}) for axis in (0, 1))
        if min(len(lons), len(lats)) > 1:
            tif_name = (
                f"TSM_{name[4:12]}.tif"
                if n_bands == 1
                else f"{name[:-3]}_{variable}_edit.tif"
            )
            bounds = [
                1.5 * axis[end] - 0.5 * axis[inner]
                for end, inner in ((0, 1), (-1, -2))
                for axis in (lons, lats)
            ]
            valid = [
                (lat, float(np.float32(value)))
                for _, lat, value in pixels
                if value is not None
            ]
            means = mean(value for _, value in valid), mean(
                value for lat, value in valid if lat == lats[-1]
            )
            expected.append(
                (
                    file.file_path,
                    variable,
                    tif_name,
                    len(lons),
                    len(lats),
                    *bounds,
                    len(valid),
                    *means,
                )
            )
    assert_rows_equal(archive.raster_geotiff_export(spark, data_dir), expected)


def test_pollution_study_from_collection(spark, data_dir, data, loaded):
    readings = [
        (r.source, (r.variable, r.month, pixel[:2]), pixel[2])
        for r in loaded
        for pixel in r.valid
    ]
    hindcast_cells = {cell for source, cell, _ in readings if source == "hindcast"}
    merged = [
        (*cell, value)
        for source, cell, value in readings
        if source != "forecast" or cell not in hindcast_cells
    ]
    by_centre = group_by(merged, lambda reading: reading[2])
    expected = []
    for zone in (zone for zone in data["seagrass_zones"] if zone.shape.area):
        west, south, east, north = zone.shape.box
        candidates = [
            (x, y) for x, y in by_centre if west <= x <= east and south <= y <= north
        ]
        zone_readings = [
            reading
            for centre in candidates
            if zone.shape.holds(*centre)
            for reading in by_centre[centre]
        ]
        for variable, variable_readings in group_by(
            zone_readings, lambda reading: reading[0]
        ).items():
            by_month = group_by(
                variable_readings,
                lambda reading: 12 * reading[1].year + reading[1].month,
            )
            monthly_means = [
                mean(reading[3] for reading in group) for group in by_month.values()
            ]
            slope = (
                statistics.linear_regression(list(by_month), monthly_means).slope
                if len(by_month) > 1
                else None
            )
            expected.append(
                (
                    zone.zone_id,
                    variable,
                    zone.iso3,
                    len(by_month),
                    len(variable_readings),
                    mean(monthly_means),
                    slope,
                )
            )
    assert_rows_equal(
        exposure.pollution_study_from_collection(spark, data_dir), expected
    )
