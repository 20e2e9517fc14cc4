"""Tests for parallel byte-range reads of large files. All corrupt files are synthetic test data."""

import struct
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.files import ByteCountingFile, write_files
from tests.support.frames import create_df, create_layer_df
from tests.support.netcdf import extract_cells, build_netcdf_file, read_netcdf
from tests.support.shapes import EMPTY, box
from tideline.operators.raster_windows import values_in_zones
from tideline.sources import netcdf
from tideline.sources.listing import list_files
from tideline.sources.netcdf_source import BlockReader, read_pixels

WIDTH, HEIGHT, DEPTH = 40, 100, 6


@pytest.fixture(scope="module")
def ocean():
    rng = Random(1)
    dimensions = ["time", "depth", "lat", "lon"]
    raw_values = [rng.randrange(-1, 99) for _ in range(DEPTH * HEIGHT * WIDTH)]
    variables = {
        "lat": (["lat"], "d", [50 - row for row in range(HEIGHT)], {}),
        "lon": (["lon"], "f", list(range(WIDTH)), {f"note_{i}": 0 for i in range(300)}),
        "no3": (dimensions, "f", raw_values, {"_FillValue": -1}),
        "o2": (
            dimensions,
            "h",
            raw_values[::-1],
            {"_FillValue": -1, "scale_factor": 0.5},
        ),
    }
    return build_netcdf_file(
        {"time": 1, "depth": DEPTH, "lat": HEIGHT, "lon": WIDTH}, variables, version=2
    )


def count_nonempty_partitions(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_read_pixels_reads_requested_cells_across_partitions(spark, tmp_path, ocean):
    input_dir = write_files(
        tmp_path,
        {
            "a b/_big.nc": ocean,
            "cut.nc": ocean[:-9],
            "empty.nc": b"",
            "other.txt": ocean,
        },
    )
    pixels_df = read_pixels(
        spark,
        input_dir,
        ["o2", "no3", "absent"],
        [2, 5, 9],
        [3, -20, 30.5, 45],
        block_bytes=4000,
    )
    expected = [
        ("/a b/_big.nc", name, *cell)
        for name in ("no3", "o2")
        for cell in extract_cells(read_netcdf(ocean), name)
        if cell[0] in (2, 5) and 3 <= cell[3] <= 30.5 and -20 <= cell[4] <= 45
    ]
    assert_rows_equal(pixels_df, expected)
    assert count_nonempty_partitions(pixels_df) >= 8


def test_block_reader_skips_unrequested_variables_bands_and_rows(
    tmp_path, ocean, monkeypatch
):
    path = f"{write_files(tmp_path, {'big.nc': ocean})}/big.nc"
    reader = BlockReader(
        {
            "path": path,
            "variables": "no3",
            "bands": "3",
            "box": "0,1,99,50",
            "blockBytes": 9000,
        }
    )
    (partition,) = reader.partitions()
    monkeypatch.setattr(
        netcdf, "open_file", lambda location, file=ByteCountingFile(ocean): file
    )
    assert sum(map(len, reader.read(partition))) == 50 * WIDTH
    header_and_axes_bytes = 22_000
    assert (
        netcdf.open_file(path).n_bytes
        <= 4 * 50 * WIDTH + header_and_axes_bytes
        < len(ocean) / 5
    )


def test_strips_from_range_reads_match_whole_file_reads(spark, tmp_path, ocean):
    files = {"/big.nc": ocean, "/cut.nc": ocean[:-9]}
    variables = F.lit(["no3", "absent"])

    def summarize_strips(df):
        return df.select(
            "file_path",
            "variable",
            "format",
            "first_row",
            F.hash("lats", "values"),
            "sums.n_valid",
        )

    whole_file_df = netcdf.read_mean_strips(
        create_df(spark, "source_files", list(files.items())),
        variables,
        5,
        strip_pixels=1,
    )
    listing_df = list_files(spark, write_files(tmp_path, files))
    range_read_df = netcdf.read_mean_strips(
        listing_df, variables, 5, strip_pixels=1, block_bytes=len(ocean) // 9
    )
    assert_rows_equal(summarize_strips(range_read_df), summarize_strips(whole_file_df))
    assert count_nonempty_partitions(range_read_df.filter("first_row IS NOT NULL")) >= 4


def test_values_in_zones_reads_only_rows_covered_by_zones(
    spark, tmp_path, ocean, monkeypatch
):
    bounds = [
        (3, 40, 6.5, 47),
        (5, 44.5, 9, 46),
        (38.5, -60, 70, -48),
        (10.1, 0, 10.9, 30),
    ]
    zones_df = create_layer_df(spark, [*(box(*bbox) for bbox in bounds), None, EMPTY])
    listing_df = list_files(
        spark,
        write_files(tmp_path, {"a.nc": ocean, "b.nc": ocean, "cut.nc": ocean[:-9]}),
    )
    captured_reads, read_cells = [], netcdf.read_cells
    monkeypatch.setattr(
        netcdf,
        "read_cells",
        lambda reads, bands: captured_reads.append(reads) or read_cells(reads, bands),
    )
    values_df = values_in_zones(
        netcdf.read_axes(listing_df, F.lit(["o2", "absent"])),
        zones_df,
        2,
        window_pixels=4 * WIDTH,
    )

    band_1, band_2 = (
        [cell for cell in extract_cells(read_netcdf(ocean), "o2") if cell[0] == band]
        for band in (1, 2)
    )
    means = [
        (*a[3:5], (a[5] + b[5]) / 2)
        for a, b in zip(band_1, band_2)
        if None not in (a[5], b[5])
    ]
    expected = [
        (path, fid, mean)
        for path in ("/a.nc", "/b.nc")
        for fid, (west, south, east, north) in enumerate(bounds)
        for lon, lat, mean in means
        if west <= lon <= east and south <= lat <= north
    ]
    assert_rows_equal(values_df.select("file_path", "fid", "value"), expected)
    row_ranges = [
        (row.places[0] // WIDTH, row.places[-1] // WIDTH)
        for row in captured_reads[0].collect()
    ]
    assert_rows_equal(row_ranges, 2 * [(3, 3), (4, 7), (8, 10), (98, 99)])
