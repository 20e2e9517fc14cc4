"""Tests for shuffle volume and edge-case handling in the GeoTIFF export."""

from hashlib import sha256
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df
from tests.support.netcdf import build_tsm_file
from tests.support.stages import shuffles
from tideline.plans import imagery

FILES_SCHEMA = "file_path string, content binary"


def make_square_raster(value):
    return build_tsm_file([value] * 4, lons=(0.5, 1.5), lats=(0.5, 1.5))


def test_variables_not_expected_in_file_are_not_shuffled(spark, output):
    files_df = create_df(
        spark,
        FILES_SCHEMA,
        [(f"/tsm/{n}/MON_20210101.nc", make_square_raster(n)) for n in range(100)],
    )
    with shuffles(spark) as stages:
        imagery.export_geotiffs(files_df, output)
    assert max(stage.rows_read for stage in stages) == 100


def test_read_back_shuffle_excludes_output_names_and_paths(spark, output, capsys):
    files_df = create_df(
        spark,
        FILES_SCHEMA,
        [(f"/tsm/{n}/MON_20210101.nc", make_square_raster(n)) for n in range(2)],
    )
    imagery.export_geotiffs(files_df, output).explain("formatted")
    shuffled_columns = (
        capsys.readouterr().out.partition(") Exchange\n")[2].splitlines()[0]
    )
    assert (
        "file_path#" in shuffled_columns
        and "tif_" not in shuffled_columns
        and "location#" not in shuffled_columns
    )


def test_edge_case_files_are_exported_or_reported_and_paths_derive_from_source(
    spark, output
):
    misplaced_path = "/nutrients/hindcast/MON_20210101.nc"
    nodata_path = "/tsm/MON_20210201.nc"
    # The last two files are deliberately not valid NetCDF.
    invalid_rows = [
        (None, make_square_raster(1)),
        ("", make_square_raster(1)),
        ("/tsm/a.nc", None),
        ("/tsm/b.nc", b""),
        ("/tsm/b.nc", b"damage"),
    ]
    files_df = create_df(
        spark,
        FILES_SCHEMA,
        [
            (misplaced_path, make_square_raster(2)),
            (nodata_path, make_square_raster(-999)),
            *invalid_rows,
        ],
    )
    summary_df = imagery.export_geotiffs(files_df, output).select(
        "file_path", "tif_name", "n_valid", "mean_value"
    )
    expected_exported = [
        (misplaced_path, "TSM_20210101.tif", 4, 2.0),
        (nodata_path, "TSM_20210201.tif", 0, None),
    ]
    assert_rows_equal(summary_df, expected_exported)
    expected_skipped = [
        (misplaced_path, variable) for variable in ("no3", "po4", "o2")
    ] + [(path, "TSM_mean") for path, _ in invalid_rows[2:]]
    assert_rows_equal(
        spark.read.parquet(f"{output}/skipped").select("file_path", "variable"),
        expected_skipped,
    )
    for source_path, tif_name, *_ in expected_exported:
        digest = sha256(source_path.encode()).hexdigest()
        assert Path(output, "geotiffs", digest[:2], digest[:24], tif_name).is_file()


def test_empty_archive_returns_no_rows(spark, output):
    assert_rows_equal(
        imagery.export_geotiffs(create_df(spark, FILES_SCHEMA, []), output), []
    )


def test_duplicate_source_path_raises_instead_of_overwriting(spark, output):
    files_df = create_df(
        spark,
        FILES_SCHEMA,
        [("/tsm/MON_20210101.nc", make_square_raster(n)) for n in range(2)],
    )
    with pytest.raises(Py4JJavaError, match="FileAlreadyExistsException"):
        imagery.export_geotiffs(files_df, output)
