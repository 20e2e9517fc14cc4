"""Entry points for ingesting the NetCDF archive into monthly raster collections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.rasters import SURFACE_BANDS
from tideline.plans import archive, imagery, ingest, releases, slices
from tideline.plans.products import FORECAST, HINDCAST, TSM
from tideline.runtime import new_scratch_path
from tideline.sinks.collection import RasterCollection
from tideline.sinks.landing import Archive, Server
from tideline.sources.listing import list_files
from tideline.sources.netcdf import BLOCK_BYTES
from tideline.sources.tables import Tables
from tideline.sources.web import MAX_CONNECTIONS_PER_HOST

_RELEASE_CUTOFFS = (datetime(2017, 1, 1, tzinfo=UTC), datetime(2021, 1, 1, tzinfo=UTC))


def tsm_manifest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each file name in the total suspended matter (TSM) manifests into its archive path and month."""
    return archive.parse_tsm_manifests(_tsm_manifest_files(Tables(spark, data_dir)))


def tsm_download(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    base_url: str | None = None,
    connections: int = MAX_CONNECTIONS_PER_HOST,
) -> DataFrame:
    """Download every file in the manifests from a URL or the archive table, tolerating failures and restarts."""
    tables = Tables(spark, data_dir)
    return archive.download_tsm(
        _tsm_manifest_files(tables),
        _resolve_archive(tables, base_url, connections),
        output or new_scratch_path(spark),
    )


def nutrient_download(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sources: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    base_url: str | None = None,
    connections: int = MAX_CONNECTIONS_PER_HOST,
) -> DataFrame:
    """List and download every file in the nutrient folders of a file URL, an FTP URL or the archive table."""
    remote = _resolve_archive(Tables(spark, data_dir), base_url, connections)
    output = output or new_scratch_path(spark)
    return archive.download_nutrients(
        spark, remote, output, sources or (HINDCAST, FORECAST), years
    )


def archive_mirror(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    base_url: str | None = None,
    connections: int = MAX_CONNECTIONS_PER_HOST,
) -> DataFrame:
    """Sync the entire archive to a mirror in shared storage, then audit the mirror against the stored files."""
    output = output or new_scratch_path(spark)
    archive.mirror_archive(
        spark, _resolve_archive(Tables(spark, data_dir), base_url, connections), output
    )
    return archive.audit_mirror(spark, output)


def raster_geotiff_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the archive as single-band GeoTIFFs, then read them back and return a summary."""
    return imagery.export_geotiffs(
        Tables(spark, data_dir).spread("raster_files"),
        output or new_scratch_path(spark),
    )


def tsm_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    base_url: str | None = None,
    connections: int = MAX_CONNECTIONS_PER_HOST,
) -> DataFrame:
    """Load the TSM files listed in the manifests into a collection and report the status of every entry."""
    tables = Tables(spark, data_dir)
    collection = _collection(spark, output)
    if base_url:
        tsm_download(spark, data_dir, collection.folder, base_url, connections)
    files = (
        archive.get_landing_zone(spark, collection.folder).listing()
        if base_url
        else tables.spread("raster_files")
    )
    return ingest.ingest_tsm(_tsm_manifest_files(tables), files, collection)


def nutrient_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sources: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    base_url: str | None = None,
    connections: int = MAX_CONNECTIONS_PER_HOST,
) -> DataFrame:
    """Load nitrate, phosphate and oxygen, averaged over the surface bands, into a collection."""
    tables = Tables(spark, data_dir)
    collection = _collection(spark, output)
    if base_url:
        nutrient_download(
            spark, data_dir, collection.folder, sources, years, base_url, connections
        )
    files = (
        archive.get_landing_zone(spark, collection.folder).listing()
        if base_url
        else tables.spread("raster_files")
    )
    return ingest.ingest_nutrients(files, collection, sources, years)


def archive_folder_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load TSM and nutrients from NetCDF files of any size.

    ``folder`` defaults to a new mirror of the archive table.
    """
    collection = _collection(spark, output)
    files = list_files(
        spark, folder or _mirror_archive(spark, data_dir, collection.folder), "*.nc"
    )
    return ingest.ingest_archive(files, collection).drop(
        "format", "mean_lon", "mean_lat"
    )


def netcdf_series_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Load NetCDF files with any number of time steps as monthly rasters.

    ``folder`` defaults to a new mirror of the archive table.
    """
    collection = _collection(spark, output)
    files = list_files(
        spark, folder or _mirror_archive(spark, data_dir, collection.folder), "*.nc"
    )
    return slices.ingest_series(files, collection, block_bytes)


def nutrient_depth_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
    max_depth: float | None = None,
    box: Sequence[float] | None = None,
) -> DataFrame:
    """Compute each nutrient's concentration by tile, month and depth.

    ``folder`` defaults to a new mirror of the archive table.
    """
    folder = folder or _mirror_archive(
        spark, data_dir, output or new_scratch_path(spark)
    )
    files = list_files(
        spark, folder, "*.nc", enter=F.col("file_path").startswith("/nutrients")
    )
    return slices.compute_depth_profiles(files, max_depth, box or ())


def tsm_collection_releases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cuts: Sequence[datetime] | None = None,
) -> DataFrame:
    """Publish the data delivered before each cutoff, then all data, and return the changes in each release."""
    tables = Tables(spark, data_dir)
    collection = _collection(spark, output)
    for cutoff in [*sorted(cuts or _RELEASE_CUTOFFS), None]:
        releases.publish_tsm(
            tables["tsm_pixels"], tables.optional("grids"), collection, cutoff
        )
    return releases.release_history(collection)


def collection_release(
    spark: SparkSession,
    data_dir: str,
    collection: str | None = None,
    release_no: int | None = None,
) -> DataFrame:
    """List the rasters in a release of a collection, defaulting to the latest release.

    If no collection is given, the pixel table is first published to a new one.
    """
    tables = Tables(spark, data_dir)
    raster_collection = _collection(spark, collection)
    if not collection:
        releases.publish_tsm(
            tables["tsm_pixels"], tables.optional("grids"), raster_collection
        )
    return releases.describe_snapshot(raster_collection.at(release_no))


def collection_rollback(
    spark: SparkSession,
    data_dir: str,
    collection: str | None = None,
    release_no: int | None = None,
    variable: str = TSM,
) -> DataFrame:
    """Roll back a collection to an earlier release and return the changes to ``variable`` per month.

    If no collection is given, the pixel table is published as of the start of 2021 and then in full,
    and the second release is rolled back.
    """
    if (collection is None) != (release_no is None):
        raise ValueError(
            "give both the collection and the release to go back to, or neither"
        )
    tables = Tables(spark, data_dir)
    raster_collection = _collection(spark, collection)
    if not collection:
        release_no, _ = (
            releases.publish_tsm(
                tables["tsm_pixels"],
                tables.optional("grids"),
                raster_collection,
                cutoff,
            ).release.number
            for cutoff in (_RELEASE_CUTOFFS[-1], None)
        )
    reverted_release_no = raster_collection.at().release.number
    raster_collection.restore(release_no)
    return releases.release_history(
        raster_collection, variable, first=reverted_release_no + 1
    ).drop("release_no", "n_blocks", "block_mean")


def tsm_batch_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, first_batch: int = 24
) -> DataFrame:
    """Load an initial batch of the TSM archive, then resume until all files are processed."""
    files = Tables(spark, data_dir).spread("raster_files")
    loader = ingest.BatchLoader(spark, _collection(spark, output))
    processed = loader.run(files, first_batch)
    while processed:
        processed = loader.run(files)
    return loader.report()


def collection_month_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed a collection from the pixel table, then upsert the months available in the archive."""
    tables = Tables(spark, data_dir)
    collection = _collection(spark, output)
    ingest.seed_from_readings(tables["tsm_pixels"], tables["grids"], collection)
    return ingest.replace_tsm_months(tables.spread("raster_files"), collection)


def hindcast_forecast_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge hindcast and forecast data into one nutrient series, with hindcast values taking precedence."""
    files = Tables(spark, data_dir).spread("raster_files")
    series = ingest.NutrientSeries(
        spark, f"{output or new_scratch_path(spark)}/nutrient_series"
    )
    for source in (HINDCAST, FORECAST):
        series.load(files, source)
    return series.merged()


def netcdf_pixel_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the measured variables of all NetCDF files into georeferenced pixel rows."""
    return archive.scan_pixels(
        Tables(spark, data_dir).spread("raster_files"),
        output or new_scratch_path(spark),
    )


def netcdf_block_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
    variables: Sequence[str] | None = None,
    bands: Sequence[int] | None = None,
    box: Sequence[float] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read NetCDF files of any size in blocks of rows.

    ``folder`` defaults to a new mirror of the archive table.
    """
    output = output or new_scratch_path(spark)
    scan_filters = (
        variables or archive.MEASURED_VARIABLES,
        bands or SURFACE_BANDS,
        box or (),
    )
    return archive.scan_folder(
        spark,
        folder or _mirror_archive(spark, data_dir, output),
        output,
        *scan_filters,
        block_bytes,
    )


def netcdf_grid_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the format, variables and grid of each file in the archive."""
    return archive.build_grid_catalog(Tables(spark, data_dir).spread("raster_files"))


def raster_asset_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive the name, collection and band descriptor of every raster asset from the archive listing."""
    return archive.build_asset_catalog(
        Tables(spark, data_dir)["raster_files"], output or new_scratch_path(spark)
    )


def archive_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranges of consecutive months in which a tile has no usable TSM file."""
    tables = Tables(spark, data_dir)
    return archive.build_gap_report(
        _tsm_manifest_files(tables), tables.spread("raster_files")
    )


def _resolve_archive(tables: Tables, base_url: str | None, connections: int) -> Archive:
    return Server(base_url, connections) if base_url else tables.spread("raster_files")


def _mirror_archive(spark: SparkSession, data_dir: str, output: str) -> str:
    return archive.mirror_archive(
        spark, Tables(spark, data_dir).spread("raster_files"), output
    ).files_folder


def _tsm_manifest_files(tables: Tables) -> DataFrame:
    return tables["source_files"].filter(
        F.col("file_path").like("/manifests/tsm/%.csv")
    )


def _collection(spark: SparkSession, output: str | None) -> RasterCollection:
    return RasterCollection(spark, output or new_scratch_path(spark))
