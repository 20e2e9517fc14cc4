"""Raster archive maintenance jobs: downloading, cataloging and gap detection."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import names
from tideline.functions.dates import Period
from tideline.operators import series
from tideline.operators.rasters import SURFACE_BANDS
from tideline.plans import products
from tideline.runtime import checkpoint
from tideline.sinks.landing import Archive, LandingZone, Server
from tideline.sinks.tables import save, materialize_to_scratch
from tideline.sources import manifests, netcdf, netcdf_source
from tideline.sources.listing import list_files

MEASURED_VARIABLES = (products.TSM_NETCDF_VARIABLE, *products.NUTRIENTS)


def parse_tsm_manifests(manifest_files: DataFrame) -> DataFrame:
    """Return one row per manifest ``file_name``, with ``n_listed``, its archive ``file_path`` and ``month_start``."""
    file_name = F.col("file_name")
    entries = manifests.read_first_fields(manifest_files, "file_name")
    counts = entries.groupBy(file_name).agg(F.count("*").cast("int").alias("n_listed"))
    return counts.withColumns(
        {
            "file_path": products.build_tsm_path(file_name),
            "month_start": products.parse_tsm_month(file_name),
        }
    )


def list_archive(
    spark: SparkSession, archive: Archive, dir_filter: Column | None = None
) -> DataFrame:
    """List the ``file_path`` and ``modified_at`` of each file in an archive.

    For a server, only directories matching ``dir_filter`` are traversed.
    """
    if isinstance(archive, Server):
        archive = list_files(
            spark, archive.base_url, enter=dir_filter, connections=archive.connections
        )
    return archive.select("file_path", "modified_at")


def download_tsm(manifest_files: DataFrame, archive: Archive, output: str) -> DataFrame:
    """Download the files listed in the manifests, stored by file name, and report the status of each.

    See :func:`fetch_to_landing`.
    """
    requested_files = parse_tsm_manifests(manifest_files).select(
        "file_name", "n_listed", F.col("file_path").alias("remote_path")
    )
    return fetch_to_landing(requested_files, archive, F.array("file_name"), output)


def download_nutrients(
    spark: SparkSession,
    archive: Archive,
    output: str,
    sources: Collection[str] = (products.HINDCAST, products.FORECAST),
    years: Collection[int] | None = None,
) -> DataFrame:
    """Download all files in ``/nutrients/SOURCE/YYYY/``, stored by source and name; see :func:`fetch_to_landing`.

    No other directories are traversed. The archive serves each file under the year in its name, which
    may differ from the year of the directory that lists it.
    """
    path = F.col("file_path")
    file_name = F.col("file_name")
    product, source, year, entry, extra_segment = (
        F.get(F.split(path, "/"), index) for index in range(1, 6)
    )
    year_matches = (
        year.rlike(r"\A[0-9]{4}\z")
        if years is None
        else year.isin([f"{number:04d}" for number in years])
    )
    segment_matches = [product == "nutrients", source.isin(list(sources)), year_matches]
    dir_filter = ~F.array_contains(F.array(*segment_matches), False).eqNullSafe(True)
    listing = list_archive(spark, archive, dir_filter & entry.isNull()).filter(
        dir_filter & (entry != "") & extra_segment.isNull()
    )
    requested_files = listing.select(
        path,
        source.alias("source"),
        year.try_cast("int").alias("year"),
        entry.alias("file_name"),
    )
    suffix = F.right(file_name, F.lit(9))
    remote_path = F.concat_ws(
        "/",
        F.lit("/nutrients"),
        "source",
        F.left(suffix, F.length(suffix) - 5),
        file_name,
    )
    return fetch_to_landing(
        requested_files.withColumn("remote_path", remote_path),
        archive,
        F.array("source", file_name),
        output,
    )


def fetch_to_landing(
    requested_files: DataFrame, archive: Archive, path_segments: Column, output: str
) -> DataFrame:
    """Download each ``remote_path`` to the landing zone, and add ``ok``, ``n_bytes`` and ``sha256`` to each row.

    Files already in the landing zone (see :func:`get_landing_zone`) are skipped, and failures are saved to
    ``failed_downloads``. Rows contain only paths, never URLs or credentials.
    """
    requested_files, landing_zone = checkpoint(requested_files), get_landing_zone(
        requested_files.sparkSession, output
    )
    requests = requested_files.select(
        F.col("remote_path").alias("file_path"), path_segments.alias("steps")
    )
    failures = landing_zone.fetch(requests, archive, F.col("steps")).withColumnRenamed(
        "file_path", "remote_path"
    )
    results = requested_files.join(
        landing_zone.listing().withColumnRenamed("file_path", "remote_path"),
        "remote_path",
        "left",
    )
    report = results.select(
        *requested_files.columns,
        F.col("sha256").isNotNull().alias("ok"),
        "n_bytes",
        "sha256",
    )
    missing_files = (
        report.filter(~F.col("ok")).select("file_name", "remote_path").distinct()
    )
    save(
        missing_files.join(failures, "remote_path", "left"),
        f"{output}/failed_downloads",
    )
    return report


def get_landing_zone(spark: SparkSession, output: str) -> LandingZone:
    """Return the landing zone for a job's downloads, located at ``{output}/landed``."""
    return LandingZone(spark, f"{output}/landed")


def mirror_archive(spark: SparkSession, archive: Archive, output: str) -> LandingZone:
    """Mirror an archive and its directory structure to the landing zone; see :func:`get_landing_zone`.

    Reruns fetch only new and modified files. Also saves ``archive_listing`` and ``failed_downloads``.
    """
    remote_files = save(list_archive(spark, archive), f"{output}/archive_listing")
    landing_zone = get_landing_zone(spark, output)
    save(landing_zone.fetch(remote_files, archive), f"{output}/failed_downloads")
    return landing_zone


def audit_mirror(spark: SparkSession, output: str) -> DataFrame:
    """Reconcile the download receipts from :func:`mirror_archive` with the archive listing and the stored files.

    A file's ``state`` is ``mirrored``, ``failed`` (never downloaded), ``outdated`` (latest version not downloaded),
    ``damaged`` (missing or changed in size since download), ``withdrawn`` (no longer in the archive) or ``stray``
    (not from the archive).
    """
    landing_zone = get_landing_zone(spark, output)
    remote_files = spark.read.parquet(f"{output}/archive_listing").toDF(
        "file_path", "offered_at"
    )
    local_files = list_files(spark, landing_zone.files_folder).select(
        "location",
        F.col("file_path").alias("local_path"),
        F.col("n_bytes").alias("local_bytes"),
    )
    state = (
        F.when(F.col("file_path").isNull(), "stray")
        .when(F.col("sha256").isNull(), "failed")
        .when(~F.col("local_bytes").eqNullSafe(F.col("n_bytes")), "damaged")
        .when(F.col("is_offered").isNull(), "withdrawn")
        .when(F.col("offered_at") > F.col("modified_at"), "outdated")
        .otherwise("mirrored")
    )
    inventory = landing_zone.listing().join(local_files, "location", "full")
    return inventory.join(
        remote_files.withColumn("is_offered", F.lit(True)), "file_path", "full"
    ).select(
        F.coalesce("file_path", "local_path").alias("file_path"),
        state.alias("state"),
        "n_bytes",
        "sha256",
    )


def scan_pixels(archive: DataFrame, output: str) -> DataFrame:
    """Read all surface bands of both products' variables as georeferenced pixels, and save ``refused_files``."""
    files = archive.filter(products.is_netcdf_file()).select("file_path", "content")
    strips = materialize_to_scratch(
        netcdf.read_strips(files, F.lit(list(MEASURED_VARIABLES)), len(SURFACE_BANDS))
    )
    _save_rejected_files(strips, output)
    return netcdf.pixels(netcdf.explode_bands(strips)).select(
        "file_path", "variable", "band", "px", "py", "lon", "lat", "value"
    )


def scan_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    variables: Sequence[str] = MEASURED_VARIABLES,
    bands: Sequence[int] = SURFACE_BANDS,
    box: Sequence[float] = (),
    block_bytes: int = netcdf.BLOCK_BYTES,
) -> DataFrame:
    """Read pixels like :func:`scan_pixels` from a folder of files of any size, using only the required byte ranges."""
    _save_rejected_files(
        netcdf.check_files(list_files(spark, folder, "*.nc"), variables), output
    )
    return netcdf_source.read_pixels(spark, folder, variables, bands, box, block_bytes)


def _save_rejected_files(read_results: DataFrame, output: str) -> None:
    rejected = read_results.filter(~netcdf.is_readable()).select(
        "file_path", "format", netcdf.unreadable_reason().alias("reason")
    )
    save(rejected.distinct(), f"{output}/refused_files")


def build_grid_catalog(archive: DataFrame) -> DataFrame:
    """Return the size, format, variables and grid of every NetCDF file."""
    files = archive.filter(products.is_netcdf_file()).select(
        "file_path", F.length("content").cast("long").alias("n_bytes"), "content"
    )
    return netcdf.describe_files(files).withColumn(
        "variables", F.array_join("variables", ",")
    )


def build_asset_catalog(listing: DataFrame, output: str) -> DataFrame:
    """Build the asset catalog from archive file names, and also write it as JSON records to ``asset_manifests``."""
    files = products.select_product_files(
        listing.select("file_path", "modified_at")
    ).filter(F.col("month_start").isNotNull())
    catalog = (
        files.withColumn("variable", F.explode(products.expected_variables()))
        .withColumns(products.asset_columns())
        .groupBy("collection", "asset", "month_start", "bands")
        .agg(
            F.count("*").alias("n_files"),
            F.min("file_path").alias("first_path"),
            F.max("modified_at").alias("last_modified_at"),
        )
        .select(
            "collection",
            "asset",
            "month_start",
            "n_files",
            "first_path",
            "last_modified_at",
            "bands",
        )
    )
    catalog = checkpoint(catalog)
    catalog.write.mode("overwrite").option("timeZone", "UTC").json(
        f"{output}/asset_manifests"
    )
    return catalog


def build_gap_report(manifest_files: DataFrame, archive: DataFrame) -> DataFrame:
    """Report runs of months in which a tile has no usable suspended-matter file, so they can be requested again.

    Every tile is expected to cover the full range of months found in the manifests and archive file names.
    """
    metadata = netcdf.describe_files(
        archive.filter(products.is_tsm_file()).select("file_path", "content")
    )
    is_usable = F.array_contains("variables", products.TSM_NETCDF_VARIABLE).alias(
        "usable"
    )
    archive_files = metadata.select(
        names.base_name("file_path").alias("file_name"), is_usable
    )
    listed_files = manifests.read_first_fields(manifest_files, "file_name").withColumn(
        "listed", F.lit(True)
    )
    file_name = F.col("file_name")
    tile = F.substring_index(names.strip_extension(file_name), "_", -1)
    observed = checkpoint(
        archive_files.unionByName(listed_files, allowMissingColumns=True)
        .filter(
            file_name.endswith(".nc")
            & file_name.contains("_")
            & products.parse_tsm_month(file_name).isNotNull()
        )
        .groupBy(
            tile.alias("tile"), products.parse_tsm_month(file_name).alias("month_start")
        )
        .agg(F.bool_or("usable").alias("usable"), F.bool_or("listed").alias("listed"))
    )
    first_month, last_month = observed.agg(
        F.min("month_start"), F.max("month_start")
    ).first()
    months = (
        Period(first_month, last_month).months()
        if first_month
        else F.array("month_start")
    )
    expected = observed.dropDuplicates(["tile"]).select(
        "tile", F.explode(months).alias("month_start")
    )
    gaps = expected.join(observed, ["tile", "month_start"], "left").filter(
        ~F.col("usable").eqNullSafe(True)
    )
    runs = series.with_run_id(gaps, ["tile"]).groupBy("tile", "run")
    return runs.agg(
        *series.run_span_aggregates(),
        F.count_if("listed").cast("int").alias("n_listed"),
    ).drop("run")
