"""Read GeoPackages, Shapefiles and GeoJSON files as layers, from a file table or a file listing.

File content stored in a table is decoded by a single task, while listed files are split across tasks by size.
Schemas can differ between files, so attributes are returned as a string map keyed by lowercase name;
use :func:`tideline.sources.files.typed_attributes` to extract typed columns. An unreadable file produces a
row with ``problem`` set instead of failing the job. Any other rows from that file are unreliable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.formats import geopackage, shapefile
from tideline.functions import geometry as geo
from tideline.functions import names
from tideline.runtime import checkpoint
from tideline.sources import geojson
from tideline.sources.files import (
    repartition_by_bytes,
    expand_rows,
    file_column,
    is_listing,
    with_content,
)
from tideline.storage import resolve_filesystem, open_file

RANGE_BYTES = 16 << 20

_FEATURE_SCHEMA = "problem string, table_name string, fid long, position long, attributes map<string,string>, geometry binary"
_KEY_RANGE_SCHEMA = "table_name string, shape_column string, first_key long, last_key long, first_position long"
_RECORD_SCHEMA = (
    "problem string, record_no int, attributes map<string,string>, geometry binary"
)
_SHAPEFILE_EXTENSIONS = ("shp", "shx", "dbf", "cpg")
_RANGE_KEY = ("file_path", "first_record")
_BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")


def read_geopackages(files: DataFrame) -> DataFrame:
    """Read features from all ``.gpkg`` files, with their ``table_name``, ``fid`` and ``position`` in fid order.

    Listed files on a mounted volume are read by key range. Others are fetched in full, as SQLite needs a local file.
    """
    gpkg_files = files.filter(F.col("file_path").endswith(".gpkg")).select(
        "file_path", file_column(files)
    )
    if not is_listing(files):
        return expand_rows(
            gpkg_files,
            ["content"],
            partial(_decode_or_error, _read_geopackage_features),
            _FEATURE_SCHEMA,
        )
    is_mounted = F.col("location").rlike("^(file:|/)")
    remote_files = files.filter(F.col("file_path").endswith(".gpkg") & ~is_mounted)
    return scan_geopackages(gpkg_files.filter(is_mounted)).unionByName(
        read_geopackages(with_content(remote_files))
    )


def scan_geopackages(paths: DataFrame, features_per_range: int = 5000) -> DataFrame:
    """Read features like :func:`read_geopackages`, using one task per key range.

    Each ``location`` (or ``file_path``, if that column is absent) must be on a volume mounted on all executors.
    """
    range_columns = StructType.fromDDL(_KEY_RANGE_SCHEMA).names
    location = F.col("location" if is_listing(paths) else "file_path")
    file_locations = paths.select(
        "file_path", location.alias("location"), location.alias("_planned")
    )
    plan_ranges = partial(
        _decode_or_error,
        partial(
            _read_from_local_path,
            partial(geopackage.key_ranges, size=features_per_range),
        ),
    )
    ranges = checkpoint(
        expand_rows(
            file_locations,
            ["_planned"],
            plan_ranges,
            f"problem string, {_KEY_RANGE_SCHEMA}",
        )
    )
    has_error = F.col("problem").isNotNull()
    valid_ranges = (
        ranges.filter(~has_error).drop("problem").repartition(max(1, ranges.count()))
    )
    read_range = partial(
        _decode_or_error, partial(_read_from_local_path, geopackage.read_range)
    )
    features = expand_rows(
        valid_ranges, ["location", *range_columns], read_range, _FEATURE_SCHEMA
    )
    return features.unionByName(
        ranges.filter(has_error).select("file_path", "problem"),
        allowMissingColumns=True,
    )


def is_shapefile_member() -> Column:
    """Return whether ``file_path`` is one of the component files used to read a Shapefile set."""
    return _extension().isin(*_SHAPEFILE_EXTENSIONS)


def shapefile_path() -> Column:
    """Return the ``.shp`` path identifying the Shapefile set that ``file_path`` belongs to."""
    return F.concat(names.strip_extension("file_path"), F.lit(".shp"))


def read_shapefiles(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read non-deleted records from polygon, line or point Shapefiles, keyed by ``.shp`` path and ``record_no``.

    Listed sets are split into ranges of about ``range_bytes`` using the ``.shx`` index. Each task reads its own
    byte ranges from the ``.shp``, ``.shx`` and ``.dbf`` files, so only paths are shuffled.
    """
    if not is_listing(files):
        return _decode_records(_group_shapefile_sets(files), [], shapefile.Records.read)
    ranges = plan_shapefile_ranges(files, range_bytes)
    records = _decode_records(
        _repartition_valid_ranges(ranges, range_bytes),
        ["first_record", "n_records"],
        shapefile.Records.read,
    )
    return _append_error_rows(records, ranges)


def plan_shapefile_ranges(
    listing: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return a checkpointed read plan with each set's ranges (``first_record``, ``n_records``) or its ``problem``."""
    shapefile_sets = _group_shapefile_sets(listing).withColumn(
        "_planned", F.col("members")
    )
    plan_ranges = partial(
        _decode_or_error,
        _read_from_shapefile_set,
        partial(shapefile.Records.ranges, range_bytes=range_bytes),
    )
    range_schema = "problem string, first_record int, n_records int, n_bytes long"
    return checkpoint(
        expand_rows(shapefile_sets, ["_planned"], plan_ranges, range_schema)
    )


def read_record_boxes(ranges: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read each shape's range key, ``record_no``, ``n_bytes`` and stored bounding ``box``, skipping geometry and attributes."""
    valid_ranges = _repartition_valid_ranges(ranges, range_bytes).withColumn(
        "_first", F.col("first_record")
    )
    array_fields = {"record_no": "int", "n_bytes": "long"} | dict.fromkeys(
        _BBOX_FIELDS, "double"
    )
    schema = ", ".join(
        [
            "problem string",
            *[
                f"{name} array<{element_type}>"
                for name, element_type in array_fields.items()
            ],
        ]
    )
    read_boxes = partial(
        _decode_or_error, _read_from_shapefile_set, shapefile.Records.boxes
    )
    box_arrays = expand_rows(
        valid_ranges, ["members", "_first", "n_records"], read_boxes, schema, 8
    )
    key_columns = [*_RANGE_KEY, "problem"]
    boxes = box_arrays.select(
        *key_columns, F.inline_outer(F.arrays_zip(*array_fields))
    ).dropna("all", subset=["problem", "record_no"])
    return _append_error_rows(
        boxes.select(
            *key_columns, "record_no", "n_bytes", F.struct(*_BBOX_FIELDS).alias("box")
        ),
        ranges,
    )


def read_selected_records(
    ranges: DataFrame, selected_boxes: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read records like :func:`read_shapefiles` for selected rows of :func:`read_record_boxes`, ignoring duplicates."""
    records_by_range = (
        selected_boxes.select(*_RANGE_KEY, "record_no", "n_bytes")
        .distinct()
        .groupBy(*_RANGE_KEY)
    )
    record_numbers = records_by_range.agg(
        F.sort_array(F.collect_list("record_no")).alias("numbers"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    selected_ranges = checkpoint(
        ranges.drop("n_bytes").join(record_numbers, list(_RANGE_KEY))
    )
    return _decode_records(
        _repartition_valid_ranges(selected_ranges, range_bytes),
        ["numbers"],
        shapefile.Records.pick,
    )


def read_geojson_files(files: DataFrame) -> DataFrame:
    """Read features, indexed by ``position``, from all files ending in ``geojson``. Non-polygon geometries are null."""
    geojson_files = with_content(files.filter(F.col("file_path").endswith("geojson")))
    documents = geojson.parse_documents(
        geojson_files.select(
            "file_path", F.coalesce("content", F.lit(b"")).alias("body")
        )
    )
    features = geojson.explode_features(documents, keep_empty=True).select(
        "file_path",
        F.nullif("verdict", F.lit("ok")).alias("problem"),
        F.col("feature_no").cast("long").alias("position"),
        geojson.property_values().alias("attributes"),
        F.when(
            F.col("geometry_type").isin(*geojson.POLYGON_TYPES), F.col("geometry")
        ).alias("geometry"),
    )
    return features.filter(F.col("problem").isNotNull() | F.col("position").isNotNull())


def _extension() -> Column:
    return F.substring_index("file_path", ".", -1)


def _read_geopackage_features(content: bytes | None) -> list[tuple]:
    return geopackage.read_features(content or b"")


def _read_from_local_path(
    read: Callable[..., list[tuple]], location: str, *arguments: object
) -> list[tuple]:
    return read(resolve_filesystem(location)[1], *arguments)


@contextmanager
def _open_shapefile_set(
    members: dict[str, bytes | str | None],
) -> Iterator[shapefile.Records]:
    with ExitStack() as stack:
        available_members = {
            extension: file for extension, file in members.items() if file is not None
        }
        yield shapefile.Records(
            {
                extension: stack.enter_context(open_file(file))
                for extension, file in available_members.items()
            }
        )


def _read_from_shapefile_set(
    read: Callable[..., Iterable[tuple]], members: dict, *arguments: object
) -> Iterator[tuple]:
    with _open_shapefile_set(members) as records:
        yield from read(records, *arguments)


def _group_shapefile_sets(files: DataFrame) -> DataFrame:
    file_col = F.col(file_column(files))
    return (
        files.filter(is_shapefile_member())
        .groupBy(shapefile_path().alias("file_path"))
        .agg(
            F.struct(
                *[
                    F.first(F.when(_extension() == extension, file_col), True).alias(
                        extension
                    )
                    for extension in _SHAPEFILE_EXTENSIONS
                ]
            )
        )
        .toDF("file_path", "members")
        .filter(F.col("members.shp").isNotNull())
    )


def _repartition_valid_ranges(ranges: DataFrame, range_bytes: int) -> DataFrame:
    return repartition_by_bytes(
        ranges.filter(F.col("problem").isNull()), F.col("n_bytes"), range_bytes
    ).drop("problem", "n_bytes")


def _append_error_rows(df: DataFrame, ranges: DataFrame) -> DataFrame:
    error_rows = ranges.filter(F.col("problem").isNotNull()).select(
        "file_path", "problem"
    )
    return df.unionByName(error_rows, allowMissingColumns=True)


def _decode_records(
    df: DataFrame, arguments: list[str], read: Callable[..., Iterable[tuple]]
) -> DataFrame:
    input_columns = ["members", *arguments]
    geometry = F.col("geometry")
    records = expand_rows(
        df.select("file_path", *input_columns),
        input_columns,
        partial(_decode_or_error, _read_from_shapefile_set, read),
        _RECORD_SCHEMA,
    )
    is_polygon = F.substring(geometry, 1, len(shapefile.RING_LIST_PREFIX)) == F.lit(
        shapefile.RING_LIST_PREFIX
    )
    return records.withColumn(
        "geometry", F.when(is_polygon, geo.nest_rings(geometry)).otherwise(geometry)
    )


def _decode_or_error(
    decode: Callable[..., Iterable[tuple]], *arguments: object
) -> Iterator[tuple]:
    try:
        yield from ((None, *row) for row in decode(*arguments))
    except ValueError as error:
        yield (str(error),)
