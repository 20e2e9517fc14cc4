"""Input tables for both studies, each stored as a file or directory at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tideline.functions.jvm import install
from tideline.runtime import collect_bounded, spread
from tideline.sinks.tables import load

LAYERS = ("eez", "ebsa", "mpa", "seagrass", "seagrass_zones")
MAX_SETTINGS = 100_000

_CLAIMANT_SCHEMA_TEMPLATE = (
    "mrgid_ter{0} long, mrgid_sov{0} long, territory{0} string, iso_ter{0} string, "
    "sovereign{0} string, iso_sov{0} string, un_sov{0} long, un_ter{0} long"
)

SCHEMAS = {
    "eez": (
        f"fid long, mrgid long, geoname string, pol_type string, {', '.join(map(_CLAIMANT_SCHEMA_TEMPLATE.format, (1, 2, 3)))}, "
        "x_1 double, y_1 double, mrgid_eez long, area_km2 double, geometry binary"
    ),
    "ebsa": "fid long, name string, workshop string, notes string, geometry binary",
    "mpa": (
        "fid long, name string, desig string, iso3 string, no_take string, status_yr int, listed_at timestamp, "
        "geometry binary"
    ),
    "seagrass": (
        "fid long, iso3 string, gis_area_k double, species string, surveyed_on date, notes string, geometry binary"
    ),
    "seagrass_zones": "zone_id long, source_file string, iso3 string, layer string, path string, geometry binary",
    "study_lists": "list_name string, item string, patch_code string",
    "grids": (
        "grid_id long, product string, crs string, x0 double, y0 double, dx double, dy double, width int, height int"
    ),
    "tsm_pixels": "grid_id long, month_start date, px int, py int, tsm float, delivered_at timestamp",
    "nutrient_pixels": (
        "grid_id long, month_start date, band int, px int, py int, no3 float, po4 float, o2 float, "
        "delivered_at timestamp"
    ),
    "raster_files": "file_path string, modified_at timestamp, content binary",
    "web_responses": "response_id long, url string, fetched_at timestamp, status int, body binary",
    "source_files": "file_path string, content binary",
}


@dataclass(frozen=True)
class StudySettings:
    """Manually maintained lists that configure the studies."""

    panel: tuple[str, ...] = ()
    """Codes of the countries included in the seagrass study."""

    as_is: tuple[str, ...] = ()
    """Codes of the countries whose seagrass beds are used as zones without being merged."""

    large: tuple[str, ...] = ()
    """Codes of the countries that get a separate simplified zone layer."""

    exclude: tuple[str, ...] = ()
    """Names of the maritime zones to exclude."""

    patches: Mapping[str, str] = field(default_factory=dict)
    """Fallback territory codes, keyed by name, for maritime zones with a missing code."""

    @classmethod
    def from_table(cls, study_lists: DataFrame) -> StudySettings:
        """Build settings from a DataFrame with ``list_name``, ``item`` and ``patch_code`` columns."""
        rows = collect_bounded(study_lists, MAX_SETTINGS, "study settings")
        items_by_list = {
            name: tuple(sorted({row.item for row in rows if row.list_name == name}))
            for name in ("panel", "as_is", "large", "exclude")
        }
        patches = {
            row.item: row.patch_code
            for row in rows
            if row.list_name == "patch" and row.patch_code is not None
        }
        return cls(**items_by_list, patches=patches)


class Tables:
    """Reads tables from a folder by name, e.g. ``Tables(spark, folder)["mpa"]``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        install(spark)
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def optional(self, name: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it does not exist."""
        return load(self._spark, f"{self._folder}/{name}.parquet", SCHEMAS[name])

    def spread(self, name: str) -> DataFrame:
        """Read a table and distribute it across cores, for rows that are expensive to process."""
        return spread(self[name])

    def stream(self, name: str, max_bytes_per_batch: int = 256 << 30) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        reader = self._spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        # Spark can only stream a single file if its path is a glob pattern.
        return reader.parquet(f"{self._folder}/{{{name}.parquet}}")

    def settings(self) -> StudySettings:
        """Load the study settings from the ``study_lists`` table."""
        return StudySettings.from_table(self["study_lists"])
