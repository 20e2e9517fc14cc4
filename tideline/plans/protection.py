"""The protection study: protected area coverage of each territory's ecologically significant waters.

A territory's *zone* is the intersection of its 200-mile waters with the ecologically significant
areas. A protected area is *matched* if it overlaps or touches the zone with exactly the same territory code.
Matched areas count towards every zone they overlap, including a neighbour's; unmatched areas are excluded.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import geometry as geo
from tideline.operators import layers, overlay
from tideline.operators.cells import CellGrid
from tideline.operators.spatial_join import join_within_distance
from tideline.operators.tables import TOTAL, union_layers, with_total_rows
from tideline.paths import is_complete
from tideline.plans.territories import select_territory_zones, find_zones_without_code
from tideline.runtime import checkpoint, checkpoint_all, run_concurrently
from tideline.sinks.tables import ResumableSteps, load, publish, save
from tideline.sinks.vector import write_geopackages
from tideline.sources.tables import StudySettings

FULL, PARTIAL = "full", "partial"
FULL_CLASS, PARTIAL_CLASS = 2, 1


def is_full() -> Column:
    """Return whether a protected area bans all extraction. Any other ``no_take`` value, including null, is partial."""
    return F.col("no_take").eqNullSafe("All")


def protection_level() -> Column:
    """Return the protection level, ``full`` or ``partial``."""
    return F.when(is_full(), FULL).otherwise(PARTIAL).alias("protection")


def protection_class() -> Column:
    """Return the protection class: 2 for full and 1 for partial protection."""
    return (
        F.when(is_full(), FULL_CLASS).otherwise(PARTIAL_CLASS).alias("protection_class")
    )


def build_zone_pieces(waters: DataFrame, ebsa: DataFrame, grid: CellGrid) -> DataFrame:
    """Build each territory's zone, with one piece per ``iso_ter1`` and grid cell."""
    territory_pieces = overlay.dissolve(
        grid.cut(waters.select("iso_ter1", "geometry")), "iso_ter1", grid=grid
    )
    ebsa_pieces = overlay.dissolve(grid.cut(ebsa.select("geometry")), grid=grid)
    return overlay.clip(territory_pieces, ebsa_pieces).filter(
        F.col("area") >= geo.MIN_AREA
    )


def build_protected_area_pieces(
    mpa: DataFrame, grid: CellGrid, valid: bool = False
) -> DataFrame:
    """Split protected areas by grid cell, keeping the columns needed for matching and classification."""
    return grid.cut(mpa.select("fid", "iso3", "no_take", "geometry"), valid)


@dataclass(frozen=True)
class ProtectionStudy:
    """Zones and protected areas, split on a shared grid and checkpointed for reuse across metrics."""

    grid: CellGrid
    zones: DataFrame
    areas: DataFrame

    @classmethod
    def prepare(
        cls, eez: DataFrame, ebsa: DataFrame, mpa: DataFrame, settings: StudySettings
    ) -> ProtectionStudy:
        """Build the study from the three raw layers."""
        waters = select_territory_zones(eez, settings)
        grid = CellGrid.fit(waters, ebsa, mpa)
        return cls(
            grid,
            *checkpoint_all(
                build_zone_pieces(waters, ebsa, grid),
                build_protected_area_pieces(mpa, grid),
            ),
        )

    def matched(self) -> DataFrame:
        """Return all pieces of the matched protected areas, including those outside the zone."""
        zones_by_iso3 = self.zones.withColumnRenamed("iso_ter1", "iso3")
        return self.areas.join(
            join_within_distance(self.areas, zones_by_iso3, self.grid, ["iso3"]).select(
                "fid"
            ),
            "fid",
            "left_semi",
        )

    def match_report(self, mpa: DataFrame) -> DataFrame:
        """Report each protected area's class, whether its code has a zone, match status and count of other zones intersected."""
        is_own_zone = F.col("iso3").eqNullSafe(F.col("iso_ter1"))
        match_stats = (
            join_within_distance(self.areas, self.zones, self.grid)
            .groupBy("fid")
            .agg(
                F.bool_or(is_own_zone).alias("matched"),
                F.count_distinct(F.when(~is_own_zone, F.col("iso_ter1")))
                .cast("int")
                .alias("n_other"),
            )
        )
        zone_codes = self.zones.select(
            F.col("iso_ter1").alias("iso3"), F.lit(True).alias("has_zone")
        ).distinct()
        return (
            mpa.join(zone_codes, "iso3", "left")
            .join(match_stats, "fid", "left")
            .select("fid", "iso3", protection_class(), "has_zone", "matched", "n_other")
            .fillna({"has_zone": False, "matched": False, "n_other": 0})
        )

    def fractions(self) -> DataFrame:
        """Compute zone area and protection coverage per territory, with a ``TOTAL`` row for the union of all zones."""
        total_zone = overlay.dissolve(self.zones).withColumn("iso_ter1", F.lit(TOTAL))
        class_conditions = {
            "full_area": is_full(),
            "part_area": ~is_full(),
            "any_area": F.lit(True),
        }
        coverage_masks = overlay.masks(self.matched(), self.grid, **class_conditions)
        return (
            overlay.compute_covered_areas(
                self.zones.unionByName(total_zone), coverage_masks, ["iso_ter1"]
            )
            .withColumnRenamed("area", "ebsa_area")
            .withColumn("any_frac", F.col("any_area") / F.col("ebsa_area"))
        )

    def class_masks(self, output_dir: str) -> DataFrame:
        """Dissolve the matched areas per territory and class, then per class as ``TOTAL``.

        Saves the ``class_masks`` layer, then saves and returns ``class_mask_totals``.
        """
        keys = ["iso3", "protection_class"]
        matched = checkpoint(
            self.matched().withColumn("protection_class", protection_class())
        )
        territory_masks = overlay.dissolve(matched, *keys, grid=self.grid)
        global_masks = overlay.dissolve(territory_masks, "protection_class").withColumn(
            "iso3", F.lit(TOTAL)
        )
        features = overlay.assemble_features(
            checkpoint(territory_masks.unionByName(global_masks)), keys
        )
        counts = (
            with_total_rows(matched.select("fid", *keys).distinct(), "iso3")
            .groupBy(*keys)
            .agg(F.count("*").alias("n_areas"))
        )
        areas = layers.feature_areas(save(features, f"{output_dir}/class_masks"), keys)
        return save(counts.join(areas, keys), f"{output_dir}/class_mask_totals")


def publish_protection_overlay(
    eez: DataFrame,
    ebsa: DataFrame,
    mpa: DataFrame,
    settings: StudySettings,
    output_dir: str,
    resume: bool = False,
    hide_patched: bool = False,
) -> DataFrame:
    """Publish the zones and their fully and partly protected parts as tables and GeoPackages.

    Returns the area per territory and protection level. The repaired protected areas and the zones are
    saved as intermediate results, which ``resume`` reuses after an interruption. With ``hide_patched``,
    waters whose code was patched are still used to match protected areas, but are excluded from the results.
    The two protected layers contain only ``iso_ter1`` and ``geometry``; a very large territory spans multiple rows.
    """
    spark = eez.sparkSession
    steps = ResumableSteps(spark, output_dir, resume)
    waters = select_territory_zones(eez, settings)
    repaired_mpa = steps.run(
        "valid_protected_areas", lambda: layers.repair_geometries(mpa)
    )
    grid = CellGrid.from_table(
        steps.run(
            "grid", lambda: CellGrid.fit(waters, ebsa, repaired_mpa).to_table(spark)
        )
    )
    zones = steps.run("zone_pieces", lambda: build_zone_pieces(waters, ebsa, grid))
    output_zones = (
        checkpoint(build_zone_pieces(waters.filter(~F.col("patched")), ebsa, grid))
        if hide_patched
        else zones
    )

    def build_protected_pieces() -> DataFrame:
        matched = ProtectionStudy(
            grid,
            zones,
            checkpoint(build_protected_area_pieces(repaired_mpa, grid, valid=True)),
        ).matched()
        classified = matched.withColumn("protection", protection_level())
        return overlay.clip(
            output_zones, overlay.dissolve(classified, "protection", grid=grid)
        )

    def publish_layer(name: str, pieces: DataFrame, *attributes: str) -> DataFrame:
        features = overlay.assemble_features(pieces, ["iso_ter1"])
        layer = publish(
            features.select("iso_ter1", *attributes, "geometry"), name, output_dir
        )
        write_geopackages(layer, f"{output_dir}/{name}_geopackage", name)
        return layer

    protected_pieces = steps.run("protected_pieces", build_protected_pieces)
    full_layer, partial_layer, *_ = run_concurrently(
        spark,
        partial(
            publish_layer,
            "fully_protected_zones",
            protected_pieces.filter(F.col("protection") == FULL),
        ),
        partial(
            publish_layer,
            "partly_protected_zones",
            protected_pieces.filter(F.col("protection") == PARTIAL),
        ),
        partial(publish_layer, "territory_zones", output_zones, "part_no"),
        partial(
            save, find_zones_without_code(eez, settings), f"{output_dir}/uncoded_zones"
        ),
    )
    combined_layer = full_layer.withColumn("protection", F.lit(FULL)).unionByName(
        partial_layer.withColumn("protection", F.lit(PARTIAL))
    )
    return layers.feature_areas(combined_layer, ["iso_ter1", "protection"]).filter(
        F.col("area") > 0
    )


def read_protected_shares(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute each zone's area and coverage by protection level from the saved output of :func:`publish_protection_overlay`."""
    zones, protected_pieces = (
        spark.read.parquet(f"{output_dir}/{name}_pieces")
        for name in ("zone", "protected")
    )
    pieces_by_metric = {
        "zone_area": zones,
        "full_area": protected_pieces.filter(F.col("protection") == FULL),
        "part_area": protected_pieces.filter(F.col("protection") == PARTIAL),
        "any_area": overlay.dissolve(protected_pieces, "iso_ter1"),
    }
    area_dfs = [
        df.select("iso_ter1", F.col("area").alias(name))
        for name, df in pieces_by_metric.items()
    ]
    totals = (
        union_layers(*area_dfs)
        .groupBy("iso_ter1")
        .agg(*[geo.area_or_zero(F.sum(name)).alias(name) for name in pieces_by_metric])
    )
    return totals.withColumn("any_frac", F.col("any_area") / F.col("zone_area"))


class IncrementalProtectionStore:
    """An append-only store of protection coverage, updated incrementally as protected areas are registered.

    The zones are stored once. Each batch of areas then appends only the parts of zones that no earlier
    batch covered, so stored data is never rewritten and the increments sum to the total protected area.
    """

    _GAINS = "iso_ter1 string, cell long, geometry binary, area double, batch string"
    _MATCHES = "fid long, iso3 string, batch string"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._grid = CellGrid.from_table(spark.read.parquet(f"{folder}/grid"))
        self._zones = spark.read.parquet(f"{folder}/zone_pieces")

    @classmethod
    def create(
        cls,
        eez: DataFrame,
        ebsa: DataFrame,
        mpa: DataFrame,
        settings: StudySettings,
        folder: str,
    ) -> IncrementalProtectionStore:
        """Store the zones and apply ``mpa`` as the ``initial`` batch. An existing store is preserved."""
        spark = eez.sparkSession
        waters = select_territory_zones(eez, settings)
        steps = ResumableSteps(spark, folder, resume=True)
        grid_df = steps.run(
            "grid", lambda: CellGrid.fit(waters, ebsa, mpa).to_table(spark)
        )
        steps.run(
            "zone_pieces",
            lambda: build_zone_pieces(waters, ebsa, CellGrid.from_table(grid_df)),
        )
        store = cls(spark, folder)
        store.apply(mpa, "initial")
        return store

    def apply(self, mpa: DataFrame, batch_id: str) -> None:
        """Add a batch of new protected areas. Idempotent: replaying a batch, or its areas under another ID, has no effect."""
        matches_path = f"{self._folder}/matches/batch={batch_id}"
        if is_complete(self._spark, matches_path):
            return
        new_areas = mpa.join(
            self._read("matches", self._MATCHES).filter(F.col("batch") != batch_id),
            "fid",
            "left_anti",
        )
        study = ProtectionStudy(
            self._grid,
            self._zones,
            checkpoint(build_protected_area_pieces(new_areas, self._grid)),
        )
        matched = checkpoint(study.matched())
        prior_coverage = (
            self._read("gains", self._GAINS)
            .filter(F.col("batch") != batch_id)
            .join(matched, "cell", "left_semi")
        )
        batch_coverage = overlay.clip(
            self._zones, overlay.dissolve(matched, grid=self._grid)
        )
        added_coverage = overlay.erase(
            batch_coverage, overlay.dissolve(prior_coverage, "iso_ter1"), ["iso_ter1"]
        )
        save(added_coverage, f"{self._folder}/gains/batch={batch_id}")
        save(matched.select("fid", "iso3").distinct(), matches_path)

    def effect_of(self, batch_id: str) -> DataFrame:
        """Return each territory's protected area before and after the latest batch, and its count of newly matched areas."""
        prior_area = F.when(F.col("batch") != batch_id, F.col("area"))
        areas = (
            self._read("gains", self._GAINS)
            .unionByName(self._zones.select("iso_ter1"), allowMissingColumns=True)
            .groupBy("iso_ter1")
            .agg(
                geo.area_or_zero(F.sum(prior_area)).alias("area_before"),
                geo.area_or_zero(F.sum("area")).alias("area_after"),
            )
        )
        new_matches = self._read("matches", self._MATCHES).filter(
            F.col("batch") == batch_id
        )
        counts = new_matches.groupBy(F.col("iso3").alias("iso_ter1")).agg(
            F.count("*").alias("n_new")
        )
        return areas.join(counts, "iso_ter1", "left").fillna({"n_new": 0})

    def _read(self, table: str, schema: str) -> DataFrame:
        return load(self._spark, f"{self._folder}/{table}", schema)
