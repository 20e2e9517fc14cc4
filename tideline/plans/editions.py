"""Write editions of the significant areas as GeoJSON snapshots and compute the changes between them."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import geometry as geo
from tideline.functions import names
from tideline.operators import overlay
from tideline.operators.cells import CellGrid
from tideline.operators.tables import keep_latest
from tideline.plans.exchange import ingest_geojson_files
from tideline.plans.registry import DOCUMENT_SUFFIX
from tideline.plans.territories import select_territory_zones
from tideline.runtime import checkpoint, run_concurrently, with_columns_evaluated_once
from tideline.sinks.files import escape_path_segment, save_files
from tideline.sinks.tables import publish, save
from tideline.sources import web
from tideline.sources.listing import list_files
from tideline.sources.tables import StudySettings


def write_edition_snapshot(
    responses: DataFrame, folder: str, before: datetime | None = None
) -> None:
    """Overwrite ``folder`` with the latest registry documents, using only responses fetched ``before`` a time, if given.

    A URL gets a file if its latest definitive response is a 200, and no file if it is a 404 or 410.
    Many URLs share a base name, so file names are prefixed with a hash of the URL.
    """
    url, status = F.col("url"), F.col("status")
    eligible = (
        responses if before is None else responses.filter(F.col("fetched_at") < before)
    )
    definitive = eligible.filter(
        url.endswith(DOCUMENT_SUFFIX)
        & status.isin(web.HTTP_OK, *web.HTTP_NOT_FOUND_STATUSES)
    )
    documents = keep_latest(definitive, ["url"], web.ATTEMPT_ORDER_COLUMNS).filter(
        status == web.HTTP_OK
    )
    file_name = F.concat_ws(
        "-",
        F.sha2(url, 256).substr(1, 32),
        F.right(escape_path_segment(names.base_name(url)), F.lit(100)),
    )
    files = documents.select(
        file_name.alias("file_path"), F.coalesce("body", F.lit(b"")).alias("content")
    )
    save_files(checkpoint(files), folder, by_task=True)


def compare_editions(
    spark: SparkSession,
    old_folder: str,
    new_folder: str,
    eez: DataFrame,
    mpa: DataFrame,
    settings: StudySettings,
    output: str,
) -> DataFrame:
    """Compute each territory's old, new, gained and lost significant area, and how much of the gain is unprotected.

    Publishes the layers ``gained_significant_areas`` and ``lost_significant_areas``, and returns ``change_totals``.
    Each edition's features and ``unreadable_files`` are saved under ``inputs``.
    """

    def ingest_edition(name: str, folder: str) -> DataFrame:
        features = ingest_geojson_files(
            list_files(spark, folder, f"*{DOCUMENT_SUFFIX}"), f"{output}/inputs/{name}"
        )
        return features.select("geometry", F.lit(name == "new").alias("is_new"))

    old, new = run_concurrently(
        spark,
        partial(ingest_edition, "old", old_folder),
        partial(ingest_edition, "new", new_folder),
    )
    # Most geometries are in both editions. Deduplicate them so each is cut, unioned and measured only once.
    edition_flags = [
        F.bool_or(~F.col("is_new")).alias("in_old"),
        F.bool_or("is_new").alias("in_new"),
    ]
    sites = checkpoint(old.union(new).groupBy("geometry").agg(*edition_flags))
    zones = select_territory_zones(eez, settings)
    grid = CellGrid.fit(zones, sites, mpa)
    # Force a sort-merge join: Spark cannot estimate the size of cut geometries and would broadcast a whole layer via the driver.
    changes = _diff_editions(grid.cut(sites), grid).hint("merge")
    territories = overlay.dissolve(
        grid.cut(zones.select("iso_ter1", "geometry")), "iso_ter1", grid=grid
    )
    pieces = checkpoint(
        overlay.join_cell_masks(territories, changes, "inner").select(
            "iso_ter1",
            "cell",
            *[
                geo.shared_area("geometry", name).alias(f"{name}_area")
                for name in ("kept", "removed", "added")
            ],
            *[
                geo.intersection("geometry", name).alias(name)
                for name in ("gained", "lost")
            ],
        )
    )

    def publish_change_layer(name: str) -> DataFrame:
        geometries = pieces.select(
            "iso_ter1", "cell", F.col(name).alias("geometry")
        ).filter(geo.area("geometry") > 0)
        layer = overlay.assemble_features(geometries, ["iso_ter1"]).filter(
            geo.area("geometry") >= geo.MIN_AREA
        )
        return publish(layer, f"{name}_significant_areas", output)

    mpa_pieces = grid.cut(mpa.select("geometry")).join(
        pieces.filter(geo.area("gained") > 0), "cell", "left_semi"
    )
    protected = overlay.masks(mpa_pieces, grid, protected=F.lit(True))
    save_totals = partial(
        save, _aggregate_change_totals(pieces, protected), f"{output}/change_totals"
    )
    return run_concurrently(
        spark,
        save_totals,
        partial(publish_change_layer, "gained"),
        partial(publish_change_layer, "lost"),
    )[0]


def _diff_editions(pieces: DataFrame, grid: CellGrid) -> DataFrame:
    """Build per-cell masks of unchanged geometries (``kept``) and of the ``removed`` and ``added`` areas outside them.

    ``lost`` and ``gained`` are the parts of ``removed`` and ``added`` that the other edition does not cover.
    Differences are only computed for changed geometries, so most cells skip that step.
    """
    in_old, in_new = F.col("in_old"), F.col("in_new")
    masks = overlay.masks(pieces, grid, kept=in_old & in_new, old=~in_new, new=~in_old)
    diffs = with_columns_evaluated_once(
        masks,
        removed=geo.difference("old", "kept"),
        added=geo.difference("new", "kept"),
    )
    changes = with_columns_evaluated_once(
        diffs,
        gained=geo.difference("added", "old"),
        lost=geo.difference("removed", "new"),
    )
    return changes.drop("old", "new")


def _aggregate_change_totals(pieces: DataFrame, protected: DataFrame) -> DataFrame:
    areas = {
        "old_area": F.zeroifnull("kept_area") + F.zeroifnull("removed_area"),
        "new_area": F.zeroifnull("kept_area") + F.zeroifnull("added_area"),
        "gained_area": geo.area("gained"),
        "lost_area": geo.area("lost"),
        "gained_unprotected": geo.area(geo.difference("gained", "protected")),
    }
    sums = [geo.area_or_zero(F.sum(area)).alias(name) for name, area in areas.items()]
    totals = overlay.join_cell_masks(pieces, protected).groupBy("iso_ter1").agg(*sums)
    return totals.filter(F.col("old_area") + F.col("new_area") > 0)
