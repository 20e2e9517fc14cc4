"""Propose regional seagrass zones by grid-based clustering, tuned on the zones an analyst drew for other countries.

The only hyperparameter is the clustering distance (the ``reach`` column), which sets the grid cell size.
Polygons share a cluster if a chain of adjacent, occupied cells connects their centres. Every candidate
distance is scored against the drawn zones of every country. Each country then gets the distance that scored
best on all the others (leave-one-country-out cross-validation), so its own zones only provide a held-out score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions import geometry as geo
from tideline.operators.components import with_connected_component
from tideline.operators.ranking import with_group_index
from tideline.plans.zones import assign_to_drawn_zones, polygons_with_centres
from tideline.runtime import checkpoint

CANDIDATE_DISTANCES = (0.005, 0.01, 0.015, 0.02, 0.03, 0.05, 0.1, 0.3)
"""Candidate clustering distances in degrees. The middle one is the fallback when there are no drawn zones to tune on."""

_CELL_KEY = ["iso3", "reach", "square_x", "square_y"]


def propose_regions(
    beds: DataFrame,
    drawn_zones: DataFrame,
    distances: Sequence[float] = CANDIDATE_DISTANCES,
) -> DataFrame:
    """Return one row per proposed zone, with its ``zone_index`` in the country, ``n_polygons`` and outline ``geometry``.

    ``reach`` is the clustering distance selected for the country. ``agreement`` is the B-cubed F-score (0 to 1)
    of the proposal against the country's own drawn zones, or null if it has none.
    """
    polygons = polygons_with_centres(
        beds.filter(F.col("iso3").isNotNull()).select("fid", "iso3", "geometry")
    )
    polygons = checkpoint(assign_to_drawn_zones(polygons.drop("geometry"), drawn_zones))
    candidates = _assign_grid_cells(
        polygons.withColumn(
            "reach", F.explode(F.lit([float(distance) for distance in distances]))
        )
    )
    cell_counts = checkpoint(
        candidates.groupBy(*_CELL_KEY, "zone_id").agg(F.count("*").alias("n"))
    )
    labelled_cells = checkpoint(
        _label_connected_cells(cell_counts.select(*_CELL_KEY).distinct())
    )
    best_distances = _select_best_distance(
        cell_counts.join(labelled_cells, _CELL_KEY),
        fallback=sorted(distances)[len(distances) // 2],
    )
    regions = (
        _assign_grid_cells(polygons.join(best_distances, "iso3"))
        .join(labelled_cells, _CELL_KEY)
        .groupBy("iso3", "reach", "agreement", "region")
        .agg(
            F.count("*").alias("n_polygons"),
            F.min(F.struct("fid", "polygon_no")).alias("first"),
            _bounding_octagon().alias("geometry"),
        )
    )
    indexed = with_group_index(regions, ["iso3"], ["first"], "zone_index")
    return indexed.select(
        "iso3", "zone_index", "n_polygons", "reach", "agreement", "geometry"
    )


def _assign_grid_cells(polygons: DataFrame) -> DataFrame:
    return polygons.withColumns(
        {f"square_{axis}": F.floor(F.col(axis) / F.col("reach")) for axis in "xy"}
    )


def _label_connected_cells(cells: DataFrame) -> DataFrame:
    """Add each occupied cell's connected component as ``region``, using 8-connectivity (sides and corners)."""
    nodes = checkpoint(cells.withColumn("node", F.monotonically_increasing_id()))
    forward_neighbours = [
        F.struct(
            (F.col("square_x") + dx).alias("square_x"),
            (F.col("square_y") + dy).alias("square_y"),
        )
        for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    neighbours = nodes.select(
        "iso3",
        "reach",
        F.col("node").alias("other_node"),
        F.inline(F.array(*forward_neighbours)),
    )
    edges = nodes.join(neighbours, _CELL_KEY).select("node", "other_node")
    return with_connected_component(nodes, "node", edges, "region").drop("node")


def _select_best_distance(cell_counts: DataFrame, fallback: float) -> DataFrame:
    """For each country, select the distance that scores best on all other countries, with its held-out ``agreement``."""
    candidate_keys = ["iso3", "reach"]
    n_in_drawn_zone = F.sum(
        F.when(F.col("zone_id").isNotNull(), F.col("n").cast("double"))
    )
    contingency_table = cell_counts.groupBy(*candidate_keys, "region", "zone_id").agg(
        n_in_drawn_zone.alias("n")
    )
    # B-cubed: each polygon's score is the fraction of its cluster that shares its label in the other clustering.
    cluster_scores = (
        contingency_table.unpivot(
            [*candidate_keys, "n"], ["region", "zone_id"], "grouping", "group"
        )
        .groupBy(*candidate_keys, "grouping", "group")
        .agg(
            (F.sum(F.col("n") ** 2) / F.sum("n")).alias("score"), F.sum("n").alias("n")
        )
    )
    is_proposed = F.col("grouping") == "region"
    totals = cluster_scores.groupBy(*candidate_keys).agg(
        F.sum(F.when(is_proposed, F.col("score"))).alias("precision"),
        F.sum(F.when(~is_proposed, F.col("score"))).alias("recall"),
        F.sum(F.when(is_proposed, F.col("n"))).alias("n"),
    )
    held_out_totals = [F.col(name) for name in ("precision", "recall", "n")]
    training_totals = [
        F.sum(total).over(Window.partitionBy("reach")) - F.coalesce(total, F.lit(0.0))
        for total in held_out_totals
    ]
    ranking_key = F.struct(
        F.round(_f_score(*training_totals), 9),
        -F.abs(F.col("reach") - fallback),
        "reach",
        _f_score(*held_out_totals).alias("agreement"),
    )
    best = (
        totals.select("iso3", ranking_key.alias("merit"))
        .groupBy("iso3")
        .agg(F.max("merit").alias("best"))
    )
    return best.select("iso3", "best.reach", "best.agreement")


def _f_score(precision_sum: Column, recall_sum: Column, n: Column) -> Column:
    return F.try_divide(
        2 * precision_sum * recall_sum, (precision_sum + recall_sum) * n
    )


def _bounding_octagon() -> Column:
    """Aggregate a region's bounding boxes into an octagon from their extremes in eight directions, padded by ``reach`` / 2."""
    box, margin = F.col("box"), F.col("reach") / 2

    def compute_padded_bounds(
        low: Column, high: Column, margin_scale: float = 1.0
    ) -> tuple[Column, Column]:
        return F.min(low) - margin * margin_scale, F.max(high) + margin * margin_scale

    west, east = compute_padded_bounds(box.xmin, box.xmax)
    south, north = compute_padded_bounds(box.ymin, box.ymax)
    south_west, north_east = compute_padded_bounds(
        box.xmin + box.ymin, box.xmax + box.ymax, math.sqrt(2)
    )
    north_west, south_east = compute_padded_bounds(
        box.xmin - box.ymax, box.xmax - box.ymin, math.sqrt(2)
    )
    corners = [
        (south_west - south, south),
        (south_east + south, south),
        (east, east - south_east),
        (east, north_east - east),
        (north_east - north, north),
        (north_west + north, north),
        (west, west - north_west),
        (west, south_west - west),
    ]
    ring = F.concat_ws(
        ",",
        *[
            F.concat_ws(" ", x.cast("string"), y.cast("string"))
            for x, y in [*corners, corners[0]]
        ],
    )
    return geo.from_wkt(F.format_string("POLYGON((%s))", ring))
