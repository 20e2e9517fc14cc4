"""Deterministic stratified sampling of points within polygons."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions import geometry as geo
from tideline.operators import overlay
from tideline.operators.cells import CellGrid
from tideline.operators.tables import join_null_safe
from tideline.runtime import checkpoint
from tideline.sources.files import expand_rows

_GOLDEN_RATIO = (5**0.5 - 1) / 2
_CROSSINGS_PER_BATCH = 1 << 21
_SHARD_COORDS = 256


def sample_points(
    pieces: DataFrame, key: str, n_points: int, grid: CellGrid = CellGrid()
) -> DataFrame:
    """Sample about ``n_points`` points (``x``, ``y``) per key, evenly distributed over the union of its pieces.

    The union is subdivided into small shards because point placement is quadratic in the vertex count. Points are
    allocated to shards in proportion to area and generated directly inside them. There is no rejection
    sampling, so a thin or winding polygon costs no more than a square.
    """
    shard_columns = F.posexplode(geo.subdivide("geometry", _SHARD_COORDS)).alias(
        "shard", "geometry"
    )
    subdivided = overlay.dissolve(pieces, key, grid=grid).select(
        key, "cell", shard_columns
    )
    shards = checkpoint(overlay.with_box_and_area(subdivided).filter(F.col("area") > 0))
    with_totals = join_null_safe(
        shards, shards.groupBy(key).agg(F.sum("area").alias("total")), [key]
    )

    def hash_uniform(salt: str) -> Column:
        return F.xxhash64(F.lit(salt), key, "cell", "shard") / 2.0**64 + 0.5

    count = F.floor(n_points * F.col("area") / F.col("total") + hash_uniform("count"))
    allocations = with_totals.filter(count > 0).select(
        key, geo.flatten_rings("geometry"), count, hash_uniform("x"), hash_uniform("y")
    )
    input_columns = ["_rings", "_count", "_shift_x", "_shift_y"]
    return expand_rows(
        allocations.toDF(key, *input_columns),
        input_columns,
        _generate_stratified_points,
        "x double, y double",
    )


def _generate_stratified_points(
    rings: bytes, count: int, shift_x: float, shift_y: float
) -> Iterator[tuple[float, float]]:
    """Split a polygon into ``count`` vertical strips of equal area and generate one point in each."""
    edges = _rings_to_edges(rings)
    point_idx = np.arange(count)
    vertex_xs = np.unique(edges[:, 0])
    left, width = vertex_xs[:-1], np.diff(vertex_xs)
    # The polygon's height is linear between consecutive vertex x coordinates, so two scanlines per slab determine it.
    height_q1, height_q3 = (
        _intersect_scanlines(edges, left + fraction * width, np.zeros(len(left)))[0]
        for fraction in (0.25, 0.75)
    )
    areas = width * (height_q1 + height_q3) / 2
    target_areas = (point_idx + shift_x) / count * areas.sum()
    slab = np.minimum(
        np.searchsorted(np.cumsum(areas), target_areas, "right"), len(areas) - 1
    )
    scaled_area = (target_areas - np.cumsum(areas)[slab] + areas[slab]) / width[slab]
    start_height = (1.5 * height_q1 - 0.5 * height_q3)[slab]
    height_delta = 2 * (height_q3 - height_q1)[slab]
    point_height = np.sqrt(
        np.maximum(start_height**2 + 2 * height_delta * scaled_area, 0)
    )
    xs = left[slab] + width[slab] * np.clip(
        2 * scaled_area / np.maximum(start_height + point_height, 1e-300), 0, 1
    )
    return zip(
        xs.tolist(),
        _intersect_scanlines(edges, xs, (point_idx * _GOLDEN_RATIO + shift_y) % 1)[
            1
        ].tolist(),
    )


def _intersect_scanlines(
    edges: np.ndarray, xs: np.ndarray, fractions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vertical scanline's length inside the polygon, and the y with the given fraction of it below."""
    (x0, y0, x1, y1), heights, ys = (
        edges.T,
        np.zeros(len(xs)),
        np.full(len(xs), edges[0, 1]),
    )
    batch_size = max(1, _CROSSINGS_PER_BATCH // len(edges))
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(xs), batch_size)
    ):
        line, edge = np.nonzero((x0 <= xs[batch, None]) != (x1 <= xs[batch, None]))
        if not len(line):
            continue
        y = y0[edge] + (xs[batch][line] - x0[edge]) / (x1 - x0)[edge] * (y1 - y0)[edge]
        y, line = y[np.lexsort((y, line))], line[0::2]
        lengths = y[1::2] - y[0::2]
        heights[batch] = np.bincount(line, lengths, len(xs[batch]))
        target_lengths = (
            np.cumsum(heights[batch]) - (1 - fractions[batch]) * heights[batch]
        )
        span = np.minimum(
            np.searchsorted(np.cumsum(lengths), target_lengths, "right"),
            len(lengths) - 1,
        )
        ys[batch] = y[1::2][span] - (np.cumsum(lengths)[span] - target_lengths)
    return heights, ys


def _rings_to_edges(rings: bytes) -> np.ndarray:
    """Parse the output of :func:`geo.flatten_rings` into one (x0, y0, x1, y1) row per edge."""
    edges, offset = [], 9
    while offset < len(rings):
        (count,) = struct.unpack_from("<I", rings, offset)
        ring = np.frombuffer(rings, "<f8", 2 * count, offset + 4).reshape(-1, 2)
        edges.append(np.hstack([ring[:-1], ring[1:]]))
        offset += 4 + 16 * count
    return np.concatenate(edges)
