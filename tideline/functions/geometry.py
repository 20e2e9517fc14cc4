"""Column functions for WKB geometries.

These run in the JVM, so geometries are never serialized to a Python worker. Coordinates are in degrees
and treated as planar. Null input returns null unless documented otherwise. Overlay operations and
spatial predicates require valid geometries; use :func:`repair` to fix invalid ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideline.functions.jvm import call

Col = Column | str

MIN_AREA = 1e-12
"""Areas below this threshold, in square degrees, are treated as zero."""

CONTACT_TOLERANCE = 1e-12
"""Gaps below this threshold, in degrees, are rounding error from splitting an edge and are treated as touching."""


def from_wkt(text: Col) -> Column:
    """Parse well-known text (WKT) to WKB."""
    return call("geom_from_wkt", text)


def empty() -> Column:
    """Return an empty MultiPolygon."""
    return from_wkt(F.lit("MULTIPOLYGON EMPTY"))


def to_wkt(shape: Col) -> Column:
    """Convert a geometry to human-readable well-known text (WKT)."""
    return call("geom_to_wkt", shape)


def from_geojson(text: Col) -> Column:
    """Parse a GeoJSON geometry or feature to 2D WKB. Returns null if the geometry is missing or malformed."""
    return call("geom_from_geojson", text)


def from_segments(endpoints: Col) -> Column:
    """Build a merged MultiLineString from a flat array of x1, y1, x2, y2 values.

    Returns a MultiPoint if every segment has zero length.
    """
    return call("geom_from_stretches", endpoints)


def is_well_formed_wkb(shape: Col) -> Column:
    """Return whether the bytes are well-formed WKB. All other functions fail on malformed WKB."""
    return call("geom_is_readable", shape)


def state(shape: Col) -> Column:
    """Classify a geometry as ``null``, ``empty``, ``valid`` or ``invalid`` per OGC Simple Features. Never null."""
    return F.coalesce(call("geom_state", shape), F.lit("null"))


def shape_stats(shape: Col) -> Column:
    """Return a struct of ``n_polygons``, ``n_holes``, ``n_outer_coords``, ``n_coords`` and ``box``.

    Counts include each ring's closing point. ``box`` is null for an empty geometry.
    """
    return call("geom_measure", shape)


def polygon_stats(shape: Col) -> Column:
    """Return an array with the ``n_coords``, ``box`` and ``area`` of each polygon."""
    return call("geom_polygon_sizes", shape)


def count_outer_coords(shape: Col) -> Column:
    """Count the exterior ring coordinates, on which upload limits are based. Returns 0 for a null geometry."""
    return F.coalesce(shape_stats(shape).n_outer_coords, F.lit(0))


def area(shape: Col) -> Column:
    """Return the planar area in square degrees."""
    return call("geom_area", shape)


def length(shape: Col) -> Column:
    """Return the total planar length of all lines and rings, in degrees."""
    return call("geom_length", shape)


def area_km2(shape: Col) -> Column:
    """Return the spherical area in square kilometres, treating edges as straight in longitude and latitude."""
    return call("geom_area_km2", shape)


def area_or_zero(value: Column) -> Column:
    """Replace null areas and areas below ``MIN_AREA`` with 0. Apply this after summing, not before."""
    return F.when(value >= MIN_AREA, value).otherwise(0.0)


def repaired_area(shape: Col) -> Column:
    """Return the planar area of a geometry, repairing it first if it is invalid."""
    return area(repair(shape))


def vertex_fingerprint(shape: Col) -> Column:
    """Return an order-independent hash of the distinct coordinates, or null for an empty geometry."""
    return F.unhex(F.sha2(call("geom_vertex_set", shape), 256))


def interior_point(shape: Col) -> Column:
    """Return a representative point well inside the geometry, as a struct of ``x`` and ``y``."""
    return call("geom_inner_point", shape)


def polygons(shape: Col) -> Column:
    """Return an array of the non-empty polygons, unmodified and in their original order."""
    return call("geom_polygons", shape)


def repair(shape: Col) -> Column:
    """Rebuild an invalid geometry as the union of the areas inside its exterior rings, each minus its holes.

    Bow-tie polygons become two triangles, overlapping polygons are merged, and spikes are removed.
    Valid geometries are returned unchanged, byte for byte.
    """
    return call("geom_repair", shape)


def simplify(shape: Col, tolerance: float) -> Column:
    """Simplify a geometry within ``tolerance``, preserving validity and keeping every ring.

    A ring smaller than the tolerance is reduced to a triangle where neighbouring rings allow. Returns null
    in the rare case that a geometry cannot be simplified under these constraints.
    """
    if tolerance < 0:
        raise ValueError("the tolerance must not be negative")
    return call("geom_simplify", shape, F.lit(float(tolerance)))


def subdivide(shape: Col, max_coords: int) -> Column:
    """Split a geometry into an array of non-overlapping parts, each with at most ``max_coords`` coordinates."""
    if max_coords < 8:
        raise ValueError("max_coords must be at least 8, as cutting adds corners")
    return call("geom_subdivide", shape, F.lit(max_coords))


def flatten_rings(shape: Col) -> Column:
    """Pack all rings into one WKB polygon, with exterior rings clockwise and holes counter-clockwise."""
    return call("geom_flatten_rings", shape)


def nest_rings(rings: Col) -> Column:
    """Invert :func:`flatten_rings`, assigning each hole to the smallest exterior ring that contains it."""
    return call("geom_nest_rings", rings)


def within(a: Col, b: Col, distance: float = 0.0) -> Column:
    """Return whether the geometries are at most ``distance`` apart. At 0 they must overlap or touch."""
    return call("geom_within", a, b, F.lit(float(distance)))


def distance(a: Col, b: Col) -> Column:
    """Return the minimum distance between the geometries: 0 if they intersect, null if either is empty."""
    return call("geom_distance", a, b)


def holds(shape: Col, x: Col, y: Col) -> Column:
    """Return whether the geometry covers the point, i.e. the point is in its interior or on its boundary."""
    return call("geom_holds", shape, x, y)


def contains_point(shape: Col, x: Col, y: Col) -> Column:
    """Return whether the point is strictly inside the geometry (not on its boundary), using an exact test."""
    return call("geom_encloses", shape, x, y)


def share_edge(a: Col, b: Col) -> Column:
    """Return whether the geometries intersect in more than isolated points."""
    return call("geom_share_edge", a, b)


def intersection(a: Col, b: Col) -> Column:
    """Return the intersection as a MultiPolygon, which is empty if the geometries only touch."""
    return call("geom_intersection", a, b)


def shared_area(a: Col, b: Col) -> Column:
    """Return the planar area of the intersection."""
    return call("geom_shared_area", a, b)


def difference(a: Col, b: Col) -> Column:
    """Subtract ``b`` from ``a``. Returns ``a`` unchanged if ``b`` is null."""
    return F.coalesce(call("geom_difference", a, b), a)


def union_agg(shape: Col) -> Column:
    """Aggregate function: return the union of a group's geometries, or null if it has none. Combines map-side."""
    return call("geom_union_agg", shape)
