"""Helpers for building and parsing WKB test geometries."""

import math
import struct


def rectangle_ring(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


def polygon(*rings):
    closed_rings = [[*points, points[0]] for points in rings]
    packed_rings = [
        struct.pack("<I", len(points))
        + b"".join(struct.pack("<dd", *point) for point in points)
        for points in closed_rings
    ]
    return struct.pack("<BII", 1, 3, len(rings)) + b"".join(packed_rings)


def multipolygon(*polygons):
    return struct.pack("<BII", 1, 6, len(polygons)) + b"".join(polygons)


def box(x0, y0, x1, y1):
    return polygon(rectangle_ring(x0, y0, x1, y1))


def random_polygon(rng, x, y, radius, corners=9):
    """Return a random star-shaped polygon as WKB."""
    polar_coords = [
        (2 * math.pi * i / corners, radius * rng.uniform(0.5, 1))
        for i in range(corners)
    ]
    return polygon(
        [
            (x + length * math.cos(angle), y + length * math.sin(angle))
            for angle, length in polar_coords
        ]
    )


def parse_rings(wkb):
    """Parse little-endian WKB and return each polygon's rings as lists of points."""
    offset = 0

    def unpack(fmt):
        nonlocal offset
        offset += struct.calcsize(fmt)
        return struct.unpack_from(fmt, wkb, offset - struct.calcsize(fmt))

    def read_polygons():
        _, geometry_type, count = unpack("<BII")
        if geometry_type == 3:
            return (
                [[[unpack("<dd") for _ in range(*unpack("<I"))] for _ in range(count)]]
                if count
                else []
            )
        return [part for _ in range(count) for part in read_polygons()]

    return read_polygons()


EMPTY = multipolygon()
BOW_TIE = polygon([(0, 0), (2, 2), (2, 0), (0, 2)])
