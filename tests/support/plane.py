"""Brute-force reference geometry that calls JTS on whole shapes, bypassing the library's adapter and cell grid."""

from functools import cached_property


class GeometryEngine:
    def __init__(self, spark):
        jts = spark._jvm.org.locationtech.jts
        self.overlay = jts.operation.overlayng.OverlayNGRobust
        self.fixer = jts.geom.util.GeometryFixer
        self.douglas_peucker = jts.simplify.DouglasPeuckerSimplifier
        self.writer = jts.io.WKBWriter(2, jts.io.ByteOrderValues.LITTLE_ENDIAN)
        self._wkb = jts.io.WKBReader()
        self._wkt = jts.io.WKTReader()
        self._list = spark._jvm.java.util.ArrayList

    def read(self, wkb):
        return (
            self.text("MULTIPOLYGON EMPTY")
            if wkb is None
            else Shape(self, self._wkb.read(bytes(wkb)))
        )

    def text(self, wkt):
        return Shape(self, self._wkt.read(wkt))

    def point(self, x, y):
        return self.text(f"POINT({x} {y})")

    def rectangle(self, x0, y0, x1, y1):
        return self.text(
            f"POLYGON(({x0} {y0},{x1} {y0},{x1} {y1},{x0} {y1},{x0} {y0}))"
        )

    def union(self, shapes):
        geometries = self._list()
        for shape in shapes:
            geometries.add(shape.java)
        return (
            self.read(None)
            if geometries.isEmpty()
            else Shape(self, self.overlay.union(geometries))
        )


class Shape:
    def __init__(self, engine, jts_geometry):
        self.plane, self.java = engine, jts_geometry

    @cached_property
    def area(self):
        area = self.java.getArea()
        return area if area >= 1e-12 else 0.0

    @cached_property
    def box(self):
        envelope = self.java.getEnvelopeInternal()
        return (
            None
            if envelope.isNull()
            else (
                envelope.getMinX(),
                envelope.getMinY(),
                envelope.getMaxX(),
                envelope.getMaxY(),
            )
        )

    @property
    def centre(self):
        return (self.box[0] + self.box[2]) / 2, (self.box[1] + self.box[3]) / 2

    @cached_property
    def valid(self):
        return self.java.isValid()

    @cached_property
    def repaired(self):
        return (
            self if self.valid else Shape(self.plane, self.plane.fixer.fix(self.java))
        )

    @cached_property
    def polygons(self):
        parts = [self.java.getGeometryN(i) for i in range(self.java.getNumGeometries())]
        return [
            Shape(self.plane, part)
            for part in parts
            if part.getDimension() == 2 and not part.isEmpty()
        ]

    @property
    def wkb(self):
        return bytes(self.plane.writer.write(self.java))

    @property
    def n_coords(self):
        return self.java.getNumPoints()

    @property
    def n_outer_coords(self):
        return sum(
            polygon.java.getExteriorRing().getNumPoints() for polygon in self.polygons
        )

    def box_gap(self, other):
        if self.box is None or other.box is None:
            return float("inf")
        return max(
            0,
            *[
                a.box[axis] - b.box[axis + 2]
                for a, b in ((self, other), (other, self))
                for axis in (0, 1)
            ],
        )

    def meets(self, other):
        return self.box_gap(other) == 0 and self.java.intersects(other.java)

    def holds(self, x, y):
        in_bbox = (
            self.box is not None
            and self.box[0] <= x <= self.box[2]
            and self.box[1] <= y <= self.box[3]
        )
        return in_bbox and self.java.intersects(self.plane.point(x, y).java)

    def distance(self, other):
        return self.java.distance(other.java)

    def __and__(self, other):
        """Return the polygonal part of the intersection, dropping lines and points."""
        intersection = Shape(
            self.plane, self.plane.overlay.overlay(self.java, other.java, 1)
        )
        return (
            intersection
            if intersection.java.getGeometryType().endswith("Polygon")
            else self.plane.union(intersection.polygons)
        )

    def __sub__(self, other):
        return Shape(self.plane, self.plane.overlay.overlay(self.java, other.java, 3))
