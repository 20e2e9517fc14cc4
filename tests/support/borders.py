"""Brute-force reference implementation for shared borders and touch points.

Runs point-in-polygon tests just to either side of each boundary segment, using exact rational arithmetic.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tests.support.shapes import parse_rings

_STEP = Fraction(1, 10**40)
_NUDGE = Fraction(1, 10**90)


class EdgeIndex:
    def __init__(self, wkb):
        edges = [
            pair
            for polygon in parse_rings(wkb)
            for ring in polygon
            for pair in pairwise(ring)
            if pair[0] != pair[1]
        ]
        self._ends = np.array(edges, float)
        self._low, self._high = (
            self._ends.min(axis=1) - 1e-9,
            self._ends.max(axis=1) + 1e-9,
        )

    def near(self, *corners):
        low = np.array(corners, float).min(axis=0)
        high = np.array(corners, float).max(axis=0)
        candidates = self._ends[((self._low <= high) & (low <= self._high)).all(axis=1)]
        return [
            [tuple(map(Fraction, end)) for end in edge] for edge in candidates.tolist()
        ]

    def contain(self, point):
        edges = self.near(point, (math.inf, point[1]))
        crossing_edges = [
            (a, b) for a, b in edges if (a[1] > point[1]) != (b[1] > point[1])
        ]
        return (
            sum(
                (_orientation(a, b, point) > 0) == (b[1] > a[1])
                for a, b in crossing_edges
            )
            % 2
            == 1
        )


def find_contacts(zone, sites):
    """Return the shared border as a list of (start, end) segments, and the set of isolated touch points.

    ``zone`` and each item of ``sites`` must be the WKB of a valid geometry.
    """
    zone, sites = EdgeIndex(zone), [EdgeIndex(site) for site in sites]
    border, points, non_isolated = [], set(), set()
    for edge in zone.near((-math.inf,) * 2, (math.inf,) * 2):
        candidates = [
            (site, other, _edge_intersection(edge, other))
            for site in sites
            for other in site.near(*edge)
        ]
        for site, other, fractions in (
            candidate for candidate in candidates if candidate[2]
        ):
            points.add(_interpolate(edge, fractions[0]))
            probes = [
                probe
                for step in (-_STEP, _STEP)
                for probe in _offset_points(other, fractions[1] + step)
            ]
            if any(site.contain(probe) and zone.contain(probe) for probe in probes):
                non_isolated.add(_interpolate(edge, fractions[0]))
        breakpoints = {fractions[0] for *_, fractions in candidates if fractions}
        for low, high in pairwise(
            sorted({Fraction(0), Fraction(1), *breakpoints} if candidates else ())
        ):
            outer, inner = sorted(
                _offset_points(edge, (low + high) / 2), key=zone.contain
            )
            covered, adjacent = (
                any(site.contain(probe) for site in sites) for probe in (inner, outer)
            )
            non_isolated.update(
                [_interpolate(edge, low), _interpolate(edge, high)]
                if covered or adjacent
                else []
            )
            border += (
                [(_interpolate(edge, low), _interpolate(edge, high))]
                if adjacent and not covered
                else []
            )
    return border, points - non_isolated


def _orientation(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _edge_intersection(edge, other):
    """Return the intersection as a fraction along each edge, or None if the edges are disjoint or parallel."""
    orientations = [
        [_orientation(*line, end) for end in ends]
        for ends, line in ((edge, other), (other, edge))
    ]
    if all(first != last and first * last <= 0 for first, last in orientations):
        return [first / (first - last) for first, last in orientations]
    return None


def _interpolate(edge, fraction):
    return tuple(start + fraction * (end - start) for start, end in zip(*edge))


def _offset_points(edge, fraction):
    (x, y), (dx, dy) = _interpolate(edge, fraction), (
        end - start for start, end in zip(*edge)
    )
    return [(x + offset * dy, y - offset * dx) for offset in (_NUDGE, -_NUDGE)]
