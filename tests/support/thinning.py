"""Assertions for the invariants of geometry simplification."""

import numpy as np

from tests.support.shapes import parse_rings


def assert_valid_simplification(original, simplified, tolerance):
    """Assert that validity is preserved and every ring keeps at least four original coordinates and stays within tolerance."""
    assert simplified.valid or not original.valid
    for old_rings, new_rings in zip(
        parse_rings(original.wkb), parse_rings(simplified.wkb), strict=True
    ):
        for old_ring, new_ring in zip(old_rings, new_rings, strict=True):
            assert len(new_ring) >= 4 and set(new_ring) <= set(old_ring)
            assert _max_distance_to_path(
                np.array(old_ring), np.array(new_ring)
            ) <= tolerance * (1 + 1e-9)


def _max_distance_to_path(points, path):
    min_distances = np.full(len(points), np.inf)
    for start, segment in zip(path, np.diff(path, axis=0)):
        fraction = np.clip(
            (points - start) @ segment / max(segment @ segment, 1e-300), 0, 1
        )
        min_distances = np.minimum(
            min_distances, np.hypot(*(points - start - fraction[:, None] * segment).T)
        )
    return min_distances.max()
