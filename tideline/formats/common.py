"""Constants and helpers shared by the vector formats."""

from __future__ import annotations

from collections.abc import Iterable

# EPSG:4326 as well-known text.
WGS84 = (
    'GEOGCS["WGS 84",DATUM["WGS_1984",SPHEROID["WGS 84",6378137,298.257223563]],'
    'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433],AUTHORITY["EPSG","4326"]]'
)


def merge_bounding_boxes(boxes: Iterable[dict | None]) -> list[float] | None:
    """Return the combined ``[xmin, ymin, xmax, ymax]`` of the non-null boxes, or None if there are none."""
    non_null_boxes = [box for box in boxes if box is not None]
    aggregators = {"xmin": min, "ymin": min, "xmax": max, "ymax": max}
    return (
        [
            aggregate(box[bound] for box in non_null_boxes)
            for bound, aggregate in aggregators.items()
        ]
        if non_null_boxes
        else None
    )
