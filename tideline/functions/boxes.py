"""Native expressions over bounding boxes, which are structs of ``xmin``, ``ymin``, ``xmax`` and ``ymax``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def of(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """A box from its sides."""
    return F.struct(
        xmin.alias("xmin"), ymin.alias("ymin"), xmax.alias("xmax"), ymax.alias("ymax")
    )


def expand(box: Column, margin: float) -> Column:
    """The box with every side moved outward."""
    return of(
        box.xmin - margin, box.ymin - margin, box.xmax + margin, box.ymax + margin
    )


def centre(box: Column) -> tuple[Column, Column]:
    """The x and y of the middle."""
    return (box.xmin + box.xmax) / 2, (box.ymin + box.ymax) / 2


def near(a: Column, b: Column, margin: float = 0.0) -> Column:
    """Whether the boxes are at most ``margin`` apart along both axes."""
    return (
        (a.xmin - b.xmax <= margin)
        & (b.xmin - a.xmax <= margin)
        & (a.ymin - b.ymax <= margin)
        & (b.ymin - a.ymax <= margin)
    )


def distance(a: Column, b: Column) -> Column:
    """The gap between the boxes, which no two shapes inside them can undercut."""
    zero = F.lit(0.0)
    across = F.greatest(a.xmin - b.xmax, b.xmin - a.xmax, zero)
    along = F.greatest(a.ymin - b.ymax, b.ymin - a.ymax, zero)
    return F.hypot(across, along)


def envelope_agg(box: Column) -> Column:
    """Aggregate: the box around a group's boxes."""
    return of(F.min(box.xmin), F.min(box.ymin), F.max(box.xmax), F.max(box.ymax))
