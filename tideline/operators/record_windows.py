"""Spatially filtered reads of large Shapefiles that decode only the records near a region.

Every record starts with its bounding box. An index of these boxes (:mod:`tideline.sinks.record_index`) is joined
to the cells that the region overlaps. Geometries and attributes are then read only for the matching records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions import boxes
from tideline.functions import geometry as geo
from tideline.operators.cells import CellGrid
from tideline.runtime import broadcast_if_small, checkpoint
from tideline.sinks.record_index import IndexedSets
from tideline.sources import vector

# If a bounding box spans more cells than this, reading the record is cheaper than looking up its cells.
_MAX_CELLS_PER_BOX = 1024


def read_records_near(
    index: IndexedSets, region: DataFrame, range_bytes: int = vector.RANGE_BYTES
) -> DataFrame:
    """Read a superset of the records that intersect ``region``, like :func:`tideline.sources.vector.read_shapefiles`.

    Stored bounding boxes are trusted unless they are inverted or outside world bounds. Null shapes produce no
    rows, and corruption in skipped records is not detected.
    """
    records = vector.read_selected_records(
        index.ranges, _filter_index_by_region(index, region), range_bytes
    )
    return records.unionByName(index.problems(), allowMissingColumns=True)


def _filter_index_by_region(index: IndexedSets, region: DataFrame) -> DataFrame:
    """Filter by one region envelope per cell, so a record yields at most one row per cell, however dense the cell."""
    grid, box = CellGrid.fit(region), F.col("box")
    pieces = grid.cut(region.select("geometry"))
    cell_envelopes = checkpoint(
        pieces.groupBy("cell").agg(boxes.envelope_agg(box).alias("reached"))
    )
    (bounds,) = cell_envelopes.agg(
        boxes.envelope_agg(boxes.expand(F.col("reached"), geo.CONTACT_TOLERANCE))
    ).first()
    records = index.within(*bounds)
    n_cells = ((box.xmax - box.xmin) / grid.size + 1) * (
        (box.ymax - box.ymin) / grid.size + 1
    )
    is_filterable = F.col("tile").isNotNull() & (n_cells <= _MAX_CELLS_PER_BOX)
    cells = F.when(
        is_filterable, grid.cells_under(boxes.expand(box, geo.CONTACT_TOLERANCE))
    )
    candidates = records.withColumn("cell", F.explode(cells)).join(
        broadcast_if_small(cell_envelopes), "cell"
    )
    matches = candidates.filter(
        boxes.near(box, F.col("reached"), geo.CONTACT_TOLERANCE)
    )
    return matches.select(*records.columns).union(records.filter(~is_filterable))
