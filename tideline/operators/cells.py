"""Spatial partitioning shared by all joins and overlays.

Geometries are split along a grid before they are shuffled. A spatial join then becomes an equi-join on
the cell, a dissolve becomes a grouped aggregate, and areas can be summed across cells. No row or task
holds a whole territory, and a skewed territory with a third of all geometries is spread over its cells.

A table of *pieces* has the layer's own columns plus ``cell``, ``geometry``, ``box`` and ``area``.
"""

from __future__ import annotations

import json
import logging
import math
import struct
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import geometry as geo
from tideline.functions.jvm import call
from tideline.runtime import columns_except

MAX_DEPTH = 14
MAX_LISTED_CELLS = 4_000_000

_MAX_CELLS_ALONG = 8
_POLYGONS_PER_BUCKET = 2048

# A cell id is 4 bits of level, then 29 bits each of offset column and row, as in Cells.java.
_AXIS_BITS = 29
_AXIS_OFFSET = 1 << (_AXIS_BITS - 1)


@dataclass(frozen=True)
class CellGrid:
    """A quadtree grid of square cells of ``size`` degrees. Cells listed in ``quartered`` are split into four.

    ``piles`` lists the skewed cells that subdivision cannot balance, keyed by the number of buckets they need.
    """

    size: float = 1.0
    quartered: tuple[int, ...] = ()
    piles: dict[int, list[int]] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        if math.frexp(self.size)[0] != 0.5:
            raise ValueError(
                "the cell size must be a power of two, so that cell borders are exact numbers"
            )

    @classmethod
    def fit(
        cls, *layers: DataFrame, size: float = 1.0, max_coords: int = 16_000
    ) -> CellGrid:
        """Fit a grid to the layers, subdividing cells that hold more than ``max_coords`` coordinates.

        Whatever its extent, a polygon counts toward the load of cells that it covers little of and that
        split it into only a few pieces. Smaller cells would fragment it without separating it from its
        neighbours, so cells with many such polygons are marked as skewed. The grid only affects load
        balancing, never results.
        """
        geometries = reduce(
            DataFrame.union, [layer.select("geometry") for layer in layers]
        )
        polygons = geometries.select(F.inline(geo.polygon_stats("geometry")))
        box, level = F.col("box"), F.col("level")
        extent = F.greatest(box.xmax - box.xmin, box.ymax - box.ymin)
        min_cell_size = F.greatest(
            4 * F.sqrt(F.abs("area")),
            extent / _MAX_CELLS_ALONG,
            F.lit(size / 2 ** (MAX_DEPTH - 1)),
        )
        depth = F.floor(F.log2(size / min_cell_size))
        cell_size = size / F.pow(2.0, level)

        def explode_cell_indices(axis: str) -> Column:
            return F.explode(
                F.sequence(
                    *[
                        F.floor(box[f"{axis}{bound}"] / cell_size)
                        for bound in ("min", "max")
                    ]
                )
            )

        load = F.sum(
            F.when(level <= depth, F.least("n_coords", F.lit(max(1, max_coords // 16))))
        )
        cell_loads = (
            polygons.withColumn(
                "level", F.explode(F.sequence(F.lit(0), F.greatest(depth, F.lit(0))))
            )
            .withColumn("x", explode_cell_indices("x"))
            .withColumn("y", explode_cell_indices("y"))
            .groupBy(_encode_cell_id(level, F.col("x"), F.col("y")).alias("cell"))
            .agg(
                F.zeroifnull(load / max_coords),
                F.count_if(level == 0) / _POLYGONS_PER_BUCKET,
            )
        )
        overloaded = _collect_overloaded_cells(
            cell_loads.toDF("cell", "coords", "polygons")
        )
        grid = cls(
            size, tuple(cell for cell, coord_load, _ in overloaded if coord_load > 1)
        )
        if not any(polygon_load > 1 for *_, polygon_load in overloaded):
            return grid
        by_leaf_cell = polygons.select(
            F.explode(grid.cells_under(box)).alias("cell")
        ).groupBy("cell")
        skewed_cells: dict[int, list[int]] = {}
        for cell, load_factor in _collect_overloaded_cells(
            by_leaf_cell.agg((F.count("*") / _POLYGONS_PER_BUCKET).alias("polygons"))
        ):
            skewed_cells.setdefault(2 ** math.ceil(math.log2(load_factor)), []).append(
                cell
            )
        return replace(grid, piles=skewed_cells)

    @classmethod
    def from_table(cls, table: DataFrame) -> CellGrid:
        """Deserialize a grid produced by :meth:`to_table`."""
        row = table.first().asDict()
        subdivided_cells = struct.unpack(
            f">{len(row['quartered']) // 8}q", row["quartered"]
        )
        return cls(
            row["size"], subdivided_cells, dict(json.loads(row.get("piles", "[]")))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the grid as a single row, to be saved alongside its pieces."""
        skewed_cells_json = F.lit(json.dumps(list(self.piles.items())))
        return (
            spark.range(1, numPartitions=1)
            .select(*self._arguments(), skewed_cells_json)
            .toDF("size", "quartered", "piles")
        )

    def shares(self, cell_column: str) -> Column:
        """Return the bucket count for the cell in ``cell_column``, which is 1 unless the cell is skewed."""
        cases = [
            F.when(F.expr(f"{cell_column} IN ({str(cells)[1:-1]})"), n_buckets)
            for n_buckets, cells in self.piles.items()
        ]
        return F.coalesce(*cases, F.lit(1))

    def cut(self, layer: DataFrame, valid: bool = False) -> DataFrame:
        """Split geometries into per-cell pieces, repairing them first unless ``valid``. Those with no area are dropped."""
        pieces = call(
            "geom_cut_valid" if valid else "geom_cut", "geometry", *self._arguments()
        )
        return layer.select(
            *columns_except(layer, "cell", "geometry", "box", "area"), F.inline(pieces)
        )

    def outlines(self, layer: DataFrame) -> DataFrame:
        """Return each repaired geometry's unsplit edges per cell, packed as ``geometry``, with their ``box``."""
        outlines = call("geom_outlines", "geometry", *self._arguments())
        return layer.select(
            *columns_except(layer, "cell", "geometry", "box"), F.inline(outlines)
        )

    def cells_under(self, box: Column) -> Column:
        """Return an array of the cells that intersect the bounding box."""
        return call("geom_cells_under", box, *self._arguments())

    def _arguments(self) -> tuple[Column, Column]:
        return F.lit(float(self.size)), F.lit(
            struct.pack(f">{len(self.quartered)}q", *self.quartered)
        )


def get_base_cell_position(cell: Column) -> tuple[Column, Column]:
    """Return the column and row of a cell's top-level ancestor, counted from longitude and latitude 0."""
    level = F.shiftright(cell, 2 * _AXIS_BITS).cast("int")

    def decode_axis(bits: Column) -> Column:
        index = bits.bitwiseAND(2 * _AXIS_OFFSET - 1) - _AXIS_OFFSET
        return F.call_function("shiftright", index, level).cast("int")

    return decode_axis(F.shiftright(cell, _AXIS_BITS)), decode_axis(cell)


def _collect_overloaded_cells(cell_loads: DataFrame) -> list[tuple]:
    """Collect the cell rows in which any load, expressed as a multiple of its budget, exceeds 1.

    The list is sent to every task. If it is too large for that, the budgets of all cells are doubled
    until it fits, so that no cell over its budget is omitted.
    """
    load_columns = cell_loads.columns[1:]
    while True:
        overloaded = (
            cell_loads.filter(F.array_max(F.array(*load_columns)) > 1)
            .limit(MAX_LISTED_CELLS + 1)
            .collect()
        )
        if len(overloaded) <= MAX_LISTED_CELLS:
            return sorted(overloaded)
        logging.getLogger(__name__).warning(
            "over %d cells are crowded; doubling their budget", MAX_LISTED_CELLS
        )
        cell_loads = cell_loads.withColumns(
            {name: F.col(name) / 2 for name in load_columns}
        )


def _encode_cell_id(level: Column, x: Column, y: Column) -> Column:
    return (
        F.shiftleft(level, 2 * _AXIS_BITS)
        + F.shiftleft(x + _AXIS_OFFSET, _AXIS_BITS)
        + (y + _AXIS_OFFSET)
    )
