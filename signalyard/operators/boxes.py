"""Spatial join of points to large numbers of bounding boxes of widely varying size.

No single grid resolution works: a fine grid replicates a continent-sized box millions of times, and
a coarse one puts all streets of a town in one cell. The index therefore has multiple grids, with cell
sizes in degrees that are powers of four. Each box is assigned to the finest grid whose cells are at
least as large as the box, so it overlaps at most 2x2 cells. Elongated boxes use elongated cells.
Each point probes one cell in every grid in use, so it is compared with a given box at most once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
)

from signalyard.functions.json_values import typed_literal
from signalyard.operators.joins import skew_join
from signalyard.scratch import materialize, materialize_with_metrics

POSITION = ("longitude", "latitude")
EDGES = ("west", "south", "east", "north")
_CELL_KEY = ("_x_level", "_y_level", "_x", "_y")
_CELL_GROWTH_FACTOR = 4.0
# Cells at the finest level are about 0.025 mm wide.
_FINEST_LEVEL = -16
# Coordinates beyond this many degrees are not valid locations and are clamped to the outermost cells.
_GRID_LIMIT = 512.0


@dataclass(frozen=True)
class BoxIndex:
    """Reusable spatial index: the materialized ``explode_to_cells`` output and the grids it uses."""

    cells: DataFrame
    grids: list[list[int]]

    @classmethod
    def of(cls, boxes: "DataFrame | BoxIndex") -> "BoxIndex":
        if isinstance(boxes, cls):
            return boxes
        cells, metrics = materialize_with_metrics(
            explode_to_cells(boxes), grids=collect_set(array(*_CELL_KEY[:2]))
        )
        return cls(cells, metrics["grids"])


def rows_in_boxes(
    df: DataFrame, boxes: DataFrame | BoxIndex, how: str = "inner", **extra_aggs: Column
) -> DataFrame:
    """Return the rows whose ``POSITION`` is in a box (bounds inclusive), with a ``boxes`` count.

    ``extra_aggs`` adds aggregates over the matching boxes. With ``how="left"``, unmatched rows are
    kept with nulls. Each distinct position is looked up once, and matches are pre-aggregated in the
    partition that produces them.
    """
    agg_exprs = [
        expr.alias(name) for name, expr in {"boxes": count("*"), **extra_aggs}.items()
    ]
    matches = join_containing_boxes(df.select(*POSITION).dropna().distinct(), boxes)
    position_stats = materialize(matches.groupBy(*POSITION).agg(*agg_exprs))
    return skew_join(df, position_stats, POSITION, how).select(
        *df.columns, "boxes", *extra_aggs
    )


def join_containing_boxes(
    positions: DataFrame, boxes: DataFrame | BoxIndex
) -> DataFrame:
    """Join each row of ``positions`` to every box that contains it.

    Boxes are defined by the ``EDGES`` columns. A box with null, NaN or inverted bounds never matches.
    """
    index = BoxIndex.of(boxes)
    longitude, latitude = map(col, POSITION)
    probes = (
        positions.withColumn(
            "_grid", explode(typed_literal(index.grids, "array<array<int>>"))
        )
        .withColumns({"_x_level": col("_grid")[0], "_y_level": col("_grid")[1]})
        .withColumns(
            {
                "_x": _cell_index(longitude, "_x_level"),
                "_y": _cell_index(latitude, "_y_level"),
            }
        )
    )
    west, south, east, north = map(col, EDGES)
    is_inside = longitude.between(west, east) & latitude.between(south, north)
    return (
        skew_join(probes, index.cells, _CELL_KEY)
        .filter(is_inside)
        .drop("_grid", *_CELL_KEY)
    )


def explode_to_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box into one row per cell that it overlaps in its grid."""
    west, south, east, north = map(col, EDGES)
    x_level = _grid_level(west, east)
    y_level = _grid_level(south, north)
    max_level = greatest(x_level, y_level)
    # Use square cells for roughly square boxes to limit the number of grids.
    levels = {
        "_x_level": x_level + (max_level - x_level) % 2,
        "_y_level": y_level + (max_level - y_level) % 2,
    }
    return (
        boxes.dropna(subset=list(EDGES))
        .filter((west <= east) & (south <= north))
        .withColumns(levels)
        .withColumn(
            "_x",
            explode(
                sequence(_cell_index(west, "_x_level"), _cell_index(east, "_x_level"))
            ),
        )
        .withColumn(
            "_y",
            explode(
                sequence(_cell_index(south, "_y_level"), _cell_index(north, "_y_level"))
            ),
        )
    )


def _clamp_to_grid(degrees: Column) -> Column:
    return greatest(least(degrees, lit(_GRID_LIMIT)), lit(-_GRID_LIMIT))


def _grid_level(low: Column, high: Column) -> Column:
    required_level = ceil(
        log(_CELL_GROWTH_FACTOR, _clamp_to_grid(high) - _clamp_to_grid(low))
    )
    return greatest(required_level, lit(_FINEST_LEVEL)).cast("int")


def _cell_index(degrees: Column, level_col: str) -> Column:
    return floor(_clamp_to_grid(degrees) / F.pow(lit(_CELL_GROWTH_FACTOR), level_col))
