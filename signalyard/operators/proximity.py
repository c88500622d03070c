"""Spatial proximity search using an equi-join on 3D grid cells."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence, struct

from signalyard.functions.geo import AXES
from signalyard.operators.joins import skew_join


def grid_cell(cell_size_m: float) -> Column:
    """Return the index of the cubic grid cell that contains the position ``x``, ``y``, ``z``."""
    return struct(*(floor(col(axis) / cell_size_m).alias(axis) for axis in AXES))


def proximity_join(
    positions: DataFrame,
    geometries: DataFrame,
    bounds: Mapping[str, tuple[Column, Column]],
    radius_m: float,
    join_key: str,
    how: str = "inner",
    cube_reaches: int = 4,
) -> DataFrame:
    """Join each position once to every geometry that shares its key and may be within ``radius_m``.

    ``bounds`` gives a geometry's minimum and maximum coordinate on each axis. The caller must filter
    the candidates by exact distance. ``cube_reaches`` is the cell size as a multiple of the radius:
    larger cells mean less replication of each geometry, but more candidates.
    """
    cell_size_m = radius_m * cube_reaches
    for axis in AXES:
        low, high = bounds[axis]
        cell_indices = sequence(
            floor((low - radius_m) / cell_size_m),
            floor((high + radius_m) / cell_size_m),
        )
        geometries = geometries.withColumn(f"_cube_{axis}", explode(cell_indices))
    cell = struct(*(col(f"_cube_{axis}").alias(axis) for axis in AXES))
    indexed_geometries = geometries.withColumn("_cube", cell).drop(
        *(f"_cube_{axis}" for axis in AXES)
    )
    indexed_positions = positions.withColumn("_cube", grid_cell(cell_size_m))
    return skew_join(
        indexed_positions, indexed_geometries, [join_key, "_cube"], how
    ).drop("_cube")
