"""Exact DBSCAN clustering (Ester et al., 1996) without enumerating all point pairs in dense areas.

Space is divided into cubic *cells* small enough that all points in a cell are neighbours. The core
points of a cell are therefore always connected, and clusters are the connected components of a
bounded-degree graph of cells.

A scene that fits in one task is clustered locally. Larger scenes are split into *blocks* of nearby
points (the ``patch`` column). A block entirely within the radius of another contributes only its
counts. Blocks partly within the radius are compared one pair at a time, so task size stays bounded
regardless of density.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from signalyard.functions.geo import (
    AXES,
    MAX_ZOOM,
    chord_length_m,
    to_cartesian,
    tile_id,
)
from signalyard.kernels.neighbours import cluster_scene, count_by_cell
from signalyard.operators.graphs import connected_components
from signalyard.operators.joins import skew_join, split_by_group_size
from signalyard.operators.ordered import rank_rows
from signalyard.operators.proximity import grid_cell, proximity_join
from signalyard.scratch import materialize

POINTS_PER_TASK = 16_384
# Slightly above sqrt(3), so that a cell's diagonal is shorter than the radius.
_CELLS_PER_RADIUS = 1.75
# Each block stays within a cubic region this many radii wide, which is used to find nearby blocks.
_REGION_SIDE_RADII = 16

_MIN_SQUARED_DISTANCE = " + ".join(
    f"pow(greatest(there.{a} - {a}_high, {a} - there.{a}_high, 0), 2)" for a in AXES
)
_MAX_SQUARED_DISTANCE = " + ".join(
    f"pow(greatest(there.{a}_high - {a}, {a}_high - there.{a}), 2)" for a in AXES
)


def cluster_points(
    points: DataFrame,
    radius_m: float,
    min_points: int,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Cluster ``(scene, id, longitude, latitude)`` points independently for each scene.

    Adds ``neighbours`` (the number of points within ``radius_m``, including the point itself),
    ``role`` (core if it has at least ``min_points`` neighbours, otherwise border or noise) and
    ``cluster_id``. Clusters are numbered from 1 per scene, ordered by their minimum core ``id``.
    A border point is assigned the lowest ``cluster_id`` among the core points within the radius.
    """
    if radius_m <= 0 or min_points < 1:
        raise ValueError("the radius and the number of points must be positive")
    chord_radius = chord_length_m(radius_m)
    gridded = (
        materialize(points)
        .withColumns(to_cartesian(col("longitude"), col("latitude")))
        .withColumn("cell", _cell_key(chord_radius / _CELLS_PER_RADIUS))
    )
    small_scenes, large_scenes, _ = split_by_group_size(
        gridded, "scene", points_per_task
    )
    output_cols = dict.fromkeys(("neighbours", "cluster_id"), lit(None).cast("bigint"))
    clustered = small_scenes.groupBy("scene").applyInArrow(
        lambda scene: cluster_scene(scene, chord_radius, min_points),
        small_scenes.withColumns(output_cols).schema,
    )
    if large_scenes is not None:
        clustered_large = _cluster_in_blocks(
            large_scenes, chord_radius, min_points, points_per_task
        )
        clustered = clustered.unionByName(clustered_large.select(*clustered.columns))
    role = (
        when(col("neighbours") >= min_points, "core")
        .when(col("cluster_id").isNotNull(), "border")
        .otherwise("noise")
    )
    return clustered.select(
        *points.columns, "neighbours", role.alias("role"), "cluster_id"
    )


def _cell_key(side_m: float) -> Column:
    return struct("scene", grid_cell(side_m)).cast("string")


def _cluster_in_blocks(
    points: DataFrame, radius: float, min_points: int, block_size: int
) -> DataFrame:
    points = materialize(_split_into_blocks(points, radius, block_size))
    block_pairs = materialize(_find_candidate_block_pairs(points, radius))
    neighbours = _count_neighbours(
        points, points.withColumn("cell", lit("")), block_pairs, radius
    )
    is_core = col("neighbours") >= min_points
    # From here on, core points use their cell as the probe key. Other points keep their unique key.
    with_counts = materialize(
        points.join(
            neighbours.selectExpr("probe", "points AS neighbours"), "probe"
        ).withColumn("probe", when(is_core, col("cell")).otherwise(col("probe")))
    )
    core_points = with_counts.filter(is_core)
    adjacency = materialize(
        _count_neighbours(with_counts, core_points, block_pairs, radius)
    )
    min_cluster_ids = (
        skew_join(adjacency, _assign_cluster_ids(core_points, adjacency), ["cell"])
        .groupBy("probe")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    return skew_join(with_counts, min_cluster_ids, ["probe"], "left")


def _split_into_blocks(points: DataFrame, radius: float, block_size: int) -> DataFrame:
    """Add a unique ``probe`` key and ``patch``, a block of up to ``block_size`` points in tile order."""
    region = _cell_key(radius * _REGION_SIDE_RADII)
    tile = tile_id(col("longitude"), col("latitude"), MAX_ZOOM)
    sort_cols = ("region", "tile", "id")
    return (
        points.withColumns({"region": region, "tile": tile})
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("place", monotonically_increasing_id())
        .withColumn("probe", col("place").cast("string"))
        .withColumn("patch", concat_ws(" ", "region", expr(f"place div {block_size}")))
        .drop("region", "tile", "place")
    )


def _find_candidate_block_pairs(points: DataFrame, radius: float) -> DataFrame:
    """Return ``(patch, other, wholly)`` for block pairs with bounding boxes at most ``radius`` apart."""
    boxes = points.groupBy("scene", "patch").agg(
        *(F.min(a).alias(a) for a in AXES), *(F.max(a).alias(f"{a}_high") for a in AXES)
    )
    other_boxes = boxes.select("scene", struct(*boxes.columns).alias("there"))
    bounds = {a: (col(f"there.{a}"), col(f"there.{a}_high")) for a in AXES}
    is_fully_within = expr(_MAX_SQUARED_DISTANCE) <= radius**2
    return (
        proximity_join(
            boxes, other_boxes, bounds, radius, "scene", cube_reaches=_REGION_SIDE_RADII
        )
        .filter(expr(_MIN_SQUARED_DISTANCE) <= radius**2)
        .select(
            "patch", col("there.patch").alias("other"), is_fully_within.alias("wholly")
        )
    )


def _count_neighbours(
    probes: DataFrame, targets: DataFrame, block_pairs: DataFrame, radius: float
) -> DataFrame:
    """Count the ``targets`` per cell within ``radius`` of each probe, as ``(probe, cell, points)``."""
    probes = probes.select("patch", "probe", *AXES)
    targets = targets.select(col("patch").alias("other"), "cell", *AXES)

    def group_by_boundary_pair(df: DataFrame, join_key: str) -> GroupedData:
        replicated = skew_join(
            df, block_pairs.filter("NOT wholly").drop("wholly"), [join_key]
        )
        # Re-alias the columns to avoid ambiguous references when both sides share a lineage.
        return replicated.toDF(*replicated.columns).groupBy("patch", "other")

    boundary_counts = (
        group_by_boundary_pair(probes, "patch")
        .cogroup(group_by_boundary_pair(targets, "other"))
        .applyInArrow(
            lambda left, right: count_by_cell(left, right, radius),
            "probe string, cell string, points bigint",
        )
    )
    interior_counts = (
        skew_join(
            block_pairs.filter("wholly"),
            targets.groupBy("other", "cell").count(),
            ["other"],
        )
        .groupBy("patch", "cell")
        .agg(F.sum("count").alias("points"))
    )
    counts = boundary_counts.unionByName(
        skew_join(probes, interior_counts, ["patch"]).select(*boundary_counts.columns)
    )
    return counts.groupBy("probe", "cell").agg(F.sum("points").alias("points"))


def _assign_cluster_ids(core_points: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return ``(cell, cluster_id)`` for each cell that contains a core point."""
    cells = core_points.groupBy("scene", "cell").agg(F.min("id").alias("least_id"))
    edges = adjacency.selectExpr("probe AS a", "cell AS b").join(
        cells.selectExpr("cell AS a"), "a", "left_semi"
    )
    joined = cells.join(
        connected_components(edges).toDF("cell", "component"), "cell", "left"
    )
    cells = joined.withColumn("component", coalesce("component", "cell"))
    clusters = cells.groupBy("scene", "component").agg(
        F.min("least_id").alias("least_id")
    )
    cluster_ids = rank_rows(clusters, [col("least_id")], ["scene"], "cluster_id")
    labelled_cells = skew_join(
        cells, cluster_ids.select("component", "cluster_id"), ["component"]
    )
    return labelled_cells.select("cell", "cluster_id")
