"""Detect location hotspots using k-means on a planar projection of a single town."""

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, floor, struct, transform

from signalyard.functions.json_values import typed_literal
from signalyard.operators.ordered import top_rows
from signalyard.scratch import materialize, materialize_with_metrics

Point = tuple[float, float]


@dataclass(frozen=True)
class PlanarProjection:
    """Scale factors in metres per degree of longitude and latitude."""

    east_m: float
    north_m: float


def hotspot_centres(
    positions: DataFrame,
    k: int,
    projection: PlanarProjection,
    tolerance_m: float = 100,
    seed: int = 1,
) -> DataFrame:
    """Fit ``k`` cluster centres, or one per distinct position if there are fewer than ``k``.

    Returns ``(centre_id, longitude, latitude, reports, squared_m)``, numbered from west to east,
    with the number of positions in each cluster and their sum of squared distances. Every
    cluster is non-empty and its centre is within ``tolerance_m`` of the cluster mean.
    """
    if k < 2 or tolerance_m <= 0:
        raise ValueError("k must be at least 2, and the tolerance positive")
    x = col("longitude") * projection.east_m
    y = col("latitude") * projection.north_m
    points, metrics = materialize_with_metrics(
        positions.groupBy(x.alias("x"), y.alias("y")).agg(count("*").alias("weight")),
        sites=count("*"),
    )
    if metrics["sites"] <= k:
        clusters = points.selectExpr("x", "y", "weight AS reports", "0D AS squared_m")
    else:
        clusters = _refine_centres(
            points, _fit_initial_centres(points, k, tolerance_m, seed), k, tolerance_m
        )
    return top_rows(clusters, [col("x"), col("y")], k, name="centre_id").select(
        "centre_id",
        (col("x") / projection.east_m).alias("longitude"),
        (col("y") / projection.north_m).alias("latitude"),
        "reports",
        "squared_m",
    )


def _fit_initial_centres(
    points: DataFrame, k: int, tolerance_m: float, seed: int
) -> list[Point]:
    """Fit initial centres on one weighted point per grid cell to keep iterations cheap."""
    weight = col("weight")
    means = ((F.sum(weight * col(axis)) / F.sum(weight)).alias(axis) for axis in "xy")
    by_cell = points.groupBy(*(floor(col(axis) / tolerance_m) for axis in "xy"))
    cells = materialize(
        by_cell.agg(*means, F.sum(weight).alias("weight")).select(points.columns)
    )
    kmeans = KMeans(k=k, weightCol="weight", tol=tolerance_m, maxIter=100, seed=seed)
    model = kmeans.fit(cells.withColumn("features", array_to_vector(array("x", "y"))))
    return [(float(x), float(y)) for x, y in model.clusterCenters()]


def _refine_centres(
    points: DataFrame, centres: list[Point], k: int, tolerance_m: float
) -> DataFrame:
    """Run k-means iterations until all ``k`` clusters are non-empty and have converged.

    The initial centres almost always pass on the first iteration. A missing centre is
    reinitialized at the point farthest from its assigned centre.
    """
    while True:
        clusters = materialize(_assign_to_centres(points, centres))
        cluster_stats = clusters.collect()
        centres = [(row.mean_x, row.mean_y) for row in cluster_stats]
        if len(cluster_stats) < k:
            _, x, y = max(row.farthest for row in cluster_stats)
            centres.append((x, y))
        elif all(
            math.dist(row[:2], mean) <= tolerance_m
            for row, mean in zip(cluster_stats, centres)
        ):
            return clusters


def _assign_to_centres(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Assign each point to its nearest centre and return one summary row per non-empty cluster."""

    def squared_distance_to(centre: Column) -> Column:
        squared_distance = (col("x") - centre[0]) ** 2 + (col("y") - centre[1]) ** 2
        return struct(
            squared_distance.alias("squared"),
            centre[0].alias("x"),
            centre[1].alias("y"),
        )

    nearest = array_min(
        transform(typed_literal(centres, "array<array<double>>"), squared_distance_to)
    )
    weight = col("weight")
    return (
        points.select(
            struct("x", "y").alias("site"), "weight", nearest.alias("nearest")
        )
        .groupBy("nearest.x", "nearest.y")
        .agg(
            F.sum(weight).alias("reports"),
            F.sum(weight * col("nearest.squared")).alias("squared_m"),
            (F.sum(weight * col("site.x")) / F.sum(weight)).alias("mean_x"),
            (F.sum(weight * col("site.y")) / F.sum(weight)).alias("mean_y"),
            F.max(struct("nearest.squared", "site.x", "site.y")).alias("farthest"),
        )
    )
