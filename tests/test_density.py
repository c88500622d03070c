"""Test density clustering against a brute-force DBSCAN implementation."""

import numpy as np
import pytest

from signalyard.operators.density import POINTS_PER_TASK, cluster_points
from tests.support import create_df, collect_sorted_rows

RADIUS_M, MIN_POINTS = 200, 4


def generate_point_sets() -> list[np.ndarray]:
    rng = np.random.default_rng(7)
    dense = rng.normal((0, 45), 0.0012, (300, 2))
    sparse = rng.normal((0, 45), 0.008, (200, 2))
    duplicates = np.full((130, 2), (0.1, 45.1))
    antimeridian = [(179.9995, 0), (-179.9995, 0), (180, 0), (-180, 0)]
    polar = [(longitude, 89.9995) for longitude in (-90, 0, 90, 180)]
    mixed = np.concatenate([dense, sparse, duplicates, antimeridian, polar])
    return [
        rng.permutation(mixed),
        np.array([(1.0, 1.0)]),
        rng.uniform(-80, 80, (70, 2)),
    ]


def brute_force_dbscan(points: np.ndarray) -> list[tuple]:
    lon, lat = np.radians(points).T
    haversine = (
        np.sin((lat[:, None] - lat) / 2) ** 2
        + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    adjacency = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(max=1))) <= RADIUS_M
    is_core = adjacency.sum(axis=1) >= MIN_POINTS
    cluster_ids = np.zeros(len(points), int)
    for seed in np.flatnonzero(is_core):
        if not cluster_ids[seed]:
            members = adjacency[seed]
            while (
                members != (expanded := adjacency[members & is_core].any(axis=0))
            ).any():
                members = expanded
            cluster_ids[members & (cluster_ids == 0)] = cluster_ids.max() + 1
    roles = np.where(is_core, "core", np.where(cluster_ids > 0, "border", "noise"))
    return list(
        zip(
            adjacency.sum(axis=1),
            roles,
            [cluster_id or None for cluster_id in cluster_ids],
        )
    )


@pytest.mark.parametrize(
    "points_per_task", [POINTS_PER_TASK, 60], ids=["whole", "in patches"]
)
def test_clusters_match_brute_force(spark, points_per_task):
    rows, expected = [], []
    for scene, points in enumerate(generate_point_sets()):
        rows += [(scene, f"{n:04d}", *point) for n, point in enumerate(points.tolist())]
        expected += [
            (scene, f"{n:04d}", *assignment)
            for n, assignment in enumerate(brute_force_dbscan(points))
        ]
    points_df = create_df(
        spark, rows, "scene bigint, id string, longitude double, latitude double"
    )
    clustered_df = cluster_points(points_df, RADIUS_M, MIN_POINTS, points_per_task)
    assert (
        collect_sorted_rows(
            clustered_df, "scene", "id", "neighbours", "role", "cluster_id"
        )
        == expected
    )
