"""Radius search and clustering for a bounded set of points with ``x``, ``y``, ``z`` and ``cell``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MAX_DISTANCES_PER_BLOCK = 1 << 15


def _stack_coordinates(points: pa.Table) -> np.ndarray:
    return np.stack([points[axis].to_numpy() for axis in "xyz"])


def _find_cell_representatives(points: pa.Table) -> np.ndarray:
    """Return, for each point, the row index of the first point in its cell."""
    cells = points["cell"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first_rows, cell_indices = np.unique(
        cells, return_index=True, return_inverse=True
    )
    return first_rows[cell_indices]


def _iter_neighbour_blocks(
    probes: np.ndarray, targets: np.ndarray, radius: float
) -> Iterator[tuple]:
    """Yield disjoint ``(rows, columns, mask)`` blocks covering all probe-target pairs within ``radius``.

    The probes are recursively bisected. A target within range of all or none of a subset's bounding
    box is resolved at that level; only the remaining boundary targets are checked further.
    """

    def is_within_radius(offsets: np.ndarray) -> np.ndarray:
        return (offsets * offsets).sum(axis=0) <= radius**2

    stack = [(np.arange(probes.shape[1]), np.arange(targets.shape[1]))]
    while stack:
        rows, columns = stack.pop()
        probe_coords = probes.take(rows, axis=1)
        target_coords = targets.take(columns, axis=1)
        box_min = probe_coords.min(axis=1, keepdims=True)
        box_max = probe_coords.max(axis=1, keepdims=True)
        near_some = is_within_radius(
            target_coords - np.clip(target_coords, box_min, box_max)
        )
        near_all = is_within_radius(
            np.maximum(target_coords - box_min, box_max - target_coords)
        )
        yield rows, columns[near_all], np.ones((1, near_all.sum()), bool)
        boundary = columns[near_some & ~near_all]
        if len(rows) * len(boundary) <= _MAX_DISTANCES_PER_BLOCK:
            yield rows, boundary, is_within_radius(
                probe_coords[:, :, None] - targets.take(boundary, axis=1)[:, None, :]
            )
        else:
            sorted_rows = rows[np.argsort(probe_coords[np.argmax(box_max - box_min)])]
            stack += [(half, boundary) for half in np.array_split(sorted_rows, 2)]


def _count_neighbours_by_group(
    probes: np.ndarray, targets: np.ndarray, groups: np.ndarray, radius: float
) -> np.ndarray:
    """Return ``probe, group, count`` arrays with partial counts of each group's targets within ``radius``."""
    order = np.argsort(groups)
    groups = groups[order]
    partial_counts = [np.empty((3, 0), np.int64)]
    for rows, columns, mask in _iter_neighbour_blocks(
        probes, targets.take(order, axis=1), radius
    ):
        if len(columns):
            run_starts = np.flatnonzero(np.diff(groups[columns], prepend=-1))
            counts = np.add.reduceat(mask, run_starts, axis=1, dtype=np.int64)
            counts = np.broadcast_to(counts, (len(rows), len(run_starts)))
            row, run = counts.nonzero()
            partial_counts.append(
                np.stack(
                    [rows[row], groups[columns[run_starts[run]]], counts[row, run]]
                )
            )
    return np.concatenate(partial_counts, axis=1)


def count_by_cell(probes: pa.Table, targets: pa.Table, radius: float) -> pa.Table:
    """Count the targets per cell within ``radius`` of each probe, returning ``(probe, cell, points)``."""
    rows, representatives, counts = _count_neighbours_by_group(
        _stack_coordinates(probes),
        _stack_coordinates(targets),
        _find_cell_representatives(targets),
        radius,
    )
    partial_counts = {
        "probe": probes["probe"].take(rows),
        "cell": targets["cell"].take(representatives),
        "n": counts,
    }
    sums = (
        pa.table(partial_counts)
        .group_by(["probe", "cell"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.rename_columns({"n_sum": "points"})


def _label_connected_components(
    node_count: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges ``a``-``b``."""
    root = np.arange(node_count)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def cluster_scene(points: pa.Table, radius: float, min_points: int) -> pa.Table:
    """Run DBSCAN on all points of one scene, adding ``neighbours`` and ``cluster_id`` columns."""
    points = points.sort_by("id")
    coords = _stack_coordinates(points)
    point_count = len(points)
    rows, _, counts = _count_neighbours_by_group(
        coords, coords, np.zeros(point_count, np.int64), radius
    )
    neighbour_counts = np.bincount(rows, counts, point_count).astype(np.int64)

    is_core = neighbour_counts >= min_points
    core_representatives = np.flatnonzero(is_core)[
        _find_cell_representatives(points.filter(is_core))
    ]
    rows, representatives, _ = _count_neighbours_by_group(
        coords, coords[:, is_core], core_representatives, radius
    )
    root = _label_connected_components(
        point_count, rows[is_core[rows]], representatives[is_core[rows]]
    )
    min_core_root = np.full(point_count, point_count)
    np.minimum.at(min_core_root, rows, root[representatives])
    cluster_ids = pa.array(
        np.unique(min_core_root, return_inverse=True)[1] + 1,
        mask=min_core_root == point_count,
    )
    return points.append_column("neighbours", [neighbour_counts]).append_column(
        "cluster_id", cluster_ids
    )
