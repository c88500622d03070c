"""Bit-parallel breadth-first search on a graph of bounded size, one search per bit of a machine word."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_SIZE = 64
_NODES_PER_BATCH = 2048


def hops_from_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Given ``(source, target, own)`` edges, yield ``(source, target, hops)`` for sources flagged ``own``."""
    if not (edge_batches := list(batches)):
        return
    edges = pa.Table.from_batches(edge_batches)
    nodes = pc.unique(pa.chunked_array(edges["source"].chunks + edges["target"].chunks))
    sources, targets = (
        pc.index_in(edges[column], nodes).to_numpy() for column in ("source", "target")
    )
    order = np.argsort(sources)
    offsets = np.searchsorted(sources[order], np.arange(len(nodes) + 1))
    adjacency = targets[order]
    owned_sources = np.unique(sources[edges["own"].to_numpy()])
    for batch_start in range(0, len(owned_sources), _BATCH_SIZE):
        start_nodes = owned_sources[batch_start : batch_start + _BATCH_SIZE]
        for hops, (frontier, search_masks) in enumerate(
            _levels(start_nodes, offsets, adjacency), 1
        ):
            for chunk_start in range(0, len(frontier), _NODES_PER_BATCH):
                mask_bytes = (
                    search_masks[chunk_start : chunk_start + _NODES_PER_BATCH]
                    .astype("<u8")
                    .view(np.uint8)
                )
                node_idx, search_idx = np.nonzero(
                    np.unpackbits(mask_bytes, bitorder="little").reshape(
                        -1, _BATCH_SIZE
                    )
                )
                pairs = nodes.take(start_nodes[search_idx]), nodes.take(
                    frontier[chunk_start + node_idx]
                )
                distances = np.full(len(node_idx), hops, np.int32)
                yield pa.record_batch([*pairs, distances], ["source", "target", "hops"])


def _levels(
    start_nodes: np.ndarray, offsets: np.ndarray, adjacency: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each BFS frontier with per-node bitmasks of the searches that first reach it at that level."""
    visited = np.zeros(len(offsets) - 1, np.uint64)
    frontier = start_nodes
    search_masks = np.uint64(1) << np.arange(len(start_nodes), dtype=np.uint64)
    while len(frontier):
        visited[frontier] |= search_masks
        degrees = offsets[frontier + 1] - offsets[frontier]
        shifts = np.repeat(offsets[frontier + 1] - degrees.cumsum(), degrees)
        neighbours = adjacency[shifts + np.arange(len(shifts))]
        new_masks = np.repeat(search_masks, degrees) & ~visited[neighbours]
        frontier, frontier_idx = np.unique(
            neighbours[new_masks != 0], return_inverse=True
        )
        search_masks = np.zeros(len(frontier), np.uint64)
        np.bitwise_or.at(search_masks, frontier_idx, new_masks[new_masks != 0])
        yield frontier, search_masks
