"""Resolve link chains by pointer jumping over a bounded number of complete trees."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _find_target_rows(links: pa.Table) -> np.ndarray:
    """Return the row index of each link's target within the same tree, or -1 if it has no row."""
    nodes = pc.unique(links["node"])
    tree_indices = pc.index_in(links["tree"], pc.unique(links["tree"])).cast(pa.int64())
    node_keys, target_keys = (
        pc.add(pc.multiply(tree_indices, len(nodes)), pc.index_in(links[column], nodes))
        for column in ("node", "target")
    )
    return pc.index_in(target_keys, node_keys.combine_chunks()).fill_null(-1).to_numpy()


def follow_to_ends(links: pa.Table) -> pa.Table:
    """Return ``(tree, node, target, steps)`` with the final target of each chain that terminates."""
    target_rows = _find_target_rows(links)
    is_terminal = target_rows < 0
    pointers = np.where(is_terminal, np.arange(len(links)), target_rows)
    steps = (~is_terminal).astype(np.int64)
    for _ in range(len(links).bit_length()):
        pointers, steps = pointers[pointers], steps + steps[pointers]
    resolved = links.select(["tree", "node"]).append_column(
        "target", links["target"].take(pointers)
    )
    return resolved.append_column("steps", [steps + 1]).filter(is_terminal[pointers])
