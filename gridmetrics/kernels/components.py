"""Connected components of the cells within a tile, and of a batch of edges between tiles."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from gridmetrics.functions.coordinates import PATCH_SIDE
from gridmetrics.kernels.batches import Arrays, to_list_array

# An odd multiplier (2^64 divided by the golden ratio) hashes 64-bit ids without collisions.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fragments(size: int, tiles: Arrays, patches: Arrays) -> Iterator[Arrays]:
    """Kernel: summarise each tile's local connected components (fragments), using a one-position halo.

    A fragment is identified by its first cell inside the tile. If it crosses the tile boundary, ``seam`` lists
    its cells on both sides of that boundary; some of them also appear in the seam of another tile's fragment.
    """
    cells = _unpack_cells_with_halo(size, tiles, patches)
    row, col = cells["row"], cells["col"]
    stride = size + 3
    cell_ids, order = np.unique(
        (cells["tile"] * stride + row) * stride + col, return_index=True
    )
    neighbor_ids = cell_ids[:, None] + np.array([1, stride - 1, stride, stride + 1])
    neighbor_indices = np.searchsorted(cell_ids, neighbor_ids)
    has_neighbor = np.append(cell_ids, -1)[neighbor_indices] == neighbor_ids
    label = find_component_roots(
        len(cell_ids), np.nonzero(has_neighbor)[0], neighbor_indices[has_neighbor]
    )

    by_label = np.argsort(label, kind="stable")
    label, order = label[by_label], order[by_label]
    tile, v = cells["tile"][order], cells["v"][order]
    r = tiles["tile_top"][tile] + row[order] - 1
    c = tiles["tile_left"][tile] + col[order] - 1
    depth = np.minimum(np.minimum(row, col), size + 1 - np.maximum(row, col))[order]
    in_tile = depth > 0
    roots, starts, counts = np.unique(
        label[in_tile], return_index=True, return_counts=True
    )
    on_boundary = (depth <= 1) & np.isin(label, np.intersect1d(roots, label[~in_tile]))
    coords = pa.StructArray.from_arrays([r, c], ["r", "c"])
    yield {
        "tile": tile[in_tile][starts],
        "r": r[in_tile][starts],
        "c": c[in_tile][starts],
        "n_cells": counts,
        "total_v": np.add.reduceat(v[in_tile], starts),
        "max_r": np.maximum.reduceat(r[in_tile], starts),
        "min_c": np.minimum.reduceat(c[in_tile], starts),
        "max_c": np.maximum.reduceat(c[in_tile], starts),
        "cells": to_list_array(
            np.searchsorted(roots, label[in_tile]), coords.filter(in_tile), len(roots)
        ),
        "seam": to_list_array(
            np.searchsorted(roots, label[on_boundary]),
            coords.filter(on_boundary),
            len(roots),
        ),
    }


def propose_leaders(
    seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each node of the edges ``(a, b)``, yield the id in its component with the lowest seeded hash (``lot``)."""
    if not (edge_batches := list(batches)):
        return
    edges = pa.Table.from_batches(edge_batches)
    node_ids = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    mixed = (node_ids + seed).view(np.uint64) * _HASH_MULTIPLIER
    hashes = ((mixed ^ mixed >> 32) * _HASH_MULTIPLIER).view(np.int64)
    unique_hashes, first, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = find_component_roots(len(unique_hashes), *np.split(inverse, 2))
    yield pa.record_batch(
        {
            "id": node_ids[first],
            "leader": node_ids[first][roots],
            "lot": unique_hashes[roots],
        }
    )


def _unpack_cells_with_halo(size: int, tiles: Arrays, patches: Arrays) -> Arrays:
    """Unpack the cells of each tile and its one-position halo. ``row`` and ``col`` start at the halo's corner."""
    patch, slot = np.nonzero(~patches["values"].mask)
    tile = patches["tile"]
    row = (patches["top"] - tiles["tile_top"][tile] + 1)[patch] + slot // PATCH_SIDE
    col = (patches["left"] - tiles["tile_left"][tile] + 1)[patch] + slot % PATCH_SIDE
    in_range = (np.minimum(row, col) >= 0) & (np.maximum(row, col) <= size + 1)
    cells = {
        "tile": tile[patch],
        "row": row,
        "col": col,
        "v": patches["values"].data[patch, slot],
    }
    return {name: column[in_range] for name, column in cells.items()}


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes ``0..n_nodes-1`` with the smallest node in their component, given edges ``src[i]``-``dst[i]``."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent
