"""Iterated 3 x 3 box sums on patches of values. Arrays in this module have the shape (row, column, patch)."""

from collections.abc import Iterator

import numpy as np

from gridmetrics.functions.coordinates import NEIGHBOR_OFFSETS, PATCH_SIDE
from gridmetrics.kernels.batches import Arrays
from gridmetrics.kernels.lattice import Lattice


def smooth(size: int, passes: int, tiles: Arrays, patches: Arrays) -> Iterator[Arrays]:
    """Kernel: apply a 3 x 3 box sum ``passes`` times and yield every position within that distance of a cell."""
    lattice, slots = Lattice.of(tiles, PATCH_SIDE, patches)
    for _ in range(0, passes, PATCH_SIDE):
        lattice, new_slots = lattice.widened()
        slots = new_slots[slots]
    adjacency = lattice.adjacent()
    in_grid = _in_bounds_mask(lattice)
    heat, reached = (
        layer * in_grid for layer in _scatter_values(lattice, slots, patches["values"])
    )
    for _ in range(passes):
        heat = _box_sum(heat, adjacency) * in_grid
        reached = _box_sum(reached, adjacency) & in_grid
    yield _select_interior_cells(size, lattice, reached, heat)


def peaks(size: int, tiles: Arrays, patches: Arrays) -> Iterator[Arrays]:
    """Kernel: find local maxima of the 3 x 3 sum among occupied cells. Ties go to the first in row-major order."""
    lattice, slots = Lattice.of(tiles, PATCH_SIDE, patches)
    adjacency = lattice.adjacent()
    values, is_peak = _scatter_values(lattice, slots, patches["values"])
    heat = _box_sum(values, adjacency)
    padded_heat = np.where(
        _pad_with_halo(is_peak, adjacency),
        _pad_with_halo(heat, adjacency),
        np.iinfo(np.int64).min,
    )
    for dr, dc in NEIGHBOR_OFFSETS:
        neighbor_heat = padded_heat[1 + dr :, 1 + dc :][:PATCH_SIDE, :PATCH_SIDE]
        is_peak &= heat > neighbor_heat if (dr, dc) < (0, 0) else heat >= neighbor_heat
    yield _select_interior_cells(size, lattice, is_peak, heat)


def _scatter_values(
    lattice: Lattice, slots: np.ndarray, values: np.ma.MaskedArray
) -> list[np.ndarray]:
    """Return the integer values and the occupancy mask of every patch in the lattice."""
    layers = []
    for layer in (values.data.astype(np.int64, casting="safe"), ~values.mask):
        layers.append(np.zeros((PATCH_SIDE, PATCH_SIDE, len(lattice)), layer.dtype))
        layers[-1][:, :, slots] = layer.T.reshape(PATCH_SIDE, PATCH_SIDE, -1)
    return layers


def _in_bounds_mask(lattice: Lattice) -> np.ndarray:
    offsets = np.arange(PATCH_SIDE)[:, None]
    rows, cols = (
        (start <= offsets) & (offsets < stop)
        for start, stop in zip(*lattice.existing())
    )
    return rows[:, None] & cols[None, :]


def _pad_with_halo(layer: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Pad each patch with a one-position halo from its neighbours, using zeros where a neighbour is missing."""
    padded = np.pad(layer, [(0, 0), (0, 0), (0, 1)])
    slices = list(enumerate([slice(-1, None), slice(None), slice(1)]))
    bands = [
        [padded[rows, cols].take(adjacency[i, j], axis=2) for j, cols in slices]
        for i, rows in slices
    ]
    return np.concatenate([np.concatenate(band, axis=1) for band in bands])


def _box_sum(layer: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    padded = _pad_with_halo(layer, adjacency)
    # NumPy integers overflow silently, so check sums of very large values in floating point first.
    if (
        int(np.abs(layer).max()) > 2**63 // 9
        and np.abs(_sum_3x3(padded.astype(float))).max() >= 2**63
    ):
        raise OverflowError(
            "A value is too large for its neighbourhood sums to fit 64 bits"
        )
    return _sum_3x3(padded)


def _sum_3x3(padded: np.ndarray) -> np.ndarray:
    column_sums = padded[:-2] + padded[1:-1] + padded[2:]
    return column_sums[:, :-2] + column_sums[:, 1:-1] + column_sums[:, 2:]


def _select_interior_cells(
    size: int, lattice: Lattice, mask: np.ndarray, heat: np.ndarray
) -> Arrays:
    """Return the positions selected by ``mask`` that lie inside their tile, excluding the halo."""
    offsets = lattice.offsets()
    coords = lattice.places()
    patch, row, col = np.nonzero(
        np.moveaxis(mask & ((offsets >= 0) & (offsets < size)).all(axis=0), 2, 0)
    )
    r = coords["top"][patch] + row
    c = coords["left"][patch] + col
    return {
        "tile": coords["tile"][patch],
        "r": r,
        "c": c,
        "heat": heat[row, col, patch],
    }
