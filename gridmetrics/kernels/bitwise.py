"""Bit-parallel neighbour rules on 8 x 8 bitmaps, evaluating 64 positions per machine operation.

Storage is sparse: only blocks that contain or are adjacent to a cell are kept.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gridmetrics.functions.bitmaps import COL_PREFIX_MASKS, ROW_PREFIX_MASKS, PATCH_SIZE
from gridmetrics.kernels.batches import (
    Arrays,
    cells_of_blocks,
    list_offsets,
    list_parent_indices,
    spans,
    to_list_array,
)
from gridmetrics.kernels.lattice import Lattice

_FIRST_ROWS = np.array(ROW_PREFIX_MASKS).astype(np.uint64)
_FIRST_COLS = np.array(COL_PREFIX_MASKS).astype(np.uint64)
_LEFT_EDGE = _FIRST_COLS[1]
_RIGHT_EDGE = ~_FIRST_COLS[PATCH_SIZE - 1]
_EMPTY = np.uint64(0)

# Packing and unpacking use about 100 bytes per cell, so process buffers in groups of roughly this many entries.
ENTRIES_PER_CALL = 1 << 19


def final_states(tiles: Arrays, blocks: Arrays) -> Iterator[Arrays]:
    """Kernel: yield each tile's blocks after its ``passes``, flagging those ``changed`` by the last pass."""
    final_passes = set(tiles["passes"].tolist())
    for pass_no, lattice, before, bits in _iter_passes(tiles, blocks):
        if pass_no in final_passes:
            mask = ((before | bits) != 0) & (lattice.setting("passes") == pass_no)
            yield lattice[mask].places() | {
                "bits": bits[mask].view(np.int64),
                "changed": (before != bits)[mask],
            }


def every_state(tiles: Arrays, blocks: Arrays) -> Iterator[Arrays]:
    """Kernel: yield the blocks ``before`` and after each pass, from pass 0. Assumes all tiles share a pass count."""
    for pass_no, lattice, before, bits in _iter_passes(tiles, blocks):
        mask = (before | bits) != 0
        yield lattice[mask].places() | {
            "pass_no": np.full(mask.sum(), pass_no, np.int32),
            "before": before[mask].view(np.int64),
            "bits": bits[mask].view(np.int64),
        }


def peel(
    min_neighbors: int, size: int, halo: int, tiles: Arrays, blocks: Arrays
) -> Iterator[Arrays]:
    """Kernel: repeatedly remove cells with too few neighbours (k-core peeling), except those marked ``sure``.

    The output ``bits`` is an upper bound: the cells that survive if the outermost halo blocks are unchanged.
    The output ``sure`` is a lower bound: the cells that survive regardless.
    """
    lattice, slots = Lattice.of(tiles, PATCH_SIZE, blocks)
    bits, confirmed = (
        _scatter(lattice, slots, blocks[name]) for name in ("bits", "sure")
    )
    on_halo_edge = np.isin(lattice.offsets(), [-halo, size + halo - PATCH_SIZE]).any(
        axis=0
    )
    adjacency = lattice.adjacent()
    upper_bound = _peel_cells(
        bits, np.where(on_halo_edge, bits, confirmed), adjacency, min_neighbors
    )
    lower_bound = _peel_cells(upper_bound, confirmed, adjacency, min_neighbors)
    yield lattice.places() | {
        "bits": upper_bound.view(np.int64),
        "sure": lower_bound.view(np.int64),
        "changed": upper_bound != bits,
    }


def run_buffers(
    keep: int,
    add: int,
    cells: pa.ListArray,
    side: pa.Array,
    height: pa.Array,
    width: pa.Array,
    passes: pa.Array,
) -> pa.StructArray:
    """Apply a rule to padded buffers. Return the initial and final indices of set cells, and the final buffers."""
    columns = cells, side, height, width, passes
    groups = spans(np.diff(list_offsets(cells)), ENTRIES_PER_CALL)
    return pa.concat_arrays(
        [
            _run_group(keep, add, *(column.slice(*span) for column in columns))
            for span in groups
        ]
    )


def _run_group(
    keep: int,
    add: int,
    cells: pa.ListArray,
    side: pa.Array,
    height: pa.Array,
    width: pa.Array,
    passes: pa.Array,
) -> pa.StructArray:
    side = side.to_numpy().astype(np.int64)
    offsets = list_offsets(cells)
    ones = np.ones_like(side)
    tiles = {"tile_top": ones, "tile_left": ones, "first": ones}
    tiles |= {"last_r": height.to_numpy(), "last_c": width.to_numpy()}
    tiles |= {"keep": ones * keep, "add": ones * add, "passes": passes.to_numpy()}

    initial_indices = _find_set_indices(cells.flatten().to_numpy(), offsets)
    board = list_parent_indices(initial_indices)
    r, c = np.divmod(initial_indices.values.to_numpy(), side[board] + 2)
    row = (r - 1) % PATCH_SIZE
    col = (c - 1) % PATCH_SIZE
    blocks = {
        "tile": board,
        "top": r - row,
        "left": c - col,
        "bits": 1 << (PATCH_SIZE * row + col),
    }

    final_cells = np.zeros(offsets[-1], np.int32)
    for board, r, c in map(cells_of_blocks, final_states(tiles, blocks)):
        final_cells[offsets[board] + r * (side[board] + 2) + c] = 1
    results = [
        initial_indices,
        _find_set_indices(final_cells, offsets),
        pa.ListArray.from_arrays(offsets, final_cells),
    ]
    return pa.StructArray.from_arrays(
        results, ["start_ones", "final_ones", "final_cells"]
    )


def _find_set_indices(entries: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    set_indices = np.flatnonzero(entries)
    board = np.searchsorted(offsets, set_indices, side="right") - 1
    return to_list_array(
        board,
        pa.array((set_indices - offsets[board]).astype(np.int32)),
        len(offsets) - 1,
    )


def _iter_passes(
    tiles: Arrays, blocks: Arrays
) -> Iterator[tuple[int, Lattice, np.ndarray, np.ndarray]]:
    """Yield ``(pass_no, lattice, before, after)``. A tile's state is undefined after its own last pass."""
    lattice, slots = Lattice.of(tiles, PATCH_SIZE, blocks)
    bits = _scatter(lattice, slots, blocks["bits"]) & _in_bounds_mask(lattice)
    yield 0, lattice, bits, bits

    max_passes = int(tiles["passes"].max(initial=0))
    # A pattern grows by at most one position per pass, so a one-block margin is enough for eight passes.
    for done in range(0, max_passes, PATCH_SIZE):
        active = (bits != 0) & (lattice.setting("passes") > done)
        if not active.any():
            return
        lattice, slots = lattice[active].widened()
        bits, adjacency, in_grid = (
            _scatter(lattice, slots, bits[active]),
            lattice.adjacent(),
            _in_bounds_mask(lattice),
        )
        keep, add = lattice.setting("keep"), lattice.setting("add")
        rule_masks = [
            (
                count,
                np.where(keep >> count & 1, in_grid, _EMPTY),
                np.where(add >> count & 1, in_grid, _EMPTY),
            )
            for count in range(9)
            if ((keep | add) >> count & 1).any()
        ]
        for pass_no in range(done + 1, min(done + PATCH_SIZE, max_passes) + 1):
            bit_planes = _count_neighbors(np.append(bits, _EMPTY)[adjacency])
            before, bits = bits, np.zeros_like(bits)
            for count, keep_mask, add_mask in rule_masks:
                bits |= _count_equals_mask(bit_planes, count) & (
                    before & keep_mask | ~before & add_mask
                )
            yield pass_no, lattice, before, bits


def _peel_cells(
    bits: np.ndarray, pinned: np.ndarray, adjacency: np.ndarray, min_neighbors: int
) -> np.ndarray:
    """Repeatedly remove unpinned cells with too few neighbours, rechecking only the blocks around a change."""
    bits, active = np.append(bits, _EMPTY), np.arange(len(bits))
    while len(active):
        bit_planes = _count_neighbors(bits[adjacency[:, :, active]])
        below_min = np.bitwise_or.reduce(
            [_count_equals_mask(bit_planes, count) for count in range(min_neighbors)]
        )
        to_remove = bits[active] & below_min & ~pinned[active]
        bits[active] ^= to_remove
        active = np.unique(adjacency[:, :, active[to_remove != 0]])
        active = active[active < len(pinned)]
    return bits[:-1]


def _count_neighbors(neighborhood: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the neighbour counts for the centre of 3 x 3 blocks as four bit planes: ones, twos, fours, eights."""
    above = neighborhood[1] << 8 | neighborhood[0] >> 56
    below = neighborhood[1] >> 8 | neighborhood[2] << 56
    column_ones, column_twos = _full_adder(above, neighborhood[1], below)
    ones, carry = _full_adder(*_horizontal_neighbors(column_ones), above[1] ^ below[1])
    twos, fours = _full_adder(*_horizontal_neighbors(column_twos), above[1] & below[1])
    return ones, twos ^ carry, fours ^ (twos & carry), fours & twos & carry


def _full_adder(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bitmaps position by position and return the sum and carry bits."""
    return a ^ b ^ c, a & b | (a ^ b) & c


def _horizontal_neighbors(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the left-neighbour and right-neighbour bitmaps for the middle of three blocks."""
    left, middle, right = row
    return (
        middle << 1 & ~_LEFT_EDGE | left >> 7 & _LEFT_EDGE,
        middle >> 1 & ~_RIGHT_EDGE | right << 7 & _RIGHT_EDGE,
    )


def _count_equals_mask(bit_planes: tuple[np.ndarray, ...], count: int) -> np.ndarray:
    ones, twos, fours, eights = (
        plane if count >> bit & 1 else ~plane for bit, plane in enumerate(bit_planes)
    )
    return ones & twos & fours & eights


def _scatter(lattice: Lattice, slots: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Return one bitmap per lattice block by OR-ing ``bits`` into the block indices given by ``slots``."""
    merged = np.zeros(len(lattice), np.uint64)
    np.bitwise_or.at(merged, slots, bits.view(np.uint64))
    return merged


def _in_bounds_mask(lattice: Lattice) -> np.ndarray:
    """Return a bitmask of each block's positions that are within the grid bounds."""
    (row_start, col_start), (row_stop, col_stop) = lattice.existing()
    return (
        _FIRST_ROWS[row_stop]
        & ~_FIRST_ROWS[row_start]
        & _FIRST_COLS[col_stop]
        & ~_FIRST_COLS[col_start]
    )
