"""Per-tile distance transforms, and the vertical sweep that propagates nearest-cell candidates between tiles."""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from gridmetrics.kernels.batches import Arrays, cells_of_blocks, to_list_array

_INFINITE_DISTANCE = 1 << 40
_CELLS_PER_CHUNK = 1024
_TILES_PER_BATCH = 256


def distance_counts(size: int, tiles: Arrays, blocks: Arrays) -> Iterator[Arrays]:
    """Kernel: count each tile's positions by distance to the nearest input cell, which may be outside the tile."""
    cell_tiles, rows, cols = cells_of_blocks(blocks)
    cells = np.stack(
        [rows - tiles["tile_top"][cell_tiles], cols - tiles["tile_left"][cell_tiles]]
    )
    heights = np.minimum(tiles["height"] - tiles["tile_top"] + 1, size)
    widths = np.minimum(tiles["width"] - tiles["tile_left"] + 1, size)
    results = []
    for tile, (row, col) in enumerate(
        np.split(cells, np.flatnonzero(np.diff(cell_tiles)) + 1, axis=1)
    ):
        distances = _distance_transform(row, col, heights[tile], widths[tile])
        min_distance = distances.min()
        counts = np.bincount((distances - min_distance).ravel())
        results.append(
            (np.full(len(counts), tile), min_distance + np.arange(len(counts)), counts)
        )
    yield dict(
        zip(("tile", "distance", "n_positions"), map(np.concatenate, zip(*results)))
    )


def hand_on_cells(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Propagate nearest-cell candidates to each tile from the preceding tiles in its sweep ``direction``.

    The input holds the tiles with non-empty ``items`` and must be sorted in sweep order. Each candidate is
    emitted as a single-bit block, and a tile receives at most a few per position on its edge.
    """
    sweeps = groupby(
        _rows(batches),
        lambda row: itemgetter("grid_id", "tile_left", "direction")(row[0]),
    )
    for group in batched(
        (row for _, tiles in sweeps for row in _sweep_tile_column(size, tiles)),
        _TILES_PER_BATCH,
    ):
        keys, tops, cells = zip(*group)
        cell_tiles, (rows, cols) = np.repeat(
            range(len(cells)), [coords.shape[1] for coords in cells]
        ), np.hstack(cells)
        items = pa.StructArray.from_arrays(
            [rows, cols, np.ones_like(rows)], ["top", "left", "bits"]
        )
        batch = pa.concat_batches(keys)
        batch = batch.set_column(
            batch.schema.get_field_index("tile_top"), "tile_top", pa.array(tops)
        )
        yield batch.append_column("items", to_list_array(cell_tiles, items, len(cells)))


def _rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.RecordBatch, np.ndarray]]:
    """Yield each tile's scalar fields, its key as a single-row batch, and the coordinates of its cells."""
    for batch in batches:
        keys = batch.drop_columns(["items", "direction"])
        for index, tile in enumerate(batch.drop_columns("items").to_pylist()):
            blocks = {
                name: batch["items"][index].values.field(name).to_numpy()
                for name in ("top", "left", "bits")
            }
            yield tile, keys.slice(index, 1), np.stack(
                cells_of_blocks(blocks | {"tile": blocks["top"]})[1:]
            )


def _sweep_tile_column(
    size: int, tiles: Iterator[tuple[dict, pa.RecordBatch, np.ndarray]]
) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Sweep a column of tiles, including empty ones, from the first occupied tile to the edge of the grid."""
    tile, key, candidates = next(tiles)
    direction = tile["direction"]
    left = tile["tile_left"]
    right = tile["tile_left"] + size - 1
    candidates = _select_undominated_cells(candidates, direction, left, right)
    next_tile = next(tiles, None)
    for top in range(
        tile["tile_top"] + direction * size,
        tile["height"] + 1 if direction > 0 else 0,
        direction * size,
    ):
        distances = np.maximum(
            [[top], [left]] - candidates, candidates - [[top + size - 1], [right]]
        ).max(axis=0)
        yield key, top, candidates[:, distances < distances.min() + size]
        if next_tile and next_tile[0]["tile_top"] == top:
            candidates = _select_undominated_cells(
                np.hstack([candidates, next_tile[2]]), direction, left, right
            )
            next_tile = next(tiles, None)


def _select_undominated_cells(
    cells: np.ndarray, direction: int, left: int, right: int
) -> np.ndarray:
    """Keep the last cell of each column in sweep order, pruning dominated cells.

    A cell outside ``left..right`` is kept only if it is further along the sweep than all cells in the columns
    between it and that range.
    """
    cells = cells[:, np.lexsort((cells[0] * direction, cells[1]))]
    cells = cells[:, np.append(cells[1, 1:] != cells[1, :-1], True)]
    sweep_pos, cols = cells[0] * direction, cells[1]
    keep_mask = np.ones(len(cols), bool)
    for side_indices in (
        np.flatnonzero(cols < left)[::-1],
        np.flatnonzero(cols > right),
    ):
        keep_mask[side_indices[1:]] = (
            sweep_pos[side_indices[1:]]
            > np.maximum.accumulate(sweep_pos[side_indices])[:-1]
        )
    return cells[:, keep_mask]


def _distance_transform(
    row: np.ndarray, col: np.ndarray, height: int, width: int
) -> np.ndarray:
    """Compute the Chebyshev distance from each position in a tile to the nearest cell.

    Any path to an outside cell crosses the tile's edge, so those cells only need exact distances along the edge.
    """
    distances = np.full((height, width), _INFINITE_DISTANCE)
    in_tile = (row >= 0) & (row < height) & (col >= 0) & (col < width)
    distances[row[in_tile], col[in_tile]] = 0
    outside_cells = np.stack([row, col])[:, ~in_tile, None]
    for start in range(0, outside_cells.shape[1], _CELLS_PER_CHUNK):
        chunk = outside_cells[:, start : start + _CELLS_PER_CHUNK]
        for view, (cell_rows, cell_cols) in (
            (distances, chunk),
            (distances.T, chunk[::-1]),
        ):
            col_distances = np.abs(cell_cols - np.arange(view.shape[1]))
            for edge in {0, len(view) - 1}:
                view[edge] = np.minimum(
                    view[edge],
                    np.maximum(np.abs(cell_rows - edge), col_distances).min(axis=0),
                )

    # Apply each step size 1, 2, 4, ... twice: every distance within the tile is the sum of a subset of these steps.
    for power in range(int(max(height, width)).bit_length() - 1):
        for step in (1 << power,) * 2:
            neighbor_min = distances.copy()
            for view in (neighbor_min, neighbor_min.T):
                before = view.copy("K")
                np.minimum(view[step:], before[:-step], out=view[step:])
                np.minimum(view[:-step], before[step:], out=view[:-step])
            np.minimum(distances, neighbor_min + step, out=distances)
    return distances
