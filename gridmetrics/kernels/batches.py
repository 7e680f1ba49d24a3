"""Conversion between Arrow batches of tiles and the flat NumPy arrays that kernels work on."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from gridmetrics.functions.bitmaps import PATCH_SIZE

Arrays = dict[str, np.ndarray]

# A kernel takes per-tile arrays and per-item arrays, and yields batches of output columns.
# In both the items and the output, the "tile" column holds the index of each entry's tile.
Kernel = Callable[[Arrays, Arrays], Iterable[Arrays]]

# Approximate items per kernel call: large enough to amortise Python overhead, small enough for the CPU cache.
ITEMS_PER_CALL = 8192
TILES_PER_CALL = 256


def apply_kernel(
    kernel: Kernel,
    keys: Sequence[str],
    outputs: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``kernel`` to rows of integer settings and an ``items`` list, passing the ``keys`` columns through."""
    for batch in batches:
        for chunk in _split_batch(batch):
            int_columns = (
                field.name for field in chunk.schema if pa.types.is_integer(field.type)
            )
            tiles = {name: chunk[name].to_numpy() for name in int_columns}
            flat = chunk["items"].flatten()
            items = {
                field.name: _to_numpy(column)
                for field, column in zip(flat.type, flat.flatten())
            }
            items["tile"] = list_parent_indices(chunk["items"])
            for result in kernel(tiles, items):
                key_columns = {name: chunk[name].take(result["tile"]) for name in keys}
                yield pa.record_batch(
                    key_columns | {name: result[name] for name in outputs}
                )


def cells_of_blocks(blocks: Arrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack bitmaps into the tile, row and column of each cell."""
    set_bits = np.flatnonzero(
        np.unpackbits(blocks["bits"].view(np.uint8), bitorder="little")
    )
    block, bit = np.divmod(set_bits, PATCH_SIZE * PATCH_SIZE)
    return (
        blocks["tile"][block],
        blocks["top"][block] + bit // PATCH_SIZE,
        blocks["left"][block] + bit % PATCH_SIZE,
    )


def _to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a scalar column to a 1-D array, or a column of equal-length lists to a 2-D array with nulls masked."""
    if not pa.types.is_list(column.type):
        return column.to_numpy()
    flat = column.flatten()
    entries = np.ma.array(
        flat.fill_null(0).to_numpy(), mask=flat.is_null().to_numpy(zero_copy_only=False)
    )
    return entries.reshape(len(column), -1)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    weights = (
        batch["items"].value_lengths().to_numpy() + ITEMS_PER_CALL // TILES_PER_CALL
    )
    for start, size in spans(weights, ITEMS_PER_CALL):
        yield batch.slice(start, size)


def spans(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ``(start, size)`` ranges whose total weight, excluding their first row, is below ``limit``."""
    _, starts, sizes = np.unique(
        np.cumsum(weights) // limit, return_index=True, return_counts=True
    )
    return zip(starts, sizes)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in ``lists.flatten()``, plus the end offset. Null lists count as empty."""
    return np.append(
        0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    ).astype(np.int32)


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each value in ``lists.flatten()``."""
    return np.repeat(np.arange(len(lists)), np.diff(list_offsets(lists)))


def to_list_array(
    parent_indices: np.ndarray, values: pa.Array, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``n_lists`` lists by ``parent_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )
