"""A sparse spatial index over the blocks, or patches, of many tiles."""

from dataclasses import dataclass, replace

import numpy as np

from gridmetrics.kernels.batches import Arrays

# An id packs the tile index and 21 bits each for row and column, biased because halo offsets can be negative.
_COORD_BITS = 21
_COORD_MASK = (1 << _COORD_BITS) - 1
_COORD_BIAS = 1 << _COORD_BITS - 1
_NEIGHBOR_KEY_OFFSETS = ((np.arange(-1, 2)[:, None] << _COORD_BITS) + np.arange(-1, 2))[
    :, :, None
]


@dataclass(frozen=True)
class Lattice:
    """A sparse set of ``unit`` x ``unit`` blocks, stored as ``ids`` sorted by tile, row and column."""

    tiles: Arrays
    unit: int
    ids: np.ndarray

    @classmethod
    def of(
        cls, tiles: Arrays, unit: int, items: Arrays
    ) -> tuple["Lattice", np.ndarray]:
        """Build a lattice from the items' ``top`` and ``left``, and return it with each item's block index."""
        tile = items["tile"]
        block_row = (items["top"] - tiles["tile_top"][tile]) // unit + _COORD_BIAS
        block_col = (items["left"] - tiles["tile_left"][tile]) // unit + _COORD_BIAS
        ids, slots = np.unique(
            tile << 2 * _COORD_BITS | block_row << _COORD_BITS | block_col,
            return_inverse=True,
        )
        return cls(tiles, unit, ids), slots

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, mask: np.ndarray) -> "Lattice":
        return replace(self, ids=self.ids[mask])

    def setting(self, name: str) -> np.ndarray:
        """Look up the tile setting ``name`` for each block."""
        return self.tiles[name][self.ids >> 2 * _COORD_BITS]

    def offsets(self) -> np.ndarray:
        """Return each block's row and column offset from the top-left corner of its tile."""
        return self.unit * (
            np.stack([self.ids >> _COORD_BITS & _COORD_MASK, self.ids & _COORD_MASK])
            - _COORD_BIAS
        )

    def places(self) -> Arrays:
        """Return each block's ``tile``, ``top`` and ``left``."""
        row_offset, col_offset = self.offsets()
        top = self.setting("tile_top") + row_offset
        left = self.setting("tile_left") + col_offset
        return {"tile": self.ids >> 2 * _COORD_BITS, "top": top, "left": left}

    def existing(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of each block's rows and columns, clipped to the grid bounds."""
        coords = self.places()
        corner = np.stack([coords["top"], coords["left"]])
        last = np.stack([self.setting("last_r"), self.setting("last_c")])
        return np.clip(self.setting("first") - corner, 0, self.unit), np.clip(
            last - corner + 1, 0, self.unit
        )

    def widened(self) -> tuple["Lattice", np.ndarray]:
        """Return the lattice dilated by one block within the grid bounds, and each original block's new index."""
        ids, slots = np.unique(self.ids + _NEIGHBOR_KEY_OFFSETS, return_inverse=True)
        starts, stops = replace(self, ids=ids).existing()
        keep_mask = (starts < stops).all(axis=0)
        keep_mask[slots[1, 1]] = True
        return replace(self, ids=ids[keep_mask]), np.searchsorted(
            ids[keep_mask], self.ids
        )

    def adjacent(self) -> np.ndarray:
        """Return the indices of each block's 3 x 3 neighbourhood, with ``len(self)`` marking missing blocks."""
        neighbor_ids = self.ids + _NEIGHBOR_KEY_OFFSETS
        neighbor_indices = np.searchsorted(self.ids, neighbor_ids)
        return np.where(
            np.append(self.ids, -1)[neighbor_indices] == neighbor_ids,
            neighbor_indices,
            len(self),
        )
