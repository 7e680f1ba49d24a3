"""Spatial partitioning of grids into fixed-size square tiles, each with a replicated halo of nearby positions.

The tile size bounds the work per task regardless of grid size or skew, and the halo lets each task
compute results for its own positions without data from other tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmetrics.functions.arrays import integer_array
from gridmetrics.functions.bitmaps import PATCH_SIZE
from gridmetrics.functions.numbers import floor_to_step
from gridmetrics.kernels.batches import Kernel, apply_kernel
from gridmetrics.operators.grid.keys import GRID_KEY, TILE_KEY, TILE_CORNER
from gridmetrics.operators.relational import collect_items


@dataclass(frozen=True)
class Tiling:
    """A layout of ``size`` x ``size`` tiles, aligned so that one starts at row and column ``origin``."""

    size: int
    halo: int = 0
    origin: int = 1

    @classmethod
    def around_origin(cls, size: int, halo: int, unit: int = PATCH_SIZE) -> "Tiling":
        """Create block- or patch-aligned tiles and halos, offset so small grids near the origin are not split."""
        if size % unit:
            raise ValueError(
                f"The size of a tile must be a multiple of {unit}, got {size}"
            )
        return cls(size, halo + -halo % unit, origin=1 - size // (4 * unit) * unit)

    @property
    def window(self) -> int:
        """The side length of a tile, including its halo."""
        return self.size + 2 * self.halo

    def spread(self, df: DataFrame, r: str = "r", c: str = "c") -> DataFrame:
        """Replicate each row to every tile containing it, halo included, and add ``tile_top`` and ``tile_left``."""
        offsets = integer_array(range(0, self.window, self.size))
        for corner, coordinate in zip(TILE_CORNER, (r, c)):
            position = F.col(coordinate).cast("long")
            first_corner = floor_to_step(position - self.halo, self.size, self.origin)
            if self.halo:
                # Exploding a constant array and filtering is cheaper than building a sequence for every row.
                candidates = df.withColumn(corner, F.explode(offsets)).withColumn(
                    corner, first_corner + F.col(corner)
                )
                df = candidates.filter(F.col(corner) <= position + self.halo)
            else:
                df = df.withColumn(corner, first_corner)
        return df

    def slot(self) -> Column:
        """Return the row-major index of position ``(r, c)`` within its tile's window."""
        row = F.col("r") - F.col("tile_top") + self.halo
        col = F.col("c") - F.col("tile_left") + self.halo
        return (row * self.window + col).cast("int")

    def place(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`spread`, then add the window's ``top`` and ``left`` and the row's ``slot`` within it."""
        window_corner = {
            "top": F.col("tile_top") - self.halo,
            "left": F.col("tile_left") - self.halo,
        }
        return self.spread(df).withColumns({**window_corner, "slot": self.slot()})

    def gather(self, blocks: DataFrame, *fields: str) -> DataFrame:
        """Group blocks or patches by tile, collecting their corners and ``fields`` into an ``items`` array."""
        item = F.struct("top", "left", *fields)
        return collect_items(
            self.spread(blocks, "top", "left").select(*TILE_KEY, item.alias("item")),
            TILE_KEY,
        )

    def owns(self, r: str = "r", c: str = "c") -> Column:
        """Check whether a row's position lies inside its tile, excluding the halo."""
        row = F.col(r) - F.col("tile_top")
        col = F.col(c) - F.col("tile_left")
        return row.between(0, self.size - 1) & col.between(0, self.size - 1)


def map_tiles(
    tiles: DataFrame, kernel: Kernel, schema: str, keys: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Apply a kernel to each tile's ``items``, returning ``keys`` followed by the output columns in ``schema``."""
    kernel_schema = StructType.fromDDL(schema)
    result_schema = StructType([*(tiles.schema[name] for name in keys), *kernel_schema])
    return tiles.mapInArrow(
        partial(apply_kernel, kernel, list(keys), kernel_schema.names), result_schema
    )
