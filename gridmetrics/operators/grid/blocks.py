"""Blocks: 8 x 8 occupancy bitmaps, each stored as one ``(grid_id, top, left, bits)`` row.

Operators that ignore cell values work on blocks. Packing uses ``bit_or`` with map-side partial aggregation,
which collapses duplicate rows and hot cells before the shuffle and shuffles up to 64 times fewer rows than
individual cells would. Blocks packed with a ``halo`` overlap, so the neighbourhood of each interior
position is available in the same row.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.arrays import integer_array
from gridmetrics.functions.bitmaps import PATCH_SIZE
from gridmetrics.functions.numbers import all_not_null, power_of_two, trunc_div
from gridmetrics.operators.grid.extents import (
    Extents,
    valid_position_mask,
    is_bounded,
    with_extent,
)
from gridmetrics.operators.grid.keys import GRID_KEY
from gridmetrics.operators.grid.tiles import Tiling


def to_single_cell_blocks(
    cells: DataFrame, key_columns: Sequence[str] = GRID_KEY, halo: int = 0
) -> DataFrame:
    """Convert input rows to single-bit blocks without merging them. ``key_columns`` identifies the grid."""
    tiled_cells = Tiling(PATCH_SIZE - 2 * halo, halo).place(
        cells.filter(all_not_null(*key_columns, "r", "c"))
    )
    return tiled_cells.select(
        *key_columns, "top", "left", power_of_two(F.col("slot")).alias("bits")
    )


def pack_blocks(
    cells: DataFrame, key_columns: Sequence[str] = GRID_KEY, halo: int = 0
) -> DataFrame:
    """Aggregate cells into one ``bits`` bitmap per non-empty block. Supports streaming DataFrames."""
    return align_block_layers(
        key_columns, bits=to_single_cell_blocks(cells, key_columns, halo)
    )


def align_block_layers(key_columns: Sequence[str], **layers: DataFrame) -> DataFrame:
    """Merge block layers in one shuffle, with one bitmap column per layer and 0 for missing blocks."""

    def pad_layer(name: str) -> DataFrame:
        bitmaps = (
            (F.col("bits") if column == name else F.lit(0)).alias(column)
            for column in layers
        )
        return layers[name].select(*key_columns, "top", "left", *bitmaps)

    unioned = reduce(DataFrame.unionByName, map(pad_layer, layers))
    return unioned.groupBy(*key_columns, "top", "left").agg(
        *(F.bit_or(name).alias(name) for name in layers)
    )


def explode_block_positions(blocks: DataFrame, halo: int = 0) -> DataFrame:
    """Explode each block into one row per interior position, adding ``slot``, ``r`` and ``c``."""
    interior = range(halo, PATCH_SIZE - halo)
    slot = F.col("slot")
    slots = integer_array(
        PATCH_SIZE * row + col for row in interior for col in interior
    )
    return blocks.withColumn("slot", F.explode(slots)).withColumns(
        {
            "r": F.col("top") + trunc_div(slot, PATCH_SIZE),
            "c": F.col("left") + slot % PATCH_SIZE,
        }
    )


def unpack_blocks(
    blocks: DataFrame, keep_columns: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Return one row per set bit, with ``keep_columns``, ``r`` and ``c``."""
    is_occupied = F.getbit("bits", "slot") == 1
    return (
        explode_block_positions(blocks.filter(F.col("bits") != 0))
        .filter(is_occupied)
        .select(*keep_columns, "r", "c")
    )


def clip_blocks(
    blocks: DataFrame, extents: Extents, source: DataFrame | None = None
) -> DataFrame:
    """Clear the bits outside each grid's extent and add the grid's ``height`` and ``width``."""
    blocks_with_extent = with_extent(blocks, extents, source)
    return (
        blocks_with_extent
        if extents is None
        else blocks_with_extent.withColumn(
            "bits", F.col("bits").bitwiseAND(valid_position_mask())
        )
    )


def pack_bounded_blocks(cells: DataFrame, extents: Extents) -> DataFrame:
    """Pack and clip the blocks of bounded grids, dropping any that are empty after clipping."""
    return clip_blocks(pack_blocks(cells), extents, cells).filter(
        is_bounded() & (F.col("bits") != 0)
    )
