"""Neighbor counts, and the single-pass filters and labels derived from them.

Counting neighbors naively shuffles nine rows per cell. This module instead packs the readings into
overlapping 64-bit blocks, each holding 6 x 6 positions and their halo. That takes one small shuffle,
after which each count needs only a shift, a mask and a population count.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.bitmaps import PATCH_SIZE, top_left_mask
from gridmetrics.functions.coordinates import NEIGHBOR_OFFSETS, offset_array
from gridmetrics.operators.grid.blocks import (
    clip_blocks,
    pack_blocks,
    explode_block_positions,
    unpack_blocks,
)
from gridmetrics.operators.grid.extents import Extents, is_valid_position
from gridmetrics.operators.grid.keys import CELL_KEY, GRID_KEY
from gridmetrics.operators.grid.rules import Rule

# The mask of the 3 x 3 neighborhood in a block's top-left corner, and the bit offset of its center.
_NEIGHBORHOOD_MASK = top_left_mask(3, 3)
_CENTER_OFFSET = PATCH_SIZE + 1


def count_neighbors_in_blocks(
    blocks: DataFrame,
    extents: Extents = None,
    by: Sequence[str] = GRID_KEY,
    source: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`compute_neighborhoods`, but for blocks that are already packed with a halo of 1."""
    patch = F.col("patch")
    shifted = F.call_function(
        "shiftrightunsigned", F.col("bits"), F.col("slot") - _CENTER_OFFSET
    )
    return (
        explode_block_positions(clip_blocks(blocks, extents, source), halo=1)
        .withColumn("patch", shifted.bitwiseAND(_NEIGHBORHOOD_MASK))
        .filter((patch != 0) & is_valid_position())
        .select(
            *by,
            "r",
            "c",
            (patch.bitwiseAND(1 << _CENTER_OFFSET) != 0).alias("occupied"),
            F.bit_count(patch.bitwiseAND(~(1 << _CENTER_OFFSET)))
            .cast("long")
            .alias("n"),
        )
    )


def compute_neighborhoods(cells: DataFrame, extents: Extents = None) -> DataFrame:
    """Return every cell and adjacent position, with an ``occupied`` flag and its occupied neighbor count ``n``.

    Cells outside their grid's extent are dropped first, and positions outside it are omitted from the result.
    """
    return count_neighbors_in_blocks(pack_blocks(cells, halo=1), extents, source=cells)


def expand_neighbors(cells: DataFrame) -> DataFrame:
    """Explode each cell into eight rows, one per adjacent position ``(nr, nc)``, occupied or not."""
    return (
        unpack_blocks(pack_blocks(cells))
        .select(*CELL_KEY, F.inline(offset_array(NEIGHBOR_OFFSETS)))
        .select(
            *CELL_KEY,
            (F.col("r") + F.col("dr")).alias("nr"),
            (F.col("c") + F.col("dc")).alias("nc"),
        )
    )


def neighbor_count(cells: DataFrame, extents: Extents = None) -> DataFrame:
    """Return the occupied neighbor count ``n`` for each position that has at least one."""
    return compute_neighborhoods(cells, extents).filter(F.col("n") > 0).drop("occupied")


def cells_with_count(counts: DataFrame, values: Collection[int]) -> DataFrame:
    """Return the positions in ``counts`` whose ``n`` is in ``values``."""
    return counts.filter(F.col("n").isin(list(values))).select(*CELL_KEY)


def gap_cells(
    cells: DataFrame, add: Collection[int], extents: Extents = None
) -> DataFrame:
    """Return coverage gaps: the empty positions whose occupied neighbor count is in ``add``."""
    if 0 in add:
        raise ValueError("add must not hold 0, which would select all empty space")
    return cells_with_count(
        compute_neighborhoods(cells, extents).filter(~F.col("occupied")), add
    )


def supported_cells(
    cells: DataFrame, keep: Collection[int], extents: Extents = None
) -> DataFrame:
    """Return the cells whose occupied neighbor count is in ``keep``; 0 selects isolated cells."""
    return cells_with_count(
        compute_neighborhoods(cells, extents).filter("occupied"), keep
    )


def classify_cells(cells: DataFrame, rule: Rule, extents: Extents = None) -> DataFrame:
    """Label each position with the outcome of one pass of ``rule``, to identify outliers, hot spots and gaps.

    A cell is ``kept`` if its neighbor count is in ``rule.keep``, ``sparse`` if it is below all of those counts, and
    ``crowded`` otherwise. An empty position adjacent to a cell is labeled ``added`` or ``empty``.
    """
    n = F.col("n")
    cell_label = (
        F.when(n.isin(list(rule.keep)), "kept")
        .when(n < min(rule.keep), "sparse")
        .otherwise("crowded")
    )
    gap_label = F.when(n.isin(list(rule.add)), "added").otherwise("empty")
    return compute_neighborhoods(cells, extents).withColumn(
        "label", F.when(F.col("occupied"), cell_label).otherwise(gap_label)
    )
