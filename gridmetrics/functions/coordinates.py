"""Helpers for grid coordinates and square board sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmetrics.functions.numbers import power_of_two, trunc_div

# The (row, column) offsets of the eight neighbors, in row-major order.
NEIGHBOR_OFFSETS = [(dr, dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1) if dr or dc]

# Side length of the square patches in which values are shuffled. Must be a power of two.
PATCH_SIDE = 4


def offset_array(offsets: list[tuple[int, int]]) -> Column:
    """Build an array literal of ``(dr, dc)`` structs for exploding a cell into nearby positions."""
    return F.array(
        *(F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr, dc in offsets)
    )


def cell_index(row: Column, col: Column, width: Column) -> Column:
    """Return the row-major index of a position in a buffer padded by one column on each side."""
    return row * (width.cast("long") + 2) + col


def index_to_position(index: Column, width: Column) -> tuple[Column, Column]:
    """Convert ``index`` back to a row and column. This is the inverse of :func:`cell_index`."""
    stride = width.cast("long") + 2
    return trunc_div(index, stride), index % stride


def band_index(row: Column, height: Column, num_bands: Column) -> Column:
    """Return the zero-based horizontal band of ``row``. Bands have equal height; the last includes the remainder."""
    return F.least(
        trunc_div(row - 1, trunc_div(height, num_bands)), num_bands - 1
    ).cast("int")


def board_side(exponent: Column) -> Column:
    """Return the board side length ``tam`` for a requested ``pow``, computed as ``2 ** exponent``."""
    return power_of_two(exponent).cast("int")


def standard_steps[Side: (Column, int)](side: Side) -> Side:
    """Return the standard pass count: enough for a 3 x 3 pattern that moves every fourth pass to cross the board."""
    return 4 * (side - 3)
