"""Operations on 8 x 8 grid patches stored as 64-bit bitmaps, indexed as ``8 * row + col`` from the top left."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmetrics.functions.arrays import integer_array
from gridmetrics.functions.numbers import sum_columns, clamp

PATCH_SIZE = 8
FULL_MASK = -1


def top_left_mask(num_rows: int, num_cols: int) -> int:
    """Return a signed 64-bit mask of the top-left ``num_rows`` x ``num_cols`` rectangle."""
    mask = sum(
        1 << (PATCH_SIZE * row + col)
        for row in range(num_rows)
        for col in range(num_cols)
    )
    return mask - (1 << 64) if mask >> 63 else mask


ROW_PREFIX_MASKS = [top_left_mask(count, PATCH_SIZE) for count in range(PATCH_SIZE + 1)]
COL_PREFIX_MASKS = [top_left_mask(PATCH_SIZE, count) for count in range(PATCH_SIZE + 1)]


def clear_bits(bitmap: Column, mask: Column) -> Column:
    """Clear the bits of ``bitmap`` that are set in ``mask``."""
    return bitmap.bitwiseAND(F.bitwise_not(mask))


def sum_bit_counts(bitmap: Column) -> Column:
    """Return an aggregate that counts the set bits across all bitmaps in a group."""
    return F.sum(F.bit_count(bitmap))


def rectangle_mask(
    first_row: Column, last_row: Column, first_col: Column, last_col: Column
) -> Column:
    """Return the mask of a rectangle clipped to the patch. Bounds are inclusive and may lie far outside it."""
    return _range_mask(ROW_PREFIX_MASKS, first_row, last_row).bitwiseAND(
        _range_mask(COL_PREFIX_MASKS, first_col, last_col)
    )


def _range_mask(prefix_masks: list[int], first: Column, last: Column) -> Column:
    mask_lookup = integer_array(prefix_masks)
    return clear_bits(
        mask_lookup[clamp(last + 1, 0, PATCH_SIZE)],
        mask_lookup[clamp(first, 0, PATCH_SIZE)],
    )


def first_set_row(bitmap: Column) -> Column:
    """Return the index of the first row with a set bit. The bitmap must be non-empty."""
    return _count_empty_prefixes(bitmap, ROW_PREFIX_MASKS)


def first_set_col(bitmap: Column) -> Column:
    """Return the index of the first column with a set bit. The bitmap must be non-empty."""
    return _count_empty_prefixes(bitmap, COL_PREFIX_MASKS)


def _count_empty_prefixes(bitmap: Column, prefix_masks: list[int]) -> Column:
    return sum_columns(
        (bitmap.bitwiseAND(mask) == 0).cast("int")
        for mask in prefix_masks[1:PATCH_SIZE]
    )


def shift_window_down(upper: Column, lower: Column, row_offset: Column) -> Column:
    """Return the patch that starts ``row_offset`` (0..7) rows into ``upper`` and extends into ``lower``."""
    upper_bits = F.call_function("shiftrightunsigned", upper, row_offset * PATCH_SIZE)
    # Shift twice, because a single shift by 64 would wrap to a shift by 0.
    lower_bits = F.call_function(
        "shiftleft",
        F.shiftleft(lower, PATCH_SIZE),
        (PATCH_SIZE - 1 - row_offset) * PATCH_SIZE,
    )
    return upper_bits.bitwiseOR(lower_bits)


def shift_window_right(left: Column, right: Column, col_offset: int) -> Column:
    """Return the patch that starts ``col_offset`` (0..7) columns into ``left`` and extends into ``right``."""
    left_mask = COL_PREFIX_MASKS[PATCH_SIZE - col_offset]
    left_bits = F.shiftrightunsigned(left, col_offset).bitwiseAND(left_mask)
    return left_bits.bitwiseOR(
        F.shiftleft(right, PATCH_SIZE - col_offset).bitwiseAND(~left_mask)
    )
