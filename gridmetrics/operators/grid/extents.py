"""Grid extents: a grid with both a height and a width is bounded to ``1..height`` by ``1..width``."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions import bitmaps
from gridmetrics.functions.numbers import all_not_null
from gridmetrics.operators.grid.keys import GRID_KEY
from gridmetrics.operators.relational import can_broadcast, join_dimension

# Sentinel for unbounded grids in kernels: exceeds any coordinate, but subtracting a coordinate cannot overflow.
_UNBOUNDED_LIMIT = 1 << 62


class Extent(NamedTuple):
    """Dimensions shared by all grids."""

    height: int
    width: int


# One extent for all grids, a catalog with one (grid_id, height, width) row per grid, or None for no bounds.
# A grid that is missing from the catalog, or has a null height or width, is unbounded.
Extents = Extent | DataFrame | None


def with_extent(
    df: DataFrame, extents: Extents, source: DataFrame | None = None
) -> DataFrame:
    """Add the ``height`` and ``width`` of each row's grid. Both are null if it is unbounded.

    If the catalog is too large to broadcast, skewed grids are detected in ``source``, the readings ``df`` derives from.
    """
    if isinstance(extents, DataFrame):
        return join_dimension(
            df,
            extents.select(*GRID_KEY, "height", "width").filter(is_bounded()),
            GRID_KEY,
            source=source,
        )
    height, width = extents or (None, None)
    return df.withColumns(
        {"height": F.lit(height).cast("int"), "width": F.lit(width).cast("int")}
    )


def with_extent_preserving_partitions(
    df: DataFrame, extents: Extents, keys_df: DataFrame, source: DataFrame
) -> DataFrame:
    """Like :func:`with_extent`, but avoid reshuffling a ``df`` that is partitioned by the columns of ``keys_df``.

    A catalog that is too large to broadcast is joined to the distinct keys first, and the result to ``df``.
    ``keys_df`` must include the key of every row whose grid is in the catalog. ``source`` is its upstream table.
    """
    if not isinstance(extents, DataFrame) or can_broadcast(
        extents.select(*GRID_KEY, "height", "width")
    ):
        return with_extent(df, extents)
    extents_by_key = with_extent(keys_df.distinct(), extents, source).filter(
        is_bounded()
    )
    return df.join(extents_by_key.hint("shuffle_hash"), keys_df.columns, "left")


def with_kernel_bounds(df: DataFrame) -> DataFrame:
    """Replace ``height`` and ``width`` with the non-null kernel bounds ``first``, ``last_r`` and ``last_c``."""
    bounds = {
        "first": F.when(is_bounded(), 1).otherwise(-_UNBOUNDED_LIMIT),
        "last_r": F.when(is_bounded(), F.col("height")).otherwise(_UNBOUNDED_LIMIT),
        "last_c": F.when(is_bounded(), F.col("width")).otherwise(_UNBOUNDED_LIMIT),
    }
    return df.withColumns(bounds).drop("height", "width")


def get_grid_dimensions(df: DataFrame, extents: Extent | DataFrame) -> DataFrame:
    """Return ``grid_id, height, width`` for grids with positive dimensions, from the catalog if given, else ``df``."""
    if not isinstance(extents, DataFrame):
        extents = with_extent(
            df.select(*GRID_KEY).filter(all_not_null(*GRID_KEY)).distinct(), extents
        )
    return extents.select(*GRID_KEY, "height", "width").filter(
        (F.col("height") > 0) & (F.col("width") > 0)
    )


def is_bounded() -> Column:
    """Return whether a row's grid has an extent."""
    return all_not_null("height", "width")


def in_extent() -> Column:
    """Return whether a row's grid has an extent that contains the row's position."""
    return (
        is_bounded()
        & F.col("r").between(1, F.col("height"))
        & F.col("c").between(1, F.col("width"))
    )


def is_valid_position() -> Column:
    """Return whether a row's position is within its grid's bounds. Always true for unbounded grids."""
    return ~is_bounded() | in_extent()


def valid_position_mask() -> Column:
    """Return the bitmask of valid positions in the 8 x 8 patch at a row's ``top`` and ``left``."""
    top, left = F.col("top"), F.col("left")
    extent_mask = bitmaps.rectangle_mask(
        1 - top, F.col("height") - top, 1 - left, F.col("width") - left
    )
    return F.when(is_bounded(), extent_mask).otherwise(bitmaps.FULL_MASK)
