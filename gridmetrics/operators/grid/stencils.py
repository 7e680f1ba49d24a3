"""Stencil helpers that store each tile as a row-major array so neighbour values can be looked up by index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.arrays import dense_array
from gridmetrics.functions.coordinates import NEIGHBOR_OFFSETS
from gridmetrics.functions.numbers import all_of
from gridmetrics.operators.grid.keys import TILE_KEY, TILE_CORNER, ZONE_CORNER
from gridmetrics.operators.grid.tiles import Tiling


def replicate_cells_to_tiles(
    cells: DataFrame, tiling: Tiling, zone_tiling: Tiling
) -> DataFrame:
    """Replicate each cell, as a ``(slot, v)`` struct ``item``, to every tile in its ``zone`` whose window contains it.

    Zones must consist of whole tiles, and the zone halo must cover the tile halo.
    """
    offsets = (
        F.col(tile_col) - F.col(zone_col)
        for tile_col, zone_col in zip(TILE_CORNER, ZONE_CORNER)
    )
    replicated = tiling.spread(cells).filter(
        all_of(offset.between(0, zone_tiling.size - 1) for offset in offsets)
    )
    return replicated.select(
        "zone", *TILE_KEY, F.struct(tiling.slot().alias("slot"), "v").alias("item")
    )


def densify_tiles(tiles: DataFrame, tiling: Tiling) -> DataFrame:
    """Expand each tile's sparse ``items`` into a dense ``values`` array, with nulls at empty positions."""
    values = dense_array(
        F.col("items"), F.lit(tiling.window**2), F.lit(None).cast("long")
    )
    return tiles.withColumn("items", F.sort_array("items")).withColumn("values", values)


def center_value() -> Column:
    """Return the value at a row's ``slot``."""
    return F.get("values", "slot")


def neighbor_values(tiling: Tiling) -> list[Column]:
    """Return the values of the eight neighbours of a row's ``slot``."""
    return [
        F.get("values", F.col("slot") + (dr * tiling.window + dc))
        for dr, dc in NEIGHBOR_OFFSETS
    ]
