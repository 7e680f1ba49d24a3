"""Distance transform: the distance from each position in a bounded grid to the nearest occupied cell."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.functions.bitmaps import ROW_PREFIX_MASKS, PATCH_SIZE
from gridmetrics.functions.numbers import floor_to_step
from gridmetrics.kernels import rasters
from gridmetrics.operators.grid.blocks import pack_bounded_blocks
from gridmetrics.operators.grid.extents import Extents
from gridmetrics.operators.grid.keys import GRID_KEY, TILE_KEY
from gridmetrics.operators.grid.tiles import map_tiles
from gridmetrics.operators.relational import collect_items
from gridmetrics.session import get_shuffle_partitions
from gridmetrics.sources.scratch import materialize

TILE_SIZE = 256

_SIZED_TILE = [*TILE_KEY, "height", "width"]


def compute_distance_histogram(
    cells: DataFrame, extents: Extents, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Count each bounded grid's positions by their distance, in neighbour steps, to the nearest occupied cell.

    Distances are computed in fixed-size tiles. Each tile first receives the few external cells that could be
    nearest to one of its positions. Horizontally, these are the nearest cells on either side in each row.
    A downward and an upward sweep over each column of tiles then propagate the remaining candidates.
    No iteration is required, regardless of distance.
    """
    if tile_size < PATCH_SIZE or tile_size % PATCH_SIZE:
        raise ValueError(
            f"tile_size must be a positive multiple of {PATCH_SIZE}, got {tile_size}"
        )
    blocks = (
        pack_bounded_blocks(cells, extents)
        .withColumn("home", floor_to_step(F.col("left"), tile_size, origin=1))
        .withColumn("first", F.least(*_next_occupied_tiles(F.asc, F.lit(1))))
        .withColumn("last", F.greatest(*_next_occupied_tiles(F.desc, F.col("width"))))
        .withColumn(
            "tile_left", F.explode(F.sequence("first", "last", F.lit(tile_size)))
        )
        .withColumn("tile_top", floor_to_step(F.col("top"), tile_size, origin=1))
        .withColumn("item", F.struct("top", "left", "bits"))
    )
    tiles = materialize(collect_items(blocks, _SIZED_TILE))

    sweep_keys = [*GRID_KEY, "tile_left", "direction"]
    propagated_cells = (
        tiles.filter(F.col("height") > tile_size)
        .withColumn("direction", F.explode(F.lit([1, -1])))
        .repartition(*sweep_keys)
        .sortWithinPartitions(*sweep_keys, F.col("tile_top") * F.col("direction"))
        .mapInArrow(partial(rasters.hand_on_cells, tile_size), tiles.schema)
    )
    tiles_with_candidates = (
        tiles.union(propagated_cells)
        .repartition(get_shuffle_partitions(cells.sparkSession), *_SIZED_TILE)
        .groupBy(*_SIZED_TILE)
        .agg(F.flatten(F.collect_list("items")).alias("items"))
    )
    counts = map_tiles(
        tiles_with_candidates,
        partial(rasters.distance_counts, tile_size),
        "distance long, n_positions long",
    )
    return counts.groupBy(*GRID_KEY, "distance").agg(
        F.sum("n_positions").alias("n_positions")
    )


def _next_occupied_tiles(
    order: Callable[[str], Column], boundary: Column
) -> list[Column]:
    """For each row of a block, return the tile of the next occupied cell on one side, or ``boundary`` if none.

    Rows that are empty within the block return the block's own tile.
    """
    preceding_window = (
        Window.partitionBy(*GRID_KEY, "top")
        .orderBy(order("left"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tiles = []
    for row in range(PATCH_SIZE):
        is_occupied = (
            F.shiftright("bits", PATCH_SIZE * row).bitwiseAND(ROW_PREFIX_MASKS[1]) != 0
        )
        nearest_tile = F.last(
            F.when(is_occupied, F.col("home")), ignorenulls=True
        ).over(preceding_window)
        tiles.append(
            F.when(is_occupied, F.coalesce(nearest_tile, boundary)).otherwise(
                F.col("home")
            )
        )
    return tiles
