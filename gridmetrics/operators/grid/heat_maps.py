"""Operators on the values of sparse grids: peak detection, gap filling, smoothing and tile pyramids."""

from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.functions.arrays import integer_array
from gridmetrics.functions.coordinates import PATCH_SIDE
from gridmetrics.functions.numbers import sum_columns, trunc_div
from gridmetrics.kernels import box_sums
from gridmetrics.operators.grid.cells import aggregate_cell_values
from gridmetrics.operators.grid.extents import Extents, with_kernel_bounds, with_extent
from gridmetrics.operators.grid.keys import CELL_KEY, GRID_KEY, TILE_KEY
from gridmetrics.operators.grid.patches import pack_values, patch_tiles
from gridmetrics.operators.grid.stencils import (
    densify_tiles,
    neighbor_values,
    center_value,
    replicate_cells_to_tiles,
)
from gridmetrics.operators.grid.tiles import Tiling, map_tiles
from gridmetrics.operators.relational import collect_items

# Kernels skip empty positions, so their tiles can be large. Dense tiles store every position, so they are small.
KERNEL_TILE_SIZE = 256
DENSE_TILE_SIZE = 16
# Zones are split into small tiles after the shuffle, so that few patches are replicated into halos.
ZONE_SIZE = 8 * DENSE_TILE_SIZE

# Sums grow ninefold with each smoothing pass and must fit in 64 bits.
MAX_SMOOTHING_PASSES = 19

# The pyramid level at which a tile covers exactly one patch.
_PATCH_LEVEL = PATCH_SIDE.bit_length() - 1
# Pyramid tiles up to this level are rolled up within a single task.
_LOCAL_LEVELS = 6


def find_hot_spots(readings: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` highest peaks of each grid, with their rank in ``place``. No two peaks are adjacent.

    A cell's ``heat`` is the sum of its own and its neighbors' values. A peak has a higher heat than every
    occupied neighbor, with ties going to the first cell in row-major order.
    """
    tiles = patch_tiles(readings, KERNEL_TILE_SIZE, halo=2)
    peaks = map_tiles(
        tiles, partial(box_sums.peaks, KERNEL_TILE_SIZE), "r long, c long, heat long"
    )
    # Spark also applies the limit before the shuffle, so a grid's task reads at most `top` rows per partition.
    rank = F.row_number().over(
        Window.partitionBy(*GRID_KEY).orderBy(F.desc("heat"), "r", "c")
    )
    return peaks.select(*GRID_KEY, rank.alias("place"), "r", "c", "heat").filter(
        F.col("place") <= top
    )


def fill_gaps(
    readings: DataFrame, min_neighbors: int, extents: Extents = None
) -> DataFrame:
    """Return the cells, plus gaps with at least ``min_neighbors`` (4..8) neighbors, ``filled`` with the neighbor mean."""
    if not 4 <= min_neighbors <= 8:
        raise ValueError(f"min_neighbors must be in 4..8, got {min_neighbors}")
    zone_tiling = Tiling.around_origin(ZONE_SIZE, halo=1, unit=PATCH_SIDE)
    tiling = Tiling(DENSE_TILE_SIZE, halo=1, origin=zone_tiling.origin)
    slot = F.col("slot")
    center = center_value()
    neighbors = neighbor_values(tiling)
    neighbor_count = sum_columns(value.isNotNull().cast("int") for value in neighbors)
    mean = sum_columns(map(F.zeroifnull, neighbors)) / neighbor_count
    tiles = collect_items(
        replicate_cells_to_tiles(
            aggregate_cell_values(readings, extents, zone_tiling), tiling, zone_tiling
        ),
        TILE_KEY,
        dealt_by="zone",
    )
    # A gap with four or more neighbors is always inside the extent and within one slot of its tile's occupied range.
    slot_range = F.sequence(
        F.array_min("items.slot") - 1, F.array_max("items.slot") + 1
    )
    return (
        densify_tiles(tiles, tiling)
        .withColumn("slot", F.explode(slot_range))
        .withColumn(
            "r", F.col("tile_top") - tiling.halo + trunc_div(slot, tiling.window)
        )
        .withColumn("c", F.col("tile_left") - tiling.halo + slot % tiling.window)
        .filter(
            tiling.owns() & (center.isNotNull() | (neighbor_count >= min_neighbors))
        )
        .select(
            *CELL_KEY,
            F.when(center.isNull(), mean).otherwise(center).alias("v"),
            center.isNull().alias("filled"),
        )
    )


def smooth_values(
    readings: DataFrame, passes: int, extents: Extents = None
) -> DataFrame:
    """Replace every value with its 3 x 3 box sum, ``passes`` times. Positions outside an extent stay 0.

    Returns the exact ``heat``, which is ``9 ** passes`` times the smoothed mean, at each position within
    ``passes`` rows and columns of a cell. Raises an error if a sum overflows 64 bits.
    """
    if not 0 <= passes <= MAX_SMOOTHING_PASSES:
        raise ValueError(f"passes must be in 0..{MAX_SMOOTHING_PASSES}, got {passes}")
    tiles = with_kernel_bounds(
        with_extent(
            patch_tiles(readings, KERNEL_TILE_SIZE, halo=passes), extents, readings
        )
    )
    return map_tiles(
        tiles,
        partial(box_sums.smooth, KERNEL_TILE_SIZE, passes),
        "r long, c long, heat long",
    )


def build_tile_pyramid(readings: DataFrame, levels: int) -> DataFrame:
    """Compute the count, sum and maximum of cell values per tile of side ``2 ** level``, for ``1..levels``.

    Most tiles are no larger than a patch and are computed from its row without a group-by. Once patch totals
    are partitioned by zone, the tiles within a zone need no further shuffle, and the higher levels are
    aggregated from one row per zone.
    """
    if not 1 <= levels <= 62:
        raise ValueError(f"levels must be in 1..62, got {levels}")
    patches = pack_values(readings)
    zone_key = [*GRID_KEY, "zone_r", "zone_c"]
    patch_totals = (
        _split_patches_into_tiles(patches, _PATCH_LEVEL)
        .withColumns(
            {
                f"zone_{axis}": F.shiftright(
                    f"tile_{axis}", _LOCAL_LEVELS - _PATCH_LEVEL
                )
                for axis in "rc"
            }
        )
        .repartition(*zone_key)
    )
    level_dfs = [
        _split_patches_into_tiles(patches, level)
        for level in range(1, min(levels + 1, _PATCH_LEVEL))
    ]
    if levels >= _PATCH_LEVEL:
        level_dfs.append(patch_totals)
    if levels > _PATCH_LEVEL:
        level_dfs.append(
            _roll_up_tiles(
                patch_totals, zone_key, _PATCH_LEVEL + 1, min(levels, _LOCAL_LEVELS)
            )
        )
    if levels > _LOCAL_LEVELS:
        zone_totals = _roll_up_tiles(
            patch_totals, zone_key, _LOCAL_LEVELS, _LOCAL_LEVELS
        )
        level_dfs.append(
            _roll_up_tiles(zone_totals, GRID_KEY, _LOCAL_LEVELS + 1, levels)
        )
    return reduce(
        DataFrame.unionByName, (df.drop("zone_r", "zone_c") for df in level_dfs)
    )


def _split_patches_into_tiles(patches: DataFrame, level: int) -> DataFrame:
    """Compute tile aggregates for a level whose tiles each fit within one patch."""
    tile_size, slot = 2**level, F.col("slot")
    corner_slots = (
        PATCH_SIDE * row + col
        for row, col in product(range(0, PATCH_SIDE, tile_size), repeat=2)
    )
    values = [
        F.get("values", slot + (PATCH_SIDE * dr + dc))
        for dr, dc in product(range(tile_size), repeat=2)
    ]
    return (
        patches.withColumn("slot", F.explode(integer_array(corner_slots)))
        .filter(F.coalesce(*values).isNotNull())
        .select(
            *GRID_KEY,
            F.lit(level).alias("level"),
            F.shiftright(F.col("top") - 1 + trunc_div(slot, PATCH_SIDE), level).alias(
                "tile_r"
            ),
            F.shiftright(F.col("left") - 1 + slot % PATCH_SIDE, level).alias("tile_c"),
            sum_columns(value.isNotNull().cast("long") for value in values).alias(
                "n_cells"
            ),
            sum_columns(map(F.zeroifnull, values)).alias("total_v"),
            F.greatest(*values).alias("max_v"),
        )
    )


def _roll_up_tiles(
    tiles: DataFrame, group_cols: list[str], min_level: int, max_level: int
) -> DataFrame:
    """Aggregate tiles into their parent tiles at each level from ``min_level`` to ``max_level``, inclusive."""
    level_delta = F.col("target") - F.col("level")
    parent_coords = (
        F.call_function("shiftright", F.col(name), level_delta).alias(name)
        for name in ("tile_r", "tile_c")
    )
    return (
        tiles.withColumn(
            "target", F.explode(F.sequence(F.lit(min_level), F.lit(max_level)))
        )
        .groupBy(*group_cols, F.col("target").alias("level"), *parent_coords)
        .agg(
            F.sum("n_cells").alias("n_cells"),
            F.sum("total_v").alias("total_v"),
            F.max("max_v").alias("max_v"),
        )
    )
