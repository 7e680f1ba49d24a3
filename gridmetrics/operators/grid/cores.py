"""K-cores: the cells that remain after iteratively removing those with too few neighbours."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.bitmaps import PATCH_SIZE
from gridmetrics.functions.numbers import floor_to_step
from gridmetrics.kernels import bitwise
from gridmetrics.operators.grid.blocks import pack_blocks, unpack_blocks
from gridmetrics.operators.grid.keys import BLOCK_KEY, GRID_KEY, TILE_KEY, TILE_CORNER
from gridmetrics.operators.grid.neighborhoods import compute_neighborhoods
from gridmetrics.operators.grid.rules import MAX_NEIGHBORS
from gridmetrics.operators.grid.tiles import Tiling, map_tiles
from gridmetrics.sources.scratch import materialize, materialize_and_measure, release

TILING = Tiling.around_origin(size=512, halo=32)
# Later iterations use the largest tile size, up to MAX_TILE_SIZE, at which no tile exceeds BLOCKS_PER_TILE.
MAX_TILE_SIZE = 1 << 22
BLOCKS_PER_TILE = 1 << 16


def compute_k_core(
    cells: DataFrame,
    min_neighbors: int,
    tiling: Tiling = TILING,
    blocks_per_tile: int = BLOCKS_PER_TILE,
) -> DataFrame:
    """Return the largest subset of each grid in which every cell has ``n >= min_neighbors`` neighbours.

    Each tile is peeled to convergence twice: once assuming that everything beyond its halo survives (upper
    bound), and once assuming that nothing does (lower bound). The result is final where the bounds agree,
    which covers nearly all cells. Only blocks with undecided cells are processed further, until a halo exchange
    removes no more cells. Undecided cells form thin chains, so they are regrouped into much larger tiles,
    where even a long chain converges in one or two iterations.
    """
    if not 1 <= min_neighbors <= MAX_NEIGHBORS:
        raise ValueError(
            f"min_neighbors must be in 1..{MAX_NEIGHBORS}, got {min_neighbors}"
        )
    is_undecided = F.col("bits") != F.col("sure")
    not_converged = F.bool_or("changed") & F.bool_or(is_undecided)

    initial_blocks = pack_blocks(cells).withColumn("sure", F.lit(0).cast("long"))
    core, should_continue = materialize_and_measure(
        _peel(initial_blocks, min_neighbors, tiling), not_converged
    )
    if should_continue:
        active_blocks = materialize(
            core.join(
                _neighborhood_block_keys(core.filter(is_undecided)),
                BLOCK_KEY,
                "left_semi",
            )
        )
        while should_continue:
            previous_blocks = active_blocks
            tiling = _coarsen_tiling(tiling, active_blocks, blocks_per_tile)
            active_blocks, should_continue = materialize_and_measure(
                _peel(previous_blocks, min_neighbors, tiling), not_converged
            )
            release(previous_blocks)
        core = core.filter(~is_undecided).unionByName(active_blocks)
    return (
        compute_neighborhoods(unpack_blocks(core)).filter("occupied").drop("occupied")
    )


def _peel(blocks: DataFrame, min_neighbors: int, tiling: Tiling) -> DataFrame:
    tiles = tiling.gather(blocks.filter(F.col("bits") != 0), "bits", "sure")
    kernel = partial(bitwise.peel, min_neighbors, tiling.size, tiling.halo)
    peeled = map_tiles(
        tiles,
        kernel,
        "top long, left long, bits long, sure long, changed boolean",
        TILE_KEY,
    )
    return peeled.filter(tiling.owns("top", "left")).drop(*TILE_CORNER)


def _coarsen_tiling(tiling: Tiling, blocks: DataFrame, blocks_per_tile: int) -> Tiling:
    """Double the tile size as many times as possible without any tile exceeding ``blocks_per_tile``."""
    sizes = [
        tiling.size << power
        for power in range(1, (MAX_TILE_SIZE // tiling.size).bit_length())
    ]
    if not sizes:
        return tiling
    candidates = {size: Tiling.around_origin(size, tiling.halo) for size in sizes}

    def assign_tile(candidate: Tiling) -> Column:
        corner = (
            floor_to_step(F.col(name), candidate.size, candidate.origin).alias(name)
            for name in ("top", "left")
        )
        return F.struct(F.lit(candidate.size).alias("size"), *corner)

    tile_assignments = blocks.filter(F.col("bits") != 0).select(
        *GRID_KEY, F.inline(F.array(*map(assign_tile, candidates.values())))
    )
    max_blocks_by_size = (
        tile_assignments.groupBy("size", *BLOCK_KEY)
        .count()
        .groupBy("size")
        .max("count")
        .collect()
    )
    return candidates.get(
        max(
            (
                size
                for size, max_blocks in max_blocks_by_size
                if max_blocks <= blocks_per_tile
            ),
            default=None,
        ),
        tiling,
    )


def _neighborhood_block_keys(blocks: DataFrame) -> DataFrame:
    """Return the keys of each block and its eight neighbours."""
    for name in ("top", "left"):
        blocks = blocks.withColumn(
            name,
            F.explode(
                F.array(
                    *(F.col(name) + offset for offset in (-PATCH_SIZE, 0, PATCH_SIZE))
                )
            ),
        )
    return blocks.select(*BLOCK_KEY)
