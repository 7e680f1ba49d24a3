"""Iterative application of a neighbor rule.

Each pass propagates changes by one position, so a tile with a halo of k positions can run k passes
independently. Long runs are therefore split into batches of up to 64 passes. A batch costs one shuffle of
packed blocks, where pass-by-pass counting would cost 64 shuffles of cells. Between batches, the state is
materialized to shared scratch storage, which truncates the lineage and limits recomputation after executor loss.

A *run* is a DataFrame of blocks that each carry their grid's ``keep``, ``add``, ``height``, ``width`` and remaining
``passes``. After the first batch, a ``moving`` flag marks blocks that changed in the last pass and have passes
remaining. A grid with no moving blocks has finished or reached a fixed point, and is skipped in later batches.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.bitmaps import PATCH_SIZE
from gridmetrics.functions.numbers import all_of
from gridmetrics.kernels import bitwise
from gridmetrics.kernels.batches import Kernel
from gridmetrics.operators.grid.blocks import pack_blocks, unpack_blocks
from gridmetrics.operators.grid.extents import Extents, with_kernel_bounds, with_extent
from gridmetrics.operators.grid.keys import BLOCK_KEY, GRID_KEY, TILE_KEY, TILE_CORNER
from gridmetrics.operators.grid.rules import Rule
from gridmetrics.operators.grid.tiles import Tiling, map_tiles
from gridmetrics.operators.relational import collect_items, join_dimension
from gridmetrics.sources.scratch import materialize, materialize_and_measure, release

TILE_SIZE = 512
PASSES_PER_BATCH = 64

_SETTING_COLUMNS = ["keep", "add", "passes", "height", "width"]


def neighborhood_filter(
    cells: DataFrame, rule: Rule, extents: Extents = None, passes: int = 1
) -> DataFrame:
    """Return the occupied cells after ``passes`` passes of ``rule``. Extents are enforced on every pass."""
    return unpack_blocks(
        continue_run(
            start_run(pack_blocks(cells), rule, passes, extents, source=cells), passes
        )
    )


def filter_by_catalog(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Filter each grid by its rule from ``validate_catalog_rules``. Grids without a valid rule are dropped before tiling."""
    valid_rules = rules.filter("valid").drop("valid")
    max_passes = valid_rules.agg(F.max("passes")).first()[0] or 0
    return unpack_blocks(
        continue_run(
            join_dimension(
                pack_blocks(cells), valid_rules, GRID_KEY, "inner", source=cells
            ),
            max_passes,
        )
    )


def apply_passes_to_blocks(
    blocks: DataFrame, rule: Rule, passes: int, extents: Extents = None
) -> DataFrame:
    """Return the non-empty blocks after ``passes`` passes of ``rule``."""
    run = continue_run(start_run(blocks, rule, passes, extents), passes)
    return run.filter(F.col("bits") != 0).select(*BLOCK_KEY, "bits")


def start_run(
    blocks: DataFrame,
    rule: Rule,
    passes: int,
    extents: Extents = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Initialize a run with the same rule and pass count for all grids. See ``with_extent`` for ``source``."""
    if passes < 0:
        raise ValueError(f"passes must not be negative, got {passes}")
    keep_mask, add_mask = rule.masks()
    constants = {
        "keep": F.lit(keep_mask),
        "add": F.lit(add_mask),
        "passes": F.lit(passes),
    }
    return with_extent(blocks, extents, source).withColumns(constants)


def continue_run(run: DataFrame, passes: int) -> DataFrame:
    """Advance each grid in the run by ``passes`` passes, capped at its remaining pass count."""
    previous_checkpoint = None
    while passes > PASSES_PER_BATCH:
        passes -= PASSES_PER_BATCH
        run, active_block_count = materialize_and_measure(
            _run_pass_batch(run, PASSES_PER_BATCH), F.count_if("moving")
        )
        if previous_checkpoint is not None:
            release(previous_checkpoint)
        if not active_block_count:
            return run
        previous_checkpoint = run
    return _run_pass_batch(run, passes)


def trace_passes(
    cells: DataFrame, rule: Rule, passes: int, extents: Extents = None
) -> DataFrame:
    """Return the state at every pass: ``grid_id, pass_no, top, left`` and the bitmap ``before`` and after (``bits``).

    Pass 0 is the input. A block has a row for a pass if it is non-empty before or after that pass.
    """
    run = start_run(pack_blocks(cells), rule, passes, extents, source=cells)
    schema = "pass_no int, top long, left long, before long, bits long"
    batches = []
    for completed_passes in range(0, max(passes, 1), PASSES_PER_BATCH):
        states = _apply_tile_kernel(
            run,
            min(passes - completed_passes, PASSES_PER_BATCH),
            bitwise.every_state,
            schema,
        )
        if completed_passes:
            states = states.filter(F.col("pass_no") > 0).withColumn(
                "pass_no", F.col("pass_no") + completed_passes
            )
        if completed_passes + PASSES_PER_BATCH < passes:
            states = materialize(states)
            run = states.filter(F.col("pass_no") == completed_passes + PASSES_PER_BATCH)
        batches.append(states.drop(*_SETTING_COLUMNS))
    return reduce(DataFrame.unionByName, batches)


def _run_pass_batch(run: DataFrame, passes: int) -> DataFrame:
    if "moving" in run.columns:
        active_grids = (
            run.filter("moving")
            .select(*GRID_KEY, F.lit(True).alias("awake"))
            .distinct()
        )
        flagged_blocks = join_dimension(
            run.filter(F.col("bits") != 0), active_grids, GRID_KEY
        )
        inactive_blocks = flagged_blocks.filter(F.col("awake").isNull()).drop("awake")
        return _run_pass_batch(
            flagged_blocks.filter("awake").drop("awake", "moving"), passes
        ).unionByName(inactive_blocks)
    final_states = _apply_tile_kernel(
        run,
        passes,
        bitwise.final_states,
        "top long, left long, bits long, changed boolean",
    )
    return final_states.select(
        *BLOCK_KEY,
        "bits",
        *_SETTING_COLUMNS,
        (F.col("changed") & (F.col("passes") > 0)).alias("moving"),
    )


def _apply_tile_kernel(
    run: DataFrame, passes: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply a kernel for up to ``passes`` passes. Each grid's halo width is limited to the number of passes it runs."""
    tiling = Tiling.around_origin(TILE_SIZE, halo=passes)
    batch_passes = F.least("passes", F.lit(passes))
    in_tile_or_halo = all_of(
        (F.col(block_coord) - F.col(tile_coord)).between(
            1 - PATCH_SIZE - batch_passes, TILE_SIZE - 1 + batch_passes
        )
        for block_coord, tile_coord in zip(("top", "left"), TILE_CORNER)
    )
    tiled_blocks = tiling.spread(run, "top", "left").filter(in_tile_or_halo)
    items = tiled_blocks.select(
        *TILE_KEY, *_SETTING_COLUMNS, F.struct("top", "left", "bits").alias("item")
    )
    next_settings = F.struct(*_SETTING_COLUMNS).withField(
        "passes", F.col("passes") - batch_passes
    )
    tiles = collect_items(
        items, TILE_KEY, *(F.first(name).alias(name) for name in _SETTING_COLUMNS)
    )
    tiles = with_kernel_bounds(
        tiles.withColumns({"later": next_settings, "passes": batch_passes})
    )
    states = map_tiles(tiles, kernel, schema, keys=[*TILE_KEY, "later"])
    return (
        states.filter(tiling.owns("top", "left"))
        .select("*", "later.*")
        .drop(*TILE_CORNER, "later")
    )
