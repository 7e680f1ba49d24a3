"""Boards: square grids stored as a flat buffer of zeros and ones with a zero-padded border."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.arrays import dense_array
from gridmetrics.functions.bitmaps import PATCH_SIZE
from gridmetrics.functions.coordinates import (
    board_side,
    cell_index,
    index_to_position,
    standard_steps,
)
from gridmetrics.functions.numbers import all_of, floor_to_step, trunc_div
from gridmetrics.kernels.bitwise import run_buffers
from gridmetrics.operators.grid.blocks import pack_bounded_blocks
from gridmetrics.operators.grid.extents import Extent, get_grid_dimensions
from gridmetrics.operators.grid.keys import GRID_KEY
from gridmetrics.operators.grid.rules import Rule
from gridmetrics.operators.relational import collect_items, with_columns_evaluated_once

# Board side lengths range from 2^3 to 2^10.
MIN_POW, MAX_POW = 3, 10

# A board's offset within its grid and the range of positions it owns.
PLACEMENT_COLUMNS = [*GRID_KEY, "top", "left", "first_r", "first_c", "last_r", "last_c"]


def unpack_boards(boards: DataFrame) -> DataFrame:
    """Return ``board_id, r, c`` for each interior entry equal to 1, skipping buffers of the wrong length."""
    board_size = F.col("tam")
    r, c = index_to_position(F.col("index"), board_size)
    return (
        boards.withColumn("tam", _validated_board_side())
        .filter(_has_full_buffer())
        .select("board_id", "tam", F.posexplode("cells").alias("index", "entry"))
        .filter((F.col("entry") == 1) & _is_interior(F.col("index")))
        .select("board_id", r.alias("r"), c.alias("c"))
    )


def pack_boards(
    cells: DataFrame,
    extents: Extent | DataFrame,
    passes: int = 0,
    max_pow: int = MAX_POW,
) -> DataFrame:
    """Pack bounded grids into boards that the dense engine can run for ``passes`` passes.

    Each board has ``pow``, ``passes`` and ``cells``, plus the ``height`` and ``width`` of its in-bounds region,
    so padding does not move the grid boundary. Board position (1, 1) maps to ``(top, left)`` in ``grid_id``.
    A grid with a side longer than ``2^max_pow`` is split across multiple boards. These overlap by a halo wide
    enough for the passes, and each owns the positions from ``(first_r, first_c)`` to ``(last_r, last_c)``.
    """
    max_side = 2**max_pow
    halo = passes + -passes % PATCH_SIZE
    if not (MIN_POW <= max_pow <= MAX_POW and 0 <= passes and 2 * halo < max_side):
        raise ValueError(
            f"Boards of up to 2^{max_pow} a side cannot overlap enough for {passes} passes"
        )

    placements = get_grid_dimensions(cells, extents)
    blocks = pack_bounded_blocks(cells, extents)
    for axis, corner, side in (("r", "top", "height"), ("c", "left", "width")):
        stride = F.when(F.col(side) <= max_side, max_side).otherwise(
            max_side - 2 * halo
        )
        first_owned = F.col(f"first_{axis}")
        start = F.col(corner)
        board_range = floor_to_step(
            F.greatest(start - halo, F.lit(1)), stride, origin=1
        ), F.least(start + halo, side)
        blocks = blocks.withColumn(
            f"first_{axis}", F.explode(F.sequence(*board_range, stride))
        )
        placements = (
            placements.withColumn(
                f"first_{axis}",
                F.explode(F.sequence(F.lit(1).cast("long"), side, stride)),
            )
            .withColumns(
                {
                    corner: F.greatest(first_owned - halo, F.lit(1)),
                    f"last_{axis}": F.least(first_owned + stride - 1, side),
                }
            )
            .withColumn(
                side,
                (F.least(F.col(f"last_{axis}") + halo, side) - start + 1).cast("int"),
            )
        )

    def to_buffer_indexes(block: Column) -> Column:
        slots = F.filter(
            F.sequence(F.lit(0), F.lit(PATCH_SIZE * PATCH_SIZE - 1)),
            lambda slot: F.getbit(block["bits"], slot) == 1,
        )
        top = block["top"] - F.col("top") + 1
        left = block["left"] - F.col("left") + 1
        board_size = F.col("tam")
        return F.transform(
            slots,
            lambda slot: cell_index(
                top + trunc_div(slot, PATCH_SIZE), left + slot % PATCH_SIZE, board_size
            ),
        )

    def to_sparse_entry(index: Column) -> Column:
        return F.struct(index.cast("int").alias("slot"), F.lit(1).alias("v"))

    valid_exponents = [
        power
        for power in range(MIN_POW, max_pow + 1)
        if standard_steps(2**power) >= passes
    ]
    exponent = F.coalesce(
        *(
            F.when(F.greatest("height", "width") <= 2**power, power)
            for power in valid_exponents
        )
    )
    join_keys = [*GRID_KEY, "first_r", "first_c"]
    board_blocks = collect_items(
        blocks.select(*join_keys, F.struct("top", "left", "bits").alias("item")),
        join_keys,
        expands=True,
    )
    occupied_indexes = F.sort_array(
        F.flatten(F.transform(F.coalesce("items", F.array()), to_buffer_indexes))
    )
    return (
        placements.join(board_blocks.hint("merge"), join_keys, "left")
        .withColumns({"pow": exponent, "passes": F.lit(passes)})
        .withColumn("tam", _validated_board_side())
        .withColumn("entries", F.transform(occupied_indexes, to_sparse_entry))
        .withColumn("cells", dense_array(F.col("entries"), _buffer_length(), F.lit(0)))
        .select("pow", "passes", "cells", "height", "width", *PLACEMENT_COLUMNS)
    )


def restore_grids(boards: DataFrame, placements: DataFrame) -> DataFrame:
    """Map board cells back to grid coordinates by joining to the :func:`pack_boards` rows on ``board_id``."""
    board_cells = unpack_boards(boards).join(
        placements.select("board_id", *PLACEMENT_COLUMNS), "board_id"
    )
    r = F.col("top") + F.col("r") - 1
    c = F.col("left") + F.col("c") - 1
    is_owned = r.between(F.col("first_r"), F.col("last_r")) & c.between(
        F.col("first_c"), F.col("last_c")
    )
    return board_cells.filter(is_owned).select(*GRID_KEY, r.alias("r"), c.alias("c"))


def validate_boards(boards: DataFrame) -> DataFrame:
    """Add each board's side length ``tam`` and a validation ``status``, which is ``done`` for valid boards.

    ``bad_request`` means the size is out of range, or the pass count is null, negative or exceeds a
    standard run. ``bad_board`` means the buffer has the wrong length, an entry other than 0 or 1, or
    a 1 on its border.
    """
    board_size = F.col("tam")

    def is_border_zero(offset: Column) -> Column:
        border_positions = [(edge, offset) for edge in (F.lit(0), board_size + 1)] + [
            (offset, edge) for edge in (F.lit(0), board_size + 1)
        ]
        return all_of(
            F.col("cells")[cell_index(r, c, board_size)] == 0
            for r, c in border_positions
        )

    # Detect null entries: for an absent value, array_contains returns null instead of false if the array has a null.
    is_binary = (
        (F.array_min("cells") >= 0)
        & (F.array_max("cells") <= 1)
        & F.array_contains("cells", 2).isNotNull()
    )
    is_valid_buffer = F.when(
        _has_full_buffer(),
        F.col("binary")
        & F.forall(F.sequence(F.lit(0), board_size + 1), is_border_zero),
    )
    is_valid_request = F.col("passes").between(0, standard_steps(board_size))
    status = F.when(
        is_valid_request, F.when(is_valid_buffer, "done").otherwise("bad_board")
    ).otherwise("bad_request")
    checked_boards = with_columns_evaluated_once(
        boards, tam=_validated_board_side(), binary=is_binary
    )
    return with_columns_evaluated_once(checked_boards, status=status).drop("binary")


def run_boards(validated_boards: DataFrame, rule: Rule) -> DataFrame:
    """Run the boards marked ``done`` by :func:`validate_boards` and pass the others through unchanged.

    For each board that ran, ``cells`` is the final buffer and ``final_ones`` holds the indexes of its ones.
    ``ok`` indicates whether the result is the initial pattern translated one diagonal step per four passes.
    The optional ``height`` and ``width`` columns restrict the pattern to that region of the interior.
    Each board is an independent row of bounded size, so no shuffle is needed.
    """
    keep_mask, add_mask = rule.masks()

    @F.arrow_udf("start_ones array<int>, final_ones array<int>, final_cells array<int>")
    def apply_rule(cells: pa.Array, params: pa.Array) -> pa.Array:
        return run_buffers(
            keep_mask,
            add_mask,
            cells,
            *(column.fill_null(0) for column in params.flatten()),
        )

    is_valid = F.col("status") == "done"
    board_size = F.col("tam")
    start_indexes = F.col("run.start_ones")
    final_indexes = F.col("run.final_ones")
    expected_offset = trunc_div(F.col("passes"), 4)

    def has_expected_offset(start_index: Column, final_index: Column) -> Column:
        coordinate_pairs = zip(
            index_to_position(start_index, board_size),
            index_to_position(final_index, board_size),
        )
        return all_of(
            after == before + expected_offset for before, after in coordinate_pairs
        )

    n_start, n_final = (
        F.array_size(indexes).cast("long") for indexes in (start_indexes, final_indexes)
    )
    matches_expected = (n_start == n_final) & ~F.array_contains(
        F.zip_with(start_indexes, final_indexes, has_expected_offset), False
    )
    results = {
        "n_start": n_start,
        "n_final": n_final,
        "final_ones": final_indexes,
        "ok": matches_expected,
    }
    extent_columns = [
        name for name in ("height", "width") if name in validated_boards.columns
    ]
    dimensions = (
        (F.least(name, board_size) if name in extent_columns else board_size).alias(
            name
        )
        for name in ("height", "width")
    )
    run_result = apply_rule(
        F.when(is_valid, F.col("cells")),
        F.when(is_valid, F.struct(board_size, *dimensions, "passes")),
    )
    return validated_boards.withColumn("run", run_result).select(
        "board_id",
        "pow",
        "passes",
        F.when(is_valid, F.col("run.final_cells"))
        .otherwise(F.col("cells"))
        .alias("cells"),
        *extent_columns,
        "status",
        *(F.when(is_valid, value).alias(name) for name, value in results.items()),
    )


def _validated_board_side() -> Column:
    return F.when(F.col("pow").between(MIN_POW, MAX_POW), board_side(F.col("pow")))


def _buffer_length() -> Column:
    return (F.col("tam") + 2) * (F.col("tam") + 2)


def _has_full_buffer() -> Column:
    return F.array_size("cells") == _buffer_length()


def _is_interior(index: Column) -> Column:
    r, c = index_to_position(index, F.col("tam"))
    return r.between(1, F.col("tam")) & c.between(1, F.col("tam"))
