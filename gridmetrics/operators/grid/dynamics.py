"""Reports on how grids change under repeated passes of a rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.bitmaps import (
    first_set_col,
    first_set_row,
    sum_bit_counts,
    clear_bits,
)
from gridmetrics.functions.numbers import power_of_two
from gridmetrics.operators.grid.blocks import (
    pack_bounded_blocks,
    align_block_layers,
    unpack_blocks,
)
from gridmetrics.operators.grid.extents import Extents, valid_position_mask, with_extent
from gridmetrics.operators.grid.keys import CELL_KEY, GRID_KEY
from gridmetrics.operators.grid.passes import apply_passes_to_blocks, trace_passes
from gridmetrics.operators.grid.rules import Rule
from gridmetrics.operators.relational import join_dimension
from gridmetrics.sources.scratch import materialize

# A position's occupancy history is stored in a 64-bit integer, with one bit per state.
MAX_CONVERGENCE_PASSES = 63


def compute_pass_statistics(
    cells: DataFrame, rule: Rule, passes: int, extents: Extents = None
) -> DataFrame:
    """Count the total, added and removed cells after each pass, for every initially non-empty grid."""
    pass_no = F.col("pass_no")
    before = F.col("before")
    after = F.col("bits")
    changes = (
        trace_passes(cells, rule, passes, extents)
        .filter(pass_no > 0)
        .groupBy(*GRID_KEY, "pass_no")
        .agg(
            sum_bit_counts(after).alias("n_cells"),
            sum_bit_counts(clear_bits(after, before)).alias("n_added"),
            sum_bit_counts(clear_bits(before, after)).alias("n_removed"),
        )
    )
    # A grid's trace ends at the pass that empties it, so generate the remaining passes from that row.
    last_pass = F.when(F.col("n_cells") == 0, passes).otherwise(pass_no)
    return changes.withColumn(
        "reported", F.explode(F.sequence(pass_no, last_pass))
    ).select(
        *GRID_KEY,
        F.col("reported").alias("pass_no"),
        "n_cells",
        "n_added",
        F.when(F.col("reported") == pass_no, F.col("n_removed"))
        .otherwise(0)
        .alias("n_removed"),
    )


def compute_edge_divergence(
    cells: DataFrame, rule: Rule, passes: int, extents: Extents
) -> DataFrame:
    """Compare bounded and unbounded runs that start from the in-bounds cells of each bounded grid.

    ``n_escaped`` counts the unbounded run's cells outside the extent. ``n_differ`` counts the positions
    inside the extent that end up occupied in exactly one of the runs.
    """
    initial = materialize(pack_bounded_blocks(cells, extents).drop("height", "width"))
    # Include the initial state so that a grid is still reported when both runs end up empty.
    results = align_block_layers(
        GRID_KEY,
        start=initial,
        bounded=apply_passes_to_blocks(initial, rule, passes, extents),
        free=apply_passes_to_blocks(initial, rule, passes),
    )
    bounded = F.col("bounded")
    unbounded = F.col("free")
    extent_mask = F.col("inside")
    return (
        with_extent(results, extents, initial)
        .withColumn("inside", valid_position_mask())
        .groupBy(*GRID_KEY)
        .agg(
            sum_bit_counts(bounded).alias("n_bounded"),
            sum_bit_counts(unbounded).alias("n_unbounded"),
            sum_bit_counts(clear_bits(unbounded, extent_mask)).alias("n_escaped"),
            sum_bit_counts(bounded.bitwiseXOR(unbounded).bitwiseAND(extent_mask)).alias(
                "n_differ"
            ),
        )
    )


def detect_convergence(cells: DataFrame, rule: Rule, passes: int) -> DataFrame:
    """Find the first pass at which each unbounded grid is empty or repeats an earlier state.

    ``kind`` is ``empty`` (no cells left), ``moving`` (repeats translated by ``(dr, dc)``), ``fixed`` (repeats
    in place with a ``period`` of 1), ``cycle`` (repeats in place with a longer period) or otherwise ``unsettled``.
    Only states with equal cell counts are compared, cell by cell rather than by hash.
    """
    if not 1 <= passes <= MAX_CONVERGENCE_PASSES:
        raise ValueError(f"passes must be in 1..{MAX_CONVERGENCE_PASSES}, got {passes}")
    states = materialize(trace_passes(cells, rule, passes).drop("before"))
    histories = materialize(_collect_state_histories(states))
    history = F.col("history")

    def check_convergence(state: Column) -> Column:
        def has_same_shape(earlier: Column) -> Column:
            diff_mask = F.get("differs", state["pass_no"] - earlier["pass_no"] - 1)
            return (earlier["n"] == state["n"]) & (
                F.getbit(diff_mask, state["pass_no"]) == 0
            )

        matching_state = F.get(F.filter(history, has_same_shape), 0)
        convergence = F.struct(
            state["pass_no"].alias("pass_no"),
            (state["pass_no"] - matching_state["pass_no"]).alias("period"),
            (state["min_r"] - matching_state["min_r"]).alias("dr"),
            (state["min_c"] - matching_state["min_c"]).alias("dc"),
        )
        return F.when((state["n"] == 0) | matching_state.isNotNull(), convergence)

    kind = (
        F.when(F.col("pass_no").isNull(), "unsettled")
        .when(F.col("period").isNull(), "empty")
        .when((F.col("dr") != 0) | (F.col("dc") != 0), "moving")
        .when(F.col("period") == 1, "fixed")
        .otherwise("cycle")
    )
    first_convergence = F.slice(
        F.array_compact(F.transform(history, check_convergence)), 1, 1
    )
    return (
        histories.join(
            _compare_normalized_states(states, histories, passes), GRID_KEY, "left"
        )
        .select(*GRID_KEY, F.inline_outer(first_convergence))
        .select(*GRID_KEY, kind.alias("kind"), "pass_no", "period", "dr", "dc")
    )


def _collect_state_histories(states: DataFrame) -> DataFrame:
    """Collect each state's cell count and top-left bound into a ``history`` array per grid, ordered by pass."""
    bits = F.col("bits")
    summaries = states.groupBy(*GRID_KEY, "pass_no").agg(
        sum_bit_counts(bits).alias("n"),
        F.min(F.when(bits != 0, F.col("top") + first_set_row(bits))).alias("min_r"),
        F.min(F.when(bits != 0, F.col("left") + first_set_col(bits))).alias("min_c"),
    )
    summary = F.struct("pass_no", "n", "min_r", "min_c")
    return summaries.groupBy(*GRID_KEY).agg(
        F.sort_array(F.collect_list(summary)).alias("history")
    )


def _compare_normalized_states(
    states: DataFrame, histories: DataFrame, passes: int
) -> DataFrame:
    """Compare the states of a grid that have equal cell counts, after translating them to (0, 0).

    For two such states, bit ``j`` of ``differs[period - 1]`` is set if state ``j`` differs in shape
    from state ``j - period``.
    """

    def has_duplicate_count(state: Column) -> Column:
        return F.exists(
            "history",
            lambda other: (other["n"] == state["n"])
            & (other["pass_no"] != state["pass_no"]),
        )

    candidates = histories.select(
        *GRID_KEY, F.inline(F.filter("history", has_duplicate_count))
    )
    normalized = join_dimension(
        states, candidates, [*GRID_KEY, "pass_no"], "inner"
    ).withColumns(
        {"top": F.col("top") - F.col("min_r"), "left": F.col("left") - F.col("min_c")}
    )
    occupancy = F.col("seen")
    diff_masks = (
        F.bit_or(occupancy.bitwiseXOR(F.shiftleft(occupancy, period)))
        for period in range(1, passes + 1)
    )
    return (
        unpack_blocks(normalized, [*GRID_KEY, "pass_no"])
        .groupBy(*CELL_KEY)
        .agg(F.bit_or(power_of_two(F.col("pass_no"))).alias("seen"))
        .groupBy(*GRID_KEY)
        .agg(F.array(*diff_masks).alias("differs"))
    )
