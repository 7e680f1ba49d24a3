"""Cell corrections: ``set`` and ``clear`` edits with last-write-wins semantics per position."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.coordinates import offset_array
from gridmetrics.functions.numbers import sum_columns, all_not_null
from gridmetrics.operators.grid.keys import CELL_KEY, TILE_KEY
from gridmetrics.operators.grid.stencils import neighbor_values, center_value
from gridmetrics.operators.grid.tiles import Tiling

# Larger tiles replicate fewer edits into halos, but each edit then rewrites more state and more stored rows.
# A stream cannot resume from a checkpoint written with a different tile size.
EDIT_TILE_SIZE = 4


def edit_rejection_reason() -> Column:
    """Return an edit's rejection reason (``bad_op``, ``no_position`` or ``no_time``), or null if it is valid."""
    return (
        F.when(~F.coalesce(F.col("op").isin("set", "clear"), F.lit(False)), "bad_op")
        .when(~all_not_null(*CELL_KEY), "no_position")
        .when(F.col("ts").isNull(), "no_time")
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return ``edit_ts, edit_id, cleared, v`` of the latest valid edit per position, breaking ties by highest ID."""
    valid_edits = edits.filter(edit_rejection_reason().isNull())
    return (
        valid_edits.groupBy(*CELL_KEY)
        .agg(F.max(_edit_precedence_struct()).alias("edit"))
        .select(*CELL_KEY, "edit.*")
    )


def compute_edit_neighborhoods(edits: DataFrame) -> DataFrame:
    """Return each edited position with its ``cleared`` flag, value ``v`` and count ``n`` of set neighbors.

    Each small tile stores the latest edit for its own and its halo's positions, so an edit is assigned to
    between one and four tiles. Using a single aggregation supports streaming: each micro-batch emits the
    edited positions of the affected tiles, regardless of grid size.
    """
    tiling = Tiling(EDIT_TILE_SIZE, halo=1)
    tiled_edits = tiling.place(
        edits.filter(edit_rejection_reason().isNull()).withColumn(
            "edit", _edit_precedence_struct()
        )
    )
    latest_per_slot = (
        F.max(F.when(F.col("slot") == slot, F.col("edit")))
        for slot in range(tiling.window**2)
    )
    center = center_value()
    neighbors = neighbor_values(tiling)
    neighbor_count = sum_columns(
        F.coalesce((~edit["cleared"]).cast("long"), F.lit(0)) for edit in neighbors
    )
    return (
        tiled_edits.groupBy(*TILE_KEY)
        .agg(F.array(*latest_per_slot).alias("values"))
        .select("*", F.inline(offset_array([*product(range(tiling.size), repeat=2)])))
        .withColumns(
            {
                "r": F.col("tile_top") + F.col("dr"),
                "c": F.col("tile_left") + F.col("dc"),
            }
        )
        .withColumn("slot", tiling.slot())
        .filter(center.isNotNull())
        .select(
            *CELL_KEY,
            center["cleared"].alias("cleared"),
            center["v"].alias("v"),
            neighbor_count.alias("n")
        )
    )


def _edit_precedence_struct() -> Column:
    """Build an edit struct that sorts in order of precedence."""
    return F.struct(
        F.col("ts").alias("edit_ts"),
        "edit_id",
        (F.col("op") == "clear").alias("cleared"),
        F.coalesce("v", F.lit(0)).alias("v"),
    )
