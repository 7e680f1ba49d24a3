"""Horizontal bands: the row ranges into which the catalogue partitions a bounded grid, one per process."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.coordinates import band_index
from gridmetrics.functions.numbers import sum_columns
from gridmetrics.operators.grid.blocks import pack_blocks, unpack_blocks
from gridmetrics.operators.grid.extents import in_extent
from gridmetrics.operators.grid.keys import GRID_KEY
from gridmetrics.operators.grid.patches import pack_values, unpack_values
from gridmetrics.operators.relational import join_dimension

_LAYOUT_COLUMNS = [*GRID_KEY, "height", "width", "bands"]


def compute_band_stats(readings: DataFrame, grids: DataFrame) -> DataFrame:
    """Compute the cell count and total value per band, for grids whose ``bands`` is in ``1..height``."""
    return (
        unpack_values(_with_layout(pack_values(readings), grids, readings))
        .filter(in_extent())
        .groupBy(*GRID_KEY, _band_at_row_offset().alias("band"))
        .agg(F.count("*").alias("n_cells"), F.sum("v").alias("total_v"))
    )


def compute_band_balance(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Measure how evenly the work of a pass would be distributed across each grid's bands.

    ``imbalance`` is the ratio of the maximum to the mean cell count per band, so 1 is perfectly balanced.
    ``halo_cells`` counts the cell copies that adjacent bands must exchange before every pass.
    """
    halo_copies = sum_columns(
        (
            (F.col("r") + offset).between(1, F.col("height"))
            & (_band_at_row_offset(offset) != _band_at_row_offset())
        ).cast("int")
        for offset in (-1, 1)
    )
    band_counts = (
        unpack_blocks(_with_layout(pack_blocks(cells), grids, cells), _LAYOUT_COLUMNS)
        .filter(in_extent())
        .groupBy(*GRID_KEY, "bands", _band_at_row_offset())
        .agg(F.count("*").alias("n_cells"), F.sum(halo_copies).alias("halo_cells"))
    )
    return band_counts.groupBy(*GRID_KEY, "bands").agg(
        F.sum("n_cells").alias("n_cells"),
        (F.col("bands") - F.count("*")).alias("idle_bands"),
        (F.max("n_cells") / F.sum("n_cells") * F.col("bands")).alias("imbalance"),
        F.sum("halo_cells").alias("halo_cells"),
    )


def _with_layout(packed: DataFrame, grids: DataFrame, source: DataFrame) -> DataFrame:
    layouts = grids.select(*_LAYOUT_COLUMNS).filter(
        F.col("bands").between(1, F.col("height"))
    )
    return join_dimension(packed, layouts, GRID_KEY, "inner", source=source)


def _band_at_row_offset(row_offset: int = 0) -> Column:
    return band_index(F.col("r") + row_offset, F.col("height"), F.col("bands"))
