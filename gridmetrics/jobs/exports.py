"""Export tables derived from the readings for downstream systems."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gridmetrics.operators.grid.boards import pack_boards
from gridmetrics.operators.grid.heat_maps import build_tile_pyramid
from gridmetrics.operators.grid.rasters import pack_rows
from gridmetrics.operators.grid.sketches import build_daily_coverage_sketches
from gridmetrics.session import session_settings
from gridmetrics.sources.tables import CELL_READINGS, GRIDS
from gridmetrics.sources.versioned import VersionedTable


def export_boards(
    spark: SparkSession, readings: str, grids: str, output: str, passes: int = 0
) -> VersionedTable:
    """Export every bounded grid as boards that the dense job can run for ``passes`` passes.

    ``restore_grids`` maps the job's results back to their grids using the board IDs assigned in this table.
    """
    boards_df = pack_boards(
        CELL_READINGS.read(spark, readings), GRIDS.read(spark, grids), passes
    )
    return VersionedTable(spark, output).replace(
        boards_df.select(F.monotonically_increasing_id().alias("board_id"), "*")
    )


def export_rasters(
    spark: SparkSession, readings: str, grids: str, output: str
) -> VersionedTable:
    """Export every bounded grid as one array of values per grid row."""
    raster_df = pack_rows(CELL_READINGS.read(spark, readings), GRIDS.read(spark, grids))
    return VersionedTable(spark, output).replace(raster_df)


def export_pyramid(
    spark: SparkSession, readings: str, output: str, levels: int = 12
) -> VersionedTable:
    """Export heat map tiles at every zoom level, partitioned by level."""
    tiles_df = build_tile_pyramid(CELL_READINGS.read(spark, readings), levels)
    settings = {
        # AQE sizes tasks by shuffle bytes, but tiles need several times that much memory during aggregation.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        # Allow one writer per level plus a spare, so tasks never buffer tiles to sort them by level.
        "spark.sql.maxConcurrentOutputFileWriters": str(levels + 1),
    }
    with session_settings(spark, settings):
        return VersionedTable(spark, output).replace(tiles_df, partition_by=["level"])


def export_coverage(spark: SparkSession, readings: str, output: str) -> VersionedTable:
    """Export one sketch per layer and day for estimating coverage over any date range."""
    return VersionedTable(spark, output).replace(
        build_daily_coverage_sketches(CELL_READINGS.read(spark, readings))
    )
