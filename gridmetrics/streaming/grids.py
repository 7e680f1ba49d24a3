"""Streaming jobs that incrementally update grids from readings and edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmetrics.functions.times import utc_day
from gridmetrics.operators.grid.blocks import pack_blocks
from gridmetrics.operators.grid.cells import bin_cells, clip_to_extents
from gridmetrics.operators.grid.edits import compute_edit_neighborhoods
from gridmetrics.operators.grid.keys import CELL_KEY, GRID_KEY
from gridmetrics.operators.grid.neighborhoods import count_neighbors_in_blocks
from gridmetrics.sources.ledger import AppendOnlyTable
from gridmetrics.sources.tables import CELL_EDITS, CELL_READINGS, GRIDS
from gridmetrics.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    held,
    upsert_streaming_aggregate,
    start,
)


def maintain_heat_map(
    spark: SparkSession,
    source: str,
    grids: str,
    table: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the ``readings`` count, total ``v`` and ``last_ts`` of each cell within its grid's extent.

    Out-of-bounds readings are dropped before they reach the state store. If the catalogue is too large to
    broadcast, skewed grids are spread over several tasks. Skew is detected from the files present at startup.
    """
    readings_df = CELL_READINGS.stream(spark, source, pace.files_per_batch)
    clipped_df = clip_to_extents(
        readings_df, GRIDS.read(spark, grids), source=CELL_READINGS.read(spark, source)
    )
    return upsert_streaming_aggregate(
        bin_cells(clipped_df, F.max("ts").alias("last_ts")),
        CELL_KEY,
        table,
        progress,
        pace,
    )


def hot_spot_alerts_table(spark: SparkSession, table: str) -> AppendOnlyTable:
    """Return the table that :func:`alert_hot_spots` appends to."""
    return AppendOnlyTable(
        spark,
        table,
        "day date, grid_id string, r bigint, c bigint",
        ("day", *CELL_KEY),
        partition_by="day",
    )


def alert_hot_spots(
    spark: SparkSession,
    source: str,
    table: str,
    progress: str,
    crowded_above: int = 3,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append one alert per occupied cell and UTC day, once it has more than ``crowded_above`` neighbours that day.

    The state is 64 bits per day and block. Each micro-batch re-evaluates only the blocks that it updates.
    """
    group_cols = ["day", *GRID_KEY]
    readings_df = CELL_READINGS.stream(spark, source, pace.files_per_batch)
    blocks_df = pack_blocks(
        readings_df.withColumn("day", utc_day(F.col("ts"))), group_cols, halo=1
    )
    candidate_blocks_df = blocks_df.filter(F.bit_count("bits") > crowded_above + 1)
    hot_spots_df = count_neighbors_in_blocks(candidate_blocks_df, by=group_cols).filter(
        F.col("occupied") & (F.col("n") > crowded_above)
    )
    alerts_table = hot_spot_alerts_table(spark, table)

    def append_new_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        with held(batch_df):
            alerts_table.append_new(batch_df)

    return start(
        spark,
        hot_spots_df.writeStream.outputMode("update").foreachBatch(append_new_alerts),
        progress,
        pace,
    )


def maintain_edited_grids(
    spark: SparkSession,
    source: str,
    table: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain cells and their neighbour counts from edits that may arrive out of order.

    Cleared cells are stored as tombstones, which ``jobs.cell_table.read_cell_table`` filters out.
    """
    edits_df = CELL_EDITS.stream(spark, source, pace.files_per_batch)
    return upsert_streaming_aggregate(
        compute_edit_neighborhoods(edits_df), CELL_KEY, table, progress, pace
    )
