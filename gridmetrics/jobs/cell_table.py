"""Build a cell table from readings and update it from edit feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.operators.grid.cells import aggregate_cell_values
from gridmetrics.operators.grid.edits import edit_rejection_reason, get_latest_edits
from gridmetrics.operators.grid.keys import CELL_KEY
from gridmetrics.sources.ledger import AppendOnlyTable
from gridmetrics.sources.tables import CELL_EDITS, CELL_READINGS
from gridmetrics.sources.versioned import VersionedTable


def build_cell_table(spark: SparkSession, readings: str, table: str) -> None:
    """Overwrite the table with cells aggregated from the readings, all marked as unedited."""
    edit_defaults = {
        "edit_ts": F.lit(None).cast("timestamp"),
        "edit_id": F.lit(None).cast("long"),
        "cleared": F.lit(False),
    }
    VersionedTable(spark, table).replace(
        aggregate_cell_values(CELL_READINGS.read(spark, readings)).withColumns(
            edit_defaults
        )
    )


def merge_edits(spark: SparkSession, edits: str, table: str, quarantine: str) -> None:
    """Atomically upsert an edit feed into the table, and quarantine invalid edits.

    Only changed cells are written. A cleared cell keeps a tombstone with its edit timestamp, so merges are
    idempotent and order-independent, and an older ``set`` never restores the cell.
    """
    edits_df = CELL_EDITS.read(spark, edits)
    invalid_df = (
        edits_df.withColumn("problem", edit_rejection_reason())
        .filter(F.col("problem").isNotNull())
        .distinct()
    )
    AppendOnlyTable(
        spark, quarantine, f"{CELL_EDITS.schema}, problem string", key=("edit_id",)
    ).append_new(invalid_df)

    target_table = VersionedTable(spark, table)
    edit_version = F.struct("edit_ts", "edit_id")
    applied_df = (
        target_table.read()
        .filter(F.col("edit_id").isNotNull())
        .select(*CELL_KEY, edit_version.alias("applied"))
    )
    is_newer = F.col("applied").isNull() | (edit_version > F.col("applied"))
    target_table.upsert(
        get_latest_edits(edits_df)
        .join(applied_df, CELL_KEY, "left")
        .filter(is_newer)
        .drop("applied"),
        CELL_KEY,
    )


def read_cell_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the cell table, excluding tombstones for cleared cells."""
    return VersionedTable(spark, table).read().filter(~F.col("cleared")).drop("cleared")
