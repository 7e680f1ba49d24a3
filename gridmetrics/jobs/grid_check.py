"""Filter each grid using its catalog settings and reconcile the result with a saved snapshot."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gridmetrics.operators.grid.layers import verify_cells
from gridmetrics.operators.grid.passes import filter_by_catalog
from gridmetrics.operators.grid.rules import validate_catalog_rules
from gridmetrics.sources.tables import CELL_READINGS, CELL_SNAPSHOTS, GRIDS
from gridmetrics.sources.versioned import VersionedTable


@dataclass(frozen=True)
class GridCheckResult:
    """The filtered cells and one reconciliation result per grid in the catalog."""

    cells: VersionedTable
    verdicts: VersionedTable


def check_grids(
    spark: SparkSession, grids: str, readings: str, snapshots: str, output: str
) -> GridCheckResult:
    """Reconcile filtered grids with their snapshots, overwriting ``cells`` and ``verdicts`` under ``output``.

    A grid's ``status`` is ``ok`` if its filtered cells exactly match its snapshot, ``failed`` if they
    differ, and ``bad_rule`` (with null counts) if its settings are invalid.
    """
    rules_df = validate_catalog_rules(GRIDS.read(spark, grids))
    filtered_df = filter_by_catalog(CELL_READINGS.read(spark, readings), rules_df)
    cells_table = VersionedTable(spark, f"{output}/cells").replace(filtered_df)

    is_valid = F.col("valid")
    count_columns = {
        "n_final": "n_actual",
        "n_missing": "n_missing",
        "n_extra": "n_extra",
    }
    comparison_df = verify_cells(
        cells_table.read(), CELL_SNAPSHOTS.read(spark, snapshots)
    )
    results_df = rules_df.join(comparison_df, "grid_id", "left").select(
        "grid_id",
        F.when(~is_valid, "bad_rule")
        .when(~F.col("ok"), "failed")
        .otherwise("ok")
        .alias("status"),
        *(
            F.when(is_valid, F.zeroifnull(source_col)).alias(output_col)
            for output_col, source_col in count_columns.items()
        ),
    )
    return GridCheckResult(
        cells_table, VersionedTable(spark, f"{output}/verdicts").replace(results_df)
    )
