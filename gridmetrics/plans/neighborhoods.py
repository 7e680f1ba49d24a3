"""Queries for neighbour counts and local density classification."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.operators.grid import neighborhoods
from gridmetrics.operators.grid.cells import events_to_readings
from gridmetrics.operators.grid.clusters import cluster_by_density
from gridmetrics.operators.grid.rules import STANDARD_RULE
from gridmetrics.plans.sql_parts import (
    CELLS_CTE,
    CLIPPED_CELLS_CTE,
    NEIGHBOR_OFFSETS_CTE,
    neighborhood_subquery,
)
from gridmetrics.sources.tables import CELL_READINGS, EVENTS, GRIDS


def expand_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an edge list from each cell to its eight neighbouring positions."""
    return neighborhoods.expand_neighbors(CELL_READINGS.load(spark, data_dir))


EXPAND_NEIGHBORS_SQL = f"""
WITH {CELLS_CTE} SELECT grid_id, r, c, r + dr AS nr, c + dc AS nc FROM cells, steps WHERE dr <> 0 OR dc <> 0"""


def neighbor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupied neighbours for each position within the catalogued grid bounds, omitting zero counts."""
    return neighborhoods.neighbor_count(
        CELL_READINGS.load(spark, data_dir), GRIDS.load(spark, data_dir)
    )


NEIGHBOR_COUNT_SQL = f"""
WITH {CLIPPED_CELLS_CTE} SELECT grid_id, r, c, n FROM {neighborhood_subquery("clipped", bounded=True)} WHERE n > 0"""


def cells_with_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions, occupied or empty, with two or three occupied neighbours on unbounded grids."""
    counts = neighborhoods.neighbor_count(CELL_READINGS.load(spark, data_dir))
    return neighborhoods.cells_with_count(counts, STANDARD_RULE.keep)


CELLS_WITH_COUNT_SQL = f"""
WITH {CELLS_CTE} SELECT grid_id, r, c FROM {neighborhood_subquery("cells", bounded=False)} WHERE n IN (2, 3)"""


def gap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empty positions within the grid bounds that the standard rule would fill."""
    return neighborhoods.gap_cells(
        CELL_READINGS.load(spark, data_dir),
        STANDARD_RULE.add,
        GRIDS.load(spark, data_dir),
    )


GAP_CELLS_SQL = f"""
WITH {CLIPPED_CELLS_CTE} SELECT grid_id, r, c FROM {neighborhood_subquery("clipped", bounded=True)} WHERE NOT occupied AND n = 3"""


def supported_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that the standard rule would keep on unbounded grids."""
    return neighborhoods.supported_cells(
        CELL_READINGS.load(spark, data_dir), STANDARD_RULE.keep
    )


SUPPORTED_CELLS_SQL = f"""
WITH {CELLS_CTE} SELECT grid_id, r, c FROM {neighborhood_subquery("cells", bounded=False)} WHERE occupied AND n IN (2, 3)"""


def classify_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify cells and neighbouring positions by local density to identify outliers, hot spots and gaps."""
    return neighborhoods.classify_cells(
        CELL_READINGS.load(spark, data_dir), STANDARD_RULE, GRIDS.load(spark, data_dir)
    )


_LABEL = """
CASE WHEN NOT occupied THEN if(n = 3, 'added', 'empty')
     WHEN n < 2 THEN 'sparse' WHEN n > 3 THEN 'crowded' ELSE 'kept' END AS label"""

CLASSIFY_CELLS_SQL = f"WITH {CLIPPED_CELLS_CTE} SELECT *, {_LABEL} FROM {neighborhood_subquery('clipped', bounded=True)}"


def event_heat_map_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin events by 5 value units and 6 hours per event type, then classify the bins by local density."""
    readings = events_to_readings(
        EVENTS.load(spark, data_dir),
        grid="event_type",
        value="value",
        ts="ts",
        value_step=5,
        hours=6,
        since=datetime(2024, 1, 1, tzinfo=UTC),
    )
    return neighborhoods.classify_cells(readings, STANDARD_RULE)


EVENT_HEAT_MAP_LABELS_SQL = f"""
WITH {NEIGHBOR_OFFSETS_CTE},
binned AS (
    SELECT DISTINCT event_type AS grid_id, floor(value / 5)::BIGINT + 1 AS r,
           (ts::DATE - DATE '2024-01-01') * 4 + hour(ts) // 6 + 1 AS c
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND abs(value) < 1e15
)
SELECT *, {_LABEL} FROM {neighborhood_subquery("binned", bounded=False)}"""


def grid_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group grids into four clusters by local density so that filter thresholds can be set per cluster."""
    return cluster_by_density(CELL_READINGS.load(spark, data_dir), clusters=4)
