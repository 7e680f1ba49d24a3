"""Comparisons between layers, between readings and snapshots, and between days."""

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.operators.grid import layers
from gridmetrics.plans.sql_parts import CELLS_CTE, to_utc_sql
from gridmetrics.sources.tables import CELL_READINGS, CELL_SNAPSHOTS


def _load_base_and_overlay(spark: SparkSession, data_dir: str) -> layers.LayerPair:
    return layers.LayerPair.within(
        CELL_READINGS.load(spark, data_dir), "base", "overlay"
    )


def _set_operation_sql(operation: str) -> str:
    return f"""
WITH placed AS (SELECT * FROM cell_readings WHERE COLUMNS(['grid_id', 'r', 'c']) IS NOT NULL)
SELECT grid_id, r, c FROM placed WHERE layer = 'base'
{operation}
SELECT grid_id, r, c FROM placed WHERE layer = 'overlay'"""


def union_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells present in the base layer or the overlay."""
    return _load_base_and_overlay(spark, data_dir).union()


UNION_CELLS_SQL = _set_operation_sql("UNION")


def intersect_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells present in both the base layer and the overlay."""
    return _load_base_and_overlay(spark, data_dir).intersection()


INTERSECT_CELLS_SQL = _set_operation_sql("INTERSECT")


def subtract_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells present in the base layer but not in the overlay."""
    return _load_base_and_overlay(spark, data_dir).difference()


SUBTRACT_CELLS_SQL = _set_operation_sql("EXCEPT")


def verify_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each grid's occupied cells match its snapshot, and count missing and extra cells."""
    return layers.verify_cells(
        CELL_READINGS.load(spark, data_dir), CELL_SNAPSHOTS.load(spark, data_dir)
    )


_SAVED = "saved AS (SELECT DISTINCT * FROM cell_snapshots WHERE COLUMNS(*) IS NOT NULL)"

VERIFY_CELLS_SQL = f"""
WITH {CELLS_CTE}, {_SAVED}
SELECT grid_id, count(cells.r) AS n_actual, count(saved.r) AS n_expected,
       count(*) - n_actual AS n_missing, count(*) - n_expected AS n_extra, n_missing + n_extra = 0 AS ok
FROM cells FULL JOIN saved USING (grid_id, r, c)
GROUP BY grid_id"""


def snapshot_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset, up to five positions per axis, that best aligns each grid with its snapshot."""
    return layers.find_best_shift(
        CELL_READINGS.load(spark, data_dir),
        CELL_SNAPSHOTS.load(spark, data_dir),
        radius=5,
    )


SNAPSHOT_SHIFT_SQL = f"""
WITH {CELLS_CTE}, {_SAVED},
offsets AS (SELECT (i // 11 - 5)::INTEGER AS dr, (i % 11 - 5)::INTEGER AS dc FROM range(121) AS t(i)),
moved AS (SELECT grid_id, dr, dc, r + dr AS r, c + dc AS c FROM cells, offsets),
scores AS (
    SELECT grid_id, dr, dc, count(saved.r) AS matched, count(*) AS n_cells
    FROM moved LEFT JOIN saved USING (grid_id, r, c) GROUP BY ALL
)
SELECT grid_id, dr, dc, matched, matched = n_cells AND matched = n_saved AS identical
FROM scores JOIN (SELECT grid_id, count(*) AS n_saved FROM saved GROUP BY ALL) USING (grid_id)
QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY matched DESC, abs(dr) + abs(dc), dr, dc) = 1"""


def layer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of each pair of layers in a grid."""
    return layers.compute_layer_overlap(CELL_READINGS.load(spark, data_dir))


LAYER_OVERLAP_SQL = """
WITH layered AS (
    SELECT DISTINCT grid_id, r, c, layer FROM cell_readings WHERE COLUMNS(['grid_id', 'r', 'c', 'layer']) IS NOT NULL
),
sizes AS (SELECT grid_id, layer, count(*) AS n FROM layered GROUP BY ALL),
pairs AS (
    SELECT grid_id, a.layer AS layer_a, b.layer AS layer_b, a.n AS n_a, b.n AS n_b
    FROM sizes AS a JOIN sizes AS b USING (grid_id) WHERE a.layer < b.layer
),
shared AS (
    SELECT grid_id, a.layer AS layer_a, b.layer AS layer_b, count(*) AS n
    FROM layered AS a JOIN layered AS b USING (grid_id, r, c) GROUP BY ALL
)
SELECT pairs.*, coalesce(n, 0) AS n_both, n_both / (n_a + n_b - n_both) AS jaccard
FROM pairs LEFT JOIN shared USING (grid_id, layer_a, layer_b)"""


def daily_cell_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each grid's added, retained and removed cells compared with the previous day."""
    return layers.compute_daily_turnover(CELL_READINGS.load(spark, data_dir))


DAILY_CELL_TURNOVER_SQL = f"""
WITH today AS (
    SELECT DISTINCT grid_id, r, c, {to_utc_sql("ts")}::DATE AS day
    FROM cell_readings WHERE COLUMNS(['grid_id', 'r', 'c', 'ts']) IS NOT NULL
),
yesterday AS (SELECT grid_id, r, c, day + 1 AS day FROM today)
SELECT grid_id, day, count(*) - count(yesterday.r) AS appeared, count(today.r + yesterday.r) AS stayed,
       count(*) - count(today.r) AS vanished
FROM today FULL JOIN yesterday USING (grid_id, r, c, day)
GROUP BY ALL"""
