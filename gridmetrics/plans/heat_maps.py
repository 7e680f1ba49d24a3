"""Heat map queries over cell readings."""

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.jobs.exports import export_pyramid
from gridmetrics.operators.grid import heat_maps
from gridmetrics.plans.sql_parts import (
    CELLS_CTE,
    CLIPPED_CELLS_CTE,
    VALID_POSITION_PREDICATE,
)
from gridmetrics.sources.scratch import new_scratch_path
from gridmetrics.sources.tables import CELL_READINGS, GRIDS


def hot_spot_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten non-adjacent hot spots for each grid."""
    return heat_maps.find_hot_spots(CELL_READINGS.load(spark, data_dir), top=10)


HOT_SPOT_RANKING_SQL = f"""
WITH {CELLS_CTE},
sums AS (SELECT grid_id, r + dr AS r, c + dc AS c, sum(v)::BIGINT AS heat FROM cells, steps GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY grid_id ORDER BY heat DESC, r, c) AS standing
    FROM sums SEMI JOIN cells USING (grid_id, r, c)
),
best_around AS (SELECT grid_id, r + dr AS r, c + dc AS c, min(standing) AS standing FROM ranked, steps GROUP BY ALL)
SELECT grid_id, row_number() OVER (PARTITION BY grid_id ORDER BY standing)::INTEGER AS place, r, c, heat
FROM ranked SEMI JOIN best_around USING (grid_id, r, c, standing)
QUALIFY place <= 10"""


def gap_value_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute heat map gaps that have at least five occupied neighbours with the mean of those neighbours."""
    return heat_maps.fill_gaps(
        CELL_READINGS.load(spark, data_dir), 5, GRIDS.load(spark, data_dir)
    )


GAP_VALUE_FILL_SQL = f"""
WITH {CLIPPED_CELLS_CTE},
means AS (SELECT grid_id, r + dr AS r, c + dc AS c, avg(v) AS v, count(*) AS n FROM clipped, steps GROUP BY ALL)
SELECT grid_id, r, c, v::DOUBLE AS v, false AS filled FROM clipped
UNION ALL
SELECT grid_id, r, c, v, true
FROM means ANTI JOIN clipped USING (grid_id, r, c) LEFT JOIN grids USING (grid_id)
WHERE n >= 5 AND {VALID_POSITION_PREDICATE}"""


def smooth_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the heat maps with three passes of an unnormalized 3 x 3 box filter (729 times the smoothed mean)."""
    return heat_maps.smooth_values(
        CELL_READINGS.load(spark, data_dir), 3, GRIDS.load(spark, data_dir)
    )


def _box_sum_sql(source: str) -> str:
    return f"""
SELECT grid_id, r, c, heat
FROM (SELECT grid_id, r + dr AS r, c + dc AS c, sum(heat)::BIGINT AS heat FROM {source}, steps GROUP BY ALL)
LEFT JOIN grids USING (grid_id)
WHERE {VALID_POSITION_PREDICATE}"""


SMOOTH_HEAT_MAP_SQL = f"""
WITH {CLIPPED_CELLS_CTE},
raw AS (SELECT grid_id, r, c, v AS heat FROM clipped),
once AS ({_box_sum_sql("raw")}),
twice AS ({_box_sum_sql("once")})
{_box_sum_sql("twice")}"""


def tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the heat maps as a tile pyramid with twelve zoom levels and read the tiles back."""
    return export_pyramid(
        spark,
        CELL_READINGS.path_in(data_dir),
        new_scratch_path(spark, "pyramid"),
        levels=12,
    ).read()


TILE_PYRAMID_SQL = f"""
WITH {CELLS_CTE}
SELECT grid_id, level::INTEGER AS level,
       floor((r - 1) / 2 ** level)::BIGINT AS tile_r, floor((c - 1) / 2 ** level)::BIGINT AS tile_c,
       count(*) AS n_cells, sum(v)::BIGINT AS total_v, max(v) AS max_v
FROM cells, range(1, 13) AS levels(level)
GROUP BY ALL"""
