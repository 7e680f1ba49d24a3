"""Plans that apply a rule over multiple passes: engine jobs and reports on how grids evolve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.jobs.benchmark import sweep_engines
from gridmetrics.jobs.dense_boards import run_dense_boards
from gridmetrics.jobs.grid_check import check_grids
from gridmetrics.jobs.metrics_log import read_metrics
from gridmetrics.jobs.sparse_grids import run_sparse_grids
from gridmetrics.operators.grid import dynamics, passes
from gridmetrics.operators.grid.rules import DESPECKLE_RULE, STANDARD_RULE
from gridmetrics.operators.telemetry.metrics import RECORD_COLUMNS
from gridmetrics.plans.sql_parts import (
    CELLS_CTE,
    CLIPPED_CELLS_CTE,
    IN_EXTENT_PREDICATE,
    STANDARD_RULE_PREDICATE,
    build_pass_ctes,
)
from gridmetrics.sources.scratch import new_scratch_path
from gridmetrics.sources.tables import BOARDS, CELL_READINGS, CELL_SNAPSHOTS, GRIDS


def neighborhood_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three passes that remove speckle and fill holes, within each grid's catalogued extent."""
    readings_df = CELL_READINGS.load(spark, data_dir)
    grids_df = GRIDS.load(spark, data_dir)
    return passes.neighborhood_filter(readings_df, DESPECKLE_RULE, grids_df, passes=3)


NEIGHBORHOOD_FILTER_SQL = f"""
WITH {CLIPPED_CELLS_CTE}, {build_pass_ctes("clipped", "state", 3, "n >= 5 OR (occupied AND n >= 2)", bounded=True)}
SELECT * FROM state3"""


def dense_board_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bounded engine and return each board's status, cell counts, final cells and validation result."""
    scratch_dir = new_scratch_path(spark, "dense-boards")
    run = run_dense_boards(
        spark,
        BOARDS.path_in(data_dir),
        f"{scratch_dir}/boards",
        f"{scratch_dir}/metrics",
    )
    final_cells = F.array_join(F.col("final_ones").cast("array<string>"), ",")
    return run.table.read().select(
        "board_id",
        "status",
        "n_start",
        "n_final",
        final_cells.alias("final_cells"),
        "ok",
    )


def sparse_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the unbounded engine for 20 passes, checkpointing halfway, and return the final cells."""
    scratch_dir = new_scratch_path(spark, "sparse-grids")
    paths = (f"{scratch_dir}/{name}" for name in ("cells", "progress", "metrics"))
    return run_sparse_grids(
        spark, CELL_READINGS.path_in(data_dir), *paths, passes=20, save_every=10
    ).table.read()


SPARSE_GRID_JOB_SQL = f"""
WITH {CELLS_CTE}, {build_pass_ctes("cells", "state", 20, STANDARD_RULE_PREDICATE, bounded=False)}
SELECT * FROM state20"""


def grid_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each catalogued grid with its configured rule and validate the result against its snapshot."""
    input_paths = (
        table.path_in(data_dir) for table in (GRIDS, CELL_READINGS, CELL_SNAPSHOTS)
    )
    return check_grids(
        spark, *input_paths, new_scratch_path(spark, "grid-check")
    ).verdicts.read()


def engine_benchmark_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark both engines at each board size, on half and on all of the cores, and return the metrics."""
    num_cores = spark.sparkContext.defaultParallelism
    metrics_path = new_scratch_path(spark, "sweep-metrics")
    sweep_engines(
        spark,
        BOARDS.path_in(data_dir),
        metrics_path,
        parallelisms=[max(num_cores // 2, 1), max(num_cores, 2)],
    )
    return read_metrics(spark, metrics_path).select(*RECORD_COLUMNS)


def pass_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each grid's total, added and removed cells for each of eight passes of the standard rule."""
    readings_df = CELL_READINGS.load(spark, data_dir)
    grids_df = GRIDS.load(spark, data_dir)
    return dynamics.compute_pass_statistics(readings_df, STANDARD_RULE, 8, grids_df)


PASS_STATISTICS_SQL = f"""
WITH {CLIPPED_CELLS_CTE}, {build_pass_ctes("clipped", "state", 8, STANDARD_RULE_PREDICATE, bounded=True)},
later AS ({" UNION ALL ".join(f"SELECT *, {pass_no} AS pass_no FROM state{pass_no}" for pass_no in range(9))}),
earlier AS (SELECT * REPLACE (pass_no + 1 AS pass_no) FROM later),
changes AS (
    SELECT grid_id, pass_no, later.r IS NOT NULL AS is_set, earlier.r IS NOT NULL AS was_set
    FROM later FULL JOIN earlier USING (grid_id, r, c, pass_no)
)
SELECT grid_id, pass_no, count(*) FILTER (is_set) AS n_cells,
       count(*) FILTER (NOT was_set) AS n_added, count(*) FILTER (NOT is_set) AS n_removed
FROM (SELECT DISTINCT grid_id, unnest(range(1, 9))::INTEGER AS pass_no FROM clipped)
LEFT JOIN changes USING (grid_id, pass_no)
GROUP BY ALL"""


def edge_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the divergence between the bounded and unbounded engines on each grid after four passes."""
    readings_df = CELL_READINGS.load(spark, data_dir)
    grids_df = GRIDS.load(spark, data_dir)
    return dynamics.compute_edge_divergence(readings_df, STANDARD_RULE, 4, grids_df)


EDGE_DIVERGENCE_SQL = f"""
WITH {CELLS_CTE},
inside AS (SELECT grid_id, r, c FROM cells JOIN grids USING (grid_id) WHERE {IN_EXTENT_PREDICATE}),
{build_pass_ctes("inside", "bounded", 4, STANDARD_RULE_PREDICATE, bounded=True)},
{build_pass_ctes("inside", "free", 4, STANDARD_RULE_PREDICATE, bounded=False)},
results AS (
    SELECT grid_id, r, c, bounded4.r IS NOT NULL AS in_bounded, free4.r IS NOT NULL AS in_free
    FROM bounded4 FULL JOIN free4 USING (grid_id, r, c)
)
SELECT grid_id, count(*) FILTER (in_bounded) AS n_bounded, count(*) FILTER (in_free) AS n_unbounded,
       count(*) FILTER (NOT ({IN_EXTENT_PREDICATE})) AS n_escaped,
       count(*) FILTER ({IN_EXTENT_PREDICATE} AND in_bounded <> in_free) AS n_differ
FROM grids SEMI JOIN inside USING (grid_id) LEFT JOIN results USING (grid_id)
GROUP BY ALL"""


def settling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each grid converges (empties, stabilizes, oscillates or translates) within eight passes."""
    return dynamics.detect_convergence(
        CELL_READINGS.load(spark, data_dir), STANDARD_RULE, 8
    )
