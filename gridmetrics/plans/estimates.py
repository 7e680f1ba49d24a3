"""Approximate dashboard queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.jobs.exports import export_coverage
from gridmetrics.operators.grid import sketches
from gridmetrics.operators.telemetry.performance import estimate_time_percentiles
from gridmetrics.sources.scratch import new_scratch_path
from gridmetrics.sources.tables import CELL_READINGS, RUN_METRICS


def approx_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct cell count and exact reading count for each grid."""
    return sketches.estimate_cell_counts(CELL_READINGS.load(spark, data_dir))


def approx_rolling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate each layer's daily and weekly cell coverage."""
    sketch_table = export_coverage(
        spark, CELL_READINGS.path_in(data_dir), new_scratch_path(spark, "coverage")
    )
    return sketches.estimate_rolling_coverage(sketch_table.read())


def approx_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter cells with over 0.1% of all readings, which can indicate stuck sensors."""
    return sketches.estimate_hot_cells(CELL_READINGS.load(spark, data_dir), one_in=1000)


def approx_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail compute times per engine and size."""
    return estimate_time_percentiles(RUN_METRICS.load(spark, data_dir))
