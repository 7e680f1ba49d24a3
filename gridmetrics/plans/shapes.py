"""Plans that analyze grid structure: connected regions, k-cores and coverage gaps."""

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.operators.grid import cores, distances, regions
from gridmetrics.sources.tables import CELL_READINGS, GRIDS


def connected_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connected region of cells with its size, total value and bounding box."""
    return regions.find_connected_regions(CELL_READINGS.load(spark, data_dir))


def shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each region shape, ignoring translation, rotation and reflection."""
    return regions.count_region_shapes(CELL_READINGS.load(spark, data_dir))


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid's 3-core, in which every remaining cell has at least three neighbors."""
    return cores.compute_k_core(CELL_READINGS.load(spark, data_dir), min_neighbors=3)


def coverage_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of distances from each position to the nearest occupied cell, per bounded grid."""
    return distances.compute_distance_histogram(
        CELL_READINGS.load(spark, data_dir), GRIDS.load(spark, data_dir)
    )
