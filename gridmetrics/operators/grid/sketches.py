"""Sketch-based estimates that shuffle bounded-size summaries instead of individual cells."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.numbers import all_not_null, trunc_div
from gridmetrics.functions.times import utc_day
from gridmetrics.operators.grid.keys import CELL_KEY, GRID_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8%. Small sets are counted almost exactly.
PRECISION_BITS = 14

# The minimum frequency threshold is 1 / MAX_HOT_CELLS, which caps the number of hot cells.
MAX_HOT_CELLS = 100_000

# At most one counter in this many can be hot, which limits the candidate cells that need an exact count.
_COUNTERS_PER_HOT_CELL = 32


def estimate_cell_counts(readings: DataFrame) -> DataFrame:
    """Return the exact ``readings`` count and approximate distinct cell count, ``est_cells``, per grid."""
    sketch = F.hll_sketch_agg(F.xxhash64("r", "c"), PRECISION_BITS)
    return (
        readings.filter(all_not_null(*CELL_KEY))
        .groupBy(*GRID_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_estimate(sketch).alias("est_cells"),
        )
    )


def build_daily_coverage_sketches(readings: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` (at most 8 KB) of the covered cells per layer and UTC day."""
    return (
        readings.filter(all_not_null(*CELL_KEY, "layer", "ts"))
        .groupBy("layer", utc_day(F.col("ts")).alias("day"))
        .agg(F.hll_sketch_agg(F.xxhash64(*CELL_KEY), PRECISION_BITS).alias("sketch"))
    )


def estimate_coverage_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct cells per layer over an inclusive date range from :func:`build_daily_coverage_sketches`."""
    sketches_in_range = sketches.filter(F.col("day").between(start_date, end_date))
    return sketches_in_range.groupBy("layer").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_cells")
    )


def estimate_rolling_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct cells per layer from :func:`build_daily_coverage_sketches`."""
    daily_estimate = F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch")))
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("layer", F.date_add("day", "age").alias("day"))
        .agg(
            daily_estimate.alias("day_cells"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_cells"),
        )
        .filter(F.col("day_cells").isNotNull())
    )


def estimate_hot_cells(readings: DataFrame, one_in: int) -> DataFrame:
    """Find heavy hitters: cells with more than ``1 / one_in`` of all readings, counted in ``est_readings``.

    The first pass hashes readings into a fixed number of counters, which never underestimate a cell's count.
    The second pass removes that error by exactly counting only the cells whose counter exceeds the threshold.
    """
    if not 1 <= one_in <= MAX_HOT_CELLS:
        raise ValueError(f"one_in must be in 1..{MAX_HOT_CELLS}, got {one_in}")
    counter_index = F.pmod(F.hash(*CELL_KEY), F.lit(_COUNTERS_PER_HOT_CELL * one_in))
    hashed = readings.filter(all_not_null(*CELL_KEY)).select(
        *CELL_KEY, counter_index.alias("counter")
    )
    counters = hashed.groupBy("counter").count()
    is_hot = F.col("count") > F.col("threshold")
    threshold = counters.agg(trunc_div(F.sum("count"), one_in)).scalar()
    # Fewer than `one_in` counters can exceed the threshold, which bounds the broadcast size.
    hot_counters = (
        counters.withColumn("threshold", threshold).filter(is_hot).drop("count")
    )
    return (
        hashed.join(F.broadcast(hot_counters), "counter")
        .groupBy(*CELL_KEY, "threshold")
        .count()
        .filter(is_hot)
        .select(*CELL_KEY, F.col("count").alias("est_readings"))
    )
