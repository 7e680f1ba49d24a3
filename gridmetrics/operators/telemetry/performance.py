"""Performance reports over metrics records.

Each report first reduces the records to one row per group using map-side aggregation. Windows and
joins operate only on the aggregated rows, so a configuration with most of the runs does not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.functions.coordinates import board_side, standard_steps
from gridmetrics.functions.numbers import all_of, all_not_null, trunc_div
from gridmetrics.functions.times import SECOND_US, utc_day, whole_micros
from gridmetrics.operators.quantiles import compute_exact_quantile
from gridmetrics.operators.relational import join_dimension
from gridmetrics.operators.telemetry.metrics import (
    CONFIGURATION_KEY,
    deduplicate_runs,
    compute_time_from_marks,
    phase_durations,
    filter_valid_runs,
    worker_count,
)
from gridmetrics.sources.scratch import materialize

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000


def compute_time_stats() -> list[Column]:
    """Return the ``runs``, ``min_us``, ``mean_us`` and ``max_us`` aggregates over ``comp_us``."""
    return [
        _runs(),
        F.min("comp_us").alias("min_us"),
        _mean_us(),
        F.max("comp_us").alias("max_us"),
    ]


def compute_time_totals() -> list[Column]:
    """Return the ``runs``, ``total_us`` and ``max_us`` aggregates over ``comp_us``."""
    return [
        _runs(),
        F.sum("comp_us").alias("total_us"),
        F.max("comp_us").alias("max_us"),
    ]


def _runs() -> Column:
    return F.count("*").alias("runs")


def _mean_us() -> Column:
    return F.avg("comp_us").alias("mean_us")


def run_summary(metrics: DataFrame) -> DataFrame:
    """Return compute-time statistics and the fraction of total time spent computing, per configuration."""
    compute_us, total_us = (
        F.sum(whole_micros(F.col(name)).cast("double"))
        for name in ("time_comp", "time_total")
    )
    share = F.try_divide(compute_us, total_us)
    return (
        filter_valid_runs(metrics)
        .groupBy(*CONFIGURATION_KEY)
        .agg(*compute_time_stats(), share.alias("comp_share"))
    )


def summarize_runs(metrics: DataFrame) -> DataFrame:
    """Return compute-time statistics and the latest run per configuration. Supports batch and streaming."""
    latest_run = F.max(F.struct("ts", "comp_us"))
    return (
        filter_valid_runs(metrics)
        .groupBy(*CONFIGURATION_KEY)
        .agg(
            _runs(),
            _mean_us(),
            F.max("comp_us").alias("max_us"),
            latest_run["ts"].alias("last_ts"),
            latest_run["comp_us"].alias("last_us"),
        )
    )


def compute_phase_breakdown(marks: DataFrame) -> DataFrame:
    """Compute mean phase durations in seconds and the non-compute overhead fraction per engine and size.

    Only runs with all four timing marks present and in order are included.
    """
    phases = ["time_init", "time_comp", "time_final"]
    overhead = F.try_divide(
        F.sum(F.col("time_init") + F.col("time_final")), F.sum("time_total")
    )
    return (
        phase_durations(marks)
        .filter(
            all_not_null("engine", "tam") & all_of(F.col(name) >= 0 for name in phases)
        )
        .groupBy("engine", "tam")
        .agg(
            _runs(),
            *(F.avg(name).alias(name) for name in phases),
            overhead.alias("overhead_share"),
        )
    )


def metrics_by_window(
    metrics: DataFrame, window_duration: str, watermark_delay: str | None = None
) -> DataFrame:
    """Aggregate runs and compute time per engine in tumbling windows, with an optional watermark for streaming."""
    runs = filter_valid_runs(metrics)
    if watermark_delay is not None:
        runs = runs.withWatermark("ts", watermark_delay)
    totals = runs.groupBy(F.window("ts", window_duration), "engine").agg(
        *compute_time_totals()
    )
    return totals.select(
        F.col("window.start").alias("window_start"),
        "engine",
        "runs",
        "total_us",
        "max_us",
    )


def compare_engines(metrics: DataFrame, baseline: str, other: str) -> DataFrame:
    """Compare two engines' mean compute times per size, including the ``ratio`` of ``other`` to ``baseline``."""
    baseline_us, other_us = (
        F.avg(F.when(F.col("engine") == name, F.col("comp_us")))
        for name in (baseline, other)
    )
    return (
        filter_valid_runs(metrics)
        .filter(F.col("engine").isin(baseline, other))
        .groupBy("tam")
        .agg(
            baseline_us.alias("baseline_us"),
            other_us.alias("other_us"),
            F.try_divide(other_us, baseline_us).alias("ratio"),
        )
    )


def build_size_sweep_report(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Report compute time, throughput and growth for every size an engine accepts, including sizes with no runs."""
    sizes = (
        limits.withColumn("pow", F.explode(F.sequence("min_pow", "max_pow")))
        .withColumn("tam", board_side(F.col("pow")))
        .withColumn("steps", standard_steps(F.col("tam")))
    )
    run_stats = (
        filter_valid_runs(metrics)
        .groupBy(F.col("engine").alias("metric_engine"), "tam")
        .agg(_runs(), _mean_us())
    )
    cell_updates = F.col("tam").cast("double") * F.col("tam") * F.col("steps")
    previous_mean_us = F.lag("mean_us").over(
        Window.partitionBy("engine").orderBy("pow")
    )
    return sizes.join(run_stats, ["metric_engine", "tam"], "left").select(
        "engine",
        "pow",
        "tam",
        "steps",
        F.coalesce("runs", F.lit(0)).alias("runs"),
        "mean_us",
        F.try_divide(cell_updates, F.col("mean_us") / SECOND_US).alias("updates_per_s"),
        F.try_divide("mean_us", previous_mean_us).alias("growth"),
    )


def scaling_report(metrics: DataFrame) -> DataFrame:
    """Report strong scaling: speedup and efficiency relative to the lowest worker count per engine and size."""
    window = Window.partitionBy("engine", "tam").orderBy("workers")
    speedup = F.try_divide(F.first("mean_us").over(window), "mean_us")
    efficiency = speedup * F.first("workers").over(window) / F.col("workers")
    return _mean_time_by_workers(metrics).withColumns(
        {"speedup": speedup, "efficiency": efficiency}
    )


def build_weak_scaling_report(metrics: DataFrame) -> DataFrame:
    """Report weak scaling: time per step relative to the lowest worker count with the same cells per worker."""
    side = F.col("tam").cast("long")
    window = Window.partitionBy("engine", "cells_per_worker").orderBy("workers", "tam")
    return (
        _mean_time_by_workers(metrics)
        .filter(standard_steps(side) > 0)
        .withColumn("cells_per_worker", trunc_div(side * side, F.col("workers")))
        .withColumn("step_us", F.col("mean_us") / standard_steps(side))
        .withColumn("base_workers", F.first("workers").over(window))
        .withColumn(
            "efficiency", F.try_divide(F.first("step_us").over(window), "step_us")
        )
        .drop("mean_us")
    )


def _mean_time_by_workers(metrics: DataFrame) -> DataFrame:
    return (
        filter_valid_runs(metrics)
        .groupBy("engine", "tam", worker_count().alias("workers"))
        .agg(_mean_us())
    )


def detect_regressions(
    metrics: DataFrame, lookback_days: int, threshold: float
) -> DataFrame:
    """Compare each configuration's daily mean compute time to its mean over the prior ``lookback_days`` calendar days."""
    window = (
        Window.partitionBy(*CONFIGURATION_KEY)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        filter_valid_runs(metrics)
        .groupBy(*CONFIGURATION_KEY, utc_day(F.col("ts")).alias("day"))
        .agg(
            _runs(),
            _mean_us(),
            F.sum(F.col("comp_us").cast("double")).alias("total_us"),
        )
        .withColumn(
            "prior_us", F.sum("total_us").over(window) / F.sum("runs").over(window)
        )
        .withColumn("ratio", F.try_divide("mean_us", "prior_us"))
        .withColumn("regressed", F.coalesce(F.col("ratio") > threshold, F.lit(False)))
        .drop("total_us")
    )


def estimate_time_percentiles(metrics: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 compute time in seconds per engine and size."""
    percents = (50, 95, 99)
    estimates = F.percentile_approx(
        "time_comp", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    percentile_cols = (
        estimates[index].alias(f"p{percent}_s")
        for index, percent in enumerate(percents)
    )
    return (
        filter_valid_runs(metrics)
        .groupBy("engine", "tam")
        .agg(_runs(), *percentile_cols)
    )


def select_best_configuration(metrics: DataFrame, limit_s: float) -> DataFrame:
    """Select the configuration with the fewest workers whose exact p95 total time is within ``limit_s``.

    Returns one row per engine and size. If no configuration meets the limit, the fastest is returned
    with ``meets_limit`` set to false.
    """
    p95_times = compute_exact_quantile(
        filter_valid_runs(metrics), CONFIGURATION_KEY, "time_total", 95
    ).withColumnsRenamed({"n": "runs", "quantile": "p95_s"})
    meets_limit = F.col("p95_s") <= limit_s
    ranking_window = Window.partitionBy("engine", "tam").orderBy(
        F.when(meets_limit, worker_count()).asc_nulls_last(),
        "p95_s",
        worker_count(),
        "cpus",
    )
    ranked = p95_times.withColumns(
        {"meets_limit": meets_limit, "place": F.row_number().over(ranking_window)}
    )
    return ranked.filter(F.col("place") == 1).drop("place")


def detect_slow_runs(marks: DataFrame, deviations: int) -> DataFrame:
    """Return runs that exceed their configuration's median compute time by more than ``deviations`` MADs.

    The median and median absolute deviation (MAD) are exact and robust to outliers, so stragglers do not
    distort the threshold. Configurations with a MAD of 0 have no usable threshold and are skipped.
    """
    is_valid = all_not_null(*CONFIGURATION_KEY) & (compute_time_from_marks() >= 0)
    runs = materialize(
        deduplicate_runs(
            marks.filter(is_valid), *CONFIGURATION_KEY, compute_time_from_marks()
        )
    )

    def with_median(df: DataFrame, value: Column, name: str) -> DataFrame:
        medians = compute_exact_quantile(
            df.withColumn(name, value), CONFIGURATION_KEY, name, 50
        )
        return join_dimension(
            df,
            medians.select(*CONFIGURATION_KEY, F.col("quantile").alias(name)),
            CONFIGURATION_KEY,
            "inner",
        )

    residual = F.col("comp_us") - F.col("median_us")
    mad = F.col("mad_us")
    runs_with_stats = with_median(
        with_median(runs, F.col("comp_us"), "median_us"), F.abs(residual), "mad_us"
    )
    return runs_with_stats.filter((mad > 0) & (residual > deviations * mad)).select(
        "run_id", *CONFIGURATION_KEY, "comp_us", "median_us", "mad_us"
    )
