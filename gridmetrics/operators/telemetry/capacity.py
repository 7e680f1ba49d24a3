"""Run and worker concurrency over time, for capacity planning of an elastic cluster."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.functions.numbers import all_not_null, floor_to_step
from gridmetrics.functions.times import DAY_US, HOUR_US, SECOND_US
from gridmetrics.operators.telemetry.metrics import deduplicate_runs, worker_count

# Longer runs are treated as clock errors.
MAX_RUN_US = DAY_US

_HOUR_KEY = ["engine", "hour"]
_SECOND_KEY = ["engine", "hour", "second"]


def compute_peak_concurrency(marks: DataFrame) -> DataFrame:
    """Compute peak concurrent runs and workers per engine and UTC hour."""
    return compute_hourly_load(marks).select(
        "engine", "window_start", "peak_runs", "peak_workers"
    )


def compute_worker_utilization(marks: DataFrame) -> DataFrame:
    """Compute active runs, worker-seconds and busy time (at least one run active) per engine and UTC hour."""
    return compute_hourly_load(marks).select(
        "engine", "window_start", "runs", "worker_s", "busy_us"
    )


def compute_hourly_load(marks: DataFrame) -> DataFrame:
    """Compute ``runs``, ``worker_s``, ``busy_us``, ``peak_runs`` and ``peak_workers`` per engine and active hour.

    Concurrency is a running sum over start and end events. It is computed in two stages, first within
    each second and then across the seconds of each hour, so a task sorts at most a million rows per
    group regardless of the number of runs.
    """
    second_window = Window.partitionBy(*_SECOND_KEY).orderBy("at")
    running_load = _compute_load_deltas(marks).withColumns(
        {
            "run_level": F.sum("run_change").over(second_window),
            "worker_level": F.sum("worker_change").over(second_window),
            "lasts": F.lead("at").over(second_window) - F.col("at"),
        }
    )
    # Levels are relative to the start of the second. Absolute concurrency is never negative, so it can
    # only be zero while the relative level is at its minimum.
    per_second_stats = (
        running_load.withColumn(
            "lowest", F.min("run_level").over(Window.partitionBy(*_SECOND_KEY))
        )
        .groupBy(*_SECOND_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("runs", "worker_s", "run_change", "worker_change")
            ),
            *(
                F.max(name).alias(name)
                for name in ("run_level", "worker_level", "lowest")
            ),
            F.sum(F.when(F.col("run_level") == F.col("lowest"), F.col("lasts"))).alias(
                "time_at_lowest"
            ),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
    )
    hour_window = Window.partitionBy(*_HOUR_KEY).orderBy("second")
    cumulative_stats = per_second_stats.withColumns(
        {
            "runs_before": F.sum("run_change").over(hour_window) - F.col("run_change"),
            "workers_before": F.sum("worker_change").over(hour_window)
            - F.col("worker_change"),
            "gap_before": F.col("first_at") - F.lag("last_at").over(hour_window),
        }
    )
    idle_within_us = F.sum(
        F.when(F.col("runs_before") + F.col("lowest") == 0, F.col("time_at_lowest"))
    )
    idle_between_us = F.sum(F.when(F.col("runs_before") == 0, F.col("gap_before")))
    span_us = F.max("last_at") - F.min("first_at")
    return (
        cumulative_stats.groupBy(*_HOUR_KEY)
        .agg(
            F.timestamp_micros("hour").alias("window_start"),
            F.sum("runs").alias("runs"),
            F.sum("worker_s").alias("worker_s"),
            (
                span_us - F.zeroifnull(idle_within_us) - F.zeroifnull(idle_between_us)
            ).alias("busy_us"),
            F.max(F.col("runs_before") + F.col("run_level")).alias("peak_runs"),
            F.max(F.col("workers_before") + F.col("worker_level")).alias(
                "peak_workers"
            ),
        )
        .drop("hour")
    )


def _compute_load_deltas(marks: DataFrame) -> DataFrame:
    """Compute net run and worker deltas per timestamp, splitting runs by hour so each hour is independent."""
    has_valid_duration = (F.col("end_us") - F.col("start_us")).between(1, MAX_RUN_US)
    has_workers = (F.col("cpus") > 0) & (F.col("threads_per_cpu") > 0)
    runs = deduplicate_runs(
        marks.filter(all_not_null("engine") & has_valid_duration & has_workers),
        "engine",
        "start_us",
        "end_us",
        worker_count().alias("workers"),
    )
    hours = F.sequence(
        floor_to_step(F.col("start_us"), HOUR_US), F.col("end_us") - 1, F.lit(HOUR_US)
    )
    start = F.greatest("start_us", "hour")
    end = F.least("end_us", F.col("hour") + HOUR_US)
    sign = F.col("sign")
    event_time = F.when(sign > 0, start).otherwise(end)
    return (
        runs.withColumn("hour", F.explode(hours))
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .groupBy(
            *_HOUR_KEY,
            floor_to_step(event_time, SECOND_US).alias("second"),
            event_time.alias("at"),
        )
        .agg(
            F.count_if(sign > 0).alias("runs"),
            F.sum(F.when(sign > 0, (end - start) / SECOND_US * F.col("workers"))).alias(
                "worker_s"
            ),
            F.sum(sign).alias("run_change"),
            F.sum(sign * F.col("workers")).alias("worker_change"),
        )
    )
