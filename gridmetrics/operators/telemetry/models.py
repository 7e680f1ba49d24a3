"""Runtime regression and forecasting models. All are fitted from grouped sums, without iterating over runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.functions.numbers import all_not_null, clamp
from gridmetrics.functions.times import DAY_US, time_of_day_bucket
from gridmetrics.operators.relational import join_dimension
from gridmetrics.operators.telemetry.metrics import (
    CONFIGURATION_KEY,
    deduplicate_runs,
    has_positive_sizes,
    compute_time_from_marks,
    filter_valid_runs,
    worker_count,
)
from gridmetrics.operators.telemetry.requests import is_accepted
from gridmetrics.sources.scratch import materialize, materialize_and_measure

# Above this squared correlation, size and worker count are too collinear to separate their effects.
MAX_COLLINEARITY = 0.9999

# Load varies over the working day, so forecasts use time-of-day buckets (shifts) of this many hours.
HOURS_PER_SHIFT = 4
# Smoothing weight: a shift with this many examples is weighted equally with the all-day prior.
SHIFT_PRIOR_WEIGHT = 200

# Clamp extrapolated forecasts to between 1 and e^45 microseconds, which exceeds any measurable duration.
_LOG_FORECAST_RANGE = (0.0, 45.0)


def fit_power_law(metrics: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ``ln(time_comp)`` on ``ln(tam)`` and ``ln(workers)`` per engine.

    The coefficients and ``r2`` are null if size or worker count is constant, or if the two are collinear.
    """
    log_size = F.log("tam")
    log_workers = F.log(worker_count())
    log_time = F.log("time_comp")
    var_size = F.var_pop(log_size)
    var_workers = F.var_pop(log_workers)
    cov = F.covar_pop(log_size, log_workers)
    cov_size_time = F.covar_pop(log_size, log_time)
    cov_workers_time = F.covar_pop(log_workers, log_time)
    is_solvable = (
        _has_variation(F.col("tam"))
        & _has_variation(worker_count())
        & (cov * cov <= MAX_COLLINEARITY * var_size * var_workers)
    )
    determinant = F.when(is_solvable, var_size * var_workers - cov * cov)
    size_exponent = F.try_divide(
        cov_size_time * var_workers - cov_workers_time * cov, determinant
    )
    worker_exponent = F.try_divide(
        cov_workers_time * var_size - cov_size_time * cov, determinant
    )
    r_squared = F.try_divide(
        size_exponent * cov_size_time + worker_exponent * cov_workers_time,
        F.var_pop(log_time),
    )
    return (
        filter_valid_runs(metrics)
        .filter(F.col("time_comp") > 0)
        .groupBy("engine")
        .agg(
            F.count("*").alias("runs"),
            (
                F.avg(log_time)
                - size_exponent * F.avg(log_size)
                - worker_exponent * F.avg(log_workers)
            ).alias("intercept"),
            size_exponent.alias("size_exponent"),
            worker_exponent.alias("worker_exponent"),
            F.when(_has_variation(F.col("time_comp")), r_squared).alias("r2"),
        )
    )


def fit_amdahls_law(metrics: DataFrame) -> DataFrame:
    """Fit Amdahl's law, ``serial_s + parallel_s / workers``, by least squares per engine and size."""
    inverse_workers = 1 / worker_count()
    serial = F.regr_intercept("time_comp", inverse_workers)
    parallel = F.regr_slope("time_comp", inverse_workers)
    return (
        filter_valid_runs(metrics)
        .groupBy("engine", "tam")
        .agg(
            F.count("*").alias("runs"),
            serial.alias("serial_s"),
            parallel.alias("parallel_s"),
            F.try_divide(serial, serial + parallel).alias("serial_fraction"),
            _has_variation(worker_count()).alias("fitted"),
        )
        .filter("fitted")
        .drop("fitted")
    )


def _has_variation(value: Column) -> Column:
    return F.min(value) < F.max(value)


def predict_timeout_risk(
    validated_requests: DataFrame, replies: DataFrame, holdout_days: int
) -> DataFrame:
    """Predict the timeout probability of each request in the last ``holdout_days``, training on earlier requests.

    ``risk`` is the historical timeout rate for the same engine, size and time of day, smoothed toward the
    overall rate for that size when there are few examples. ``timed_out`` is the observed label.
    """
    eligible_replies = replies.filter(F.col("outcome").isin("ok", "failed", "timeout"))
    labelled = (
        validated_requests.filter(is_accepted())
        .join(
            eligible_replies.withColumn("timed_out", F.col("outcome") == "timeout"),
            "request_id",
        )
        .select(
            "request_id",
            "engine",
            "pow",
            "timed_out",
            F.unix_micros("received_at").alias("at"),
        )
    )
    examples = _materialize_holdout_split(labelled, holdout_days)
    features = ["engine", "pow", "shift"]
    totals = _aggregate_training_totals(
        examples, features, F.col("timed_out").cast("int")
    )
    prior_rate = F.coalesce(_pooled_mean("pow"), _overall_mean(totals), F.lit(0.0))
    risk = (F.col("total") + SHIFT_PRIOR_WEIGHT * prior_rate) / (
        F.col("n") + SHIFT_PRIOR_WEIGHT
    )
    model = totals.select(*features, risk.alias("risk"))
    return join_dimension(examples.filter("held_out"), model, features).select(
        "request_id", "pow", "timed_out", "risk"
    )


def forecast_runtime(marks: DataFrame, holdout_days: int) -> DataFrame:
    """Forecast the compute time of each run in the last ``holdout_days``, training on earlier runs.

    The forecast is the geometric mean for the run's configuration, adjusted for its engine's load at that
    time of day. An unseen configuration falls back to the mean for its engine and size, an unseen size to
    the engine's trend across sizes, and an unseen engine to the mean for its size or the global mean.
    """
    is_valid = has_positive_sizes() & (compute_time_from_marks() > 0)
    runs = deduplicate_runs(
        marks.filter(all_not_null("engine", "start_us") & is_valid),
        *CONFIGURATION_KEY,
        compute_time_from_marks(),
        F.col("start_us").alias("at"),
    )
    runs = _materialize_holdout_split(runs, holdout_days)
    features = [*CONFIGURATION_KEY, "shift"]
    totals = _aggregate_training_totals(runs, features, F.log("comp_us"))

    shift_window = Window.partitionBy("engine", "shift")
    residual_sum = F.sum(F.col("total") - F.col("n") * F.col("usual")).over(
        shift_window
    )
    load_effect = F.coalesce(
        residual_sum / (F.sum("n").over(shift_window) + SHIFT_PRIOR_WEIGHT), F.lit(0.0)
    )
    baseline = F.coalesce(
        "usual",
        _pooled_mean("engine", "tam"),
        _size_trend(),
        _pooled_mean("tam"),
        _overall_mean(totals),
        F.lit(0.0),
    )
    model = totals.withColumn("usual", _pooled_mean(*CONFIGURATION_KEY)).select(
        *features,
        F.exp(clamp(baseline + load_effect, *_LOG_FORECAST_RANGE)).alias(
            "predicted_us"
        ),
    )
    return join_dimension(runs.filter("held_out"), model, features).select(
        "run_id", "comp_us", "predicted_us"
    )


def _materialize_holdout_split(examples: DataFrame, days: int) -> DataFrame:
    """Materialize the examples, add their ``shift`` and flag those with ``at`` in the last ``days`` as ``held_out``."""
    materialized, latest_us = materialize_and_measure(examples, F.max("at"))
    return materialized.withColumns(
        {
            "held_out": F.col("at") > (latest_us or 0) - days * DAY_US,
            "shift": time_of_day_bucket(F.col("at"), HOURS_PER_SHIFT),
        }
    )


def _aggregate_training_totals(
    examples: DataFrame, features: list[str], target: Column
) -> DataFrame:
    """Compute the training target's count ``n`` and sum ``total`` per feature group, including holdout-only groups."""
    label = F.when(~F.col("held_out"), target)
    totals = examples.groupBy(*features).agg(
        F.count(label).alias("n"), F.zeroifnull(F.sum(label)).alias("total")
    )
    return materialize(totals)


def _pooled_mean(*keys: str) -> Column:
    window = Window.partitionBy(*keys)
    return F.try_divide(F.sum("total").over(window), F.sum("n").over(window))


def _overall_mean(totals: DataFrame) -> Column:
    return totals.agg(F.try_divide(F.sum("total"), F.sum("n"))).scalar()


def _size_trend() -> Column:
    """Predict log time from a per-engine linear regression of the feature groups' mean log times on log size."""
    window = Window.partitionBy("engine")
    mean = F.try_divide("total", "n")
    log_size = F.log("tam")
    return (
        F.regr_intercept(mean, log_size).over(window)
        + F.regr_slope(mean, log_size).over(window) * log_size
    )
