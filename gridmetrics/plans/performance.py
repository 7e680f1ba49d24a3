"""Plans for engine performance, scaling and capacity reports."""

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.operators.telemetry import capacity, models, performance, verdicts
from gridmetrics.operators.telemetry.engines import (
    DENSE_ENGINE,
    REPLY_TIMEOUT_S,
    SPARSE_ENGINE,
)
from gridmetrics.plans.sql_parts import VALID_RUNS_CTE, to_micros_sql
from gridmetrics.sources.tables import CLOCK_MARKS, ENGINE_LIMITS, RUN_METRICS


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize compute time by engine, size and configuration."""
    return performance.run_summary(RUN_METRICS.load(spark, data_dir))


RUN_SUMMARY_SQL = f"""
WITH {VALID_RUNS_CTE}
SELECT engine, tam, cpus, threads_per_cpu, count(*) AS runs,
       min(comp_us) AS min_us, avg(comp_us) AS mean_us, max(comp_us) AS max_us,
       sum(comp_us) / nullif(sum({to_micros_sql("time_total")}), 0) AS comp_share
FROM usable
GROUP BY ALL"""


def phase_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down runtime by phase at each size, to show where startup overhead becomes negligible."""
    return performance.compute_phase_breakdown(CLOCK_MARKS.load(spark, data_dir))


PHASE_BREAKDOWN_SQL = """
SELECT engine, tam, count(*) AS runs, avg(comp_start_us - start_us) / 1e6 AS time_init,
       avg(comp_end_us - comp_start_us) / 1e6 AS time_comp, avg(end_us - comp_end_us) / 1e6 AS time_final,
       (time_init + time_final) / nullif(time_init + time_comp + time_final, 0) AS overhead_share
FROM (SELECT DISTINCT * FROM clock_marks)
WHERE engine IS NOT NULL AND tam IS NOT NULL
  AND start_us <= comp_start_us AND comp_start_us <= comp_end_us AND comp_end_us <= end_us
GROUP BY engine, tam"""


def failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation failure rates per configuration and flag those significantly above their engine's rate."""
    return verdicts.compute_failure_rates(CLOCK_MARKS.load(spark, data_dir), z=3)


FAILURE_RATES_SQL = """
WITH counted AS (
    SELECT engine, tam, cpus, threads_per_cpu, count(*) AS runs, count(*) FILTER (NOT ok) AS failed
    FROM (SELECT DISTINCT run_id, engine, tam, cpus, threads_per_cpu, ok FROM clock_marks)
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT *, failed / runs AS failure_rate,
       if(failed = 0, 0, failure_rate + 4.5 / runs
          - 3 * sqrt(failure_rate * (1 - failure_rate) / runs + 2.25 / runs / runs)) / (1 + 9 / runs) AS rate_at_least,
       rate_at_least > sum(failed) OVER (PARTITION BY engine) / sum(runs) OVER (PARTITION BY engine) AS suspect
FROM counted"""


def compare_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of the sparse engine's mean compute time to the dense engine's, at each size."""
    return performance.compare_engines(
        RUN_METRICS.load(spark, data_dir), DENSE_ENGINE, SPARSE_ENGINE
    )


COMPARE_ENGINES_SQL = f"""
WITH {VALID_RUNS_CTE}
SELECT tam, avg(comp_us) FILTER (engine = 'c_mpi_omp') AS baseline_us,
       avg(comp_us) FILTER (engine = 'apache_spark') AS other_us, other_us / nullif(baseline_us, 0) AS ratio
FROM usable
WHERE engine IN ('c_mpi_omp', 'apache_spark')
GROUP BY tam"""


def metrics_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run counts and compute time by engine and hour for time series charts."""
    return performance.metrics_by_window(RUN_METRICS.load(spark, data_dir), "1 hour")


METRICS_BY_WINDOW_SQL = f"""
WITH {VALID_RUNS_CTE}
SELECT date_trunc('hour', ts) AS window_start, engine, count(*) AS runs,
       sum(comp_us)::BIGINT AS total_us, max(comp_us) AS max_us
FROM usable
GROUP BY ALL"""


def size_sweep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results of a size sweep, including sizes with no measurements."""
    return performance.build_size_sweep_report(
        RUN_METRICS.load(spark, data_dir), ENGINE_LIMITS.load(spark, data_dir)
    )


SIZE_SWEEP_REPORT_SQL = f"""
WITH {VALID_RUNS_CTE},
sizes AS (SELECT engine, metric_engine, unnest(generate_series(min_pow, max_pow))::INTEGER AS pow FROM engine_limits),
means AS (
    SELECT sizes.engine, pow, 1 << pow AS side, count(comp_us) AS runs, avg(comp_us) AS mean_us
    FROM sizes LEFT JOIN usable ON usable.engine = metric_engine AND tam = 1 << pow
    GROUP BY ALL
)
SELECT engine, pow, side AS tam, 4 * (side - 3) AS steps, runs, mean_us,
       side::DOUBLE * side * steps / nullif(mean_us / 1e6, 0) AS updates_per_s,
       mean_us / nullif(lag(mean_us) OVER (PARTITION BY engine ORDER BY pow), 0) AS growth
FROM means"""


def scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strong scaling: speedup and efficiency by worker count at a fixed board size."""
    return performance.scaling_report(RUN_METRICS.load(spark, data_dir))


_MEANS = f"{VALID_RUNS_CTE}, means AS (SELECT engine, tam, workers, avg(comp_us) AS mean_us FROM usable GROUP BY ALL)"

SCALING_REPORT_SQL = f"""
WITH {_MEANS}
SELECT *, first(mean_us) OVER base / nullif(mean_us, 0) AS speedup,
       speedup * first(workers) OVER base / workers AS efficiency
FROM means
WINDOW base AS (PARTITION BY engine, tam ORDER BY workers)"""


def weak_scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weak scaling: time per pass and efficiency as board size and worker count grow together."""
    return performance.build_weak_scaling_report(RUN_METRICS.load(spark, data_dir))


WEAK_SCALING_REPORT_SQL = f"""
WITH {_MEANS},
loads AS (
    SELECT engine, tam, workers, tam::BIGINT * tam // workers AS cells_per_worker,
           mean_us / (4 * (tam::BIGINT - 3)) AS step_us
    FROM means WHERE tam > 3
)
SELECT *, first(workers) OVER base AS base_workers, first(step_us) OVER base / nullif(step_us, 0) AS efficiency
FROM loads
WINDOW base AS (PARTITION BY engine, cells_per_worker ORDER BY workers, tam)"""


def best_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the smallest configuration whose p95 runtime is within the gateway timeout, per engine and size."""
    return performance.select_best_configuration(
        RUN_METRICS.load(spark, data_dir), REPLY_TIMEOUT_S
    )


BEST_CONFIGURATION_SQL = f"""
WITH {VALID_RUNS_CTE},
tails AS (
    SELECT engine, tam, cpus, threads_per_cpu, workers, count(*) AS runs,
           list(time_total ORDER BY time_total)[ceil(95 * count(*) / 100)::BIGINT] AS p95_s
    FROM usable GROUP BY engine, tam, cpus, threads_per_cpu, workers
)
SELECT * EXCLUDE (workers), p95_s <= 60 AS meets_limit
FROM tails
QUALIFY row_number() OVER (
    PARTITION BY engine, tam ORDER BY p95_s > 60, if(p95_s <= 60, workers, 0), p95_s, workers, cpus
) = 1"""


def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose compute time is over five median absolute deviations above their configuration's median."""
    return performance.detect_slow_runs(CLOCK_MARKS.load(spark, data_dir), deviations=5)


SLOW_RUNS_SQL = """
WITH runs AS (
    SELECT DISTINCT run_id, engine, tam, cpus, threads_per_cpu, comp_end_us - comp_start_us AS comp_us
    FROM clock_marks
),
centered AS (
    SELECT *, quantile_disc(comp_us, 0.5) OVER (PARTITION BY engine, tam, cpus, threads_per_cpu) AS median_us
    FROM runs WHERE COLUMNS(*) IS NOT NULL AND comp_us >= 0
)
SELECT *,
       quantile_disc(abs(comp_us - median_us), 0.5) OVER (PARTITION BY engine, tam, cpus, threads_per_cpu) AS mad_us
FROM centered
QUALIFY mad_us > 0 AND comp_us - median_us > 5 * mad_us"""


def performance_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a configuration's mean compute time exceeds 1.5 times its mean over the prior week."""
    return performance.detect_regressions(
        RUN_METRICS.load(spark, data_dir), lookback_days=7, threshold=1.5
    )


PERFORMANCE_REGRESSIONS_SQL = f"""
WITH {VALID_RUNS_CTE},
daily AS (
    SELECT engine, tam, cpus, threads_per_cpu, ts::DATE AS day, count(*) AS runs, avg(comp_us) AS mean_us
    FROM usable GROUP BY ALL
),
earlier AS (
    SELECT engine, tam, cpus, threads_per_cpu, ts::DATE + age::INTEGER AS day, avg(comp_us) AS prior_us
    FROM usable, range(1, 8) AS ages(age) GROUP BY ALL
)
SELECT *, mean_us / nullif(prior_us, 0) AS ratio, coalesce(ratio > 1.5, false) AS regressed
FROM daily LEFT JOIN earlier USING (engine, tam, cpus, threads_per_cpu, day)"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent runs and workers per hour, for sizing an autoscaling cluster."""
    return capacity.compute_peak_concurrency(CLOCK_MARKS.load(spark, data_dir))


_HOURLY_PIECES = """
runs AS (
    SELECT DISTINCT run_id, engine, start_us, end_us, cpus::BIGINT * threads_per_cpu AS workers
    FROM clock_marks
    WHERE engine IS NOT NULL AND cpus > 0 AND threads_per_cpu > 0 AND end_us - start_us BETWEEN 1 AND 86400000000
),
pieces AS (
    SELECT engine, make_timestamp(hour_us) AS window_start, workers,
           greatest(start_us, hour_us) AS start_us, least(end_us, hour_us + 3600000000) AS end_us
    FROM (SELECT *, unnest(range(start_us - start_us % 3600000000, end_us, 3600000000)) AS hour_us FROM runs)
)"""

PEAK_CONCURRENCY_SQL = f"""
WITH {_HOURLY_PIECES},
levels AS (
    SELECT engine, window_start, instant, count(*) AS runs, sum(workers)::BIGINT AS workers
    FROM (SELECT DISTINCT engine, window_start, start_us AS instant FROM pieces)
    JOIN pieces USING (engine, window_start)
    WHERE start_us <= instant AND instant < end_us
    GROUP BY ALL
)
SELECT engine, window_start, max(runs) AS peak_runs, max(workers) AS peak_workers FROM levels GROUP BY ALL"""


def worker_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worker-seconds and wall-clock busy time per engine and hour."""
    return capacity.compute_worker_utilization(CLOCK_MARKS.load(spark, data_dir))


WORKER_UTILIZATION_SQL = f"""
WITH {_HOURLY_PIECES},
ordered AS (
    SELECT *, max(end_us) OVER (
        PARTITION BY engine, window_start ORDER BY start_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_until
    FROM pieces
)
SELECT engine, window_start, count(*) AS runs, sum(workers::HUGEINT * (end_us - start_us)) / 1e6 AS worker_s,
       sum(greatest(end_us - greatest(start_us, covered_until), 0))::BIGINT AS busy_us
FROM ordered
GROUP BY ALL"""


def runtime_power_law(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the power-law exponents relating each engine's compute time to board size and worker count."""
    return models.fit_power_law(RUN_METRICS.load(spark, data_dir))


def serial_fraction_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Amdahl's law to estimate the serial fraction of compute time, per engine and size."""
    return models.fit_amdahls_law(RUN_METRICS.load(spark, data_dir))


SERIAL_FRACTION_FIT_SQL = f"""
WITH {VALID_RUNS_CTE}
SELECT engine, tam, count(*) AS runs,
       regr_intercept(time_comp, 1 / workers) AS serial_s, regr_slope(time_comp, 1 / workers) AS parallel_s,
       serial_s / nullif(serial_s + parallel_s, 0) AS serial_fraction
FROM usable
GROUP BY engine, tam
HAVING count(DISTINCT workers) > 1"""


def runtime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the compute time of each run in a seven-day holdout, using the earlier runs as training data."""
    return models.forecast_runtime(CLOCK_MARKS.load(spark, data_dir), holdout_days=7)
