"""Writing, reading and auditing metrics records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.functions import sentences
from gridmetrics.jobs.dashboard import update_dashboard
from gridmetrics.jobs.metrics_log import read_raw_log, report_runs
from gridmetrics.operators.telemetry import metrics
from gridmetrics.plans.sql_parts import METRIC_DOCUMENTS_CTE
from gridmetrics.sources.scratch import new_scratch_path
from gridmetrics.sources.tables import CLOCK_MARKS, METRIC_LINES
from gridmetrics.streaming.dashboard import carry_runs_to_dashboard


def phase_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's initialization, compute and finalization durations from its available clock marks."""
    return metrics.phase_durations(CLOCK_MARKS.load(spark, data_dir))


PHASE_DURATIONS_SQL = """
SELECT DISTINCT run_id, engine, tam, cpus, threads_per_cpu,
       (comp_start_us - start_us) / 1e6 AS time_init, (comp_end_us - comp_start_us) / 1e6 AS time_comp,
       (end_us - comp_end_us) / 1e6 AS time_final, (end_us - start_us) / 1e6 AS time_total,
       make_timestamp(end_us) AS ts
FROM clock_marks"""


def format_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each run's verification result and compute time as the message sent to its client."""
    runs = metrics.deduplicate_runs(
        CLOCK_MARKS.load(spark, data_dir), "ok", metrics.compute_time_from_marks()
    )
    return runs.select(
        "run_id",
        sentences.format_result(F.col("ok"), F.col("comp_us")).alias("message"),
    )


FORMAT_RESULT_SQL = """
SELECT DISTINCT run_id,
       CASE WHEN ok IS NOT NULL AND comp_end_us >= comp_start_us THEN
           'Result: ' || if(ok, 'OK', 'FAILED') || '. Compute time: '
           || round((comp_end_us - comp_start_us)::DECIMAL(24, 0) * 0.000001, 4) || ' s.'
       END AS message
FROM clock_marks"""


def write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all runs with complete timings to a new metrics log and return its raw records."""
    log_path = new_scratch_path(spark, "metrics")
    report_runs(spark, CLOCK_MARKS.path_in(data_dir), log_path)
    return read_raw_log(spark, log_path)


WRITE_METRICS_SQL = f"""
SELECT engine, tam, cpus, threads_per_cpu,
       if(engine = 'apache_spark', 0, time_init) AS time_init, time_comp,
       if(engine = 'apache_spark', 0, time_final) AS time_final,
       if(engine = 'apache_spark', time_comp, time_total) AS time_total,
       CASE WHEN engine = 'c_mpi_omp' THEN epoch_ms(date_trunc('second', ts))::VARCHAR
            ELSE replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') END AS stamp
FROM ({PHASE_DURATIONS_SQL})
WHERE COLUMNS(*) IS NOT NULL"""


def read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both engines' JSON documents into one typed table, keeping and flagging invalid lines."""
    return metrics.parse_metrics(METRIC_LINES.load(spark, data_dir)).select(
        "line_id", *metrics.RECORD_COLUMNS, "valid"
    )


READ_METRICS_SQL = (
    f"WITH {METRIC_DOCUMENTS_CTE} SELECT * EXCLUDE (received_at, stamp) FROM parsed"
)


def normalize_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each document's completion timestamp across formats and compute its arrival lag."""
    return metrics.compute_arrival_lags(METRIC_LINES.load(spark, data_dir))


NORMALIZE_TIMESTAMP_SQL = f"""
WITH {METRIC_DOCUMENTS_CTE}
SELECT line_id,
       CASE WHEN ts IS NULL THEN 'invalid' WHEN contains(stamp, 'T') THEN 'iso' ELSE 'epoch_ms' END AS spelling,
       ts, epoch_us(received_at) - epoch_us(ts) AS lag_us
FROM parsed"""


def metric_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all JSON fields and types seen in the schemaless feed to show when schema drift occurred."""
    return metrics.profile_json_fields(METRIC_LINES.load(spark, data_dir))


METRIC_FIELD_CENSUS_SQL = f"""
WITH {METRIC_DOCUMENTS_CTE}
SELECT key AS field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END AS json_type,
       count(*) AS n_lines, min(received_at) AS first_seen, max(received_at) AS last_seen,
       key IN {tuple(metrics.JSON_FIELDS)} AS expected
FROM documents, json_each(document)
GROUP BY ALL"""


def metrics_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metrics feed into a new dashboard and return its compute times per day, engine and size."""
    return update_dashboard(
        spark, METRIC_LINES.path_in(data_dir), new_scratch_path(spark, "dashboard")
    ).daily.read()


METRICS_DASHBOARD_JOB_SQL = f"""
WITH {METRIC_DOCUMENTS_CTE}
SELECT ts::DATE AS day, engine, tam, count(*) AS runs,
       min(comp_us) AS min_us, avg(comp_us) AS mean_us, max(comp_us) AS max_us
FROM chartable
GROUP BY ALL"""


def runs_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load completed runs into the dashboard via a new JSON Lines log and return the daily table."""
    base_dir = new_scratch_path(spark, "runs-to-dashboard")
    paths = (f"{base_dir}/{name}" for name in ("log", "dashboard", "progress"))
    return carry_runs_to_dashboard(
        spark, CLOCK_MARKS.path_in(data_dir), *paths
    ).published()


RUNS_TO_DASHBOARD_JOB_SQL = """
WITH runs AS (SELECT DISTINCT * EXCLUDE (ok), comp_end_us - comp_start_us AS comp_us FROM clock_marks)
SELECT make_timestamp(end_us)::DATE AS day, engine, tam, count(*) AS runs,
       min(comp_us) AS min_us, avg(comp_us) AS mean_us, max(comp_us) AS max_us
FROM runs
WHERE COLUMNS(*) IS NOT NULL AND comp_us BETWEEN 0 AND 1e12
GROUP BY ALL"""
