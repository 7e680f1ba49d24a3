"""Plans that run each streaming job from a fresh checkpoint until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.jobs.cell_table import read_cell_table
from gridmetrics.plans.sql_parts import (
    VALID_POSITION_PREDICATE,
    METRIC_DOCUMENTS_CTE,
    REQUESTS_CTE,
    NEIGHBOR_OFFSETS_CTE,
    VALID_RUNS_CTE,
    LATEST_EDITS_CTE,
    neighborhood_subquery,
    to_utc_sql,
)
from gridmetrics.sources.scratch import new_scratch_path
from gridmetrics.sources.tables import (
    CELL_EDITS,
    CELL_READINGS,
    ENGINE_LIMITS,
    GRIDS,
    METRIC_LINES,
    REPLY_LOG,
    REQUEST_LOG,
    RUN_METRICS,
)
from gridmetrics.sources.versioned import VersionedTable
from gridmetrics.streaming import grids, metrics, requests, windows


def _table_and_checkpoint_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = new_scratch_path(spark, "stream")
    return f"{scratch_dir}/table", f"{scratch_dir}/progress"


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw metrics documents into a typed table, ingesting each valid line once, and return the table."""
    table_path, checkpoint_path = _table_and_checkpoint_paths(spark)
    metrics.ingest_metrics(
        spark, METRIC_LINES.path_in(data_dir), table_path, checkpoint_path
    ).awaitTermination()
    return metrics.read_records(spark, table_path)


INGEST_METRICS_SQL = f"WITH {METRIC_DOCUMENTS_CTE} SELECT * EXCLUDE (received_at, stamp, valid) FROM parsed WHERE valid"


def stream_metric_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed metrics by hour and return the closed windows, excluding late records."""
    table_path, checkpoint_path = _table_and_checkpoint_paths(spark)
    late_path = new_scratch_path(spark, "late-lines")
    windows.publish_hourly_windows(
        spark, METRIC_LINES.path_in(data_dir), table_path, late_path, checkpoint_path
    ).awaitTermination()
    return windows.closed_windows_table(spark, table_path).read()


STREAM_METRIC_WINDOWS_SQL = f"""
WITH {METRIC_DOCUMENTS_CTE}
SELECT date_trunc('hour', ts) AS window_start, engine, count(*) AS runs,
       sum(comp_us)::BIGINT AS total_us, max(comp_us) AS max_us
FROM chartable
WHERE received_at < window_start + INTERVAL 70 MINUTES
  AND window_start + INTERVAL 70 MINUTES <= (SELECT max(received_at) FROM documents)
GROUP BY ALL"""


def stream_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream run metrics and return compute-time statistics and the latest run per configuration."""
    table_path, checkpoint_path = _table_and_checkpoint_paths(spark)
    metrics.maintain_run_summary(
        spark, RUN_METRICS.path_in(data_dir), table_path, checkpoint_path
    ).awaitTermination()
    return VersionedTable(spark, table_path).read()


STREAM_RUN_SUMMARY_SQL = f"""
WITH {VALID_RUNS_CTE}
SELECT engine, tam, cpus, threads_per_cpu, count(*) AS runs, avg(comp_us) AS mean_us, max(comp_us) AS max_us,
       max(ts) AS last_ts, first(comp_us ORDER BY ts DESC, comp_us DESC) AS last_us
FROM usable
GROUP BY ALL"""


def stream_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and return hourly request counts and accepted steps by engine and validation status."""
    table_path, checkpoint_path = _table_and_checkpoint_paths(spark)
    requests_path = REQUEST_LOG.path_in(data_dir)
    limits_path = ENGINE_LIMITS.path_in(data_dir)
    requests.audit_requests(
        spark, requests_path, limits_path, table_path, checkpoint_path
    ).awaitTermination()
    return VersionedTable(spark, table_path).read()


STREAM_REQUEST_AUDIT_SQL = f"""
WITH {REQUESTS_CTE}
SELECT date_trunc('hour', received_at) AS window_start, coalesce(metric_engine, 'unknown') AS metric_engine, status,
       count(*) AS requests, sum(if(status = 'ok', steps, 0))::BIGINT AS total_steps
FROM requests
GROUP BY ALL"""


def stream_reply_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and replies and report whether each request was answered within 60 seconds."""
    table_path, checkpoint_path = _table_and_checkpoint_paths(spark)
    requests_path = REQUEST_LOG.path_in(data_dir)
    replies_path = REPLY_LOG.path_in(data_dir)
    requests.track_replies(
        spark, requests_path, replies_path, table_path, checkpoint_path
    ).awaitTermination()
    return VersionedTable(spark, table_path).read()


STREAM_REPLY_TIMEOUTS_SQL = f"""
SELECT DISTINCT request_log.request_id, {to_utc_sql("received_at")} AS received_at, replied_at IS NOT NULL AS answered,
       epoch_us(replied_at) - epoch_us(received_at) AS latency_us
FROM request_log LEFT JOIN reply_log
  ON request_log.request_id = reply_log.request_id AND epoch_us(replied_at) <= epoch_us(received_at) + 60000000"""


def stream_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heat map incrementally from streamed cell readings."""
    table_path, checkpoint_path = _table_and_checkpoint_paths(spark)
    readings_path = CELL_READINGS.path_in(data_dir)
    catalog_path = GRIDS.path_in(data_dir)
    grids.maintain_heat_map(
        spark, readings_path, catalog_path, table_path, checkpoint_path
    ).awaitTermination()
    return VersionedTable(spark, table_path).read()


STREAM_HEAT_MAP_SQL = f"""
SELECT grid_id, r, c, count(*) AS readings, sum(coalesce(v, 0))::BIGINT AS v, {to_utc_sql("max(ts)")} AS last_ts
FROM cell_readings LEFT JOIN grids USING (grid_id)
WHERE grid_id IS NOT NULL AND r IS NOT NULL AND c IS NOT NULL AND {VALID_POSITION_PREDICATE}
GROUP BY ALL"""


def stream_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return alerts for cells that reach the neighbor count threshold, one per cell and day."""
    table_path, checkpoint_path = _table_and_checkpoint_paths(spark)
    grids.alert_hot_spots(
        spark, CELL_READINGS.path_in(data_dir), table_path, checkpoint_path
    ).awaitTermination()
    return grids.hot_spot_alerts_table(spark, table_path).read()


STREAM_HOT_SPOTS_SQL = f"""
WITH {NEIGHBOR_OFFSETS_CTE},
daily AS (
    SELECT DISTINCT {to_utc_sql("ts")}::DATE AS day, grid_id, r, c
    FROM cell_readings WHERE COLUMNS(['grid_id', 'r', 'c', 'ts']) IS NOT NULL
)
SELECT day, grid_id, r + dr AS r, c + dc AS c
FROM daily, steps
GROUP BY 1, 2, 3, 4
HAVING bool_or(dr = 0 AND dc = 0) AND count(*) > 4"""


def stream_cell_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed edits to initially empty grids and return the cells with their neighbor counts."""
    table_path, checkpoint_path = _table_and_checkpoint_paths(spark)
    grids.maintain_edited_grids(
        spark, CELL_EDITS.path_in(data_dir), table_path, checkpoint_path
    ).awaitTermination()
    return read_cell_table(spark, table_path)


STREAM_CELL_EDITS_SQL = f"""
WITH {NEIGHBOR_OFFSETS_CTE}, {LATEST_EDITS_CTE},
present AS (SELECT * FROM winners WHERE op = 'set')
SELECT grid_id, r, c, v, n FROM present JOIN {neighborhood_subquery("present", bounded=False)} USING (grid_id, r, c)"""
