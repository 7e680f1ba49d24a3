"""Audits of the gateway's request and reply logs."""

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.jobs.dispatch import answer_requests, dispatch_requests
from gridmetrics.operators.telemetry import models, replies, requests, sweeps
from gridmetrics.plans.sql_parts import (
    REPLIES_CTE,
    REQUESTS_CTE,
    VALID_RUNS_CTE,
    to_utc_sql,
)
from gridmetrics.sources.scratch import new_scratch_path
from gridmetrics.sources.tables import (
    ENGINE_LIMITS,
    REPLY_LOG,
    REQUEST_LOG,
    RUN_METRICS,
)


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = requests.parse_requests(REQUEST_LOG.load(spark, data_dir))
    return requests.validate_requests(parsed, ENGINE_LIMITS.load(spark, data_dir))


def _load_parsed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.parse_replies(REPLY_LOG.load(spark, data_dir))


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the target engine and job size from each logged request."""
    parsed = requests.parse_requests(REQUEST_LOG.load(spark, data_dir))
    return parsed.select("request_id", "engine", "pow", "tam", "steps")


PARSE_REQUESTS_SQL = (
    f"WITH {REQUESTS_CTE} SELECT request_id, engine, pow, tam, steps FROM requests"
)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against its engine's limits and report the reason for any rejection."""
    return _load_validated_requests(spark, data_dir).select(
        "request_id", "pow", "metric_engine", "status"
    )


VALIDATE_REQUESTS_SQL = (
    f"WITH {REQUESTS_CTE} SELECT request_id, pow, metric_engine, status FROM requests"
)


def request_dispatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write requests to one directory per engine and one for rejections, and return each request's route."""
    dispatch_table = dispatch_requests(
        spark,
        REQUEST_LOG.path_in(data_dir),
        ENGINE_LIMITS.path_in(data_dir),
        new_scratch_path(spark, "dispatch"),
    )
    return dispatch_table.read().select("request_id", "route", "status", "tam", "steps")


REQUEST_DISPATCH_JOB_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, engine AS route, status, tam, steps FROM requests WHERE status = 'ok'
UNION ALL
SELECT request_id, 'rejected', status, NULL, NULL FROM requests WHERE status <> 'ok'"""


def gateway_reply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gateway's immediate rejections and acknowledgements, and return them with the validation status."""
    reply_table = answer_requests(
        spark,
        REQUEST_LOG.path_in(data_dir),
        ENGINE_LIMITS.path_in(data_dir),
        new_scratch_path(spark, "replies"),
    )
    immediate_replies = reply_table.read().select(
        "request_id", "request_status", "status", "message"
    )
    return immediate_replies.toDF("request_id", "status", "reply_status", "message")


GATEWAY_REPLY_JOB_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, status, if(status IN ('ok', 'out_of_range'), 'success', 'error') AS reply_status,
       CASE WHEN status = 'malformed' THEN 'Internal error: request not understood.'
            WHEN status = 'unknown_engine' THEN 'Unknown engine.'
            WHEN engine = 'engine2' THEN format('Accepted: job with pow {{}} started.', pow)
            WHEN pow < 0 THEN ''
            ELSE format('Rejected: pow {{}} is out of range.', pow) END AS message
FROM requests WHERE NOT (status = 'ok' AND engine = 'engine1')"""


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reply's outcome and flag failures that the gateway labelled a success."""
    return _load_parsed_replies(spark, data_dir).drop("replied_at")


PARSE_REPLIES_SQL = f"""
WITH {REPLIES_CTE}
SELECT request_id, outcome, comp_us,
       coalesce(reply_status = 'success', false) AND outcome IN ('failed', 'rejected', 'timeout', 'error')
           AS mislabelled
FROM replies"""


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily service report of request outcomes and latency per engine."""
    return replies.summarize_request_outcomes(
        _load_validated_requests(spark, data_dir), _load_parsed_replies(spark, data_dir)
    )


REQUEST_OUTCOMES_SQL = f"""
WITH {REQUESTS_CTE}, {REPLIES_CTE},
paired AS (
    SELECT *, epoch_us(replied_at) - epoch_us(received_at) AS latency
    FROM requests LEFT JOIN replies USING (request_id)
)
SELECT received_at::DATE AS day, coalesce(metric_engine, 'unknown') AS metric_engine, status,
       coalesce(outcome, 'no_reply') AS outcome, count(*) AS requests,
       avg(latency) FILTER (latency >= 0) AS mean_latency_us, max(latency) FILTER (latency >= 0) AS max_latency_us
FROM paired
GROUP BY ALL"""


def sweep_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect client size sweeps with up to 75 seconds between requests and flag the complete ones."""
    return sweeps.detect_sweeps(
        _load_validated_requests(spark, data_dir), max_pause_s=75
    )


SWEEP_DETECTION_SQL = f"""
WITH {REQUESTS_CTE},
marked AS (
    SELECT *, pow = lag(pow) OVER sent + 1 AND received_at <= lag(received_at) OVER sent + INTERVAL 75 SECONDS
              AS continues
    FROM requests WHERE status = 'ok' AND client_id IS NOT NULL
    WINDOW sent AS (PARTITION BY client_id, engine ORDER BY received_at, request_id)
),
chained AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY client_id, engine ORDER BY received_at, request_id) AS chain
    FROM marked
)
SELECT arg_min(request_id, pow) AS first_request_id, client_id, metric_engine, min(received_at) AS started_at,
       max(received_at) AS ended_at, max(pow) AS last_pow, max(pow) = max_pow AS complete
FROM chained
GROUP BY client_id, engine, metric_engine, min_pow, max_pow, chain
HAVING count(*) >= 2 AND min(pow) = min_pow"""


def metrics_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost metrics by comparing counts of accepted requests and stored records."""
    return replies.compute_delivery_gaps(
        _load_validated_requests(spark, data_dir),
        RUN_METRICS.load(spark, data_dir),
        ENGINE_LIMITS.load(spark, data_dir),
    )


METRICS_DELIVERY_GAPS_SQL = f"""
WITH {REQUESTS_CTE},
asked AS (
    SELECT metric_engine, tam, received_at::DATE AS day, count(*) AS n FROM requests WHERE status = 'ok' GROUP BY ALL
),
recorded AS (
    SELECT engine AS metric_engine, tam, {to_utc_sql("ts")}::DATE AS day, count(*) AS n
    FROM run_metrics
    WHERE tam IS NOT NULL AND ts IS NOT NULL AND engine IN (SELECT metric_engine FROM engine_limits)
    GROUP BY ALL
),
compared AS (
    SELECT metric_engine, tam, day, coalesce(asked.n, 0) AS requests, coalesce(recorded.n, 0) AS records
    FROM asked FULL JOIN recorded USING (metric_engine, tam, day)
)
SELECT *, requests - records AS gap,
       sum(requests - records) OVER (PARTITION BY metric_engine, tam ORDER BY day)::BIGINT AS running_gap
FROM compared"""


def match_metrics_to_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reported result to its metrics record so that failures can be traced to a configuration."""
    return replies.match_metrics(
        _load_validated_requests(spark, data_dir),
        _load_parsed_replies(spark, data_dir),
        RUN_METRICS.load(spark, data_dir),
        max_lead_s=2,
    )


MATCH_METRICS_TO_REQUESTS_SQL = f"""
WITH {REQUESTS_CTE}, {REPLIES_CTE}, {VALID_RUNS_CTE}
SELECT request_id, outcome, count(ts) OVER (PARTITION BY request_id) AS candidates,
       ts AS record_ts, cpus, threads_per_cpu
FROM requests JOIN replies USING (request_id)
LEFT JOIN usable ON usable.engine = metric_engine AND usable.tam = requests.tam
     AND ts BETWEEN replied_at - INTERVAL 2 SECONDS AND replied_at
     AND usable.comp_us BETWEEN replies.comp_us - 50 AND replies.comp_us + 50
WHERE status = 'ok' AND outcome IN ('ok', 'failed')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts DESC, cpus, threads_per_cpu) = 1"""


def timeout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict timeout risk for the last week's requests using a model trained on earlier weeks."""
    return models.predict_timeout_risk(
        _load_validated_requests(spark, data_dir),
        _load_parsed_replies(spark, data_dir),
        holdout_days=7,
    )
