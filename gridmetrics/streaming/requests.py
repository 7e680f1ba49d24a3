"""Streaming aggregations over the gateway's logs."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridmetrics.operators.telemetry.engines import REPLY_TIMEOUT_S
from gridmetrics.operators.telemetry.replies import compute_reply_latencies
from gridmetrics.operators.telemetry.requests import (
    count_hourly_requests,
    parse_requests,
    validate_requests,
)
from gridmetrics.sources.tables import ENGINE_LIMITS, REPLY_LOG, REQUEST_LOG
from gridmetrics.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_streaming_aggregate,
)


def audit_requests(
    spark: SparkSession,
    source: str,
    limits: str,
    table: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain hourly counts of accepted work and of rejections by reason. Each request is counted exactly once."""
    requests_df = parse_requests(
        REQUEST_LOG.stream(spark, source, pace.files_per_batch)
    )
    counts_df = count_hourly_requests(
        validate_requests(requests_df, ENGINE_LIMITS.read(spark, limits))
    )
    return upsert_streaming_aggregate(
        counts_df, ["window_start", "metric_engine", "status"], table, progress, pace
    )


def track_replies(
    spark: SparkSession,
    requests: str,
    replies: str,
    table: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain one row per request, recording whether it was answered within the gateway's timeout.

    A request is recorded as unanswered on arrival, and updated if a reply within the timeout is ingested later.
    """
    latencies_df = compute_reply_latencies(
        REQUEST_LOG.stream(spark, requests, pace.files_per_batch),
        REPLY_LOG.stream(spark, replies, pace.files_per_batch),
        REPLY_TIMEOUT_S,
    )
    return upsert_streaming_aggregate(
        latencies_df, ["request_id"], table, progress, pace
    )
