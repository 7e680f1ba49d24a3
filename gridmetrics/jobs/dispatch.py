"""Batch gateway jobs: validate logged requests, route them by engine and write immediate replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.functions.times import utc_day
from gridmetrics.operators.telemetry.requests import (
    build_immediate_replies,
    parse_payloads,
    route_requests,
    validate_requests,
)
from gridmetrics.sources.ledger import AppendOnlyTable
from gridmetrics.sources.tables import ENGINE_LIMITS, REPLY_LOG, REQUEST_LOG

# Duplicates of a request are identical, so they always fall in the same date partition.
_DAY_COLUMN = "received_on"
_REQUEST_KEY = (_DAY_COLUMN, "request_id")
_DISPATCHED_SCHEMA = (
    "request_id bigint, client_id bigint, received_at timestamp, status string, "
    f"pow int, tam int, steps int, format string, payload string, route string, {_DAY_COLUMN} date"
)
_REPLIES_SCHEMA = f"{REPLY_LOG.schema}, request_status string, {_DAY_COLUMN} date"


def dispatch_requests(
    spark: SparkSession, log: str, limits: str, output: str
) -> AppendOnlyTable:
    """Add each new request to ``output/route=<engine>``, or with its payload to ``output/route=rejected``.

    A request that is already in any of the folders is skipped, even if the limits have changed since.
    So ``log`` may be a new instalment, one that overlaps earlier ones, or the whole log again. The folders
    are divided by day of arrival, and only the days of the instalment are read back.
    """
    requests_df = REQUEST_LOG.read(spark, log)
    routed_df = route_requests(
        validate_requests(
            parse_payloads(requests_df), ENGINE_LIMITS.read(spark, limits)
        )
    )
    dispatch_table = AppendOnlyTable(
        spark,
        output,
        _DISPATCHED_SCHEMA,
        _REQUEST_KEY,
        partition_by=_DAY_COLUMN,
        shelve_by="route",
    )
    dispatch_table.append_new(
        _with_received_date(routed_df), source=_with_received_date(requests_df)
    )
    return dispatch_table


def answer_requests(
    spark: SparkSession, log: str, limits: str, output: str
) -> AppendOnlyTable:
    """Append immediate replies (rejections and acknowledgements) to the reply log at ``output``.

    Each request is answered once, even if replayed. Only the partitions for received dates in ``log`` are read.
    """
    requests_df = REQUEST_LOG.read(spark, log)
    replies_df = build_immediate_replies(
        validate_requests(
            parse_payloads(requests_df), ENGINE_LIMITS.read(spark, limits)
        )
    )
    reply_table = AppendOnlyTable(
        spark, output, _REPLIES_SCHEMA, _REQUEST_KEY, partition_by=_DAY_COLUMN
    )
    reply_table.append_new(
        _with_received_date(replies_df).withColumn("replied_at", F.current_timestamp()),
        source=_with_received_date(requests_df),
    )
    return reply_table


def _with_received_date(df: DataFrame) -> DataFrame:
    return df.withColumn(_DAY_COLUMN, utc_day(F.col("received_at")))
