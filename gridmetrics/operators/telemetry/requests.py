"""Parsing, validation and routing of the gateway's request log.

Rows with the same ``request_id`` are duplicates. Payloads are parsed before deduplication so that
only the few parsed fields are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions import sentences
from gridmetrics.functions.coordinates import board_side, standard_steps
from gridmetrics.functions.strict_json import parse_json_record
from gridmetrics.functions.times import utc_hour
from gridmetrics.operators.relational import join_dimension, with_columns_evaluated_once
from gridmetrics.operators.telemetry.engines import MAX_POW, MIN_POW, SPARSE_ENGINE

REJECTED_ROUTE = "rejected"

_PADDED_INTEGER_PATTERN = r"\A\s*([+-]?[0-9]+)\s*\z"

# The limits table has one row per engine. Broadcast it up to this size, regardless of the session config.
_MAX_LIMITS_BYTES = 1 << 20


def parse_requests(request_log: DataFrame) -> DataFrame:
    """Apply :func:`parse_payloads` and deduplicate by ``request_id``. Supports batch and streaming input."""
    return parse_payloads(request_log).dropDuplicates(["request_id"])


def parse_payloads(request_log: DataFrame) -> DataFrame:
    """Parse ``engine`` and ``pow`` from each payload and derive the job's ``tam`` and ``steps``.

    A payload is a JSON object or a line like ``engine1,8``. Unparseable fields are null, as are ``tam``
    and ``steps`` for a ``pow`` that no engine accepts.
    """
    payload = F.col("payload")
    document = F.col("document")
    parts = F.col("parts")
    decoded = with_columns_evaluated_once(
        request_log,
        document=F.when(
            F.col("format") == "json",
            parse_json_record(payload, {"engine": "string", "pow": "literal"}),
        ),
        parts=F.when(
            (F.col("format") == "line") & payload.contains(","),
            F.split(payload, ",", 2),
        ),
    )
    pow_text = F.coalesce(parts[1], document["pow"])
    parsed = with_columns_evaluated_once(
        decoded,
        engine=F.coalesce(parts[0], document["engine"]),
        pow=F.regexp_extract(pow_text, _PADDED_INTEGER_PATTERN, 1).try_cast("int"),
    )
    board_size = F.when(
        F.col("pow").between(MIN_POW, MAX_POW), board_side(F.col("pow"))
    )
    return parsed.drop("document", "parts").withColumns(
        {"tam": board_size, "steps": standard_steps(board_size)}
    )


def validate_requests(requests: DataFrame, limits: DataFrame) -> DataFrame:
    """Join parsed requests to their engine's ``limits`` and add a validation ``status``.

    The status is the first match among ``malformed``, ``unknown_engine``, ``out_of_range`` and ``ok``.
    """
    status = (
        F.when(F.col("pow").isNull(), "malformed")
        .when(F.col("metric_engine").isNull(), "unknown_engine")
        .when(~F.col("pow").between(F.col("min_pow"), F.col("max_pow")), "out_of_range")
        .otherwise("ok")
    )
    return join_dimension(
        requests, limits, ["engine"], broadcast_limit=_MAX_LIMITS_BYTES
    ).withColumn("status", status)


def is_accepted() -> Column:
    """Return a predicate for requests that passed validation and are forwarded to their engine."""
    return F.col("status") == "ok"


def route_requests(validated_requests: DataFrame) -> DataFrame:
    """Assign each request a ``route``: its engine (with the job size) or ``rejected`` (with the raw payload).

    Deduplication runs last, after the potentially large payloads of accepted requests have been nulled out.
    """
    job_cols = (
        F.when(is_accepted(), F.col(name)).alias(name)
        for name in ("pow", "tam", "steps")
    )
    rejection_cols = (
        F.when(~is_accepted(), F.col(name)).alias(name)
        for name in ("format", "payload")
    )
    route = F.when(is_accepted(), F.col("engine")).otherwise(REJECTED_ROUTE)
    routed = validated_requests.select(
        "request_id",
        "client_id",
        "received_at",
        "status",
        *job_cols,
        *rejection_cols,
        route.alias("route")
    )
    return routed.distinct()


def build_immediate_replies(validated_requests: DataFrame) -> DataFrame:
    """Build the gateway's reply ``status`` and ``message`` for each request that does not wait for a run.

    Requests to the asynchronous engine are acknowledged before it validates the size. The synchronous engine
    rejects invalid sizes itself, with an empty message for a negative ``pow``, and the gateway reports that
    as a success. The validation status is preserved as ``request_status``.
    """
    status = F.col("status")
    is_asynchronous = F.col("metric_engine") == SPARSE_ENGINE
    message = (
        F.when(status == "malformed", sentences.INVALID_REQUEST_MESSAGE)
        .when(status == "unknown_engine", sentences.UNKNOWN_ENGINE_MESSAGE)
        .when(is_asynchronous, sentences.format_acceptance(F.col("pow")))
        .when(F.col("pow") < 0, "")
        .otherwise(sentences.format_rejection(F.col("pow")))
    )
    reply_status = F.when(
        status.isin("malformed", "unknown_engine"), "error"
    ).otherwise("success")
    reply_cols = [
        status.alias("request_status"),
        reply_status.alias("status"),
        message.alias("message"),
    ]
    return (
        validated_requests.filter(~is_accepted() | is_asynchronous)
        .select("request_id", "received_at", *reply_cols)
        .distinct()
    )


def count_hourly_requests(validated_requests: DataFrame) -> DataFrame:
    """Count requests and sum accepted jobs' steps per UTC hour, engine and status. Supports batch and streaming."""
    return (
        validated_requests.fillna({"metric_engine": "unknown"})
        .groupBy(
            utc_hour(F.col("received_at")).alias("window_start"),
            "metric_engine",
            "status",
        )
        .agg(
            F.count("*").alias("requests"),
            F.sum(F.when(is_accepted(), F.col("steps")).otherwise(0)).alias(
                "total_steps"
            ),
        )
    )
