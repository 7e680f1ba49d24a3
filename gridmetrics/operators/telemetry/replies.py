"""Parse gateway replies and reconcile them with requests and metrics records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.functions.coordinates import board_side
from gridmetrics.functions.numbers import all_not_null, floor_div, floor_to_step
from gridmetrics.functions.sentences import (
    REPORTED_RESOLUTION_US,
    parse_reply_outcome,
    parse_compute_micros,
)
from gridmetrics.functions.times import SECOND_US, micros_between, utc_day
from gridmetrics.operators.telemetry.metrics import filter_valid_runs
from gridmetrics.operators.telemetry.requests import is_accepted

FAILURE_OUTCOMES = ["failed", "rejected", "timeout", "error"]


def parse_replies(reply_log: DataFrame) -> DataFrame:
    """Return one row per reply with its parsed ``outcome``, reported ``comp_us`` and ``replied_at``.

    The gateway labels every engine response a success. ``mislabelled`` flags those that were actually failures.
    """
    message = F.col("message")
    parsed = reply_log.select(
        "request_id",
        parse_reply_outcome(message).alias("outcome"),
        parse_compute_micros(message).alias("comp_us"),
        "status",
        "replied_at",
    )
    is_mislabelled = F.col("status").eqNullSafe("success") & F.col("outcome").isin(
        FAILURE_OUTCOMES
    )
    return (
        parsed.withColumn("mislabelled", is_mislabelled)
        .drop("status")
        .dropDuplicates(["request_id"])
    )


def summarize_request_outcomes(
    validated_requests: DataFrame, replies: DataFrame
) -> DataFrame:
    """Aggregate request counts and reply latency by UTC day, engine, status and outcome, including ``no_reply``.

    Negative latencies (replies timestamped before their request) are excluded from the latency statistics.
    """
    latency = micros_between(F.col("received_at"), F.col("replied_at"))
    valid_latency = F.when(latency >= 0, latency)
    return (
        validated_requests.join(replies, "request_id", "left")
        .fillna({"metric_engine": "unknown", "outcome": "no_reply"})
        .groupBy(
            utc_day(F.col("received_at")).alias("day"),
            "metric_engine",
            "status",
            "outcome",
        )
        .agg(
            F.count("*").alias("requests"),
            F.avg(valid_latency).alias("mean_latency_us"),
            F.max(valid_latency).alias("max_latency_us"),
        )
    )


def compute_reply_latencies(
    requests: DataFrame, replies: DataFrame, timeout_s: int
) -> DataFrame:
    """Return whether each request was ``answered`` within ``timeout_s`` and, if so, its ``latency_us``.

    The two raw logs are unioned and aggregated instead of joined. In streaming queries, this tolerates
    out-of-order, duplicate and arbitrarily late rows on either side.
    """
    events = requests.select("request_id", "received_at").unionByName(
        replies.select("request_id", "replied_at"), allowMissingColumns=True
    )
    latency = micros_between(F.col("received_at"), F.col("replied_at"))
    on_time_latency = F.when(latency <= timeout_s * SECOND_US, latency)
    return (
        events.groupBy("request_id")
        .agg(
            F.max("received_at").alias("received_at"),
            F.max("replied_at").alias("replied_at"),
        )
        .filter(all_not_null("received_at"))
        .select(
            "request_id",
            "received_at",
            on_time_latency.isNotNull().alias("answered"),
            on_time_latency.alias("latency_us"),
        )
    )


def compute_delivery_gaps(
    validated_requests: DataFrame, metrics: DataFrame, limits: DataFrame
) -> DataFrame:
    """Compare counts of accepted requests and stored metrics records per engine, size and UTC day.

    A run may finish on the day after its request, so ``running_gap`` is the better indicator of data loss.
    """
    request_rows = validated_requests.filter(is_accepted()).select(
        "metric_engine",
        board_side(F.col("pow")).alias("tam"),
        utc_day(F.col("received_at")).alias("day"),
        F.lit(True).alias("is_request"),
    )
    metric_rows = metrics.filter(all_not_null("tam", "ts")).select(
        F.col("engine").alias("metric_engine"),
        "tam",
        utc_day(F.col("ts")).alias("day"),
        F.lit(False).alias("is_request"),
    )
    counts = (
        request_rows.unionByName(metric_rows)
        .groupBy("metric_engine", "tam", "day")
        .agg(
            F.count_if("is_request").alias("requests"),
            F.count_if(~F.col("is_request")).alias("records"),
        )
    )
    return (
        counts.join(limits, "metric_engine", "left_semi")
        .withColumn("gap", F.col("requests") - F.col("records"))
        .withColumn(
            "running_gap",
            F.sum("gap").over(
                Window.partitionBy("metric_engine", "tam").orderBy("day")
            ),
        )
    )


def match_metrics(
    validated_requests: DataFrame,
    replies: DataFrame,
    metrics: DataFrame,
    max_lead_s: int,
) -> DataFrame:
    """Match each reported result to its metrics record, which has no request id to join on.

    ``candidates`` counts the records with the same engine and size that are timestamped up to ``max_lead_s``
    before the reply and whose compute time rounds to the reported one. The latest candidate is returned,
    with ties broken by fewest CPUs, then fewest threads.

    To avoid a range join, requests and records are unioned and sorted within short time buckets. A record
    increments a running count at its timestamp and decrements it on expiry. The bucket width equals the
    record's TTL, so each record is carried over into the next bucket and expires there.
    """
    ttl_us = max_lead_s * SECOND_US + 1
    ts_us = F.unix_micros("ts")
    half_step = REPORTED_RESOLUTION_US // 2
    bucket = floor_div(ts_us, ttl_us)

    def build_event(bucket_offset: int, offset_us: int, delta: Column) -> Column:
        time_cols = (bucket + bucket_offset).alias("slot"), (ts_us + offset_us).alias(
            "at"
        )
        return F.struct(*time_cols, delta.alias("delta"))

    # A compute time exactly halfway between two rounded values matches both.
    rounded_times = F.array(
        *(
            floor_to_step(F.col("comp_us") + offset, REPORTED_RESOLUTION_US)
            for offset in (half_step - 1, half_step)
        )
    )
    n_records = F.col("copies")
    metric_events = (
        filter_valid_runs(metrics)
        .withColumn("comp_us", F.explode(F.array_distinct(rounded_times)))
        .withColumn(
            "record",
            F.struct(F.col("ts").alias("record_ts"), "cpus", "threads_per_cpu"),
        )
        .groupBy(F.col("engine").alias("metric_engine"), "tam", "comp_us", "ts")
        .agg(F.count("*").alias("copies"), F.min("record").alias("record"))
        .select(
            "metric_engine",
            "tam",
            "comp_us",
            "record",
            F.inline(
                F.array(
                    build_event(0, 0, n_records),
                    build_event(1, 0, n_records),
                    build_event(1, ttl_us, -n_records),
                )
            ),
        )
    )
    reply_events = (
        validated_requests.filter(is_accepted())
        .join(replies.filter(all_not_null("comp_us")), "request_id")
        .select(
            "request_id",
            "outcome",
            "metric_engine",
            board_side(F.col("pow")).alias("tam"),
            "comp_us",
            floor_div(F.unix_micros("replied_at"), ttl_us).alias("slot"),
            F.unix_micros("replied_at").alias("at"),
            F.lit(0).alias("delta"),
        )
    )
    running_window = (
        Window.partitionBy("metric_engine", "tam", "comp_us", "slot")
        .orderBy("at", F.asc_nulls_first("request_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    n_candidates = F.sum("delta").over(running_window)
    latest_record = F.last(
        F.when(F.col("delta") > 0, F.col("record")), ignorenulls=True
    ).over(running_window)
    return (
        metric_events.unionByName(reply_events, allowMissingColumns=True)
        .select(
            "request_id",
            "outcome",
            n_candidates.alias("candidates"),
            F.when(n_candidates > 0, latest_record).alias("latest"),
        )
        .filter(all_not_null("request_id"))
        .select("request_id", "outcome", "candidates", "latest.*")
    )
