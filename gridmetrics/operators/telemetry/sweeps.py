"""Detect size sweeps, in which a client requests consecutive sizes from one engine, starting at the smallest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.functions.numbers import all_not_null, floor_div
from gridmetrics.functions.times import HOUR_US, SECOND_US, micros_between
from gridmetrics.operators.telemetry.requests import is_accepted

_TIME_BUCKET_US = 10 * SECOND_US
_SENDER_KEY = ["client_id", "engine", "metric_engine", "min_pow", "max_pow"]


def detect_sweeps(validated_requests: DataFrame, max_pause_s: int) -> DataFrame:
    """Find sequences of two or more requests that start at their engine's minimum size.

    An accepted request extends a sequence if it arrives within ``max_pause_s`` of the client's previous one
    to that engine and has the next ``pow``. A sweep is ``complete`` if it reaches the maximum size.

    To avoid sorting all of a high-volume client's requests in one task, they are first merged into segments
    within time buckets of a few seconds. Segments at bucket boundaries are then merged within each hour.
    """
    start_us = F.unix_micros("started_at")
    requests = validated_requests.filter(
        is_accepted() & all_not_null("client_id")
    ).select(
        *_SENDER_KEY,
        F.col("received_at").alias("started_at"),
        F.col("request_id").alias("first_request_id"),
        F.col("pow").alias("first_pow"),
        F.col("received_at").alias("ended_at"),
        F.col("pow").alias("last_pow"),
        F.lit(True).alias("open_start"),
    )
    segments = _merge_consecutive_segments(
        requests.withColumn("slice", floor_div(start_us, _TIME_BUCKET_US)),
        ["slice"],
        max_pause_s,
    )

    # A sweep is assigned to its start hour, so replicate each segment to every hour its sweep could start in.
    max_sweep_us = (
        (F.col("max_pow") - F.col("min_pow")).cast("long") * max_pause_s * SECOND_US
    )
    start_hour = floor_div(start_us, HOUR_US)
    replicated = segments.withColumn(
        "hour",
        F.explode(F.sequence(floor_div(start_us - max_sweep_us, HOUR_US), start_hour)),
    )
    # Segments in the interior of a bucket cannot be extended, so they are grouped separately.
    interior_bucket = F.when(~F.col("open_start") & ~F.col("open_end"), F.col("slice"))
    sequences = _merge_consecutive_segments(
        replicated.withColumn("slice", interior_bucket), ["hour", "slice"], max_pause_s
    )

    is_sweep = (F.col("first_pow") == F.col("min_pow")) & (
        F.col("last_pow") > F.col("first_pow")
    )
    return sequences.filter(is_sweep & (F.col("hour") == start_hour)).select(
        "first_request_id",
        "client_id",
        "metric_engine",
        "started_at",
        "ended_at",
        "last_pow",
        (F.col("last_pow") == F.col("max_pow")).alias("complete"),
    )


def _merge_consecutive_segments(
    segments: DataFrame, bucket_cols: list[str], max_pause_s: int
) -> DataFrame:
    """Merge a sender's consecutive segments within each bucket and flag the first and last merged segment."""
    window = Window.partitionBy(*_SENDER_KEY, *bucket_cols).orderBy(
        "started_at", "first_request_id"
    )
    pause_us = micros_between(F.lag("ended_at").over(window), F.col("started_at"))
    is_continuation = (
        F.col("open_start")
        & (F.col("first_pow") == F.lag("last_pow").over(window) + 1)
        & (pause_us <= max_pause_s * SECOND_US)
    )
    start_request_id = F.when(
        ~is_continuation.eqNullSafe(True), F.col("first_request_id")
    )
    flagged = segments.withColumns(
        {
            "head": start_request_id,
            "is_first": pause_us.isNull(),
            "is_last": F.lead("first_pow").over(window).isNull(),
        }
    )
    return (
        flagged.withColumn("head", F.last("head", ignorenulls=True).over(window))
        .groupBy(*_SENDER_KEY, *bucket_cols, F.col("head").alias("first_request_id"))
        .agg(
            *(F.min(name).alias(name) for name in ("started_at", "first_pow")),
            *(F.max(name).alias(name) for name in ("ended_at", "last_pow")),
            F.bool_or("is_first").alias("open_start"),
            F.bool_or("is_last").alias("open_end"),
        )
    )
