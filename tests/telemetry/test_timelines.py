"""Tests for operators that bucket by time, using cases that cross bucket boundaries."""

from gridmetrics.functions.times import HOUR_US, SECOND_US
from gridmetrics.operators.telemetry.capacity import compute_hourly_load
from gridmetrics.operators.telemetry.replies import match_metrics, parse_replies
from gridmetrics.operators.telemetry.requests import parse_requests, validate_requests
from gridmetrics.operators.telemetry.sweeps import detect_sweeps
from gridmetrics.sources.tables import (
    CLOCK_MARKS,
    ENGINE_LIMITS,
    REPLY_LOG,
    REQUEST_LOG,
    RUN_METRICS,
)
from tests.support.frames import create_df, collect_sorted_tuples


def create_validated_requests_df(spark, requests):
    """Build validated requests for one engine from ``(client_id, pow, received_us)``, assigning IDs in input order."""
    log_rows = [
        (request_id, "line", f"e,{pow_}", client_id, received_us)
        for request_id, (client_id, pow_, received_us) in enumerate(requests)
    ]
    limits_df = create_df(spark, ENGINE_LIMITS.schema, [("e", "engine", 3, 6)])
    return validate_requests(
        parse_requests(create_df(spark, REQUEST_LOG.schema, log_rows)), limits_df
    )


def test_sweep_detection_handles_hour_boundaries_and_tied_timestamps(spark):
    at_max_pause = [
        (1, 3 + step, HOUR_US - 1 + step * 75 * SECOND_US) for step in range(4)
    ]
    over_max_pause = [(2, 3, 0), (2, 99, 1), (2, 4, 2), (2, 5, 75 * SECOND_US + 3)]
    burst = [(3, pow_, HOUR_US) for pow_ in (3, 4, 6, 3, 4, 3, 5, 3)] + [
        (3, 4, HOUR_US + 30 * SECOND_US)
    ]
    sweeps_df = detect_sweeps(
        create_validated_requests_df(spark, at_max_pause + over_max_pause + burst),
        max_pause_s=75,
    )
    assert collect_sorted_tuples(
        sweeps_df.select("first_request_id", "last_pow", "complete")
    ) == [
        (0, 6, True),
        (4, 4, False),
        (8, 4, False),
        (11, 4, False),
        (15, 4, False),
    ]


def test_metrics_match_within_inclusive_duration_and_lead_time_tolerances(spark):
    replied_us = 100 * SECOND_US
    reply_df = create_df(
        spark,
        REPLY_LOG.schema,
        [(0, "success", "Result: FAILED. Compute time: 0.0010 s.", replied_us)],
    )
    within_tolerance = [
        (9, 950, 2 * SECOND_US),
        (4, 1050, 0),
        (2, 1000, 0),
        (2, 1000, 0),
    ]
    outside_tolerance = [
        (1, 949, 0),
        (1, 1051, 0),
        (1, 1000, -1),
        (1, 1000, 2 * SECOND_US + 1),
    ]
    records = [
        ("engine", 8, cpus, 1, 0.0, comp_us / 1e6, 0.0, 1.0, replied_us - lead_us)
        for cpus, comp_us, lead_us in within_tolerance + outside_tolerance
    ]
    requests_df = create_validated_requests_df(spark, [(1, 3, 0)])
    metrics_df = create_df(spark, RUN_METRICS.schema, records)
    matched_df = match_metrics(
        requests_df, parse_replies(reply_df), metrics_df, max_lead_s=2
    )
    assert collect_sorted_tuples(
        matched_df.select("outcome", "candidates", "cpus")
    ) == [("failed", 4, 2)]


def test_hourly_load_counts_overlaps_once_and_splits_runs_at_hour_boundaries(spark):
    intervals = [
        (1, 100, 300),
        (1, 200, 400),
        (5, 400, 500),
        (1, 700, 800),
        (3, HOUR_US - 50, 2 * HOUR_US),
    ]
    clock_marks = [
        (run_id, "e", 8, cpus, 1, start, None, None, end)
        for run_id, (cpus, start, end) in enumerate(intervals)
    ]
    load_df = compute_hourly_load(create_df(spark, CLOCK_MARKS.schema, clock_marks))
    hourly_rows = collect_sorted_tuples(
        load_df.select("window_start", "runs", "busy_us", "peak_runs", "peak_workers")
    )
    assert [row[1:] for row in hourly_rows] == [(5, 550, 2, 5), (1, HOUR_US, 1, 3)]
