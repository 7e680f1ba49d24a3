"""Tests for the performance reports, using small inputs with hand-computed expected results."""

from datetime import UTC, date, datetime

import pytest

from gridmetrics.operators.telemetry import performance
from gridmetrics.operators.telemetry.verdicts import compute_failure_rates
from gridmetrics.plans.performance import RUN_SUMMARY_SQL
from gridmetrics.sources.tables import CLOCK_MARKS, ENGINE_LIMITS, RUN_METRICS
from tests.support.files import run_sql, write_table
from tests.support.frames import assert_same_rows, create_df, collect_sorted_tuples

MICROS_PER_SECOND = 10**6


def run(comp_s, engine="a", tam=8, cpus=1, threads=1, total=None, day=2):
    return (
        engine,
        tam,
        cpus,
        threads,
        0.0,
        comp_s,
        0.0,
        total or comp_s,
        datetime(2026, 2, day, tzinfo=UTC),
    )


def make_run_row(run_id, comp_us, cpus=1, ok=True, init_us=0, final_us=0):
    return (
        run_id,
        "a",
        8,
        cpus,
        1,
        0,
        init_us,
        init_us + comp_us,
        init_us + comp_us + final_us,
        ok,
    )


@pytest.fixture
def metrics(spark):
    return lambda *runs: create_df(spark, RUN_METRICS.schema, runs)


@pytest.fixture
def marks(spark):
    return lambda *runs: create_df(spark, CLOCK_MARKS.schema, runs)


def test_summary_counts_duplicates_and_excludes_invalid_runs(metrics):
    runs_df = metrics(
        run(1.0, total=2.0),
        run(1.0, total=2.0),
        run(4.0),
        run(-1.0),
        run(float("nan")),
        run(9.0, cpus=0),
    )
    assert collect_sorted_tuples(performance.run_summary(runs_df)) == [
        (
            "a",
            8,
            1,
            1,
            3,
            MICROS_PER_SECOND,
            2.0 * MICROS_PER_SECOND,
            4 * MICROS_PER_SECOND,
            0.75,
        )
    ]


def test_summary_half_microsecond_rounding_matches_sql(spark, tmp_path):
    path = write_table(
        RUN_METRICS,
        tmp_path,
        [run(float(f"0.{micros:06}5"), tam=micros) for micros in range(1, 300)],
    )
    summary_df = performance.run_summary(RUN_METRICS.read(spark, path))
    assert collect_sorted_tuples(summary_df.select("tam", "max_us")) == [
        (micros, micros + 1) for micros in range(1, 300)
    ]
    assert_same_rows(summary_df, run_sql(RUN_SUMMARY_SQL, str(tmp_path)))


def test_engine_comparison_ratio_requires_runs_from_both_engines(metrics):
    runs_df = metrics(
        run(1.0), run(3.0), run(5.0, "b"), run(7.0, "b", tam=16), run(9.0, "c", tam=32)
    )
    assert collect_sorted_tuples(performance.compare_engines(runs_df, "a", "b")) == [
        (8, 2e6, 5e6, 2.5),
        (16, None, 7e6, None),
    ]


def test_strong_scaling_uses_lowest_worker_count_as_baseline(metrics):
    runs_df = metrics(run(12.0, cpus=2), run(3.0, cpus=2, threads=4), run(5.0, cpus=8))
    assert collect_sorted_tuples(performance.scaling_report(runs_df)) == [
        ("a", 8, 2, 12e6, 1.0, 1.0),
        ("a", 8, 8, 4e6, 3.0, 0.75),
    ]


def test_weak_scaling_compares_time_per_pass_at_equal_cells_per_worker(metrics):
    report_df = performance.build_weak_scaling_report(
        metrics(run(20.0), run(104.0, tam=16, cpus=4), run(52.0, tam=16))
    )
    assert collect_sorted_tuples(
        report_df.select(
            "cells_per_worker", "workers", "step_us", "base_workers", "efficiency"
        )
    ) == [
        (64, 1, 1e6, 1, 1.0),
        (64, 4, 2e6, 1, 0.5),
        (256, 1, 1e6, 1, 1.0),
    ]


def test_size_sweep_includes_sizes_without_runs(spark, metrics):
    limits_df = create_df(spark, ENGINE_LIMITS.schema, [("first", "a", 3, 5)])
    assert collect_sorted_tuples(
        performance.build_size_sweep_report(
            metrics(run(2.0), run(6.0, tam=16), run(10.0, tam=16)), limits_df
        )
    ) == [
        ("first", 3, 8, 20, 1, 2e6, 640.0, None),
        ("first", 4, 16, 52, 2, 8e6, 1664.0, 4.0),
        ("first", 5, 32, 116, 0, None, None, None),
    ]


def test_best_configuration_is_smallest_within_limit_or_falls_back_to_fastest(metrics):
    small_board_runs = [
        run(50.0),
        run(70.0),
        *[run(55.0, cpus=2)] * 19,
        run(99.0, cpus=2),
        run(1.0, cpus=8),
    ]
    best_df = performance.select_best_configuration(
        metrics(*small_board_runs, run(90.0, tam=16), run(80.0, tam=16, cpus=4)),
        limit_s=60,
    )
    assert collect_sorted_tuples(
        best_df.select("tam", "cpus", "p95_s", "meets_limit")
    ) == [(8, 2, 55.0, True), (16, 4, 80.0, False)]


def test_regression_baseline_uses_runs_in_lookback_window(metrics):
    runs_df = metrics(
        run(1.0, day=1),
        run(1.0, day=1),
        run(4.0, day=2),
        run(3.0, day=3),
        run(9.0, day=20),
    )
    report_df = performance.detect_regressions(runs_df, lookback_days=7, threshold=1.5)
    assert collect_sorted_tuples(
        report_df.select("day", "prior_us", "ratio", "regressed")
    ) == [
        (date(2026, 2, 1), None, None, False),
        (date(2026, 2, 2), 1e6, 4.0, True),
        (date(2026, 2, 3), 2e6, 1.5, False),
        (date(2026, 2, 20), None, None, False),
    ]


def test_slow_runs_exceed_median_absolute_deviation_threshold(marks):
    runs = [
        make_run_row(run_id, comp_us)
        for run_id, comp_us in enumerate([8, 9, 10, 10, 12, 20, 21])
    ]
    assert collect_sorted_tuples(
        performance.detect_slow_runs(marks(*runs, runs[-1]), deviations=5)
    ) == [(6, "a", 8, 1, 1, 21, 10, 2)]


def test_computes_per_run_and_mean_phase_durations(marks):
    half_second_us = MICROS_PER_SECOND // 2
    runs_df = marks(
        make_run_row(
            1, 3 * MICROS_PER_SECOND, init_us=half_second_us, final_us=MICROS_PER_SECOND
        ),
        make_run_row(2, 3 * MICROS_PER_SECOND, init_us=half_second_us),
    )
    assert collect_sorted_tuples(performance.phase_durations(runs_df))[0][5:] == (
        0.5,
        3.0,
        1.0,
        4.5,
        datetime.fromtimestamp(4.5, UTC),
    )
    assert collect_sorted_tuples(
        performance.compute_phase_breakdown(runs_df.union(marks(make_run_row(3, -5))))
    ) == [("a", 8, 2, 0.5, 3.0, 0.5, 0.25)]


def test_flags_only_significantly_elevated_failure_rates(marks):
    all_failed = [make_run_row(run_id, 1, cpus=1, ok=False) for run_id in range(9)]
    single_failure = [
        make_run_row(9, 1, cpus=2, ok=False),
        make_run_row(10, 1, cpus=2, ok=None),
    ]
    all_passed = [make_run_row(run_id, 1, cpus=3) for run_id in range(20, 50)]
    assert collect_sorted_tuples(
        compute_failure_rates(marks(*all_failed, *single_failure, *all_passed), z=3)
    ) == [
        ("a", 8, 1, 1, 9, 9, 1.0, 0.5, True),
        ("a", 8, 2, 1, 1, 1, 1.0, 0.1, False),
        ("a", 8, 3, 1, 30, 0, 0.0, 0.0, False),
    ]
