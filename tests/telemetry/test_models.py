from itertools import product

import pytest

from gridmetrics.functions.times import DAY_US
from gridmetrics.operators.telemetry import models
from gridmetrics.sources.tables import CLOCK_MARKS, RUN_METRICS
from tests.support.frames import create_df, collect_sorted_tuples


def metrics(spark, runs):
    """Create a run metrics DataFrame from ``(engine, tam, cpus, seconds)`` tuples."""
    rows = [
        (engine, tam, cpus, 1, 0.0, seconds, 0.0, seconds, 0)
        for engine, tam, cpus, seconds in runs
    ]
    return create_df(spark, RUN_METRICS.schema, rows)


def marks(spark, runs):
    """Create a clock marks DataFrame from ``(day, engine, tam, cpus, comp_us)`` tuples."""
    rows = [
        (run_id, engine, tam, cpus, 1, day * DAY_US, 0, comp_us)
        for run_id, (day, engine, tam, cpus, comp_us) in enumerate(runs)
    ]
    return create_df(spark, CLOCK_MARKS.schema, rows)


def compute_timeout_risks(spark, examples):
    """Return predicted timeout risks for the holdout set, given ``(day, pow, outcome)`` tuples."""
    requests = [
        (request_id, "engine1", pow_, "ok", day * DAY_US)
        for request_id, (day, pow_, _) in enumerate(examples)
    ]
    replies = [
        (request_id, outcome) for request_id, (*_, outcome) in enumerate(examples)
    ]
    predictions_df = models.predict_timeout_risk(
        create_df(
            spark,
            "request_id long, engine string, pow int, status string, received_at timestamp",
            requests,
        ),
        create_df(spark, "request_id long, outcome string", replies),
        holdout_days=7,
    )
    return [row[-1] for row in collect_sorted_tuples(predictions_df)]


def test_power_law_recovers_exponents_and_returns_null_for_degenerate_data(spark):
    configs = list(product((8, 16, 64), (1, 2, 8)))
    runs = [("exact", tam, cpus, tam**3 / cpus**0.5) for tam, cpus in configs]
    runs += [("flat", tam, cpus, 1.0) for tam, cpus in configs]
    runs += [("in step", 8 * cpus, cpus, 1.0 + cpus) for cpus in (1, 2, 8)]
    runs += [("one size", 8, cpus, 1.0 / cpus) for cpus in (1, 2, 8)]
    exact, constant, collinear, single_size = (
        fit[2:]
        for fit in collect_sorted_tuples(models.fit_power_law(metrics(spark, runs)))
    )
    assert exact == pytest.approx((0, 3, -0.5, 1), abs=1e-9)
    assert constant == (0, 0, 0, None)
    assert collinear == single_size == (None,) * 4


def test_amdahls_law_fit_recovers_serial_fraction(spark):
    runs = [("a", 8, cpus, 1 + 3 / cpus) for cpus in (1, 2, 4)] + [
        ("a", 16, 2, 1.0)
    ] * 2
    (fit,) = collect_sorted_tuples(models.fit_amdahls_law(metrics(spark, runs)))
    assert fit == pytest.approx(("a", 8, 3, 1, 3, 0.25))


@pytest.mark.parametrize("held_out_us", [1, 10**9])
def test_forecast_uses_hierarchical_fallback_without_holdout_leakage(
    spark, held_out_us
):
    training_runs = [(0, "a", 8, 1, 10), (3, "a", 8, 1, 1000), (0, "a", 16, 1, 800)]
    holdout_runs = [("a", 8, 1), ("a", 8, 4), ("a", 32, 1), ("b", 16, 1), ("b", 64, 1)]
    forecast_df = models.forecast_runtime(
        marks(spark, training_runs + [(10, *run, held_out_us) for run in holdout_runs]),
        holdout_days=7,
    )
    assert [row[-1] for row in collect_sorted_tuples(forecast_df)] == pytest.approx(
        [100, 100, 6400, 800, 200]
    )


def test_forecast_is_positive_without_training_data(spark):
    assert collect_sorted_tuples(
        models.forecast_runtime(marks(spark, [(0, "a", 8, 1, 50)]), holdout_days=7)
    ) == [(0, 50, 1.0)]


@pytest.mark.parametrize("held_out_outcome", ["ok", "timeout"])
def test_timeout_risk_falls_back_to_global_rate_without_holdout_leakage(
    spark, held_out_outcome
):
    training_examples = [
        (0, 10, "timeout"),
        (3, 10, "ok"),
        (0, 3, "failed"),
        (0, 3, "ok"),
        (0, 3, "error"),
    ]
    assert compute_timeout_risks(
        spark, training_examples + [(10, pow_, held_out_outcome) for pow_ in (10, 3, 5)]
    ) == pytest.approx([0.5, 0, 0.25])
