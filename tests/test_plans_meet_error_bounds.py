"""Estimates, clusters and forecasts stay within their error bounds, or beat simple baselines."""

import math
from collections import Counter

import numpy as np
import pandas as pd

from gridmetrics.functions.times import DAY_US
from gridmetrics.plans import estimates, gateway, neighborhoods, performance
from gridmetrics.plans.sql_parts import (
    CELLS_CTE,
    REPLIES_CTE,
    REQUESTS_CTE,
    VALID_RUNS_CTE,
    to_utc_sql,
)
from tests.support.brute_force import neighbor_positions, load_grids
from tests.support.files import run_sql


def join_with_exact_values(result_df, exact_values, join_keys):
    """Join a result to the exact values and assert that their keys match one-to-one."""
    joined = (
        result_df.toArrow()
        .to_pandas()
        .merge(exact_values, on=join_keys, how="outer", indicator=True, validate="1:1")
    )
    assert len(joined) > 0 and (joined["_merge"] == "both").all()
    return joined


def test_approx_population(spark, data_dir):
    sql = f"WITH {CELLS_CTE} SELECT grid_id, sum(readings)::BIGINT AS readings, count(*) AS n FROM cells GROUP BY ALL"
    exact_values = run_sql(sql, data_dir).to_pandas()
    grids = join_with_exact_values(
        estimates.approx_population(spark, data_dir),
        exact_values,
        ["grid_id", "readings"],
    )
    assert ((grids.est_cells - grids.n).abs() <= 0.05 * grids.n).all()


def test_approx_rolling_coverage(spark, data_dir):
    sql = f"""
    WITH seen AS (
        SELECT DISTINCT layer, {to_utc_sql("ts")}::DATE AS day, (grid_id, r, c) AS cell
        FROM cell_readings WHERE COLUMNS(* EXCLUDE v) IS NOT NULL
    )
    SELECT layer, days.day, count(*) FILTER (seen.day = days.day) AS in_day, count(DISTINCT cell) AS in_week
    FROM (SELECT DISTINCT layer, day FROM seen) AS days JOIN seen USING (layer)
    WHERE seen.day BETWEEN days.day - 6 AND days.day
    GROUP BY ALL"""
    exact_values = run_sql(sql, data_dir).to_pandas()
    days = join_with_exact_values(
        estimates.approx_rolling_coverage(spark, data_dir),
        exact_values,
        ["layer", "day"],
    )
    assert ((days.day_cells - days.in_day).abs() <= 0.05 * days.in_day).all()
    assert ((days.week_cells - days.in_week).abs() <= 0.05 * days.in_week).all()


def test_approx_hot_cells(spark, data_dir):
    exact_counts = (
        run_sql(f"WITH {CELLS_CTE} SELECT * FROM cells", data_dir)
        .to_pandas()
        .set_index(["grid_id", "r", "c"])
        .readings
    )
    estimated_counts = {
        row[:3]: row.est_readings
        for row in estimates.approx_hot_cells(spark, data_dir).collect()
    }
    total = exact_counts.sum()
    assert (
        set()
        < set(exact_counts[exact_counts > total / 1000].index)
        <= set(estimated_counts)
    )
    for cell, estimate in estimated_counts.items():
        assert exact_counts[cell] >= total / 2000 >= abs(estimate - exact_counts[cell])


def test_approx_time_percentiles(spark, data_dir):
    sql = f"""
    WITH {VALID_RUNS_CTE}
    SELECT engine, tam, count(*) AS runs, list(time_comp ORDER BY time_comp) AS times FROM usable GROUP BY ALL"""
    exact_values = run_sql(sql, data_dir).to_pandas()
    groups = join_with_exact_values(
        estimates.approx_time_percentiles(spark, data_dir),
        exact_values,
        ["engine", "tam", "runs"],
    )
    for group in groups.itertuples():
        for quantile, estimate in [
            (0.5, group.p50_s),
            (0.95, group.p95_s),
            (0.99, group.p99_s),
        ]:
            rank_bounds = [
                math.floor((quantile - 0.002) * group.runs),
                math.ceil((quantile + 0.002) * group.runs) + 1,
            ]
            low, high = group.times[np.clip(rank_bounds, 1, group.runs) - 1]
            assert low <= estimate <= high


def test_grid_density_clusters(spark, data_dir):
    neighbor_histograms = {
        grid_id: Counter(len(neighbor_positions(cell) & cells.keys()) for cell in cells)
        for grid_id, cells in load_grids(data_dir).items()
    }
    exact_values = pd.DataFrame(
        {
            "grid_id": grid_id,
            "n_cells": histogram.total(),
            **{n: histogram[n] / histogram.total() for n in range(9)},
        }
        for grid_id, histogram in neighbor_histograms.items()
    )
    grids = join_with_exact_values(
        neighborhoods.grid_density_clusters(spark, data_dir),
        exact_values,
        ["grid_id", "n_cells"],
    )
    profiles = grids[list(range(9))]

    def compute_inertia(labels):
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    np.testing.assert_allclose(grids.mean_neighbors, profiles @ np.arange(9))
    assert grids.cluster.between(0, 3).all()
    assert (grids.groupby(list(range(9))).cluster.nunique() == 1).all()
    assert (
        compute_inertia(grids.cluster)
        <= compute_inertia(np.minimum(3, grids.mean_neighbors // 2)) + 1e-12
    )


def test_timeout_risk(spark, data_dir):
    sql = f"""
    WITH {REQUESTS_CTE}, {REPLIES_CTE}
    SELECT request_id, pow, outcome = 'timeout' AS timed_out,
           received_at > max(received_at) OVER () - INTERVAL 7 DAYS AS held_out
    FROM requests JOIN replies USING (request_id) WHERE status = 'ok' AND outcome IN ('ok', 'failed', 'timeout')"""
    examples = run_sql(sql, data_dir).to_pandas()
    train = examples[~examples.held_out]
    holdout = join_with_exact_values(
        gateway.timeout_risk(spark, data_dir),
        examples[examples.held_out],
        ["request_id", "pow", "timed_out"],
    )
    baseline = (
        holdout["pow"]
        .map(train.groupby("pow").timed_out.mean())
        .fillna(train.timed_out.mean())
    )
    assert holdout.risk.between(0, 1).all()
    assert ((holdout.risk - holdout.timed_out) ** 2).mean() <= 1.05 * (
        (baseline - holdout.timed_out) ** 2
    ).mean()


def test_runtime_forecast(spark, data_dir):
    sql = f"""
    SELECT DISTINCT run_id, engine, tam, cpus, threads_per_cpu, comp_end_us - comp_start_us AS comp_us,
           start_us > max(start_us) OVER () - {7 * DAY_US} AS held_out
    FROM clock_marks
    WHERE engine IS NOT NULL AND start_us IS NOT NULL
      AND tam > 0 AND cpus > 0 AND threads_per_cpu > 0 AND comp_us > 0"""
    runs = run_sql(sql, data_dir).to_pandas()
    runs["known"] = np.log(runs.comp_us).where(~runs.held_out)
    mean_by_size = runs.groupby(["engine", "tam"]).known.transform("mean")
    mean_by_config = runs.groupby(
        ["engine", "tam", "cpus", "threads_per_cpu"]
    ).known.transform("mean")
    runs["baseline"] = mean_by_config.fillna(mean_by_size)
    holdout = join_with_exact_values(
        performance.runtime_forecast(spark, data_dir),
        runs[runs.held_out],
        ["run_id", "comp_us"],
    )
    assert ((holdout.predicted_us > 0) & np.isfinite(holdout.predicted_us)).all()
    with_baseline = holdout.dropna(subset="baseline")
    log_actual = np.log(with_baseline.comp_us)
    assert (np.log(with_baseline.predicted_us) - log_actual).abs().mean() <= 1.05 * (
        with_baseline.baseline - log_actual
    ).abs().mean()
