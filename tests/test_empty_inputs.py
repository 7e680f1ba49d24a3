"""Tests that queries which compute input statistics, iterate or merge sketches handle empty tables."""

import pytest

from gridmetrics.plans import (
    estimates,
    gateway,
    metrics,
    neighborhoods,
    passes,
    performance,
    shapes,
    streams,
)
from gridmetrics.sources import tables
from tests.support.files import write_table


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for table in vars(tables).values():
        if isinstance(table, tables.InputTable):
            write_table(table, directory, [])
    return str(directory)


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_hot_cells,
        gateway.gateway_reply_job,
        gateway.timeout_risk,
        metrics.metrics_dashboard_job,
        metrics.runs_to_dashboard_job,
        neighborhoods.grid_density_clusters,
        passes.dense_board_job,
        passes.engine_benchmark_sweep,
        passes.grid_check_job,
        passes.sparse_grid_job,
        performance.slow_runs,
        shapes.connected_regions,
        shapes.coverage_distance,
        shapes.dense_core,
        shapes.shape_census,
        streams.stream_metric_windows,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
