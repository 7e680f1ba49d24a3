"""Compare exact iterative queries, which have no reference SQL, with brute-force Python implementations."""

import numpy as np
import pytest

from gridmetrics.plans import passes, performance, shapes
from gridmetrics.plans.sql_parts import VALID_RUNS_CTE
from gridmetrics.sources.tables import BOARDS, CELL_SNAPSHOTS, GRIDS
from tests.support import brute_force
from tests.support.brute_force import load_grids
from tests.support.files import read_rows, run_sql
from tests.support.frames import collect_sorted_tuples


def get_extent(grid):
    return (
        None
        if None in (grid["height"], grid["width"])
        else (grid["height"], grid["width"])
    )


def test_dense_board_job(spark, data_dir):
    expected = [
        (
            board["board_id"],
            *brute_force.simulate_board(board["pow"], board["passes"], board["cells"]),
        )
        for board in read_rows(BOARDS, data_dir)
    ]
    assert collect_sorted_tuples(passes.dense_board_job(spark, data_dir)) == sorted(
        expected
    )


def test_grid_check_job(spark, data_dir):
    readings = load_grids(data_dir)
    snapshots = load_grids(data_dir, CELL_SNAPSHOTS)

    def compute_expected_result(grid):
        keep_counts = grid["keep_counts"]
        add_counts = grid["add_counts"]
        num_passes = grid["passes"]
        if (
            None in (keep_counts, add_counts, num_passes)
            or num_passes < 0
            or not keep_counts
            or set(keep_counts) - {*range(9)}
            or set(add_counts) - {*range(1, 9)}
        ):
            return "bad_rule", None, None, None
        final_cells = brute_force.simulate_generations(
            readings.get(grid["grid_id"], {}),
            keep_counts,
            add_counts,
            num_passes,
            get_extent(grid),
        )
        snapshot_cells = set(snapshots.get(grid["grid_id"], {}))
        return (
            "ok" if final_cells == snapshot_cells else "failed",
            len(final_cells),
            len(snapshot_cells - final_cells),
            len(final_cells - snapshot_cells),
        )

    expected = [
        (grid["grid_id"], *compute_expected_result(grid))
        for grid in read_rows(GRIDS, data_dir)
    ]
    assert {row[1] for row in expected} == {"ok", "failed", "bad_rule"}
    assert collect_sorted_tuples(passes.grid_check_job(spark, data_dir)) == sorted(
        expected
    )


def test_settling_report(spark, data_dir):
    expected = [
        (grid_id, *brute_force.classify_pattern(cells, 8))
        for grid_id, cells in load_grids(data_dir).items()
    ]
    assert collect_sorted_tuples(passes.settling_report(spark, data_dir)) == sorted(
        expected
    )


def test_dense_core(spark, data_dir):
    expected = [
        (grid_id, *cell, neighbor_count)
        for grid_id, cells in load_grids(data_dir).items()
        for cell, neighbor_count in brute_force.core(cells, 3).items()
    ]
    assert collect_sorted_tuples(shapes.dense_core(spark, data_dir)) == sorted(expected)


def test_connected_regions(spark, data_dir):
    expected = [
        (grid_id, *region)
        for grid_id, cells in load_grids(data_dir).items()
        for region in brute_force.compute_region_stats(cells)
    ]
    assert collect_sorted_tuples(shapes.connected_regions(spark, data_dir)) == sorted(
        expected
    )


def test_shape_census(spark, data_dir):
    assert collect_sorted_tuples(
        shapes.shape_census(spark, data_dir)
    ) == brute_force.count_shapes(load_grids(data_dir))


def test_coverage_distance(spark, data_dir):
    readings = load_grids(data_dir)
    expected = [
        (grid["grid_id"], distance, count)
        for grid in read_rows(GRIDS, data_dir)
        if get_extent(grid) and grid["grid_id"] in readings
        for distance, count in enumerate(
            brute_force.count_positions_by_distance(
                readings[grid["grid_id"]], get_extent(grid)
            )
        )
    ]
    assert collect_sorted_tuples(shapes.coverage_distance(spark, data_dir)) == sorted(
        expected
    )


def test_runtime_power_law(spark, data_dir):
    runs_pdf = run_sql(
        f"WITH {VALID_RUNS_CTE} SELECT * FROM usable WHERE time_comp > 0", data_dir
    ).to_pandas()
    fits = collect_sorted_tuples(performance.runtime_power_law(spark, data_dir))
    assert [fit[:2] for fit in fits] == sorted(runs_pdf.value_counts("engine").items())
    for engine, _, *fit in fits:
        log_size, log_workers, log_time = np.log(
            runs_pdf[runs_pdf.engine == engine][
                ["tam", "workers", "time_comp"]
            ].to_numpy(float)
        ).T
        if (
            np.ptp(log_size) == 0
            or np.ptp(log_workers) == 0
            or np.corrcoef(log_size, log_workers)[0, 1] ** 2 > 0.9999
        ):
            assert fit == [None] * 4
        else:
            design_matrix = np.column_stack(
                [np.ones_like(log_size), log_size, log_workers]
            )
            coefficients = np.linalg.lstsq(design_matrix, log_time)[0]
            assert fit == pytest.approx(
                [
                    *coefficients,
                    np.var(design_matrix @ coefficients) / np.var(log_time),
                ],
                abs=1e-8,
            )
