"""Tests for the side outputs and rerun behavior of the batch jobs."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from gridmetrics.jobs import sparse_grids
from gridmetrics.jobs.dashboard import update_dashboard
from gridmetrics.jobs.dense_boards import run_dense_boards
from gridmetrics.jobs.dispatch import answer_requests, dispatch_requests
from gridmetrics.jobs.exports import export_boards, export_pyramid
from gridmetrics.jobs.grid_check import check_grids
from gridmetrics.jobs.metrics_log import read_metrics, report_runs, write_metrics
from gridmetrics.operators.grid.boards import restore_grids
from gridmetrics.operators.telemetry.metrics import JSON_FIELDS, RECORD_COLUMNS
from gridmetrics.operators.telemetry.replies import parse_replies
from gridmetrics.plans.gateway import REQUEST_DISPATCH_JOB_SQL
from gridmetrics.plans.metrics import METRICS_DASHBOARD_JOB_SQL
from gridmetrics.sources import tables
from gridmetrics.sources.versioned import VersionedTable
from tests.support.brute_force import (
    GLIDER,
    translate_cells,
    simulate_generations,
    make_random_cells,
)
from tests.support.failures import Crash, crash_after
from tests.support.files import (
    write_stream_file,
    split_into_batches,
    read_rows,
    run_sql,
    write_table,
)
from tests.support.frames import (
    assert_same_rows,
    collect_cell_sets,
    create_df,
    collect_sorted_tuples,
)


def make_padded_buffer(cells, tam):
    return [int((r, c) in cells) for r in range(tam + 2) for c in range(tam + 2)]


def read_log_records(log_dir: Path):
    return [
        json.loads(line)
        for path in log_dir.glob("part-*")
        for line in path.read_text().splitlines()
    ]


def write_cells(table, directory, cells):
    return write_table(table, directory, [("g", r, c) for r, c in cells])


def test_dense_job_completes_standard_run_for_all_board_sizes(spark, tmp_path):
    sizes = {pow_: 2**pow_ for pow_ in range(3, 11)}
    valid_boards = [
        (pow_, pow_, 4 * (tam - 3), make_padded_buffer(GLIDER, tam))
        for pow_, tam in sizes.items()
    ]
    source = write_table(
        tables.BOARDS, tmp_path, [*valid_boards, (20, 11, 4, None), (21, 3, 4, [0, 1])]
    )
    run = run_dense_boards(
        spark, source, str(tmp_path / "out"), str(tmp_path / "metrics")
    )

    assert (run.passed, run.failed, run.rejected) == (8, 0, 2)
    assert collect_sorted_tuples(run.final_boards().select("pow", "cells")) == [
        (pow_, make_padded_buffer(translate_cells(GLIDER, tam - 3, tam - 3), tam))
        for pow_, tam in sizes.items()
    ]
    assert collect_sorted_tuples(run.quarantine()) == [
        (20, 11, 4, None, "bad_request"),
        (21, 3, 4, [0, 1], "bad_board"),
    ]
    (record,) = read_log_records(tmp_path / "metrics")
    assert list(record) == JSON_FIELDS
    assert (record["tam"], record["@timestamp"] % 1000) == (1024, 0)
    assert min(record["time_init"], record["time_comp"], record["time_final"]) > 0


def test_sparse_job_resumes_from_checkpoint(spark, tmp_path):
    source = write_cells(tables.CELL_READINGS, tmp_path, GLIDER)
    locations = [str(tmp_path / name) for name in ("out", "progress", "metrics")]

    def run_job(passes):
        return sparse_grids.run_sparse_grids(
            spark, source, *locations, passes=passes, save_every=4
        )

    with crash_after(VersionedTable, "replace", calls=2), pytest.raises(Crash):
        run_job(passes=12)
    checkpointed_us = VersionedTable(spark, locations[1]).notes()["computed_us"]
    resumed_run = run_job(passes=12)
    assert (
        resumed_run.resumed_at,
        resumed_run.n_cells,
        collect_cell_sets(resumed_run.table.read()),
    ) == (8, 5, {"g": translate_cells(GLIDER, 3, 3)})
    (record,) = read_log_records(tmp_path / "metrics")
    assert (record["time_init"], record["time_final"], record["@timestamp"][-1]) == (
        0,
        0,
        "Z",
    )
    assert record["tam"] == 3 and record["time_comp"] > checkpointed_us / 1e6 > 0

    shorter_run = run_job(passes=4)
    assert (shorter_run.resumed_at, collect_cell_sets(shorter_run.table.read())) == (
        0,
        {"g": translate_cells(GLIDER, 1, 1)},
    )
    write_cells(tables.CELL_READINGS, tmp_path, translate_cells(GLIDER, -100, 0))
    new_input_run = run_job(passes=8)
    assert (
        new_input_run.resumed_at,
        collect_cell_sets(new_input_run.table.read()),
    ) == (0, {"g": translate_cells(GLIDER, -98, 2)})


@pytest.mark.parametrize(("locations", "passes"), [("abcd", -1), ("abbd", 1)])
def test_sparse_job_rejects_invalid_arguments(spark, locations, passes):
    with pytest.raises(ValueError):
        sparse_grids.run_sparse_grids(spark, *locations, passes=passes)


def test_each_engine_accepts_its_own_output_as_input(spark, tmp_path):
    boards_path = write_table(
        tables.BOARDS,
        tmp_path,
        [(1, 3, 4, make_padded_buffer(GLIDER, 8)), (2, 3, 4, [])],
    )
    cells_path = write_cells(tables.CELL_READINGS, tmp_path, GLIDER)
    metrics_path = str(tmp_path / "metrics")
    for run_dir in (tmp_path / "first", tmp_path / "second"):
        dense_run = run_dense_boards(
            spark, boards_path, str(run_dir / "boards"), metrics_path
        )
        sparse_run = sparse_grids.run_sparse_grids(
            spark,
            cells_path,
            str(run_dir / "cells"),
            str(run_dir / "saved"),
            metrics_path,
            4,
        )
        boards_path = dense_run.table.path
        cells_path = sparse_run.table.path
    assert (
        collect_sorted_tuples(dense_run.final_boards().select("cells")),
        dense_run.rejected,
    ) == ([(make_padded_buffer(translate_cells(GLIDER, 2, 2), 8),)], 1)
    assert collect_cell_sets(sparse_run.table.read()) == {
        "g": translate_cells(GLIDER, 2, 2)
    }


def test_dense_job_respects_bounds_of_exported_grids_of_any_size(spark, tmp_path):
    extents = {"wide": (12, 4096), "padded": (2, 3)}
    grids = {
        "wide": make_random_cells(7, range(1, 13), range(1, 4097), 0.3),
        "padded": {(2, 1), (2, 2), (2, 3)},
    }
    readings_path = write_table(
        tables.CELL_READINGS,
        tmp_path,
        [(grid_id, *cell) for grid_id in grids for cell in grids[grid_id]],
    )
    grids_path = write_table(
        tables.GRIDS,
        tmp_path,
        [(grid_id, *extent) for grid_id, extent in extents.items()],
    )
    boards_table = export_boards(
        spark, readings_path, grids_path, str(tmp_path / "boards"), passes=2
    )
    run = run_dense_boards(
        spark, boards_table.path, str(tmp_path / "out"), str(tmp_path / "metrics")
    )

    assert run.rejected == 0
    assert (
        collect_cell_sets(restore_grids(boards_table.read(), boards_table.read()))
        == grids
    )
    expected_cells = simulate_generations(
        grids["wide"], {2, 3}, {3}, 2, extents["wide"]
    )
    assert collect_cell_sets(
        restore_grids(run.final_boards(), boards_table.read())
    ) == {"wide": expected_cells}


def test_missing_or_uncommitted_source_raises(spark, tmp_path):
    (tmp_path / "unfinished/data/rows-0").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        tables.CELL_READINGS.read(spark, str(tmp_path / "unfinished"))
    for read in (tables.CELL_READINGS.read, read_metrics):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            read(spark, str(tmp_path / "mistyped"))


def test_glob_pattern_reads_only_matching_files(spark, tmp_path):
    for name in ("a.txt", "b.txt", "c.log"):
        (tmp_path / name).write_text(name)
    assert collect_sorted_tuples(
        read_metrics(spark, str(tmp_path / "*.txt")).select("line")
    ) == [("a.txt",), ("b.txt",)]


def test_grid_check_overwrites_both_outputs(spark, tmp_path):
    readings_path = write_cells(tables.CELL_READINGS, tmp_path, GLIDER)
    snapshots_path = write_cells(
        tables.CELL_SNAPSHOTS, tmp_path, translate_cells(GLIDER, 1, 1)
    )
    for passes, expected in [(12, ("g", "failed", 5, 5, 5)), (4, ("g", "ok", 5, 0, 0))]:
        grids_path = write_table(
            tables.GRIDS, tmp_path / str(passes), [("g", 9, 9, 1, [2, 3], [3], passes)]
        )
        result = check_grids(
            spark, grids_path, readings_path, snapshots_path, str(tmp_path / "out")
        )
        assert collect_cell_sets(result.cells.read()) == {
            "g": translate_cells(GLIDER, passes // 4, passes // 4)
        }
        assert collect_sorted_tuples(result.verdicts.read()) == [expected]


def test_incremental_dispatch_routes_each_request_exactly_once(
    spark, awkward_dir, tmp_path
):
    log_dir = tmp_path / "log"
    output_dir = tmp_path / "out"
    first_batch, second_batch = split_into_batches(
        pq.read_table(tables.REQUEST_LOG.path_in(awkward_dir)), 2
    )
    for batch in (first_batch, second_batch, second_batch):
        write_stream_file(batch, log_dir)
        dispatched_df = dispatch_requests(
            spark,
            str(log_dir),
            tables.ENGINE_LIMITS.path_in(awkward_dir),
            str(output_dir),
        ).read()

    expected = run_sql(REQUEST_DISPATCH_JOB_SQL, awkward_dir)
    assert_same_rows(dispatched_df.select(*expected.column_names), expected)
    assert sorted(path.name for path in output_dir.glob("route=*")) == [
        "route=engine1",
        "route=engine2",
        "route=rejected",
    ]
    payloads = {
        row["request_id"]: row["payload"]
        for row in read_rows(tables.REQUEST_LOG, awkward_dir)
    }
    assert (
        set(
            collect_sorted_tuples(
                dispatched_df.filter("route = 'rejected'").select(
                    "request_id", "payload"
                )
            )
        )
        < payloads.items()
    )


def test_incremental_dispatch_reads_only_affected_date_partitions(
    spark, awkward_dir, tmp_path
):
    def dispatch(day):
        request = (day, "line", "engine1,5", None, datetime(2026, 2, day, tzinfo=UTC))
        log_path = write_table(tables.REQUEST_LOG, tmp_path / str(day), [request])
        return dispatch_requests(
            spark,
            log_path,
            tables.ENGINE_LIMITS.path_in(awkward_dir),
            str(tmp_path / "out"),
        )

    dispatch(1)
    (part_file,) = (tmp_path / "out/route=engine1/received_on=2026-02-01").glob(
        "part-*"
    )
    part_file.write_text("Damaged for the test, so that reading it would fail.")
    dispatch(2)
    assert collect_sorted_tuples(
        dispatch(2).read().filter("received_on = '2026-02-02'").select("request_id")
    ) == [(2,)]


def test_replies_are_deduplicated_and_parseable(spark, awkward_dir, tmp_path):
    payloads = [
        "engine1,5",
        "engine1,+011",
        "engine1,-3",
        "engine2, 7",
        "engine2,-1",
        "engine3,5",
        "engine2,x",
    ]
    received_at = datetime(2026, 2, 2, tzinfo=UTC)
    requests = [
        (request_id, "line", payload, None, received_at)
        for request_id, payload in enumerate(payloads)
    ]
    for batch in (requests[:4], requests * 2):
        log_path = write_table(tables.REQUEST_LOG, tmp_path / str(len(batch)), batch)
        answer_requests(
            spark,
            log_path,
            tables.ENGINE_LIMITS.path_in(awkward_dir),
            str(tmp_path / "out"),
        )

    replies_df = tables.REPLY_LOG.read(spark, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        replies_df.select("request_id", "status", "message")
    ) == [
        (1, "success", "Rejected: pow 11 is out of range."),
        (2, "success", ""),
        (3, "success", "Accepted: job with pow 7 started."),
        (4, "success", "Accepted: job with pow -1 started."),
        (5, "error", "Unknown engine."),
        (6, "error", "Internal error: request not understood."),
    ]
    outcomes = [
        outcome
        for _, outcome in collect_sorted_tuples(
            parse_replies(replies_df).select("request_id", "outcome")
        )
    ]
    assert outcomes == [
        "rejected",
        "unreadable",
        "accepted",
        "accepted",
        "rejected",
        "error",
    ]


def test_metrics_log_appends_and_round_trips_both_timestamp_formats(spark, tmp_path):
    timestamp = datetime(2025, 7, 18, 12, 24, 16, tzinfo=UTC)
    records = [
        (
            'a "quoted"\nname',
            8,
            1,
            1,
            0.0,
            -0.000001,
            0.0,
            1772928000.000001,
            timestamp,
        ),
        (
            "apache_spark",
            8,
            16,
            1,
            0.0,
            2.0,
            0.0,
            2.0,
            timestamp.replace(microsecond=250_001),
        ),
        ("c_mpi_omp", 8, 2, 4, 0.001, 0.125, 0.002, 0.128, timestamp),
    ]
    for _ in range(2):
        write_metrics(
            create_df(spark, tables.RUN_METRICS.schema, records), str(tmp_path)
        )
    assert collect_sorted_tuples(
        read_metrics(spark, str(tmp_path)).select(*RECORD_COLUMNS)
    ) == sorted(records * 2)
    logged_timestamps = {record["@timestamp"] for record in read_log_records(tmp_path)}
    assert logged_timestamps == {
        1752841456000,
        "2025-07-18T12:24:16Z",
        "2025-07-18T12:24:16.250001Z",
    }


def test_job_fails_when_metrics_log_is_unwritable(spark, awkward_dir, tmp_path):
    (tmp_path / "a file").touch()
    with pytest.raises(Py4JJavaError):
        report_runs(
            spark,
            tables.CLOCK_MARKS.path_in(awkward_dir),
            str(tmp_path / "a file" / "metrics"),
        )


def test_incremental_dashboard_load_matches_full_load(spark, awkward_dir, tmp_path):
    lines = pq.read_table(tables.METRIC_LINES.path_in(awkward_dir)).sort_by(
        "received_at"
    )
    for batch_id, batch in enumerate(split_into_batches(lines, 2)):
        write_stream_file(batch, tmp_path / str(batch_id))

    def load_batch(batch_id):
        return update_dashboard(
            spark, str(tmp_path / str(batch_id)), str(tmp_path / "out")
        )

    load_batch(0)
    with crash_after(VersionedTable, "exists", calls=1), pytest.raises(Crash):
        load_batch(1)
    load_batch(1)
    versions = sorted((tmp_path / "out/daily/versions").iterdir())
    dashboard = load_batch(0)

    assert sorted((tmp_path / "out/daily/versions").iterdir()) == versions
    assert_same_rows(
        dashboard.daily.read(), run_sql(METRICS_DASHBOARD_JOB_SQL, awkward_dir)
    )
    loaded_ids_df = (
        dashboard.runs.read()
        .select("line_id")
        .union(dashboard.quarantine.read().select("line_id"))
    )
    assert_same_rows(loaded_ids_df, lines.select(["line_id"]))


def test_pyramid_export_is_partitioned_by_zoom_level(spark, tmp_path):
    readings_path = write_table(
        tables.CELL_READINGS, tmp_path, [("g", 0, 1, 5), ("g", -3, 4, 7)]
    )
    export_pyramid(spark, readings_path, str(tmp_path / "out"), levels=3)
    (partition_dir,) = (tmp_path / "out").glob("data/*/level=2")
    assert collect_sorted_tuples(spark.read.parquet(str(partition_dir))) == [
        ("g", -1, 0, 2, 12, 7)
    ]
