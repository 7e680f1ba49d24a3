"""Streaming results match batch results regardless of micro-batch boundaries or mid-batch failures."""

from datetime import UTC, datetime
from functools import partial
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from gridmetrics.jobs.cell_table import read_cell_table
from gridmetrics.jobs.dashboard import Dashboard
from gridmetrics.jobs.metrics_log import report_runs, write_metrics
from gridmetrics.operators.telemetry.performance import metrics_by_window
from gridmetrics.plans import streams as plans
from gridmetrics.plans.metrics import RUNS_TO_DASHBOARD_JOB_SQL, WRITE_METRICS_SQL
from gridmetrics.session import session_settings
from gridmetrics.sources import tables
from gridmetrics.sources.ledger import AppendOnlyTable
from gridmetrics.sources.versioned import VersionedTable
from gridmetrics.streaming import dashboard, grids, metrics, requests, windows
from gridmetrics.streaming.runner import TriggerConfig, start
from tests.support.brute_force import neighbor_positions, make_random_cells
from tests.support.failures import crash_after
from tests.support.files import (
    to_arrow_table,
    write_stream_file,
    split_into_batches,
    run_sql,
    write_table,
)
from tests.support.frames import assert_same_rows, create_df, collect_sorted_tuples


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


def run_stream_with_restarts(start_job, inputs, sink=(VersionedTable, "upsert")):
    """Stream ``{source_dir: rows}`` in three runs, crashing the second between its sink write and batch commit."""
    for batch_index in range(3):
        for source_dir, rows in inputs.items():
            write_stream_file(split_into_batches(rows, 3)[batch_index], source_dir)
        if batch_index == 1:
            with crash_after(*sink, calls=1), pytest.raises(
                StreamingQueryException, match="Crash"
            ):
                start_job().awaitTermination()
        else:
            start_job().awaitTermination()


def read_arrow_table(table_def, data_dir):
    return pq.read_table(table_def.path_in(data_dir))


def at(hour, minute):
    return datetime(2026, 2, 2, hour, minute, tzinfo=UTC)


def test_heat_map(spark, awkward_dir, inbox, table, progress):
    job = partial(
        grids.maintain_heat_map,
        spark,
        str(inbox),
        tables.GRIDS.path_in(awkward_dir),
        table,
        progress,
    )
    run_stream_with_restarts(
        job, {inbox: read_arrow_table(tables.CELL_READINGS, awkward_dir)}
    )
    assert_same_rows(
        VersionedTable(spark, table).read(),
        run_sql(plans.STREAM_HEAT_MAP_SQL, awkward_dir),
    )


def test_out_of_bounds_readings_add_no_state(spark, tmp_path, inbox, table, progress):
    catalog_path = write_table(tables.GRIDS, tmp_path, [("g", 2, 2)])
    write_stream_file(
        to_arrow_table(tables.CELL_READINGS, [("g", r, 1, 1) for r in range(-50, 50)]),
        inbox,
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query = grids.maintain_heat_map(
            spark, str(inbox), catalog_path, table, progress
        )
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 2


@pytest.mark.parametrize(
    "sink", [(AppendOnlyTable, "append_new"), (VersionedTable, "upsert")]
)
def test_dashboard_loads_runs_exactly_once(
    spark, awkward_dir, tmp_path, inbox, table, progress, sink
):
    job = partial(
        dashboard.carry_runs_to_dashboard,
        spark,
        str(inbox),
        str(tmp_path / "log"),
        table,
        progress,
    )
    first_batch, second_batch = split_into_batches(
        read_arrow_table(tables.CLOCK_MARKS, awkward_dir), 2
    )
    write_stream_file(first_batch, inbox)
    with crash_after(*sink, calls=1), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        job()
    write_stream_file(second_batch, inbox)
    write_stream_file(first_batch, inbox)
    loaded_dashboard = job()
    assert_same_rows(
        loaded_dashboard.published(), run_sql(RUNS_TO_DASHBOARD_JOB_SQL, awkward_dir)
    )
    line_ids = collect_sorted_tuples(
        loaded_dashboard.runs.read()
        .select("line_id")
        .union(loaded_dashboard.quarantine.read().select("line_id"))
    )
    assert (
        len(line_ids)
        == len(set(line_ids))
        == len(run_sql(WRITE_METRICS_SQL, awkward_dir))
    )
    with pytest.raises(ValueError, match="belongs to a stream"):
        report_runs(spark, str(inbox), str(tmp_path / "log"))


def test_dashboard_ingests_log_appends_from_batch_jobs(spark, inbox, table, progress):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        dashboard.maintain_dashboard(spark, str(inbox), table, progress)
    for durations in ([1.0, 1.0], [1.0, 5.0, -1.0]):
        records = [
            ("e", 8, 1, 1, 0.0, seconds, 0.0, seconds, at(12, 0))
            for seconds in durations
        ]
        write_metrics(
            create_df(spark, tables.RUN_METRICS.schema, records).coalesce(1), str(inbox)
        )
        dashboard.maintain_dashboard(
            spark, str(inbox), table, progress
        ).awaitTermination()
    loaded_dashboard = Dashboard.at(spark, table)
    assert collect_sorted_tuples(loaded_dashboard.published()) == [
        (at(0, 0).date(), "e", 8, 4, 10**6, 2e6, 5 * 10**6)
    ]
    assert collect_sorted_tuples(
        loaded_dashboard.quarantine.read().select("reason")
    ) == [("implausible_time",)]


def test_hot_spots(spark, awkward_dir, inbox, table, progress):
    job = partial(grids.alert_hot_spots, spark, str(inbox), table, progress)
    run_stream_with_restarts(
        job,
        {inbox: read_arrow_table(tables.CELL_READINGS, awkward_dir)},
        sink=(AppendOnlyTable, "append_new"),
    )
    assert_same_rows(
        grids.hot_spot_alerts_table(spark, table).read(),
        run_sql(plans.STREAM_HOT_SPOTS_SQL, awkward_dir),
    )


def test_cell_edits(spark, awkward_dir, inbox, table, progress):
    job = partial(grids.maintain_edited_grids, spark, str(inbox), table, progress)
    run_stream_with_restarts(
        job, {inbox: read_arrow_table(tables.CELL_EDITS, awkward_dir)}
    )
    assert_same_rows(
        read_cell_table(spark, table), run_sql(plans.STREAM_CELL_EDITS_SQL, awkward_dir)
    )


def test_edit_state_is_keyed_by_tile_not_position(spark, inbox, table, progress):
    cells = product(range(2, 12), repeat=2)
    edits = [
        (index, "g", *cell, "set", 1, at(12, 0)) for index, cell in enumerate(cells)
    ]
    write_stream_file(to_arrow_table(tables.CELL_EDITS, edits), inbox)
    query = grids.maintain_edited_grids(spark, str(inbox), table, progress)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 9


def test_neighbor_counts_across_tiles_handle_invalid_duplicate_and_late_edits(
    spark, inbox, table, progress
):
    int_min, int_max = -(2**31), 2**31 - 1
    cells = make_random_cells(1, range(-6, 8), range(-6, 8), 0.8) | {
        (int_min, int_max),
        (int_min + 1, int_max - 1),
        (int_max, int_min),
    }
    cleared_cells = make_random_cells(2, range(-6, 8), range(-6, 8), 0.3)
    set_edits = [
        (index, "g", *cell, "set", None, at(12, 0)) for index, cell in enumerate(cells)
    ]
    tied_clear_edits = [
        (1000 + index, "g", *cell, "clear", None, at(12, 0))
        for index, cell in enumerate(cleared_cells)
    ]
    late_set_edits = [
        (2000 + index, "g", *cell, "set", 7, at(11, 0))
        for index, cell in enumerate(cells | cleared_cells)
    ]
    invalid_edits = [
        (3000, None, 1, 1, "set", 9, at(13, 0)),
        (3001, "g", None, 1, "set", 9, at(13, 0)),
        (3002, "g", 1, None, "set", 9, at(13, 0)),
        (3003, "g", 1, 1, None, 9, at(13, 0)),
        (3004, "g", 1, 1, "SET", 9, at(13, 0)),
        (3005, "g", 8, 1, "set", 9, None),
    ]
    for edits, expected_cells in [
        ([], set()),
        (set_edits + set_edits + invalid_edits, cells),
        (tied_clear_edits, cells - cleared_cells),
    ]:
        write_stream_file(to_arrow_table(tables.CELL_EDITS, edits), inbox)
        grids.maintain_edited_grids(
            spark, str(inbox), table, progress
        ).awaitTermination()
        expected = sorted(
            ("g", *cell, 0, len(neighbor_positions(cell) & expected_cells))
            for cell in expected_cells
        )
        assert collect_sorted_tuples(read_cell_table(spark, table)) == expected
    write_stream_file(
        to_arrow_table(tables.CELL_EDITS, late_set_edits + set_edits), inbox
    )
    grids.maintain_edited_grids(spark, str(inbox), table, progress).awaitTermination()
    assert collect_sorted_tuples(read_cell_table(spark, table)) == expected


def test_run_summary(spark, awkward_dir, inbox, table, progress):
    job = partial(metrics.maintain_run_summary, spark, str(inbox), table, progress)
    run_stream_with_restarts(
        job, {inbox: read_arrow_table(tables.RUN_METRICS, awkward_dir)}
    )
    assert_same_rows(
        VersionedTable(spark, table).read(),
        run_sql(plans.STREAM_RUN_SUMMARY_SQL, awkward_dir),
    )


def test_request_audit(spark, awkward_dir, inbox, table, progress):
    limits_path = tables.ENGINE_LIMITS.path_in(awkward_dir)
    job = partial(
        requests.audit_requests, spark, str(inbox), limits_path, table, progress
    )
    run_stream_with_restarts(
        job, {inbox: read_arrow_table(tables.REQUEST_LOG, awkward_dir)}
    )
    assert_same_rows(
        VersionedTable(spark, table).read(),
        run_sql(plans.STREAM_REQUEST_AUDIT_SQL, awkward_dir),
    )


def test_reply_timeouts(spark, awkward_dir, tmp_path, table, progress):
    inputs = {
        tmp_path / table_def.name: read_arrow_table(table_def, awkward_dir)
        for table_def in (tables.REQUEST_LOG, tables.REPLY_LOG)
    }
    run_stream_with_restarts(
        partial(requests.track_replies, spark, *map(str, inputs), table, progress),
        inputs,
    )
    assert_same_rows(
        VersionedTable(spark, table).read(),
        run_sql(plans.STREAM_REPLY_TIMEOUTS_SQL, awkward_dir),
    )


@pytest.mark.parametrize(
    "sink", [(AppendOnlyTable, "append_new"), (VersionedTable, "replace")]
)
def test_hourly_windows(spark, awkward_dir, tmp_path, inbox, table, progress, sink):
    job = partial(
        windows.publish_hourly_windows,
        spark,
        str(inbox),
        table,
        str(tmp_path / "late"),
        progress,
    )
    run_stream_with_restarts(
        job,
        {
            inbox: read_arrow_table(tables.METRIC_LINES, awkward_dir).sort_by(
                "received_at"
            )
        },
        sink,
    )
    assert_same_rows(
        windows.closed_windows_table(spark, table).read(),
        run_sql(plans.STREAM_METRIC_WINDOWS_SQL, awkward_dir),
    )


def test_late_records_do_not_update_closed_window(
    spark, tmp_path, inbox, table, progress
):
    json_line = (
        '{"engine":"e","tam":8,"cpus":1,"threads_per_cpu":1,"time_init":0,"time_comp":1,"time_final":0,'
        '"time_total":1,"@timestamp":"2026-02-02T12:30:00Z"}'
    )
    write_stream_file(
        to_arrow_table(
            tables.METRIC_LINES, [(1, json_line, at(13, 9)), (2, json_line, at(13, 10))]
        ),
        inbox,
    )
    write_stream_file(
        to_arrow_table(tables.METRIC_LINES, [(3, json_line, at(13, 5))]), inbox
    )
    late_path = str(tmp_path / "late")
    single_file_trigger = TriggerConfig(files_per_batch=1)
    windows.publish_hourly_windows(
        spark, str(inbox), table, late_path, progress, pace=single_file_trigger
    ).awaitTermination()
    assert collect_sorted_tuples(windows.closed_windows_table(spark, table).read()) == [
        (at(12, 0), "e", 1, 10**6, 10**6)
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(late_path).select("line_id", "line")
    ) == [(2, json_line), (3, json_line)]


def test_ingest_writes_each_line_exactly_once(
    spark, awkward_dir, tmp_path, inbox, table, progress
):
    lines = read_arrow_table(tables.METRIC_LINES, awkward_dir)
    for batch_id, batch in enumerate(split_into_batches(lines, 3)):
        write_stream_file(batch, inbox)
        metrics.ingest_metrics(spark, str(inbox), table, progress).awaitTermination()
        # Delete the commit marker so the next run treats the batch as interrupted and replays it.
        for marker in (tmp_path / "progress/checkpoint/commits").glob(f"*{batch_id}*"):
            marker.unlink()

    records = run_sql(plans.INGEST_METRICS_SQL, awkward_dir)
    assert_same_rows(metrics.read_records(spark, table), records)
    assert_same_rows(
        metrics.read_quarantine(spark, table),
        lines.join(records, "line_id", join_type="left anti"),
    )


def test_running_stream_picks_up_new_files(spark, inbox, table, progress):
    inbox.mkdir()
    query = grids.maintain_edited_grids(
        spark, str(inbox), table, progress, TriggerConfig(every="100 milliseconds")
    )
    try:
        for edit, expected in [
            ((1, "g", 0, 0, "set", 5, at(12, 0)), [("g", 0, 0, 5, 0)]),
            (
                (2, "g", 0, 1, "set", 6, at(12, 0)),
                [("g", 0, 0, 5, 1), ("g", 0, 1, 6, 1)],
            ),
            ((3, "g", 0, 0, "clear", None, at(12, 5)), [("g", 0, 1, 6, 0)]),
            ((4, "g", 0, 0, "set", 7, at(12, 1)), [("g", 0, 1, 6, 0)]),
        ]:
            write_stream_file(to_arrow_table(tables.CELL_EDITS, [edit]), inbox)
            query.processAllAvailable()
            assert collect_sorted_tuples(read_cell_table(spark, table)) == expected
    finally:
        query.stop()


def test_watermarked_windows_drop_late_records(spark, inbox, table, progress):
    for timestamps in [
        [at(12, 5), at(12, 50)],
        [at(13, 30)],
        [at(13, 40)],
        [at(12, 20)],
    ]:
        write_stream_file(
            to_arrow_table(
                tables.RUN_METRICS,
                [("e", 8, 1, 1, 0.0, 1.0, 0.0, 1.0, ts) for ts in timestamps],
            ),
            inbox,
        )
    hourly_df = metrics_by_window(
        tables.RUN_METRICS.stream(spark, str(inbox), files_per_batch=1),
        "1 hour",
        "10 minutes",
    )
    start(
        spark,
        hourly_df.writeStream.format("parquet").option("path", table),
        progress,
        TriggerConfig(),
    ).awaitTermination()
    assert collect_sorted_tuples(spark.read.parquet(table)) == [
        (at(12, 0), "e", 2, 2 * 10**6, 10**6)
    ]
