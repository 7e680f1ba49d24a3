import pytest

from gridmetrics.cli import COMMANDS, main
from gridmetrics.plans.catalog import all_plans
from gridmetrics.plans.streams import INGEST_METRICS_SQL
from gridmetrics.sources.tables import CELL_READINGS, METRIC_LINES
from gridmetrics.sources.versioned import VersionedTable
from gridmetrics.streaming.metrics import read_records
from tests.support.brute_force import GLIDER, translate_cells
from tests.support.files import run_sql, write_table
from tests.support.frames import assert_same_rows, collect_cell_sets


def run(command, **options):
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_list_prints_one_line_per_query(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_plans()
    )


def test_every_command_requires_path_arguments(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="2"):
            run(command)
        assert "arguments are required" in capsys.readouterr().err


def test_job_accepts_path_and_numeric_options(spark, tmp_path):
    source = write_table(CELL_READINGS, tmp_path, [("g", *cell) for cell in GLIDER])
    paths = {name: tmp_path / name for name in ("output", "progress", "metrics")}
    run("sparse-grids", source=source, passes=8, **paths)
    assert collect_cell_sets(
        VersionedTable(spark, str(tmp_path / "output")).read()
    ) == {"g": translate_cells(GLIDER, 2, 2)}


def test_stream_processes_all_available_input_before_returning(
    spark, awkward_dir, tmp_path
):
    source = METRIC_LINES.path_in(awkward_dir)
    target = str(tmp_path / "target")
    run(
        "ingest-metrics",
        source=source,
        target=target,
        progress=tmp_path / "progress",
        files_per_batch=1,
    )
    assert_same_rows(
        read_records(spark, target), run_sql(INGEST_METRICS_SQL, awkward_dir)
    )
