"""Run the library's jobs, streams and queries from the command line."""

import argparse
import inspect
import logging
import tempfile
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridmetrics.jobs import (
    benchmark,
    cell_table,
    dashboard,
    dense_boards,
    dispatch,
    exports,
    grid_check,
    sparse_grids,
)
from gridmetrics.jobs.metrics_log import report_runs
from gridmetrics.plans.catalog import all_plans
from gridmetrics.session import build_session
from gridmetrics.sources.scratch import allow_local_scratch
from gridmetrics.streaming import grids, metrics, requests, windows
from gridmetrics.streaming.dashboard import carry_runs_to_dashboard, maintain_dashboard
from gridmetrics.streaming.runner import TriggerConfig


def run_query(
    spark: SparkSession,
    name: str,
    tables: str,
    output: str | None = None,
    format: str = "parquet",
) -> None:
    """Run a built-in query on a directory of tables, and preview the result or write it to a new directory."""
    plans = all_plans()
    if name not in plans:
        raise ValueError(
            f"There is no query named {name!r}; the list command shows all names"
        )
    result_df = plans[name].run(spark, tables)
    if output is None:
        result_df.show()
    else:
        result_df.write.save(output, format, header=True)


# Each command's CLI options are derived from its function signature.
COMMANDS: dict[str, Callable] = {
    "query": run_query,
    "dense-boards": dense_boards.run_dense_boards,
    "sparse-grids": sparse_grids.run_sparse_grids,
    "grid-check": grid_check.check_grids,
    "sweep": benchmark.sweep_engines,
    "dispatch": dispatch.dispatch_requests,
    "answer": dispatch.answer_requests,
    "report-runs": report_runs,
    "dashboard": dashboard.update_dashboard,
    "runs-to-dashboard": carry_runs_to_dashboard,
    "build-cells": cell_table.build_cell_table,
    "merge-edits": cell_table.merge_edits,
    "export-boards": exports.export_boards,
    "export-rasters": exports.export_rasters,
    "export-pyramid": exports.export_pyramid,
    "export-coverage": exports.export_coverage,
    "ingest-metrics": metrics.ingest_metrics,
    "stream-dashboard": maintain_dashboard,
    "stream-windows": windows.publish_hourly_windows,
    "stream-summary": metrics.maintain_run_summary,
    "stream-requests": requests.audit_requests,
    "stream-replies": requests.track_replies,
    "stream-heat-map": grids.maintain_heat_map,
    "stream-hot-spots": grids.alert_hot_spots,
    "stream-edits": grids.maintain_edited_grids,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, plan in all_plans().items():
            print(f"{name:28}{plan.summary}")
        return
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("every"), options.pop("files_per_batch")
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gridmetrics").setLevel(logging.INFO)
    allow_local_scratch(tempfile.gettempdir())
    result = COMMANDS[command](build_session(f"gridmetrics {command}"), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridmetrics", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is TriggerConfig:
        parser.add_argument(
            "--every",
            help='keep running, e.g. every "30 seconds" (default: catch up and stop)',
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="take at most this many files at a time"
        )
        return
    required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=int if parameter.annotation in (int, int | None, Sequence[int]) else str,
        nargs="+" if parameter.annotation == Sequence[int] else None,
        required=required,
        default=None if required else parameter.default,
        help=(
            None if required or parameter.default is None else "(default: %(default)s)"
        ),
    )
