"""Grid analytics and run telemetry on Apache Spark.

Commonly used operators are exported here. See ``operators.grid`` and ``operators.telemetry`` for the rest,
and ``jobs`` and ``streaming`` for end-to-end jobs.
"""

from gridmetrics.functions.coordinates import cell_index
from gridmetrics.functions.sentences import format_result
from gridmetrics.functions.times import normalize_timestamp
from gridmetrics.jobs.metrics_log import read_metrics, write_metrics
from gridmetrics.operators.grid.bands import compute_band_stats
from gridmetrics.operators.grid.cells import (
    as_readings,
    bin_cells,
    clip_to_extents,
    count_occupied_cells,
)
from gridmetrics.operators.grid.extents import Extent
from gridmetrics.operators.grid.layers import (
    intersect_cells,
    subtract_cells,
    union_cells,
    verify_cells,
)
from gridmetrics.operators.grid.neighborhoods import (
    cells_with_count,
    classify_cells,
    expand_neighbors,
    gap_cells,
    neighbor_count,
    supported_cells,
)
from gridmetrics.operators.grid.passes import neighborhood_filter
from gridmetrics.operators.grid.rules import DESPECKLE_RULE, STANDARD_RULE, Rule
from gridmetrics.operators.telemetry.metrics import parse_metrics, phase_durations
from gridmetrics.operators.telemetry.performance import (
    compare_engines,
    metrics_by_window,
    run_summary,
    scaling_report,
)
from gridmetrics.operators.telemetry.requests import parse_requests, validate_requests
from gridmetrics.session import build_session
from gridmetrics.sources.versioned import VersionedTable
from gridmetrics.streaming.metrics import ingest_metrics

__version__ = "0.1.0"

__all__ = [
    "DESPECKLE_RULE",
    "STANDARD_RULE",
    "Extent",
    "Rule",
    "VersionedTable",
    "as_readings",
    "build_session",
    "cells_with_count",
    "classify_cells",
    "compare_engines",
    "expand_neighbors",
    "format_result",
    "gap_cells",
    "ingest_metrics",
    "intersect_cells",
    "metrics_by_window",
    "neighbor_count",
    "neighborhood_filter",
    "normalize_timestamp",
    "parse_metrics",
    "parse_requests",
    "phase_durations",
    "read_metrics",
    "run_summary",
    "scaling_report",
    "subtract_cells",
    "supported_cells",
    "union_cells",
    "validate_requests",
    "verify_cells",
    "write_metrics",
]
