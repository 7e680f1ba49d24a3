"""The unbounded grid engine: a resumable job that repeatedly applies the standard rule to occupied cells."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridmetrics.functions.numbers import all_not_null
from gridmetrics.jobs.metrics_log import RunTimer
from gridmetrics.operators.grid.blocks import pack_blocks, unpack_blocks
from gridmetrics.operators.grid.keys import CELL_KEY, GRID_KEY
from gridmetrics.operators.grid.passes import PASSES_PER_BATCH, continue_run, start_run
from gridmetrics.operators.grid.rules import STANDARD_RULE
from gridmetrics.operators.relational import join_dimension
from gridmetrics.operators.telemetry.engines import SPARSE_ENGINE
from gridmetrics.session import session_settings
from gridmetrics.sources.files import fingerprint_files
from gridmetrics.sources.tables import CELL_READINGS, GRIDS
from gridmetrics.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Metrics records store `tam` as a 32-bit integer.
_MAX_TAM = 2**31 - 1


@dataclass(frozen=True)
class GridRunResult:
    """The output table, its cell count, and the number of passes restored from a checkpoint."""

    table: VersionedTable
    n_cells: int
    resumed_at: int


def run_sparse_grids(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    metrics: str,
    passes: int,
    save_every: int = PASSES_PER_BATCH,
    parallelism: int | None = None,
    tam: int | None = None,
    grids: str | None = None,
) -> GridRunResult:
    """Apply the rule to the cells at ``source``, overwrite ``output`` and append a record to ``metrics``.

    An optional catalogue at ``grids`` can set the dimensions and a lower pass count for individual grids.

    The packed state is checkpointed to ``progress`` every ``save_every`` passes. A later call resumes from
    the checkpoint if the input files and pass count are unchanged; its metrics record includes the compute
    time up to that checkpoint. The run stops early once all grids have converged.
    The record's ``tam`` defaults to the longest side of any grid's initial bounding box.
    """
    if passes < 0 or save_every < 1:
        raise ValueError(
            f"passes must be at least 0 and save_every at least 1, got {passes} and {save_every}"
        )
    if len({source, output, progress, metrics}) < 4:
        raise ValueError(
            "source, output, progress and metrics must be four different locations"
        )
    timer = RunTimer()
    cells = CELL_READINGS.read(spark, source)
    run_key = [
        passes,
        *(fingerprint_files(spark, path) for path in (source, grids) if path),
    ]

    checkpoint = VersionedTable(spark, progress)
    metadata = checkpoint.notes()
    if metadata.get("order") == run_key:
        state = checkpoint.read()
        log.info("Resuming after pass %d", metadata["done"])
    else:
        metadata = {"done": 0, "computed_us": 0}
        state = _build_initial_state(
            cells.coalesce(parallelism) if parallelism else cells, passes, grids
        )

    output_stats = Observation()
    with timer.computing(metadata["computed_us"]), session_settings(
        spark, _fixed_partition_settings(parallelism)
    ):
        done, has_changes = metadata["done"], True
        while has_changes and passes - done > save_every:
            done += save_every
            batch_stats = Observation()
            next_state = continue_run(state, save_every).observe(
                batch_stats, F.count_if("moving").alias("moving")
            )
            checkpoint.replace(
                next_state,
                notes=lambda: {
                    "order": run_key,
                    "done": done,
                    "computed_us": timer.computed_us(),
                },
            )
            state, has_changes = checkpoint.read(), batch_stats.get["moving"]
            log.info("Saved pass %d of %d", done, passes)
        final_cells = unpack_blocks(
            continue_run(state, passes - done) if has_changes else state
        )
        table = VersionedTable(spark, output).replace(
            final_cells.observe(output_stats, F.count("*").alias("n_cells"))
        )

    n_cells = output_stats.get["n_cells"]
    log.info("%d cells are occupied after %d passes", n_cells, passes)
    cpus = parallelism or spark.sparkContext.defaultParallelism
    timer.report(
        spark, metrics, SPARSE_ENGINE, tam=tam or _get_max_side(cells), cpus=cpus
    )
    return GridRunResult(table, n_cells, metadata["done"])


def _build_initial_state(cells: DataFrame, passes: int, grids: str | None) -> DataFrame:
    state = start_run(pack_blocks(cells), STANDARD_RULE, passes)
    if grids is None:
        return state
    pass_limit = F.when(F.col("passes") >= 0, F.col("passes")).alias("own_passes")
    catalog = GRIDS.read(cells.sparkSession, grids).select(
        *GRID_KEY, "height", "width", pass_limit
    )
    joined = join_dimension(
        state.drop("height", "width"), catalog, GRID_KEY, source=cells
    )
    return joined.withColumn("passes", F.least("passes", "own_passes")).drop(
        "own_passes"
    )


def _get_max_side(cells: DataFrame) -> int:
    side = F.greatest(*(F.max(axis) - F.min(axis) + 1 for axis in "rc")).alias("side")
    sides = cells.filter(all_not_null(*CELL_KEY)).groupBy(*GRID_KEY).agg(side)
    return min(sides.agg(F.max("side")).first()[0] or 0, _MAX_TAM)


def _fixed_partition_settings(parallelism: int | None) -> dict[str, str]:
    if parallelism is None:
        return {}
    return {
        "spark.sql.shuffle.partitions": str(parallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
