"""Bounded engine job: validate and run stored boards, verify and write the results, and log run metrics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridmetrics.jobs.metrics_log import RunTimer
from gridmetrics.operators.grid.boards import run_boards, validate_boards
from gridmetrics.operators.grid.rules import STANDARD_RULE
from gridmetrics.operators.telemetry.engines import DENSE_ENGINE
from gridmetrics.session import session_settings
from gridmetrics.sources.tables import SIZED_BOARDS
from gridmetrics.sources.versioned import VersionedTable

# A row can hold a million elements, so read and process rows in small batches and avoid sorting on write.
WIDE_ROW_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


@dataclass(frozen=True)
class BoardRunResult:
    """A run's output table, partitioned by ``status``, and its passed, failed and rejected counts."""

    table: VersionedTable
    passed: int
    failed: int
    rejected: int

    def final_boards(self) -> DataFrame:
        """Return completed boards in the input layout, with their cell counts and verification results."""
        return self.table.read().filter(F.col("status") == "done")

    def quarantine(self) -> DataFrame:
        """Return rejected boards unchanged, with the rejection reason in ``status``."""
        rejected_df = self.table.read().filter(F.col("status") != "done")
        return rejected_df.select("board_id", "pow", "passes", "cells", "status")


def run_dense_boards(
    spark: SparkSession,
    source: str,
    output: str,
    metrics: str,
    parallelism: int | None = None,
) -> BoardRunResult:
    """Run every board at ``source``, overwrite the table at ``output`` and append a record to ``metrics``.

    Boards are validated, run and written in a single scan. The input partitioning is preserved unless
    it would leave cores idle or ``parallelism`` sets an explicit task count.
    """
    timer = RunTimer()
    num_tasks = parallelism or spark.sparkContext.defaultParallelism
    boards_df = SIZED_BOARDS.read(spark, source)
    if parallelism or boards_df.rdd.getNumPartitions() < num_tasks:
        boards_df = boards_df.repartition(num_tasks, "board_id")

    observation, ok = Observation(), F.col("ok")
    results_df = run_boards(validate_boards(boards_df), STANDARD_RULE).observe(
        observation,
        F.count_if(ok).alias("passed"),
        F.count_if(~ok).alias("failed"),
        F.count_if(ok.isNull()).alias("rejected"),
        F.max(F.when(ok.isNotNull(), F.col("pow"))).alias("largest_pow"),
    )
    with timer.computing(), session_settings(spark, WIDE_ROW_SETTINGS):
        table = VersionedTable(spark, output).replace(
            results_df, partition_by=["status"]
        )

    counts = dict(observation.get)
    largest_pow = counts.pop("largest_pow")
    timer.report(
        spark,
        metrics,
        DENSE_ENGINE,
        tam=2**largest_pow if largest_pow else 0,
        cpus=num_tasks,
    )
    return BoardRunResult(table, **counts)
