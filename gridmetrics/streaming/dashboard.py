"""Stream completed runs through the engines' JSON Lines log into the daily dashboard table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridmetrics.jobs.dashboard import Dashboard
from gridmetrics.jobs.metrics_log import read_log_stream, add_line_ids
from gridmetrics.operators.telemetry.metrics import metrics_to_json, marks_to_metrics
from gridmetrics.sources.tables import CLOCK_MARKS
from gridmetrics.streaming.runner import AVAILABLE_NOW, TriggerConfig, start


def log_runs(
    spark: SparkSession,
    marks: str,
    log: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append exactly one JSON line to ``log`` for each run in ``marks`` that has complete timings.

    This stream must be the log's only writer: readers see only the files that it has committed.
    """
    metrics_df = marks_to_metrics(
        CLOCK_MARKS.stream(spark, marks, pace.files_per_batch)
    )
    writer = (
        metrics_df.select(metrics_to_json())
        .writeStream.format("text")
        .option("path", log)
    )
    return start(spark, writer, progress, pace)


def maintain_dashboard(
    spark: SparkSession,
    log: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Load each new text file in the metrics ``log`` into the dashboard tables under ``target``.

    The log may be written by :func:`log_runs`, the engines' jobs or any other producer that adds complete files.
    It must already exist. A line's ID depends only on its file and text, so replaying a batch is idempotent.
    """
    dashboard = Dashboard.at(spark, target)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        dashboard.load(add_line_ids(batch_df))

    return start(
        spark,
        read_log_stream(spark, log, pace.files_per_batch).writeStream.foreachBatch(
            load_batch
        ),
        progress,
        pace,
    )


def carry_runs_to_dashboard(
    spark: SparkSession,
    marks: str,
    log: str,
    target: str,
    progress: str,
    files_per_batch: int | None = None,
) -> Dashboard:
    """Log the runs available at ``marks``, then update the dashboard at ``target`` from the log.

    Each run is counted exactly once, regardless of interruptions and restarts.
    """
    trigger_config = TriggerConfig(files_per_batch=files_per_batch)
    log_runs(spark, marks, log, f"{progress}/log", trigger_config).awaitTermination()
    maintain_dashboard(
        spark, log, target, f"{progress}/dashboard", trigger_config
    ).awaitTermination()
    return Dashboard.at(spark, target)
