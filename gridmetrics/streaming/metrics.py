"""Streaming jobs that ingest and summarize the metrics feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmetrics.operators.telemetry.metrics import (
    CONFIGURATION_KEY,
    RECORD_COLUMNS,
    parse_metrics,
)
from gridmetrics.operators.telemetry.performance import summarize_runs
from gridmetrics.sources.tables import METRIC_LINES, RUN_METRICS
from gridmetrics.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_streaming_aggregate,
    start,
)

_INGESTED_SCHEMA = f"{METRIC_LINES.schema}, {RUN_METRICS.schema}, shelf string"


def ingest_metrics(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append valid lines as typed records to ``target/shelf=records``, and invalid lines to ``shelf=quarantine``.

    A single file sink writes both partitions, so each batch is parsed once and committed atomically.
    Read them with :func:`read_records` and :func:`read_quarantine`, which see committed files only.
    """
    is_valid = F.col("valid")
    parsed_df = parse_metrics(METRIC_LINES.stream(spark, source, pace.files_per_batch))
    routed_df = parsed_df.withColumns(
        {
            "line": F.when(~is_valid, F.col("line")),
            "shelf": F.when(is_valid, "records").otherwise("quarantine"),
        }
    )
    writer = (
        routed_df.drop("valid")
        .writeStream.format("parquet")
        .partitionBy("shelf")
        .option("path", target)
    )
    return start(spark, writer, progress, pace)


def read_records(spark: SparkSession, target: str) -> DataFrame:
    """Read the typed records written by :func:`ingest_metrics`."""
    return _read_partition(spark, target, "records").select("line_id", *RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Read the lines quarantined by :func:`ingest_metrics`, including their raw text."""
    return _read_partition(spark, target, "quarantine").select(
        "line_id", "line", "received_at"
    )


def _read_partition(
    spark: SparkSession, target: str, partition_value: str
) -> DataFrame:
    return (
        spark.read.schema(_INGESTED_SCHEMA)
        .parquet(target)
        .filter(F.col("shelf") == partition_value)
    )


def maintain_run_summary(
    spark: SparkSession,
    source: str,
    table: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain compute-time statistics and the latest run for each configuration."""
    metrics_df = RUN_METRICS.stream(spark, source, pace.files_per_batch)
    return upsert_streaming_aggregate(
        summarize_runs(metrics_df), CONFIGURATION_KEY, table, progress, pace
    )
