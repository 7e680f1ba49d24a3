"""Hourly aggregates of the metrics feed, each published once when its window closes.

Windows are assigned by event time but closed by ingestion time, because a single future-dated event
must not close any window. Spark's watermark uses one column for both purposes, so open windows
are stored in a small, separate state table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmetrics.functions.times import (
    HOUR_US,
    MINUTE_US,
    utc_day,
    utc_hour,
    whole_micros,
)
from gridmetrics.operators.telemetry.metrics import is_dashboard_eligible, parse_metrics
from gridmetrics.operators.telemetry.performance import compute_time_totals
from gridmetrics.sources.ledger import AppendOnlyTable
from gridmetrics.sources.tables import METRIC_LINES
from gridmetrics.sources.versioned import VersionedTable
from gridmetrics.streaming.runner import AVAILABLE_NOW, TriggerConfig, held, start

_WINDOW_KEY = ("window_start", "engine")
_WINDOW_SCHEMA = (
    "window_start timestamp, engine string, runs bigint, total_us bigint, max_us bigint"
)
_LATE_LINES_SCHEMA = f"{METRIC_LINES.schema}, received_on date"


def closed_windows_table(spark: SparkSession, table: str) -> AppendOnlyTable:
    """Return the table that :func:`publish_hourly_windows` appends to."""
    return AppendOnlyTable(spark, table, _WINDOW_SCHEMA, _WINDOW_KEY)


def publish_hourly_windows(
    spark: SparkSession,
    source: str,
    table: str,
    late: str,
    progress: str,
    grace_minutes: int = 10,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each engine's hourly window to ``table`` once ingestion time reaches ``grace_minutes`` past its end.

    Late-arriving lines are written to the ``late`` path, so a published window is never updated.
    Files are expected in order of ``received_at``.
    """
    publisher = _WindowPublisher(
        closed=closed_windows_table(spark, table),
        late=AppendOnlyTable(
            spark,
            late,
            _LATE_LINES_SCHEMA,
            key=("received_on", "line_id"),
            partition_by="received_on",
        ),
        still_open=VersionedTable(spark, f"{progress}/open_windows"),
        grace_us=grace_minutes * MINUTE_US,
    )
    lines_df = METRIC_LINES.stream(spark, source, pace.files_per_batch)
    return start(
        spark, lines_df.writeStream.foreachBatch(publisher.take), progress, pace
    )


@dataclass(frozen=True)
class _WindowPublisher:
    closed: AppendOnlyTable
    late: AppendOnlyTable
    still_open: VersionedTable
    grace_us: int

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Open windows are committed last, so a replay starts from the same state."""
        state = self.still_open.notes()
        if state.get("batch_id") == batch_id:
            return
        with held(self._sort_lines(batch_df, state.get("clock_us"))) as lines_df:
            clock_us = lines_df.agg(
                F.coalesce(F.max("clock_us"), F.lit(state.get("clock_us")))
            ).first()[0]
            self.late.append_new(
                lines_df.filter("is_late").withColumn(
                    "received_on", utc_day(F.col("received_at"))
                )
            )
            totals_df = (
                lines_df.filter(~F.col("is_late"))
                .groupBy(*_WINDOW_KEY)
                .agg(*compute_time_totals())
            )
            if state:
                totals_df = _merge_window_totals(
                    totals_df.unionByName(self.still_open.read())
                )
            is_closed = self._deadline() <= F.lit(clock_us)
            self.closed.append_new(totals_df.filter(is_closed))
            self.still_open.replace(
                totals_df.filter(~is_closed),
                notes={"batch_id": batch_id, "clock_us": clock_us},
            )

    def _sort_lines(self, batch_df: DataFrame, clock_us: int | None) -> DataFrame:
        """Add ``window_start`` and ``is_late``. Both are null for ineligible lines, which only advance ingestion time."""
        is_late = F.col("clock_us") >= self._deadline()
        return (
            parse_metrics(batch_df)
            .withColumn(
                "window_start", F.when(is_dashboard_eligible(), utc_hour(F.col("ts")))
            )
            .withColumn(
                "clock_us", F.greatest(F.unix_micros("received_at"), F.lit(clock_us))
            )
            .select(
                "line_id",
                "received_at",
                "clock_us",
                *_WINDOW_KEY,
                F.when(is_dashboard_eligible(), whole_micros(F.col("time_comp"))).alias(
                    "comp_us"
                ),
                is_late.alias("is_late"),
                F.when(is_late, F.col("line")).alias("line"),
            )
        )

    def _deadline(self) -> Column:
        return F.unix_micros("window_start") + HOUR_US + self.grace_us


def _merge_window_totals(partial_totals_df: DataFrame) -> DataFrame:
    return partial_totals_df.groupBy(*_WINDOW_KEY).agg(
        F.sum("runs").alias("runs"),
        F.sum("total_us").alias("total_us"),
        F.max("max_us").alias("max_us"),
    )
