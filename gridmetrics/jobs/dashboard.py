"""Incrementally load raw metrics documents into the performance dashboard's daily table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.functions.times import utc_day, whole_micros
from gridmetrics.operators.telemetry.metrics import is_dashboard_eligible, parse_metrics
from gridmetrics.operators.telemetry.performance import compute_time_stats
from gridmetrics.sources.ledger import AppendOnlyTable
from gridmetrics.sources.scratch import materialize, release
from gridmetrics.sources.tables import METRIC_LINES, RUN_METRICS
from gridmetrics.sources.versioned import VersionedTable

_DAILY_KEY = ["day", "engine", "tam"]
_LINE_KEY = ("origin", "line_id")
_RUNS_SCHEMA = (
    f"origin string, line_id bigint, {RUN_METRICS.schema}, comp_us bigint, day date"
)
_QUARANTINE_SCHEMA = f"origin string, {METRIC_LINES.schema}, reason string"


@dataclass(frozen=True)
class Dashboard:
    """The dashboard's tables: published daily aggregates, parsed run records and quarantined lines."""

    daily: VersionedTable
    runs: AppendOnlyTable
    quarantine: AppendOnlyTable

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Dashboard":
        """Return handles to ``daily``, ``runs`` and ``quarantine`` under ``path``. The tables need not exist yet."""
        return cls(
            daily=VersionedTable(spark, f"{path}/daily"),
            runs=AppendOnlyTable(
                spark,
                f"{path}/runs",
                _RUNS_SCHEMA,
                key=("day", *_LINE_KEY),
                partition_by="day",
            ),
            quarantine=AppendOnlyTable(
                spark, f"{path}/quarantine", _QUARANTINE_SCHEMA, key=_LINE_KEY
            ),
        )

    def published(self) -> DataFrame:
        """Read ``daily``, or return an empty DataFrame before the first load."""
        return (
            self.daily.read()
            if self.daily.exists()
            else _aggregate_daily_stats(self.runs.read().limit(0))
        )

    def load(self, batch_df: DataFrame) -> None:
        """Ingest a batch of raw lines keyed by ``origin`` and ``line_id``.

        Each line is stored once, partitioned by the day its run finished. Aggregates for the affected days
        are then recomputed from all their runs. This corrects earlier days for late-arriving data
        and keeps the load idempotent across overlapping batches and reruns.
        """
        derived_columns = {
            "day": utc_day(F.col("ts")),
            "comp_us": F.when(
                is_dashboard_eligible(), whole_micros(F.col("time_comp"))
            ),
            "reason": F.when(~F.col("valid"), "invalid").when(
                ~is_dashboard_eligible(), "implausible_time"
            ),
            "line": F.when(~is_dashboard_eligible(), F.col("line")),
        }
        parsed_df = materialize(parse_metrics(batch_df).withColumns(derived_columns))
        eligible_df = parsed_df.filter(F.col("reason").isNull())
        self.quarantine.append_new(parsed_df.filter(F.col("reason").isNotNull()))
        self.runs.append_new(eligible_df)

        summary_df = _aggregate_daily_stats(self.runs.read_touched_by(eligible_df))
        if is_update := self.daily.exists():
            summary_df = materialize(summary_df.exceptAll(self.daily.read()))
        if not (is_update and summary_df.isEmpty()):
            self.daily.upsert(
                summary_df.repartition("day"), _DAILY_KEY, partition_by=["day"]
            )
        release(parsed_df, summary_df)


def update_dashboard(spark: SparkSession, source: str, output: str) -> Dashboard:
    """Load the metric lines at ``source`` into ``daily``, ``runs`` and ``quarantine`` under ``output``.

    Line IDs are unique across batches, so all lines share one ``origin``.
    """
    dashboard = Dashboard.at(spark, output)
    dashboard.load(
        METRIC_LINES.read(spark, source).withColumn("origin", F.lit(METRIC_LINES.name))
    )
    return dashboard


def _aggregate_daily_stats(runs_df: DataFrame) -> DataFrame:
    return runs_df.groupBy(*_DAILY_KEY).agg(*compute_time_stats())
