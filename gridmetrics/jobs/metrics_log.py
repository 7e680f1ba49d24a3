"""The metrics log: a directory of JSON Lines files to which engines append one record per run."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.operators.telemetry.metrics import (
    TIMESTAMP_FIELD,
    metrics_to_json,
    parse_metrics,
    marks_to_metrics,
)
from gridmetrics.sources.files import HadoopPath, create_append_writer, read_file_stream
from gridmetrics.sources.tables import CLOCK_MARKS

_RAW_LOG_SCHEMA = (
    "engine string, tam int, cpus int, threads_per_cpu int, "
    f"time_init double, time_comp double, time_final double, time_total double, `{TIMESTAMP_FIELD}` string"
)


def write_metrics(records: DataFrame, path: str) -> None:
    """Append typed metrics records to the log, each in its engine's JSON format. Raises if the write fails."""
    if HadoopPath(records.sparkSession, f"{path}/_spark_metadata").exists():
        raise ValueError(
            f"The log at {path} belongs to a stream, and readers would not see other files in it"
        )
    create_append_writer(records.select(metrics_to_json())).text(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Parse the log at an existing file, directory or glob. Malformed lines have ``valid`` set to false."""
    return parse_metrics(spark.read.text(path).toDF("line"))


def read_log_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each log ``line`` with its file's path (``origin``) and modification time (``received_at``)."""
    lines = read_file_stream(
        spark, spark.readStream.format("text"), path, files_per_batch
    )
    with_metadata = lines.select(
        "value", "_metadata.file_path", "_metadata.file_modification_time"
    )
    return with_metadata.toDF("line", "origin", "received_at")


def add_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` that hashes the file path, the line's text and its occurrence number in that file.

    The input must contain whole files. The ids do not depend on how a file is partitioned, or on which other
    files are read with it.
    """
    numbered = (
        lines.groupBy(*lines.columns)
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    )
    return numbered.select(
        *lines.columns, F.xxhash64("origin", "line", "copy").alias("line_id")
    )


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the log, keeping the unparsed timestamp string as ``stamp``. Fails on malformed lines."""
    return (
        spark.read.schema(_RAW_LOG_SCHEMA)
        .json(path, mode="FAILFAST")
        .withColumnRenamed(TIMESTAMP_FIELD, "stamp")
    )


def report_runs(spark: SparkSession, marks: str, metrics: str) -> None:
    """Append one record to the log at ``metrics`` for each run with complete timings in the table ``marks``.

    Not idempotent: records have no id, so a second call appends duplicates. Use
    ``streaming.dashboard.log_runs`` to log each run once.
    """
    write_metrics(marks_to_metrics(CLOCK_MARKS.read(spark, marks)), metrics)


def _now_us() -> int:
    return time.time_ns() // 1000


@dataclass
class RunTimer:
    """Records the phase timestamps of the current job so that it can be reported like any other run."""

    marks: dict[str, int] = field(default_factory=lambda: {"start_us": _now_us()})

    @contextmanager
    def computing(self, prior_compute_us: int = 0) -> Iterator[None]:
        """Time a ``with`` block as the compute phase, adding ``prior_compute_us`` from earlier attempts."""
        self.marks["start_us"] -= prior_compute_us
        self.marks["comp_start_us"] = _now_us() - prior_compute_us
        yield
        self.marks["comp_end_us"] = _now_us()

    def computed_us(self) -> int:
        """Return the elapsed time of the compute phase in microseconds."""
        return _now_us() - self.marks["comp_start_us"]

    def report(
        self, spark: SparkSession, path: str, engine: str, tam: int, cpus: int
    ) -> None:
        """End the run and append its record to the log."""
        run_info = {
            "run_id": 0,
            "engine": engine,
            "tam": tam,
            "cpus": cpus,
            "threads_per_cpu": 1,
        }
        values = run_info | self.marks | {"end_us": _now_us()}
        marks = spark.range(1, numPartitions=1).select(
            *(F.lit(value).alias(name) for name, value in values.items())
        )
        write_metrics(marks_to_metrics(marks), path)
