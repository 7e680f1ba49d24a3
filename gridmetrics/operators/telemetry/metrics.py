"""Construction, parsing and validation of the nine-field metrics record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.numbers import all_of, all_not_null, finite_or_null
from gridmetrics.functions.strict_json import json_member_types, parse_json_record
from gridmetrics.functions.times import (
    SECOND_US,
    format_epoch_ms,
    format_iso_timestamp,
    micros_between,
    normalize_timestamp,
    whole_micros,
)
from gridmetrics.operators.relational import with_columns_evaluated_once
from gridmetrics.operators.telemetry.engines import DENSE_ENGINE, SPARSE_ENGINE

_SIZE_COLUMNS = ["tam", "cpus", "threads_per_cpu"]
CONFIGURATION_KEY = ["engine", *_SIZE_COLUMNS]
TIME_COLUMNS = ["time_init", "time_comp", "time_final", "time_total"]
RECORD_COLUMNS = [*CONFIGURATION_KEY, *TIME_COLUMNS, "ts"]

# JSON field name for the `ts` column.
TIMESTAMP_FIELD = "@timestamp"
JSON_FIELDS = [*CONFIGURATION_KEY, *TIME_COLUMNS, TIMESTAMP_FIELD]
_JSON_FIELD_TYPES = {
    "engine": "string",
    **dict.fromkeys(_SIZE_COLUMNS, "int"),
    **dict.fromkeys(TIME_COLUMNS, "double"),
    TIMESTAMP_FIELD: "literal",
}

# Durations above this limit (about eleven days) indicate a clock error.
MAX_RUN_S = 1_000_000

_PHASE_MARKS = {
    "time_init": ("start_us", "comp_start_us"),
    "time_comp": ("comp_start_us", "comp_end_us"),
    "time_final": ("comp_end_us", "end_us"),
    "time_total": ("start_us", "end_us"),
}


def worker_count() -> Column:
    """Return the total number of threads in a run's configuration."""
    return F.col("cpus").cast("long") * F.col("threads_per_cpu")


def has_positive_sizes() -> Column:
    """Check whether a run's board size, CPU count and threads per CPU are all positive."""
    return all_of(F.col(name) > 0 for name in _SIZE_COLUMNS)


def is_valid_duration(duration_col: str) -> Column:
    """Check whether a duration is between 0 and ``MAX_RUN_S`` seconds."""
    return F.col(duration_col).between(0, MAX_RUN_S)


def filter_valid_runs(metrics: DataFrame) -> DataFrame:
    """Keep complete, in-range records and add their compute time in whole microseconds as ``comp_us``.

    Records are not deduplicated: they have no ID, so identical records may be different runs.
    """
    is_valid = (
        all_not_null(*RECORD_COLUMNS)
        & has_positive_sizes()
        & is_valid_duration("time_comp")
        & is_valid_duration("time_total")
    )
    return metrics.filter(is_valid).withColumn(
        "comp_us", whole_micros(F.col("time_comp"))
    )


def deduplicate_runs(marks: DataFrame, *columns: str | Column) -> DataFrame:
    """Select distinct rows of ``run_id`` and ``columns``. Rows sharing an ID are assumed to be exact duplicates."""
    return marks.select("run_id", *columns).distinct()


def compute_time_from_marks() -> Column:
    """Derive a run's compute time, ``comp_us``, from its timing marks."""
    return (F.col("comp_end_us") - F.col("comp_start_us")).alias("comp_us")


def phase_durations(marks: DataFrame) -> DataFrame:
    """Convert each run's four timing marks to a metrics record. A phase is null if either of its marks is null."""
    phases = (
        ((F.col(end) - F.col(start)) / SECOND_US).alias(name)
        for name, (start, end) in _PHASE_MARKS.items()
    )
    runs = deduplicate_runs(
        marks, *CONFIGURATION_KEY, "start_us", "comp_start_us", "comp_end_us", "end_us"
    )
    return runs.select(
        "run_id", *CONFIGURATION_KEY, *phases, F.timestamp_micros("end_us").alias("ts")
    )


def marks_to_metrics(marks: DataFrame) -> DataFrame:
    """Build the metrics records that the engines emit for runs with complete timing marks.

    The sparse engine only times the compute phase, so its other phases are 0 and its total is the compute time.
    """
    is_sparse_engine = F.col("engine") == SPARSE_ENGINE
    overrides = {
        "time_init": F.lit(0.0),
        "time_final": F.lit(0.0),
        "time_total": F.col("time_comp"),
    }
    return (
        phase_durations(marks)
        .filter(all_not_null(*RECORD_COLUMNS))
        .withColumns(
            {
                name: F.when(is_sparse_engine, expr).otherwise(F.col(name))
                for name, expr in overrides.items()
            }
        )
        .select(*RECORD_COLUMNS)
    )


def metrics_to_json() -> Column:
    """Serialize a record to JSON. Timestamps are epoch milliseconds for the dense engine, otherwise ISO 8601 UTC."""

    def serialize(timestamp: Column) -> Column:
        return F.to_json(
            F.struct(
                *CONFIGURATION_KEY, *TIME_COLUMNS, timestamp.alias(TIMESTAMP_FIELD)
            )
        )

    ts = F.col("ts")
    return F.when(
        F.col("engine") == DENSE_ENGINE, serialize(format_epoch_ms(ts))
    ).otherwise(serialize(format_iso_timestamp(ts)))


def parse_metrics(lines: DataFrame) -> DataFrame:
    """Parse the JSON in ``line``, adding nine typed columns and a ``valid`` flag that is true if none is null.

    A missing or wrongly typed field becomes null; a malformed line makes all nine null. Invalid input
    never raises an error. Supports batch and streaming DataFrames.
    """
    document = F.col("document")
    fields = {
        **{name: document[name] for name in CONFIGURATION_KEY},
        **{name: finite_or_null(document[name]) for name in TIME_COLUMNS},
        "ts": normalize_timestamp(document[TIMESTAMP_FIELD]),
    }
    parsed = with_columns_evaluated_once(
        lines, document=parse_json_record(F.col("line"), _JSON_FIELD_TYPES)
    )
    return (
        with_columns_evaluated_once(parsed, **fields)
        .drop("document")
        .withColumn("valid", all_not_null(*RECORD_COLUMNS))
    )


def is_dashboard_eligible() -> Column:
    """Check whether a row from :func:`parse_metrics` should be included in dashboards."""
    return F.col("valid") & is_valid_duration("time_comp")


def compute_arrival_lags(lines: DataFrame) -> DataFrame:
    """Return each document's completion time ``ts``, timestamp format ``spelling`` and arrival lag ``lag_us``."""
    raw_ts = parse_json_record(F.col("line"), {TIMESTAMP_FIELD: "literal"})[
        TIMESTAMP_FIELD
    ]
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(lines, stamp=raw_ts),
        ts=normalize_timestamp(F.col("stamp")),
    )
    ts_format = (
        F.when(F.col("ts").isNull(), "invalid")
        .when(F.col("stamp").endswith("Z"), "iso")
        .otherwise("epoch_ms")
    )
    lag = micros_between(F.col("ts"), F.col("received_at"))
    return parsed.select(
        "line_id", ts_format.alias("spelling"), "ts", lag.alias("lag_us")
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile the feed's top-level fields by JSON type, with occurrence counts and first and last seen times."""
    return (
        lines.select("received_at", F.inline(json_member_types(F.col("line"))))
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("expected", F.col("field").isin(JSON_FIELDS))
    )
