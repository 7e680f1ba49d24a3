"""Input table definitions. Schemas are declared explicitly and never inferred from the files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridmetrics.sources.files import read_file_stream
from gridmetrics.sources.versioned import VersionedTable


@dataclass(frozen=True)
class InputTable:
    """A Parquet input with a fixed schema, read from a file, directory, glob or versioned table."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        """Return the table's default path, ``<data_dir>/<name>.parquet``."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path in ``data_dir``."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read ``path``, which must exist, with this table's schema. Missing columns are filled with nulls."""
        versioned_table = VersionedTable(spark, path)
        if versioned_table.is_started():
            return versioned_table.read().to(StructType.fromDDL(self.schema))
        return spark.read.schema(self.schema).parquet(path)

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the files arriving at ``path`` as a stream, oldest first."""
        if VersionedTable(spark, path).is_started():
            raise ValueError(
                f"{path} is a versioned table, whose rows are replaced and so cannot be followed"
            )
        return read_file_stream(
            spark,
            spark.readStream.format("parquet").schema(self.schema),
            path,
            files_per_batch,
        )


GRIDS = InputTable(
    "grids",
    "grid_id string, height int, width int, bands int, keep_counts array<int>, add_counts array<int>, "
    "passes int, note string",
)
CELL_READINGS = InputTable(
    "cell_readings",
    "grid_id string, r bigint, c bigint, v bigint, layer string, ts timestamp",
)
CELL_SNAPSHOTS = InputTable("cell_snapshots", "grid_id string, r bigint, c bigint")
CELL_EDITS = InputTable(
    "cell_edits",
    "edit_id bigint, grid_id string, r bigint, c bigint, op string, v bigint, ts timestamp",
)
BOARDS = InputTable("boards", "board_id bigint, pow int, passes int, cells array<int>")
# Optional height and width restrict a board to part of its interior, anchored at the top-left corner.
SIZED_BOARDS = InputTable(BOARDS.name, f"{BOARDS.schema}, height int, width int")
EVENTS = InputTable(
    "events",
    "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
)
ENGINE_LIMITS = InputTable(
    "engine_limits", "engine string, metric_engine string, min_pow int, max_pow int"
)
REQUEST_LOG = InputTable(
    "request_log",
    "request_id bigint, format string, payload string, client_id bigint, received_at timestamp",
)
REPLY_LOG = InputTable(
    "reply_log",
    "request_id bigint, status string, message string, replied_at timestamp",
)
RUN_METRICS = InputTable(
    "run_metrics",
    "engine string, tam int, cpus int, threads_per_cpu int, "
    "time_init double, time_comp double, time_final double, time_total double, ts timestamp",
)
CLOCK_MARKS = InputTable(
    "clock_marks",
    "run_id bigint, engine string, tam int, cpus int, threads_per_cpu int, "
    "start_us bigint, comp_start_us bigint, comp_end_us bigint, end_us bigint, ok boolean",
)
METRIC_LINES = InputTable(
    "metric_lines", "line_id bigint, line string, received_at timestamp"
)
