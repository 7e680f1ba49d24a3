"""A plain Parquet table with idempotent appends that skip existing keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmetrics.sources.files import HadoopPath, create_append_writer


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table that any Parquet reader can read. Concurrent writers are not supported.

    If ``partition_by`` (usually a date column) is part of the key, an append scans only the affected
    partitions. ``shelve_by`` names an outer partition column, one directory level above ``partition_by``.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    partition_by: str | None = None
    shelve_by: str | None = None

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not HadoopPath(self.spark, self.path).exists():
            return self.spark.createDataFrame([], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self._columns())
        )

    def read_touched_by(self, df: DataFrame) -> DataFrame:
        """Read the partitions that appear in ``df``. Only the partition values are collected to the driver."""
        partition_col = F.col(self.partition_by).cast("string")
        return self.read().filter(
            partition_col.isin(
                [value for (value,) in df.select(partition_col).distinct().collect()]
            )
        )

    def append_new(self, df: DataFrame, source: DataFrame | None = None) -> None:
        """Append the rows of ``df`` whose keys are not in the table yet. ``df`` must be unique on the key.

        A rerun adds nothing, and a retry after a partial write adds only the missing rows. Partition pruning
        requires a scan of ``df``, or of ``source``, a cheaper upstream DataFrame that ``df`` was derived from.
        """
        df = df.select(*self._columns())
        if HadoopPath(self.spark, self.path).exists():
            can_prune = self.partition_by in self.key
            existing_df = (
                self.read_touched_by(df if source is None else source)
                if can_prune
                else self.read()
            )
            df = df.join(existing_df, list(self.key), "left_anti")
        partition_cols = [name for name in (self.shelve_by, self.partition_by) if name]
        if partition_cols:
            # Rebalancing gives small partitions one file each and splits large ones over many tasks.
            df = df.hint("rebalance", *partition_cols)
        create_append_writer(df).parquet(self.path, partitionBy=partition_cols)

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names
