"""Helpers for reading and writing input tables without Spark."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gridmetrics.sources.tables import InputTable

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def to_arrow_table(table: InputTable, rows) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, table.schema.split(","))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_table(table: InputTable, output_dir: Path, rows) -> str:
    """Write tuples to the table's Parquet file in ``output_dir``. Missing trailing columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), table.path_in(str(output_dir)))
    return table.path_in(str(output_dir))


def read_rows(table: InputTable, data_dir: str) -> list[dict]:
    return pq.read_table(table.path_in(data_dir)).to_pylist()


def write_stream_file(batch: pa.Table, source_dir: Path) -> None:
    """Atomically add a file to a streaming source directory, with a later modification time than existing files."""
    source_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    temp_path = source_dir / ".draft"
    pq.write_table(batch, temp_path)
    os.utime(temp_path, (1_700_000_000 + file_index,) * 2)
    temp_path.rename(source_dir / f"{file_index:03}.parquet")


def split_into_batches(table: pa.Table, num_batches: int) -> list[pa.Table]:
    batch_size = -(-len(table) // num_batches)
    return [table.slice(index * batch_size, batch_size) for index in range(num_batches)]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()
