"""Helpers for building and comparing DataFrames."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples. Missing trailing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def create_cells_df(spark: SparkSession, grids: dict) -> DataFrame:
    """Create a readings DataFrame from ``{grid_id: cells}``, where cells are positions or a position-to-value dict."""
    rows = [
        (grid_id, r, c, cells[r, c] if isinstance(cells, dict) else 1)
        for grid_id, cells in grids.items()
        for r, c in cells
    ]
    return create_df(spark, "grid_id string, r bigint, c bigint, v bigint", rows)


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order, nulls first."""
    table = df.toArrow()
    return sorted(
        zip(*table.to_pydict().values()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_cell_sets(cells_df: DataFrame) -> dict:
    """Collect cells as ``{grid_id: positions}``, asserting that there are no duplicates."""
    rows = collect_sorted_tuples(cells_df.select("grid_id", "r", "c"))
    assert len(rows) == len(set(rows))
    grids = {}
    for grid_id, r, c in rows:
        grids.setdefault(grid_id, set()).add((r, c))
    return grids


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual_table = _sort_table(actual.toArrow())
    expected_table = _sort_table(expected)
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert len(actual_table) == len(expected_table)
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), name
            np.testing.assert_allclose(
                actual_table[name],
                expected_table[name],
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_table[name].equals(expected_table[name]):
            row_pairs = zip(actual_table.to_pylist(), expected_table.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            assert actual_row == expected_row


def _sort_table(table: pa.Table) -> pa.Table:
    for index, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            table = table.set_column(
                index, field.name, table[index].cast(pa.timestamp("us", "UTC"))
            )
    columns_floats_last = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in columns_floats_last])
