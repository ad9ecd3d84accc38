"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sql_text import SHARED_SUBQUERIES


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run ``statement`` in DuckDB with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    try:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}', can_have_nan = true)"
            )
        return pa.table(connection.sql(statement))
    finally:
        connection.close()


def select(data_dir: str, query: str) -> pd.DataFrame:
    """Run a query that can reference the shared CTEs, such as ``clean`` and ``history``."""
    return run_sql(
        data_dir, f"{SHARED_SUBQUERIES.read_text()} SELECT * FROM ({query})"
    ).to_pandas()


def sort_canonically(table: pa.Table) -> pd.DataFrame:
    """Sort rows by non-floating-point columns first, so that rounding errors cannot reorder them."""
    sort_columns = sorted(
        table.column_names,
        key=lambda name: pa.types.is_floating(table.schema.field(name).type),
    )
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pandas(
        integer_object_nulls=True
    )


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types, nulls and values match, ignoring row order."""
    actual_table, expected_table = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    assert [column.null_count for column in actual_table.columns] == [
        column.null_count for column in expected_table.columns
    ]
    pd.testing.assert_frame_equal(
        sort_canonically(actual_table),
        sort_canonically(expected_table),
        rtol=1e-9,
        atol=1e-9,
    )
