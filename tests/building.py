"""Helpers for building small input tables in tests."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast import DEFAULTS, RetailData, Settings
from shelfcast.execution import create_local_frame
from shelfcast.sources.schemas import SCHEMAS


def make_sale(
    month: int,
    shop_id: int | None,
    item_id: int | None,
    units=1.0,
    price=8.0,
    day: int = 5,
) -> tuple:
    """Build a raw sales record for the given month of the default calendar."""
    return (
        f"{day:02d}.{DEFAULTS.calendar.first_day(month):%m.%Y}",
        month,
        shop_id,
        item_id,
        price,
        units,
    )


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(SCHEMAS[table_name].names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def write_tables(data_dir: Path, **tables: list[tuple] | pa.Table) -> str:
    """Write the input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = tables.get(name, [])
        pq.write_table(
            table if isinstance(table, pa.Table) else make_arrow_table(name, table),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, pa.Table]:
    return {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in SCHEMAS}


def make_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return create_local_frame(spark, rows, SCHEMAS[table_name])


def make_retail_data(
    spark: SparkSession, settings: Settings = DEFAULTS, **tables: list[tuple]
) -> RetailData:
    """Build an in-memory ``RetailData``. Omitted tables are empty."""
    return RetailData(
        spark,
        None,
        settings,
        {name: make_df(spark, name, tables.get(name, [])) for name in SCHEMAS},
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
