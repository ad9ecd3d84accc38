"""Cleaning job that splits the raw sales log into a cleaned daily table and a quarantine table of rejected rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULTS, Settings
from shelfcast.dataset import RetailData, open_data
from shelfcast.execution import new_scratch_path, run_concurrently
from shelfcast.operators.cleaning import (
    PROVENANCE_COLUMNS,
    to_daily_table,
    from_daily_table,
    get_rejected_sales,
    restore_returns,
)
from shelfcast.sources.stored import StoredTable


def _clean_table(data: RetailData, base_dir: str) -> StoredTable:
    return StoredTable(data.spark, f"{base_dir}/clean", partition_by=["sale_month"])


def _cleaning_settings(data: RetailData) -> dict:
    return {
        name: data.settings.to_dict()[name]
        for name in ("calendar", "limits", "merge_shops")
    }


def store_clean_table(data: RetailData, out_dir: str) -> None:
    _clean_table(data, out_dir).replace(
        to_daily_table(data.clean, data.calendar), **_cleaning_settings(data)
    )


def store_clean_sales(data: RetailData, out_dir: str) -> DataFrame:
    """Overwrite the ``clean`` (partitioned by month) and ``quarantine`` tables in ``out_dir``, and return ``clean``."""
    quarantine = StoredTable(data.spark, f"{out_dir}/quarantine")
    run_concurrently(
        data.spark,
        [
            partial(store_clean_table, data, out_dir),
            partial(
                quarantine.replace,
                get_rejected_sales(data.table("daily_sales"), data.settings),
            ),
        ],
    )
    return _clean_table(data, out_dir).read().drop(*PROVENANCE_COLUMNS)


def with_clean_table(data: RetailData, base_dir: str) -> RetailData:
    """Return ``data`` with cleaned sales read from the cleaning job's output in ``base_dir`` instead of recomputed.

    Queries on recent months then benefit from partition pruning and skip deduplication.
    """
    table = _clean_table(data, base_dir)
    if table.properties() != _cleaning_settings(data):
        raise ValueError(
            f"the table in {base_dir} was cleaned under other settings: {table.properties()}"
        )
    clean = from_daily_table(table.read(), data.calendar)
    return data.with_tables(clean=clean, accepted=restore_returns(clean))


def clean_daily_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sales log without duplicates, null keys, invalid dates or outliers, and with returns clipped to 0."""
    return store_clean_sales(
        open_data(spark, data_dir, settings), new_scratch_path(spark, "clean-sales")
    )
