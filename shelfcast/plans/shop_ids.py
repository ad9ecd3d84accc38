"""Merge the sales histories of shops that traded under several ids."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULTS, Settings
from shelfcast.dataset import RetailData, open_data
from shelfcast.execution import new_scratch_path
from shelfcast.operators.calendar import label_months
from shelfcast.sources.stored import StoredTable


def store_merged_requests(data: RetailData, out_dir: str) -> DataFrame:
    """Write the requests and return the monthly sales, both remapped to the final shop ids."""
    merged = replace(data, settings=replace(data.settings, merge_shops=True))
    StoredTable(data.spark, out_dir).replace(merged.requests)
    return label_months(merged.monthly, data.calendar).drop("log_price")


def merge_duplicate_shops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge duplicate shop ids, write the remapped requests and return the merged monthly sales."""
    return store_merged_requests(
        open_data(spark, data_dir, settings), new_scratch_path(spark, "merged-requests")
    )
