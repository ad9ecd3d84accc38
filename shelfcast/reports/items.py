"""Reports on stockouts and items relisted under a new id, both of which distort sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    date_add,
    lead,
    lit,
    nullif,
    sha2,
    unhex,
    unix_date,
)

from shelfcast.config import DEFAULTS, Settings
from shelfcast.dataset import open_data
from shelfcast.execution import materialize
from shelfcast.functions.numbers import null_to_zero
from shelfcast.functions.text import words
from shelfcast.operators.history import filter_positive_sales, sum_units_by
from shelfcast.operators.skew import look_up

MIN_GAP_DAYS = 14
LOOKBACK_DAYS = 28
MIN_SELLING_DAYS = 10


def find_stockout_gaps(clean_sales: DataFrame) -> DataFrame:
    """Find each item's long sales gaps that follow a period of steady sales, and estimate the lost units.

    Sales are aggregated by item and day first, so a window partition has at most one row per calendar day.
    """
    item_window = Window.partitionBy("item_id").orderBy("day_num")
    lookback_window = item_window.rangeBetween(1 - LOOKBACK_DAYS, Window.currentRow)
    daily = sum_units_by(
        filter_positive_sales(clean_sales), "item_id", "sale_day"
    ).withColumn("day_num", unix_date("sale_day"))
    gaps = daily.withColumns(
        {
            "gap_days": lead("day_num").over(item_window) - col("day_num") - 1,
            "days_sold": count("*").over(lookback_window),
            "units_sold": F.sum("units").over(lookback_window),
        }
    )
    return gaps.filter(
        (col("gap_days") >= MIN_GAP_DAYS) & (col("days_sold") >= MIN_SELLING_DAYS)
    ).select(
        "item_id",
        date_add("sale_day", 1).alias("gap_start"),
        date_add("sale_day", "gap_days").alias("gap_end"),
        "gap_days",
        (col("units_sold") / LOOKBACK_DAYS * col("gap_days")).alias("lost_units"),
    )


def group_items_by_name(items: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Return items that share a normalized name (a family), with unit totals per item and per family.

    Names are hashed before the shuffle because some are very long. Family totals use an aggregate and join
    instead of a window, so a very common name does not skew a single task.
    """
    normalized_name = nullif(array_join(words(col("item_name")), " "), lit(""))
    name_keys = items.select(
        "item_id", unhex(sha2(normalized_name, 256)).alias("name_key")
    )
    item_units = name_keys.join(sum_units_by(clean_sales, "item_id"), "item_id", "left")
    members = materialize(
        item_units.select(
            "item_id", "name_key", null_to_zero("units").alias("own_units")
        )
    )
    families = members.groupBy("name_key").agg(
        F.min("item_id").alias("family_id"),
        count("*").alias("family_size"),
        F.sum("own_units").alias("family_units"),
    )
    matched = look_up(
        members, families.filter("family_size > 1"), ["name_key"], "inner"
    )
    return matched.select(
        "item_id", "family_id", "family_size", "own_units", "family_units"
    )


def stockout_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report chain-wide sales gaps for steadily selling items, where zeros reflect supply rather than demand."""
    return find_stockout_gaps(open_data(spark, data_dir, settings).clean)


def relisted_item_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Link items with matching names, so a relisted item can reuse existing history and avoid a cold start."""
    data = open_data(spark, data_dir, settings)
    return group_items_by_name(data.items, data.clean)
