"""Data quality reports on the sales log, including the effects of cleaning and capping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    when,
)

from shelfcast.columns import ITEM_SHOP_KEYS
from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.dataset import open_data
from shelfcast.functions.numbers import total
from shelfcast.operators.calendar import label_months, build_month_dimension
from shelfcast.operators.cleaning import count_occurrences, add_rejection_reason
from shelfcast.operators.dimensions import attach_category_or_unknown
from shelfcast.operators.history import aggregate_monthly_sales

CLEANING_OUTCOMES = (
    "null_key",
    "bad_date",
    "outside_calendar",
    "price_outlier",
    "quantity_outlier",
    "zeroed",
    "unchanged",
)


def count_outcomes_per_shop(sales: DataFrame, settings: Settings) -> DataFrame:
    """Count each shop's raw rows by mutually exclusive outcome: duplicate, rejection reason, zeroed or unchanged."""
    valid_outcome = when(col("item_cnt_day") < 0, "zeroed").otherwise("unchanged")
    outcome = coalesce("reason", valid_outcome).alias("outcome")
    counts = (
        add_rejection_reason(count_occurrences(sales), settings)
        .groupBy("shop_id", outcome)
        .agg(F.sum("occurrences").alias("n_raw"), count("*").alias("n_distinct"))
    )
    return counts.groupBy("shop_id").agg(
        F.sum("n_raw").alias("n_raw"),
        F.sum(col("n_raw") - col("n_distinct")).alias("n_duplicate"),
        *[
            total("n_distinct", col("outcome") == name).alias(f"n_{name}")
            for name in CLEANING_OUTCOMES
        ],
    )


def summarize_monthly_activity(clean_sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Count rows, units, new pairs and distinct days, shops, items and pairs per month, including empty months."""
    # Encode each month's days as an integer bitmask to avoid another distinct count.
    monthly = aggregate_monthly_sales(
        clean_sales, expr("bit_or(shiftleft(1L, day(sale_day))) AS days")
    )
    is_first = col("month_num") == F.min("month_num").over(
        Window.partitionBy(ITEM_SHOP_KEYS)
    )
    activity = (
        monthly.withColumn("is_first", is_first)
        .groupBy("month_num")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            bit_count(bit_or("days")).cast("long").alias("n_days"),
            count_distinct("shop_id").alias("n_shops"),
            count_distinct("item_id").alias("n_items"),
            count("*").alias("n_pairs"),
            count_if("is_first").alias("new_pairs"),
            F.sum("item_cnt_month").alias("units"),
        )
    )
    months = build_month_dimension(clean_sales.sparkSession, calendar).join(
        activity, "month_num", "left"
    )
    return months.select("sale_month", *activity.columns).fillna(0)


def sum_returned_and_clipped_units(
    clean_sales: DataFrame, items: DataFrame, cap: float
) -> DataFrame:
    """Sum returned units (zeroed during cleaning) and units above the cap per month and category."""
    monthly = aggregate_monthly_sales(
        clean_sales, F.sum("returned_units").alias("returned_units")
    )
    units = col("item_cnt_month")
    return (
        attach_category_or_unknown(monthly, items)
        .groupBy("month_num", "item_category_id")
        .agg(
            F.sum(units).alias("units"),
            F.sum("returned_units").alias("returned_units"),
            count("*").alias("n_pairs"),
            count_if(units > cap).alias("n_clipped"),
            total(units - cap, units > cap).alias("clipped_units"),
        )
    )


def cleaning_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report raw sales row counts per shop and cleaning outcome."""
    return count_outcomes_per_shop(
        open_data(spark, data_dir).table("daily_sales"), settings
    )


def duplicate_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated raw sales rows, with the number of extra copies in ``surplus``."""
    duplicates = count_occurrences(
        open_data(spark, data_dir).table("daily_sales")
    ).filter("occurrences > 1")
    return duplicates.withColumn("surplus", col("occurrences") - 1).drop("occurrences")


def month_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report sales activity per calendar month, to detect empty or sparse months before building features."""
    return summarize_monthly_activity(
        open_data(spark, data_dir, settings).clean, settings.calendar
    )


def clip_and_return_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report demand clipped by the cap and returns zeroed during cleaning, per month and category."""
    data = open_data(spark, data_dir, settings)
    return label_months(
        sum_returned_and_clipped_units(data.clean, data.items, settings.cap),
        data.calendar,
    )
