"""Queries that each apply a single cleaning rule to the raw sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_format

from shelfcast.config import DEFAULTS, Settings
from shelfcast.dataset import open_data
from shelfcast.functions.dates import parse_sale_date
from shelfcast.functions.numbers import total
from shelfcast.operators import cleaning


def _read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.nan_as_null(open_data(spark, data_dir).table("daily_sales"))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate sales rows; three identical rows count as two duplicates."""
    return cleaning.count_occurrences(_read_raw_sales(spark, data_dir)).agg(
        total(col("occurrences") - 1).alias("n_duplicate")
    )


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw sales rows."""
    return cleaning.deduplicate_sales(_read_raw_sales(spark, data_dir))


def drop_price_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop sales rows whose price exceeds the limit."""
    return cleaning.drop_price_outliers(
        _read_raw_sales(spark, data_dir), settings.limits
    )


def drop_quantity_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop sales rows whose quantity exceeds the limit."""
    return cleaning.drop_quantity_outliers(
        _read_raw_sales(spark, data_dir), settings.limits
    )


def zero_negative_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip negative quantities (returns) to 0 and record the returned units for each row."""
    return cleaning.clip_returns(_read_raw_sales(spark, data_dir))


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string with its row count and parsed month (null for invalid dates)."""
    date_counts_df = (
        _read_raw_sales(spark, data_dir)
        .groupBy("sale_date")
        .agg(count("*").alias("n_lines"))
    )
    return date_counts_df.withColumn(
        "sale_month", date_format(parse_sale_date(col("sale_date")), "yyyy-MM")
    )
