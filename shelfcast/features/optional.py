"""Optional features, disabled by default: the peak price and newness of each shop-item pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when

from shelfcast.columns import PAIR_KEYS
from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.dataset import open_data
from shelfcast.functions.dates import in_months
from shelfcast.functions.numbers import log_price, newness_weight, null_to_zero
from shelfcast.operators.history import aggregate_monthly_sales


def compute_peak_prices(
    monthly_df: DataFrame, calendar: Calendar, *extra_aggs: Column
) -> DataFrame:
    """Return each pair's maximum monthly average price and its log. Months with no price count as 0."""
    missing_month_price = when(count("*") < calendar.n_months, 0.0)
    peak = greatest(F.max(null_to_zero("avg_price")), missing_month_price)
    return monthly_df.groupBy(PAIR_KEYS).agg(
        peak.alias("peak_price"), log_price(peak).alias("peak_log_price"), *extra_aggs
    )


def get_first_sale_blocks(sales_df: DataFrame) -> DataFrame:
    """Return each pair's minimum ``date_block_num`` as reported by the shops, or 0 if all values are null."""
    return sales_df.groupBy(PAIR_KEYS).agg(
        null_to_zero(F.min("date_block_num")).alias("first_block")
    )


def add_newness(df: DataFrame) -> DataFrame:
    """Add the ``newness`` weight derived from ``first_block``, filling nulls with 0 (the first month)."""
    return df.fillna({"first_block": 0}).withColumn(
        "newness", newness_weight(col("first_block"))
    )


def attach_optional_features(
    df: DataFrame, clean_df: DataFrame, calendar: Calendar, names: tuple[str, ...]
) -> DataFrame:
    """Append the optional features in ``names``, computed from the sales records within ``calendar``."""
    if not names:
        return df
    monthly_df = aggregate_monthly_sales(
        clean_df.filter(in_months(calendar.months)),
        F.min("date_block_num").alias("first_block"),
    )
    features_df = compute_peak_prices(
        monthly_df, calendar, F.min("first_block").alias("first_block")
    )
    return (
        add_newness(df.join(features_df, PAIR_KEYS, "left"))
        .fillna(0, list(names))
        .selectExpr(*df.columns, *names)
    )


def add_missing_requested_pairs(
    pairs_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Add one row with null features for each requested pair missing from ``pairs_df``."""
    return pairs_df.join(requests_df.select(PAIR_KEYS).distinct(), PAIR_KEYS, "full")


def peak_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the peak price and its log for every pair with history or a request; null for pairs with no history."""
    data = open_data(spark, data_dir, settings)
    return add_missing_requested_pairs(
        compute_peak_prices(data.monthly, data.calendar), data.requests
    )


def first_sale_newness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first sale's month index and the newness weight for every pair with history or a request."""
    data = open_data(spark, data_dir, settings)
    return add_newness(
        add_missing_requested_pairs(get_first_sale_blocks(data.accepted), data.requests)
    )
