"""The training and scoring feature tables, and their intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import CODE_COLUMNS, PAIR_KEYS, units_column
from shelfcast.config import DEFAULTS, Settings
from shelfcast.dataset import RetailData, open_data
from shelfcast.features.optional import attach_optional_features
from shelfcast.operators.calendar import label_months
from shelfcast.operators.cleaning import deduplicate_and_clip_returns
from shelfcast.operators.history import (
    attach_months,
    compact_history,
    compact_months,
    month_columns,
    aggregate_monthly_sales,
    pivot_history,
)
from shelfcast.operators.skew import look_up

PREVIEW_ROWS = 5


def build_history_features(data: RetailData, n_months: int | None = None) -> DataFrame:
    """Build the training table: monthly columns (all, or the last ``n_months``) and codes for each pair with history.

    Optional features are computed as of the second-to-last month to avoid label leakage.
    """
    history_df = data.recent_history(n_months) if n_months else data.history
    encoded_df = data.with_codes(history_df)
    calendar = data.calendar.before(data.calendar.last)
    return attach_optional_features(
        encoded_df, data.clean, calendar, data.settings.optional_features
    )


def build_request_features(
    data: RetailData, history_df: DataFrame | None = None
) -> DataFrame:
    """Build the scoring table: monthly columns and codes for each request, including cold-start pairs.

    Monthly values come from a stored ``history_df`` if given; otherwise they are built for the requested pairs only.
    The codes are joined first, while the rows are still narrow.
    """
    calendar = data.calendar
    month_cols = month_columns(data.calendar, data.calendar.months)
    if history_df is None:
        compact_df = compact_months(
            look_up(
                data.monthly,
                data.requests.select(PAIR_KEYS).distinct(),
                PAIR_KEYS,
                "semi",
            )
        )
    else:
        compact_df = compact_history(history_df, calendar)
    joined_df = attach_months(data.with_codes(data.requests), compact_df, calendar)
    features_df = joined_df.selectExpr(
        *data.requests.columns, "is_cold", *month_cols, *CODE_COLUMNS
    )
    return attach_optional_features(
        features_df, data.clean, calendar, data.settings.optional_features
    )


def monthly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sales line count, units, mean price and its base-2 log per month, shop and item."""
    return label_months(open_data(spark, data_dir, settings).monthly, settings.calendar)


def item_category_codes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the category group, group code and category code of every item with a known category."""
    return open_data(spark, data_dir, settings).item_codes


def shop_city_codes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the city and city code of every shop."""
    return open_data(spark, data_dir, settings).shop_codes


def preview_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the monthly quantities of the first five pairs for a spot check. Only their sales rows are shuffled."""
    data = open_data(spark, data_dir, settings)
    calendar = settings.calendar
    sales_df = look_up(
        data.accepted,
        data.pairs.orderBy(PAIR_KEYS).limit(PREVIEW_ROWS),
        PAIR_KEYS,
        "semi",
    )
    history_df = pivot_history(
        aggregate_monthly_sales(deduplicate_and_clip_returns(sales_df)),
        calendar,
        calendar.months,
    )
    return history_df.selectExpr(
        *PAIR_KEYS, *[units_column(calendar, month) for month in calendar.months]
    ).orderBy(PAIR_KEYS)
