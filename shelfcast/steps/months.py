"""Queries for each step from cleaned sales to the wide feature tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfcast.columns import PAIR_KEYS, PAIR_MONTH_KEYS, price_column, units_column
from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.dataset import RetailData, open_data
from shelfcast.features.optional import attach_optional_features, get_first_sale_blocks
from shelfcast.features.tables import (
    PREVIEW_ROWS,
    build_history_features,
    build_request_features,
)
from shelfcast.operators import calendar, frames
from shelfcast.operators.history import (
    aggregate_across_months,
    attach_history,
    month_pivot_exprs,
)
from shelfcast.operators.skew import look_up


def month_axis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each month covered by the wide tables with its count of valid sales rows."""
    month_counts_df = (
        open_data(spark, data_dir, settings)
        .accepted.groupBy("month_num")
        .agg(count("*").alias("n_lines"))
    )
    return (
        calendar.build_month_dimension(spark, settings.calendar)
        .join(month_counts_df, "month_num", "left")
        .fillna(0)
    )


def monthly_avg_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean price of the sales rows per month and shop-item pair, not weighted by quantity."""
    monthly_df = open_data(spark, data_dir, settings).monthly
    return calendar.label_months(
        monthly_df.select(*PAIR_MONTH_KEYS, "avg_price"), settings.calendar
    )


def log_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the price feature per month and pair: log2 of the mean price if that is positive, otherwise 0."""
    monthly_df = open_data(spark, data_dir, settings).monthly
    return calendar.label_months(
        monthly_df.select(*PAIR_MONTH_KEYS, "log_price"), settings.calendar
    )


def pivot_monthly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot quantities to one row per pair and one column per month."""
    units_cols = [
        units_column(settings.calendar, month) for month in settings.calendar.months
    ]
    return open_data(spark, data_dir, settings).history.selectExpr(
        *PAIR_KEYS, *units_cols
    )


def pivot_monthly_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot mean prices to one row per pair and one column per month. Missing months are 0, not forward-filled."""
    data = open_data(spark, data_dir, settings)
    price_exprs = month_pivot_exprs(
        "avg_price",
        data.calendar.months,
        lambda month: f"avg_{price_column(data.calendar, month)}",
    )
    return aggregate_across_months(data.monthly, PAIR_KEYS, *price_exprs)


def rename_price_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per pair with its log prices, named to avoid collisions with the quantity columns."""
    price_cols = [
        price_column(settings.calendar, month) for month in settings.calendar.months
    ]
    return open_data(spark, data_dir, settings).history.selectExpr(
        *PAIR_KEYS, *price_cols
    )


def _select_request_months(
    data: RetailData, column_name_fn: Callable[[Calendar, int], str]
) -> DataFrame:
    month_cols = [
        column_name_fn(data.calendar, month) for month in data.calendar.months
    ]
    return build_request_features(data).selectExpr(
        *data.requests.columns, "is_cold", *month_cols
    )


def join_request_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each request to its pair's monthly quantities (null for pairs without history)."""
    return _select_request_months(open_data(spark, data_dir, settings), units_column)


def join_price_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each request to its pair's monthly log prices (null for pairs without history)."""
    return _select_request_months(open_data(spark, data_dir, settings), price_column)


def cold_start_flag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all requests, flagging those whose pair has no sales history."""
    data = open_data(spark, data_dir, settings)
    return attach_history(data.requests, data.pairs)


def first_sale_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the earliest reported month number for each pair with history."""
    return get_first_sale_blocks(open_data(spark, data_dir, settings).accepted)


def newness_weight(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each request with the weight it gets when the ``newness`` feature is enabled."""
    data = open_data(spark, data_dir, settings)
    return attach_optional_features(
        data.requests, data.clean, data.calendar, ("newness",)
    )


def build_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the request and history feature tables. History rows have a null ``request_id``."""
    data = open_data(spark, data_dir, settings)
    return build_request_features(data).unionByName(
        build_history_features(data), allowMissingColumns=True
    )


def fill_missing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill missing monthly values and codes in the request feature table with 0."""
    data = open_data(spark, data_dir, settings)
    return frames.fill_missing(build_request_features(data))


def preview_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first five rows of the request feature table. Only sales for those pairs are shuffled."""
    data = open_data(spark, data_dir, settings)
    preview_requests_df = data.requests.orderBy("request_id").limit(PREVIEW_ROWS)
    preview_data = data.with_tables(
        forecast_requests=preview_requests_df,
        accepted=look_up(data.accepted, preview_requests_df, PAIR_KEYS, "semi"),
    )
    return build_request_features(preview_data).orderBy("request_id")
