"""Fallback forecast: a linear trend per window, with the standard business rules applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.columns import PAIR_KEYS, prediction_column
from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.dataset import RetailData, open_data
from shelfcast.execution import new_scratch_path
from shelfcast.functions.dates import in_months
from shelfcast.functions.numbers import total
from shelfcast.operators.frames import fill_missing
from shelfcast.operators.history import attach_history
from shelfcast.operators.rules import apply_forecast_rules
from shelfcast.sources.forecast_store import ForecastStore


def extrapolate_trend(months: range) -> Column:
    """Build an aggregate over sales rows that extrapolates the least-squares unit trend in ``months`` one month ahead.

    The result is a weighted sum of the n monthly totals, with weight (6t - 2n - 4) / (n^2 - n) for month t, so
    months without sales need no rows. A single month is carried forward.
    """
    n = len(months)
    position = col("month_num") - months.start + 1
    if n == 1:
        return total("item_cnt_day", in_months(months))
    return total(
        col("item_cnt_day") * (6 * position - 2 * n - 4), in_months(months)
    ) / (n * n - n)


def build_trend_columns(calendar: Calendar, windows: Sequence[int]) -> list[Column]:
    """Build one aggregate over sales rows per window, each predicting the month after ``calendar``."""
    return [
        F.round(extrapolate_trend(calendar.trailing(window - 1)), 6).alias(
            prediction_column(window)
        )
        for window in windows
    ]


def predict_trends(data: RetailData) -> DataFrame:
    """Return every request with ``is_cold`` and one unclipped prediction per window."""
    trend_cols = build_trend_columns(data.calendar, data.settings.windows)
    return fill_missing(
        attach_history(data.requests, data.clean.groupBy(PAIR_KEYS).agg(*trend_cols))
    )


def window_trend_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the forecast file from trends alone, and return every request's predictions and final forecast."""
    data = open_data(spark, data_dir, settings)
    store = ForecastStore(spark, new_scratch_path(spark, "trend-forecast"))
    store.publish(apply_forecast_rules(predict_trends(data), data.overrides, settings))
    return store.table.read().drop(*PAIR_KEYS)
