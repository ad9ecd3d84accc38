"""Queries for each step of evaluating predictions and post-processing them into the final forecast.

Predictions come from the trend forecast. It requires no training, so every value can be verified
by hand from the sales data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import PAIR_KEYS
from shelfcast.config import DEFAULTS, Settings
from shelfcast.dataset import open_data
from shelfcast.forecasts.trend import predict_trends, build_trend_columns
from shelfcast.functions.dates import in_months
from shelfcast.functions.numbers import total
from shelfcast.models.evaluation import error_report
from shelfcast.operators import frames, rules
from shelfcast.sources.csv_files import HEADER_NAMES
from shelfcast.sources.forecast_store import FORECAST_FILE


def residuals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute trend residuals on the last month for every pair used to evaluate the tree models."""
    data = open_data(spark, data_dir, settings)
    calendar = settings.calendar
    label = total("item_cnt_day", in_months(calendar.trailing(1))).alias("label")
    scored_df = data.clean.groupBy(PAIR_KEYS).agg(
        label, *build_trend_columns(calendar.before(calendar.last), settings.windows)
    )
    return rules.add_residuals(
        frames.exclude_pairs(scored_df, data.excluded), settings.windows
    )


def mean_squared_error(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the trend forecast as a fallback, using the same error report and split as the training job."""
    return error_report(
        frames.assign_split(residuals(spark, data_dir, settings), settings.split),
        settings.windows,
    )


def clip_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each request's predictions before and after clipping them between 0 and the cap."""
    return rules.clip_predictions(
        predict_trends(open_data(spark, data_dir, settings)), settings
    )


def ensemble_mean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the forecast after averaging the clipped predictions."""
    return rules.average_clipped(clip_predictions(spark, data_dir, settings), settings)


def override_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the forecast after applying planner overrides."""
    return rules.apply_overrides(
        ensemble_mean(spark, data_dir, settings), open_data(spark, data_dir).overrides
    )


def floor_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the forecast after replacing negative and NaN values with 0."""
    return rules.floor_forecast(override_forecasts(spark, data_dir, settings))


def zero_cold_start(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the forecast after the final rule, which sets cold-start pairs to 0."""
    return rules.zero_cold_start(floor_forecast(spark, data_dir, settings))


def forecast_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the final forecast with the forecast file's column names, preserving the original request IDs."""
    return (
        zero_cold_start(spark, data_dir, settings)
        .select(FORECAST_FILE.names)
        .withColumnsRenamed(HEADER_NAMES)
    )
