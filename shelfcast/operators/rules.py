"""Ensembling of per-window predictions, and the business rules that produce the published forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from shelfcast.columns import PAIR_KEYS, prediction_column
from shelfcast.config import Settings
from shelfcast.functions.numbers import clip, floor_at_zero

FORECAST = "item_cnt_month"


def add_residuals(scored: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Add ``prediction``, the unweighted mean of the unclipped window predictions, and ``residual`` (prediction - label)."""
    mean = sum(col(prediction_column(window)) for window in windows) / len(windows)
    return scored.withColumns({"prediction": mean, "residual": mean - col("label")})


def clip_predictions(scored: DataFrame, settings: Settings) -> DataFrame:
    """Add each window's prediction, clipped between 0 and the cap, as ``clipped_<window>``."""
    return scored.withColumns(
        {
            f"clipped_{window}": clip(col(prediction_column(window)), settings.cap)
            for window in settings.windows
        }
    )


def average_clipped(clipped: DataFrame, settings: Settings) -> DataFrame:
    """Replace the clipped predictions with their mean, the initial forecast."""
    clipped_cols = [f"clipped_{window}" for window in settings.windows]
    return clipped.withColumn(
        FORECAST, sum(map(col, clipped_cols)) / len(clipped_cols)
    ).drop(*clipped_cols)


def apply_overrides(forecast: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace the forecast with the planner override where one exists, even if it exceeds the cap."""
    joined = forecast.join(overrides, PAIR_KEYS, "left")
    return joined.withColumn(FORECAST, coalesce("override_cnt", FORECAST)).select(
        forecast.columns
    )


def floor_forecast(forecast: DataFrame) -> DataFrame:
    return forecast.withColumn(FORECAST, floor_at_zero(col(FORECAST)))


def zero_cold_start(forecast: DataFrame) -> DataFrame:
    return forecast.withColumn(
        FORECAST, when(col("is_cold"), 0.0).otherwise(col(FORECAST))
    )


def apply_forecast_rules(
    scored: DataFrame, overrides: DataFrame, settings: Settings
) -> DataFrame:
    """Return each request's raw predictions and its final ``item_cnt_month``.

    Rule order matters: overrides take precedence over the cap, and cold-start pairs get 0 even if overridden.
    """
    return (
        scored.select(
            "request_id",
            *PAIR_KEYS,
            "is_cold",
            *map(prediction_column, settings.windows),
        )
        .transform(clip_predictions, settings)
        .transform(average_clipped, settings)
        .transform(apply_overrides, overrides)
        .transform(floor_forecast)
        .transform(zero_cold_start)
    )
