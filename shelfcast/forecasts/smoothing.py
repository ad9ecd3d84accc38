"""Classical univariate forecasts per pair, and the demand pattern classification for choosing between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lag,
    lit,
    row_number,
    when,
)

from shelfcast.columns import ITEM_SHOP_KEYS, PAIR_KEYS, PAIR_MONTH_KEYS
from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.dataset import open_data
from shelfcast.operators.history import (
    filter_positive_sales,
    build_unit_series,
    sum_units_by,
)

ALPHAS = np.arange(1, 10) / 10
TIE_TOLERANCE = 1e-9

CROSTON_ALPHA = 0.1

# Thresholds from Syntetos, Boylan and Croston (2005) that separate the four demand patterns.
ADI_THRESHOLD = 1.32
CV2_THRESHOLD = 0.49


def smooth_exponentially(series_df: DataFrame) -> DataFrame:
    """Apply simple exponential smoothing to each pair, starting from its first month.

    Selects the value in ``ALPHAS`` with the lowest one-step-ahead squared error; ties go to the smallest alpha.
    Spark would interpret this recurrence step by step, so NumPy is used to vectorize each month's update
    across a whole batch of pairs and all alphas.
    """

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            units = batch["units"].flatten().to_numpy().reshape(len(batch), -1)
            row_idx = np.arange(len(batch))
            first_month = batch["first_month"].to_numpy()
            initial_level = units[row_idx, first_month]
            level = np.tile(initial_level, (len(ALPHAS), 1))
            squared_errors = np.zeros_like(level)
            for month, actual in enumerate(units.T):
                error = np.where(month > first_month, actual, initial_level) - level
                squared_errors += error * error
                level += ALPHAS[:, None] * error
            min_error = squared_errors.min(axis=0)
            best_alpha_idx = (
                squared_errors <= min_error + TIE_TOLERANCE * (1 + min_error)
            ).argmax(axis=0)
            yield pa.record_batch(
                {
                    **{key: batch[key] for key in PAIR_KEYS},
                    "n_months": units.shape[1] - first_month,
                    "alpha": ALPHAS[best_alpha_idx],
                    "forecast": level[best_alpha_idx, row_idx],
                }
            )

    return series_df.mapInArrow(
        smooth_batches,
        "shop_id long, item_id long, n_months int, alpha double, forecast double",
    )


def get_positive_demand(sales_df: DataFrame) -> DataFrame:
    """Return each pair's monthly ``units`` for the months with positive sales."""
    return sum_units_by(filter_positive_sales(sales_df), *PAIR_MONTH_KEYS)


def croston(demand_df: DataFrame, alpha: float) -> DataFrame:
    """Forecast each pair with Croston's method: smoothed demand size divided by smoothed inter-demand interval.

    The recurrence is unrolled into a weighted sum: each demand has weight ``alpha`` (1 for the first),
    decayed by a factor of ``1 - alpha`` for every later demand.
    """
    pair_window = Window.partitionBy(ITEM_SHOP_KEYS).orderBy("month_num")
    unbounded_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap = col("month_num") - lag("month_num").over(pair_window)
    n_later = count("*").over(unbounded_window) - row_number().over(pair_window)
    intervals_df = demand_df.withColumns({"gap": gap, "n_later": n_later})
    weight = when(isnull("gap"), 1.0).otherwise(alpha) * F.pow(
        lit(1 - alpha), "n_later"
    )
    smoothed_df = intervals_df.groupBy(PAIR_KEYS).agg(
        count("*").cast("int").alias("n_demands"),
        F.sum(weight * col("units")).alias("smoothed_size"),
        F.sum(weight * coalesce("gap", lit(1))).alias("smoothed_interval"),
    )
    return smoothed_df.withColumn(
        "forecast", col("smoothed_size") / col("smoothed_interval")
    )


def classify_demand(demand_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Classify each pair by its average demand interval (ADI) since its first sale and its size variability (CV^2)."""
    # Sums of integer units are exact. A running variance is not, and could push a value across a rounding boundary.
    units = col("units")
    variance_numerator = greatest(
        count("*") * F.sum(units * units) - F.sum(units) ** 2, lit(0.0)
    )
    stats_df = demand_df.groupBy(PAIR_KEYS).agg(
        count("*").cast("int").alias("selling_months"),
        F.round((calendar.n_months - F.min("month_num")) / count("*"), 9).alias(
            "mean_interval"
        ),
        F.round(variance_numerator / F.sum(units) ** 2, 9).alias("cv2"),
    )
    is_frequent = col("mean_interval") < ADI_THRESHOLD
    is_stable = col("cv2") < CV2_THRESHOLD
    pattern = (
        when(is_frequent & is_stable, "smooth")
        .when(is_frequent, "erratic")
        .when(is_stable, "intermittent")
    )
    return stats_df.withColumn("pattern_name", pattern.otherwise("lumpy"))


def exponential_smoothing_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast next month's units for every pair by exponential smoothing, with alpha tuned per pair."""
    data = open_data(spark, data_dir, settings)
    return smooth_exponentially(
        build_unit_series(data.clean, PAIR_KEYS, data.calendar.months)
    )


def intermittent_demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast monthly units for every pair with Croston's method, which suits intermittent demand."""
    return croston(
        get_positive_demand(open_data(spark, data_dir, settings).clean), CROSTON_ALPHA
    )


def demand_pattern_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify every pair with sales as smooth, erratic, intermittent or lumpy."""
    return classify_demand(
        get_positive_demand(open_data(spark, data_dir, settings).clean),
        settings.calendar,
    )
