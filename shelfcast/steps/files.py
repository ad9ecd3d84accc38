"""Queries that round-trip tables through each file format the jobs write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULTS, Settings
from shelfcast.dataset import open_data
from shelfcast.execution import save_table, new_scratch_path
from shelfcast.features.tables import build_history_features, build_request_features
from shelfcast.forecasts.trend import predict_trends
from shelfcast.operators.rules import apply_forecast_rules
from shelfcast.sources.csv_files import read_csv, write_csv
from shelfcast.sources.forecast_store import ForecastStore, read_forecast_file


def feature_csv_sink(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the request feature table to CSV and read it back, preserving nulls for cold-start pairs."""
    data = open_data(spark, data_dir, settings)
    path = new_scratch_path(spark, "features")
    features_df = build_request_features(data)
    write_csv(features_df, path)
    return read_csv(spark, path, features_df.schema)


def feature_table_roundtrip(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the history feature table to Parquet and read it back, as the training job does."""
    return save_table(
        build_history_features(open_data(spark, data_dir, settings)),
        new_scratch_path(spark, "features"),
    )


def forecast_csv_sink(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the trend forecast and read it back from the forecast file."""
    data = open_data(spark, data_dir, settings)
    store = ForecastStore(spark, new_scratch_path(spark, "trend-forecast"))
    return read_forecast_file(
        spark,
        store.publish(
            apply_forecast_rules(predict_trends(data), data.overrides, settings)
        ).path,
    )
