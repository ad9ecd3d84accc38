"""Naive baseline forecasts, backtested month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from shelfcast.columns import PAIR_KEYS
from shelfcast.config import DEFAULTS, Settings
from shelfcast.dataset import open_data
from shelfcast.operators.calendar import label_months
from shelfcast.operators.history import build_unit_series

# Each baseline forecasts the mean of the units at the given monthly lags, or 0 if it has no lags.
BASELINE_LAGS = {
    "zero": (),
    "last_month": (1,),
    "mean_3": (1, 2, 3),
    "last_year": (12,),
}


def evaluate_baselines(
    series_df: DataFrame, rules: dict[str, tuple[int, ...]]
) -> DataFrame:
    """Compute each baseline's MSE and MAE for every month with all lags available, over pairs with prior history."""
    max_lag = max(lag for lags in rules.values() for lag in lags)
    monthly_df = series_df.select("*", posexplode("units").alias("month_num", "actual"))
    targets_df = monthly_df.filter(
        (col("month_num") >= max_lag) & (col("month_num") > col("first_month"))
    )

    def build_metrics(rule_name: str, lags: tuple[int, ...]) -> Column:
        error = sum(expr(f"units[month_num - {lag}]") for lag in lags) / max(
            len(lags), 1
        ) - col("actual")
        return struct(
            lit(rule_name).alias("rule_name"),
            count("*").alias("n_pairs"),
            avg(error * error).alias("mse"),
            avg(F.abs(error)).alias("mae"),
        )

    scores = array(
        *[build_metrics(rule_name, lags) for rule_name, lags in rules.items()]
    )
    return (
        targets_df.groupBy("month_num")
        .agg(scores.alias("scores"))
        .select("month_num", inline("scores"))
    )


def baseline_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the MSE and MAE of the four baselines for every month from the second year on."""
    data = open_data(spark, data_dir, settings)
    scores_df = evaluate_baselines(
        build_unit_series(data.clean, PAIR_KEYS, data.calendar.months), BASELINE_LAGS
    )
    return label_months(scores_df, data.calendar, "target_month")
