"""Diagnostics for model inputs before training: dataset size, feature drift and lag correlations."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    inline,
    lit,
    log,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from shelfcast.columns import PAIR_KEYS
from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.dataset import RetailData, open_data
from shelfcast.execution import materialize, run_concurrently
from shelfcast.functions.numbers import null_to_zero, total
from shelfcast.operators.calendar import build_month_dimension
from shelfcast.operators.frames import exclude_pairs, feature_names
from shelfcast.operators.history import build_unit_series
from shelfcast.operators.skew import look_up

# Bin edges for measuring drift in monthly units. Each bin includes its upper edge.
DRIFT_EDGES = (float("-inf"), 0, 1, 2, 5, 20, float("inf"))


def build_lag_range(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one row per ``lag_months`` value, from 1 to the index of the calendar's last month."""
    return (
        build_month_dimension(spark, calendar)
        .filter("month_num > 0")
        .select(col("month_num").alias("lag_months"))
    )


def add_frame_weights(pairs_df: DataFrame, data: RetailData, how: str) -> DataFrame:
    """Add each shop-item pair's row counts in the ``training`` and ``scoring`` datasets.

    ``pairs_df`` contains the pairs with history; a ``full`` join also includes requested pairs with no history.
    """
    request_counts_df = data.requests.groupBy(PAIR_KEYS).agg(
        count("*").alias("scoring")
    )
    excluded_df = (
        data.excluded.select(PAIR_KEYS).distinct().withColumn("training", lit(0))
    )
    weighted_df = pairs_df.join(excluded_df, PAIR_KEYS, "left").fillna({"training": 1})
    return weighted_df.join(request_counts_df, PAIR_KEYS, how).fillna(
        0, ["training", "scoring"]
    )


def stability_index(units: Column) -> Column:
    """Return an aggregate for the population stability index (PSI) of ``units``, training vs. scoring weights.

    Each bin count is smoothed by adding 0.5, so that an empty bin does not make the index infinite.
    """
    bins = [(units > low) & (units <= high) for low, high in pairwise(DRIFT_EDGES)]

    def bin_shares(weight_col: str) -> list[Column]:
        return [
            (total(weight_col, in_bin) + 0.5) / (total(weight_col) + len(bins) / 2)
            for in_bin in bins
        ]

    return sum(
        (q - p) * log(q / p)
        for p, q in zip(bin_shares("training"), bin_shares("scoring"), strict=True)
    )


def month_correlations(
    monthly_df: DataFrame, labels_df: DataFrame, n_pairs: int
) -> DataFrame:
    """Correlate each month's ``cnt`` and ``price`` with the materialized labels; null if either variable is constant.

    Of the ``n_pairs`` pairs, those with no row are treated as 0. Their contribution to the sums is derived from their
    count, so only existing rows are read.
    """
    n_rows, n_pairs = count("*"), max(n_pairs, 1)

    def sum_of_squares(column: str) -> Column:
        return n_rows * (var_pop(column) + avg(column) ** 2 * (1 - n_rows / n_pairs))

    label_mean, label_sum_sq = labels_df.agg(
        total("label") / n_pairs, null_to_zero(sum_of_squares("label"))
    ).first()

    def correlation(column: str) -> Column:
        cross_products = n_rows * (
            covar_pop(column, "label") + avg(column) * (avg("label") - label_mean)
        )
        return try_divide(cross_products, sqrt(sum_of_squares(column) * label_sum_sq))

    by_month = (
        look_up(monthly_df, labels_df, PAIR_KEYS)
        .fillna({"label": 0})
        .groupBy("month_num")
    )
    return by_month.agg(
        correlation("item_cnt_month").alias("cnt"),
        correlation("log_price").alias("price"),
    )


def frame_shapes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows, features and inactive rows per dataset from each pair's latest sales, without building datasets."""
    data = open_data(spark, data_dir, settings)
    calendar = settings.calendar
    target_months = {"training": calendar.last, "scoring": calendar.n_months}
    latest_sales_df = data.accepted.groupBy(PAIR_KEYS).agg(
        *[
            expr(
                f"max(month_num) FILTER (WHERE item_cnt_day > 0 AND month_num < {target_month}) AS {dataset}_sale"
            )
            for dataset, target_month in target_months.items()
        ]
    )

    def build_shape(window: int, dataset: str) -> Column:
        latest_sale = col(f"{dataset}_sale")
        return struct(
            lit(window).alias("window_months"),
            lit(dataset).alias("frame_name"),
            total(dataset).alias("n_rows"),
            lit(len(feature_names(window, settings.optional_features))).alias(
                "n_features"
            ),
            total(
                dataset,
                latest_sale.isNull() | (latest_sale <= target_months[dataset] - window),
            ).alias("n_idle"),
        )

    shapes = array(
        *[
            build_shape(window, dataset)
            for window in settings.windows
            for dataset in target_months
        ]
    )
    return (
        add_frame_weights(latest_sales_df, data, "full")
        .agg(shapes.alias("shapes"))
        .select(inline("shapes"))
    )


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the drift in each quantity lag between the training pairs and the forecast requests with history."""
    data = open_data(spark, data_dir, settings)
    calendar = settings.calendar
    series_df = add_frame_weights(
        build_unit_series(data.clean, PAIR_KEYS, calendar.months), data, "left"
    )
    histogram_df = (
        series_df.select(
            "training", "scoring", posexplode("units").alias("month_num", "value")
        )
        .groupBy("month_num", "value")
        .agg(F.sum("training").alias("training"), F.sum("scoring").alias("scoring"))
    )
    # A month's lag relative to the forecast month is one greater than its lag relative to the label month.
    samples_df = histogram_df.selectExpr(
        "value",
        f"stack(2, {calendar.last} - month_num, training, 0L, {calendar.n_months} - month_num, 0L, scoring)"
        " AS (lag_months, training, scoring)",
    )
    value = col("value")
    weighted_means = [
        try_divide(F.sum(value * col(dataset)), F.sum(dataset)).alias(f"{dataset}_mean")
        for dataset in ("training", "scoring")
    ]
    by_lag = (
        build_lag_range(spark, calendar)
        .join(samples_df, "lag_months", "left")
        .groupBy("lag_months")
    )
    return by_lag.agg(*weighted_means, stability_index(value).alias("psi"))


def lag_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the correlation of each quantity and price lag with the label, to help choose window lengths."""
    data = open_data(spark, data_dir, settings)
    calendar = settings.calendar
    monthly_df = exclude_pairs(data.monthly, data.excluded)
    last_month_df = monthly_df.filter(col("month_num") == calendar.last).selectExpr(
        *PAIR_KEYS, "item_cnt_month AS label"
    )
    pairs_df = exclude_pairs(data.pairs, data.excluded)
    labels_df, n_pairs = run_concurrently(
        spark, [partial(materialize, last_month_df), pairs_df.count]
    )
    lags_df = month_correlations(monthly_df, labels_df, n_pairs).withColumn(
        "lag_months", calendar.last - col("month_num")
    )
    wide_df = build_lag_range(spark, calendar).join(
        lags_df.drop("month_num"), "lag_months", "left"
    )
    return wide_df.unpivot("lag_months", None, "measure", "correlation").select(
        "measure", "lag_months", "correlation"
    )
