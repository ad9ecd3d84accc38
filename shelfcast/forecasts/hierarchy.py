"""Hierarchical forecasts based on item and shop totals, which are less noisy than individual pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from shelfcast.columns import PAIR_KEYS
from shelfcast.config import DEFAULTS, Settings
from shelfcast.dataset import open_data
from shelfcast.execution import cached, materialize, release
from shelfcast.functions.dates import in_months
from shelfcast.functions.numbers import clip, null_to_zero, total
from shelfcast.operators.dimensions import attach_category
from shelfcast.operators.history import filter_positive_sales, sum_units_by
from shelfcast.operators.skew import look_up

RECENT_MONTHS = 3
BASE_MONTHS = 12
IPF_ITERATIONS = 10


def allocate_to_shops(
    requests_df: DataFrame, pairs_df: DataFrame, n_months: int, cap: float
) -> DataFrame:
    """Allocate each item's monthly units to shops by their share of its category, falling back to their overall share.

    ``pairs_df`` is a materialized table of positive ``units`` over ``n_months``. Both inputs need the category column.
    """
    category_col = "item_category_id"
    item_forecasts_df = pairs_df.groupBy("item_id").agg(
        (F.sum("units") / n_months).alias("item_forecast")
    )
    category_totals_df = pairs_df.groupBy(category_col).agg(
        F.sum("units").alias("category_units")
    )
    shop_category_totals_df = pairs_df.groupBy("shop_id", category_col).agg(
        F.sum("units").alias("shelf_units")
    )
    shop_shares_df = (
        pairs_df.groupBy("shop_id")
        .agg(F.sum("units").alias("units"))
        .select(
            "shop_id",
            (col("units") / pairs_df.agg(F.sum("units")).scalar()).alias(
                "overall_share"
            ),
        )
    )
    share = coalesce(
        null_to_zero("shelf_units") / col("category_units"),
        null_to_zero("overall_share"),
    )
    return (
        look_up(requests_df, item_forecasts_df, ["item_id"])
        .transform(look_up, category_totals_df, [category_col])
        .transform(look_up, shop_category_totals_df, ["shop_id", category_col])
        .transform(look_up, shop_shares_df, ["shop_id"])
        .select(
            "request_id",
            null_to_zero("item_forecast").alias("item_forecast"),
            share.alias("shop_share"),
        )
        .withColumn(
            "item_cnt_month", clip(col("item_forecast") * col("shop_share"), cap)
        )
    )


def fit_proportionally(pairs_df: DataFrame, n_iterations: int) -> DataFrame:
    """Run iterative proportional fitting: scale ``base_forecast`` to the item and then the shop totals of ``target``.

    ``pairs_df`` must be materialized. Each value is its base times an item factor times a shop factor, so only the
    shop factors are carried between iterations. The pairs stay partitioned by item and are not reshuffled in the
    loop; an item has one row per shop.
    """
    base = col("base_forecast")
    item_window = Window.partitionBy("item_id")

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return null_to_zero(try_divide(numerator, denominator))

    def scale_to_item_totals(df: DataFrame, shop_factors_df: DataFrame) -> DataFrame:
        factor = safe_divide(
            F.sum("target").over(item_window),
            F.sum(base * col("shop_factor")).over(item_window),
        )
        return (
            df.join(shop_factors_df, "shop_id")
            .withColumn("scaled", base * factor)
            .drop("shop_factor")
        )

    factors_df = prev_factors_df = (
        pairs_df.select("shop_id").distinct().withColumn("shop_factor", lit(1.0))
    )
    with cached(
        pairs_df.repartition("item_id").sortWithinPartitions("item_id")
    ) as partitioned_df:
        for _ in range(n_iterations):
            release(prev_factors_df)
            prev_factors_df = factors_df
            by_shop = scale_to_item_totals(partitioned_df, prev_factors_df).groupBy(
                "shop_id"
            )
            factors_df = materialize(
                by_shop.agg(
                    safe_divide(F.sum("target"), F.sum("scaled")).alias("shop_factor")
                )
            )
    fitted_df = scale_to_item_totals(pairs_df, prev_factors_df).join(
        factors_df, "shop_id"
    )
    return fitted_df.selectExpr(
        *PAIR_KEYS, "base_forecast", "scaled * shop_factor AS forecast"
    )


def top_down_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each request as a share of its item's recent chain-wide demand. Also covers pairs without history."""
    data = open_data(spark, data_dir, settings)
    pairs_df = materialize(
        attach_category(
            sum_units_by(filter_positive_sales(data.recent(RECENT_MONTHS)), *PAIR_KEYS),
            data.items,
        )
    )
    return allocate_to_shops(
        attach_category(data.requests, data.items),
        pairs_df,
        RECENT_MONTHS,
        settings.cap,
    )


def reconcile_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each pair's 12-month mean with its item's and its shop's mean monthly totals for the last quarter."""
    data = open_data(spark, data_dir, settings)
    pairs_df = (
        filter_positive_sales(data.recent(BASE_MONTHS))
        .groupBy(PAIR_KEYS)
        .agg(
            (total("item_cnt_day") / BASE_MONTHS).alias("base_forecast"),
            (
                total("item_cnt_day", in_months(data.calendar.trailing(RECENT_MONTHS)))
                / RECENT_MONTHS
            ).alias("target"),
        )
    )
    return fit_proportionally(materialize(pairs_df), IPF_ITERATIONS)
