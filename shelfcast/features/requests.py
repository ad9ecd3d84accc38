"""Additional features for each forecast request: recent demand, group-level demand and prices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lit,
    max_by,
    sqrt,
    when,
)

from shelfcast.columns import PAIR_KEYS, PAIR_MONTH_KEYS
from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.dataset import open_data
from shelfcast.execution import materialize
from shelfcast.functions.dates import in_months, month_label
from shelfcast.functions.numbers import total
from shelfcast.operators.dimensions import attach_category, attach_shop_codes
from shelfcast.operators.history import attach_history, aggregate_monthly_sales
from shelfcast.operators.skew import look_up

DEMAND_SPANS = (3, 6, 12, 34)
VOLATILITY_SPAN = 12

# Maps each group-mean feature to its grouping keys, which are also the join keys to the requests.
DEMAND_GROUPS = {
    "item_mean": ["item_id"],
    "shop_mean": ["shop_id"],
    "category_mean": ["item_category_id"],
    "shop_category_mean": ["shop_id", "item_category_id"],
    "city_item_mean": ["city_code", "item_id"],
}


def compute_recent_demand(sales_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute each pair's trailing unit totals, 12-month sales frequency and volatility, and days since last sale."""
    last_sale = F.max(when(col("item_cnt_day") > 0, col("sale_day")))
    monthly_df = aggregate_monthly_sales(sales_df, last_sale.alias("last_sale"))
    units = col("item_cnt_month")
    n = VOLATILITY_SPAN
    in_last_year = in_months(calendar.trailing(n))
    variance = (
        n * total(units * units, in_last_year) - total(units, in_last_year) ** 2
    ) / n**2
    return monthly_df.groupBy(PAIR_KEYS).agg(
        *[
            total(units, in_months(calendar.trailing(span))).alias(f"units_{span}")
            for span in DEMAND_SPANS
        ],
        count_if(in_last_year & (units > 0)).cast("int").alias(f"selling_months_{n}"),
        sqrt(greatest(variance, lit(0.0))).alias(f"stddev_{n}"),
        datediff(lit(calendar.end.isoformat()), F.max("last_sale")).alias(
            "days_since_sale"
        ),
    )


def compute_group_means(requests_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Compute the mean ``units`` per pair for each group a request belongs to. Null join keys never match."""

    def join_group_mean(df: DataFrame, feature_name: str) -> DataFrame:
        keys = DEMAND_GROUPS[feature_name]
        return look_up(
            df, pairs_df.groupBy(keys).agg(avg("units").alias(feature_name)), keys
        )

    return reduce(join_group_mean, DEMAND_GROUPS, requests_df).select(
        "request_id", *DEMAND_GROUPS
    )


def get_last_known_prices(
    requests_df: DataFrame, sales_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return each request's latest monthly price and its ratio to the item's overall mean price.

    Uses the price in the request's shop, falling back to the item's price across all shops.
    """
    grouped = sales_df.filter("item_price > 0").groupBy(PAIR_MONTH_KEYS)
    pair_monthly_df = materialize(
        grouped.agg(
            F.sum("item_price").alias("price_sum"), count("*").alias("n_prices")
        )
    )
    item_monthly_df = pair_monthly_df.groupBy("month_num", "item_id").agg(
        F.sum("price_sum").alias("price_sum"), F.sum("n_prices").alias("n_prices")
    )
    latest_month = F.max("month_num")
    latest_price = max_by(col("price_sum") / col("n_prices"), "month_num")
    pair_prices_df = pair_monthly_df.groupBy(PAIR_KEYS).agg(
        latest_month.alias("pair_month"), latest_price.alias("pair_price")
    )
    item_prices_df = item_monthly_df.groupBy("item_id").agg(
        latest_month.alias("item_month"),
        latest_price.alias("item_price"),
        (F.sum("price_sum") / F.sum("n_prices")).alias("usual_price"),
    )
    source = (
        when(isnotnull("pair_price"), "pair")
        .when(isnotnull("item_price"), "item")
        .otherwise("none")
    )
    price = coalesce("pair_price", "item_price")
    return (
        look_up(requests_df, pair_prices_df, PAIR_KEYS)
        .transform(look_up, item_prices_df, ["item_id"])
        .withColumn("month_num", coalesce("pair_month", "item_month"))
        .select(
            "request_id",
            source.alias("price_source"),
            month_label(calendar).alias("price_month"),
            price.alias("last_price"),
            (price / col("usual_price")).alias("price_ratio"),
        )
    )


def recent_demand_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return demand level, volatility and recency per request. Pairs without history get zeros and a null recency."""
    data = open_data(spark, data_dir, settings)
    features_df = attach_history(
        data.requests, compute_recent_demand(data.clean, data.calendar)
    ).drop(*PAIR_KEYS, "is_cold")
    return features_df.fillna(
        0, [name for name in features_df.columns if name != "days_since_sale"]
    )


def group_demand_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return last month's mean demand for each request's item, shop, category and city, including cold-start pairs."""
    data = open_data(spark, data_dir, settings)

    def attach_dimensions(df: DataFrame) -> DataFrame:
        return attach_shop_codes(attach_category(df, data.items), data.shop_codes)

    last_month_df = (
        data.recent_monthly(1)
        .groupBy(PAIR_KEYS)
        .agg(total("item_cnt_month").alias("units"))
    )
    return compute_group_means(
        attach_dimensions(data.requests), materialize(attach_dimensions(last_month_df))
    )


def request_price_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each request's last known price, its source and its ratio to the item's mean price."""
    data = open_data(spark, data_dir, settings)
    return get_last_known_prices(data.requests, data.clean, data.calendar)
