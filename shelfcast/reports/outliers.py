"""Price and quantity outliers, based on the data distribution rather than the fixed limits.

Rows are first counted by item and distinct value, which greatly reduces the data volume. Quantiles are
then computed from distributed cumulative counts, so they are exact regardless of group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelfcast.columns import PAIR_KEYS
from shelfcast.config import DEFAULTS, Limits, Settings
from shelfcast.dataset import open_data
from shelfcast.execution import materialize
from shelfcast.functions.numbers import total
from shelfcast.operators.cleaning import deduplicate_sales, nan_as_null
from shelfcast.operators.dimensions import attach_category_or_unknown
from shelfcast.operators.ranking import median, quantile, rank_values
from shelfcast.operators.skew import look_up

MIN_PRICE_OBSERVATIONS = 10
PRICE_OUTLIER_FACTOR = 5
TAIL_QUANTILES = {"p50": 0.5, "p99": 0.99, "p999": 0.999}


def find_price_outliers(clean_sales: DataFrame) -> DataFrame:
    """Find prices over five times or under a fifth of the item's median, for items with at least ten observations."""
    counts = (
        clean_sales.filter("item_price > 0")
        .groupBy("item_id", "item_price")
        .agg(count("*").alias("occurrences"))
    )
    ranked = rank_values(counts, ["item_id"], "item_price").filter(
        col("values_total") >= MIN_PRICE_OBSERVATIONS
    )
    medians = ranked.groupBy("item_id").agg(median("item_price").alias("median_price"))
    price = col("item_price")
    median_price = col("median_price")
    side = when(price > PRICE_OUTLIER_FACTOR * median_price, "high").when(
        PRICE_OUTLIER_FACTOR * price < median_price, "low"
    )
    prices = look_up(ranked.select("item_id", "item_price"), medians, ["item_id"])
    return prices.withColumn("side", side).dropna()


def compute_tail_quantiles(
    sales: DataFrame, items: DataFrame, limits: Limits
) -> DataFrame:
    """Compute upper quantiles of raw prices and quantities per category, and count the values above the limits."""
    measures = [col("item_price").alias("price"), col("item_cnt_day").alias("quantity")]
    values = (
        nan_as_null(sales)
        .unpivot("item_id", measures, "measure", "value")
        .filter("value IS NOT NULL")
    )
    per_item = attach_category_or_unknown(
        values.groupBy("item_id", "measure", "value").count(), items
    )
    group_keys = ["item_category_id", "measure"]
    counts = per_item.groupBy(*group_keys, "value").agg(
        F.sum("count").alias("occurrences")
    )
    limit = when(col("measure") == "price", limits.max_price).otherwise(
        limits.max_quantity
    )
    return (
        rank_values(counts, group_keys, "value")
        .groupBy(group_keys)
        .agg(
            F.sum("occurrences").alias("n_values"),
            total("occurrences", col("value") > limit).alias("n_over_limit"),
            *[
                quantile("value", probability).alias(name)
                for name, probability in TAIL_QUANTILES.items()
            ],
        )
    )


def item_price_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report likely price typos: cleaned sales priced within the fixed limit but far from the item's median."""
    data = open_data(spark, data_dir, settings)
    outliers = look_up(
        data.accepted,
        materialize(find_price_outliers(data.clean)),
        ["item_id", "item_price"],
        "inner",
    )
    return deduplicate_sales(outliers).select(
        "sale_day", *PAIR_KEYS, "item_price", "median_price", "side"
    )


def approx_outlier_limits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report raw price and quantity quantiles per category, for comparison with the fixed outlier limits."""
    data = open_data(spark, data_dir, settings)
    return compute_tail_quantiles(
        data.table("daily_sales"), data.items, settings.limits
    )
