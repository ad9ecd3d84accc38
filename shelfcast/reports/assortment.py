"""Shop assortment size and overlap, estimated from fixed-size sketches.

Sketches ignore duplicates, so the input needs no deduplication. They also support partial aggregation,
so large shops do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.dataset import open_data
from shelfcast.execution import (
    materialize,
    repartition_across_cores,
    save_table,
    new_scratch_path,
)
from shelfcast.operators.calendar import label_months
from shelfcast.operators.history import filter_positive_sales

# 2^13 HyperLogLog registers and 2^12 theta entries give standard errors of about 1.2% and 1.6%.
HLL_BITS = 13
THETA_BITS = 12


def build_monthly_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the items sold per shop and month."""
    return (
        filter_positive_sales(sales)
        .groupBy("shop_id", "month_num")
        .agg(hll_sketch_agg("item_id", HLL_BITS).alias("sketch"))
    )


def estimate_trailing_assortments(
    sketches: DataFrame, calendar: Calendar, window_sizes: Sequence[int]
) -> DataFrame:
    """Estimate distinct items per shop for the trailing windows ending in each month, omitting empty windows."""
    months = explode(sequence(lit(0), lit(calendar.last))).alias("month_num")
    month_spine = sketches.select("shop_id").distinct().select("shop_id", months)
    shop_window = Window.partitionBy("shop_id").orderBy("month_num")
    estimates = {
        str(size): hll_sketch_estimate(
            hll_union_agg("sketch").over(shop_window.rowsBetween(1 - size, 0))
        )
        for size in window_sizes
    }
    dense_df = repartition_across_cores(
        month_spine.join(sketches, ["shop_id", "month_num"], "left"), "shop_id"
    )
    long_df = dense_df.withColumns(estimates).unpivot(
        ["shop_id", "month_num"], list(estimates), "window_months", "n_items"
    )
    return long_df.filter("n_items > 0").withColumn(
        "window_months", col("window_months").cast("int")
    )


def estimate_assortment_overlaps(sales: DataFrame) -> DataFrame:
    """Estimate pairwise Jaccard similarity of assortments. After one sales scan, cost depends only on shop count."""
    sketch = theta_sketch_agg("item_id", THETA_BITS).alias("items")
    sketches = materialize(filter_positive_sales(sales).groupBy("shop_id").agg(sketch))
    left = sketches.toDF("shop_a", "items_a")
    right = sketches.toDF("shop_b", "items_b")
    shop_pairs = repartition_across_cores(left, "shop_a").join(
        right, col("shop_a") < col("shop_b")
    )
    intersection_size = theta_sketch_estimate(theta_intersection("items_a", "items_b"))
    union_size = theta_sketch_estimate(theta_union("items_a", "items_b", THETA_BITS))
    return shop_pairs.select(
        "shop_a",
        "shop_b",
        least(intersection_size / union_size, lit(1.0)).alias("overlap"),
    )


def approx_active_assortment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store one sketch per shop and month, and use them to estimate assortment size for all trailing windows."""
    data = open_data(spark, data_dir, settings)
    sketches = save_table(
        build_monthly_sketches(data.accepted),
        new_scratch_path(spark, "assortment-sketches"),
    )
    return label_months(
        estimate_trailing_assortments(sketches, data.calendar, settings.windows),
        data.calendar,
        "end_month",
    )


def approx_shop_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate pairwise assortment overlap, to find proxies for shops with little history."""
    return estimate_assortment_overlaps(open_data(spark, data_dir, settings).accepted)
