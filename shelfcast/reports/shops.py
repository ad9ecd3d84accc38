"""Shop trading periods and duplicate shop detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    lag,
    least,
    lit,
    row_number,
    size,
)

from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.dataset import open_data
from shelfcast.execution import materialize
from shelfcast.functions.text import words
from shelfcast.operators.history import filter_positive_sales, sum_units_by

MAX_GAP_DAYS = 7
MIN_NAME_SIMILARITY = 0.5
MAX_SHARED_DAYS_PERCENT = 20


def find_trading_periods(clean_sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Sessionize each shop's trading days, splitting at gaps over a week. Window partitions hold one row per day."""
    shop_window = Window.partitionBy("shop_id").orderBy("sale_day")
    is_new_period = (
        datediff("sale_day", lag("sale_day").over(shop_window)) > MAX_GAP_DAYS
    )
    daily = sum_units_by(
        filter_positive_sales(clean_sales), "shop_id", "sale_day"
    ).withColumn("reopens", is_new_period)
    periods = (
        daily.withColumn("spell", count_if("reopens").over(shop_window))
        .groupBy("shop_id", "spell")
        .agg(
            F.min("sale_day").alias("first_day"),
            F.max("sale_day").alias("last_day"),
            count("*").cast("int").alias("trading_days"),
            F.sum("units").alias("units"),
            (
                datediff(lit(calendar.end.isoformat()), F.max("sale_day"))
                <= MAX_GAP_DAYS
            ).alias("is_current"),
        )
    )
    return periods.drop("spell")


def find_similar_name_candidates(shops: DataFrame, min_similarity: float) -> DataFrame:
    """Return all (``shop_a``, ``shop_b``) pairs whose ``words`` could reach a Jaccard similarity of ``min_similarity``.

    Uses prefix filtering (Bayardo et al. 2007): with tokens sorted by ascending frequency, similar names must
    share a prefix token. This avoids most joins on frequent tokens and produces no false negatives.
    """
    tokens = shops.select(
        "shop_id", size("words").alias("n_words"), explode("words").alias("word")
    )
    frequency_window = Window.partitionBy("shop_id").orderBy("count", "word")
    ranked = tokens.join(tokens.groupBy("word").count(), "word").withColumn(
        "place", row_number().over(frequency_window)
    )
    prefixes = ranked.filter(
        col("place") <= col("n_words") - ceil(col("n_words") * min_similarity) + 1
    )
    left, right = (
        prefixes.select("word", col("shop_id").alias(name))
        for name in ("shop_a", "shop_b")
    )
    return left.join(right, "word").filter("shop_a < shop_b").drop("word").distinct()


def find_duplicate_shops(shops: DataFrame, sales: DataFrame) -> DataFrame:
    """Find shops with similar names and few shared trading days. Day arrays are bounded by the calendar length."""
    trading_days = filter_positive_sales(sales).select("shop_id", "sale_day").distinct()
    days_by_shop = trading_days.groupBy("shop_id").agg(
        collect_list("sale_day").alias("days")
    )
    tokenized = shops.select(
        "shop_id", array_distinct(words(col("shop_name"))).alias("words")
    )
    profiles = materialize(tokenized.join(days_by_shop, "shop_id"))

    candidates = find_similar_name_candidates(profiles, MIN_NAME_SIMILARITY)
    for side in "ab":
        candidates = candidates.join(
            profiles.toDF(f"shop_{side}", f"words_{side}", f"days_{side}"),
            f"shop_{side}",
        )
    similarity = size(array_intersect("words_a", "words_b")) / size(
        array_union("words_a", "words_b")
    )
    shared_days = size(array_intersect("days_a", "days_b"))
    has_low_overlap = (
        shared_days * 100
        <= least(size("days_a"), size("days_b")) * MAX_SHARED_DAYS_PERCENT
    )
    return candidates.filter(
        (similarity >= MIN_NAME_SIMILARITY) & has_low_overlap
    ).select(
        "shop_a",
        "shop_b",
        similarity.alias("name_similarity"),
        shared_days.alias("shared_days"),
    )


def shop_trading_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each shop's trading periods, so that closed months are not mistaken for zero demand."""
    return find_trading_periods(
        open_data(spark, data_dir, settings).clean, settings.calendar
    )


def duplicate_shop_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report likely duplicate shops as candidates for the manually maintained shop merge list."""
    data = open_data(spark, data_dir, settings)
    return find_duplicate_shops(data.table("shops"), data.accepted)
