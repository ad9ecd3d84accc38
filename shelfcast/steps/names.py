"""Queries for each step of encoding category and shop names for the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfcast.columns import ITEM_CODE_COLUMNS
from shelfcast.dataset import RetailData, open_data
from shelfcast.functions import text
from shelfcast.operators import dimensions


def join_item_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join items to their category names, dropping items with an unknown category."""
    data = open_data(spark, data_dir)
    items_df = dimensions.join_categories(data.items, data.table("item_categories"))
    return items_df.select("item_id", "item_category_id", "item_category_name")


def category_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's category group from its category name, before aliases are applied."""
    category_group = text.category_prefix(col("item_category_name"))
    return join_item_category(spark, data_dir).select(
        "item_id", category_group.alias("category_group")
    )


def category_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's category group after applying the manually maintained aliases."""
    data = open_data(spark, data_dir)
    category_groups_df = dimensions.add_category_group(
        data.table("item_categories"), data.table("name_aliases")
    )
    return dimensions.join_categories(data.items, category_groups_df).select(
        "item_id", "category_group"
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label encoding mapping: each group and category code in use, with its item count."""
    item_codes_df = open_data(spark, data_dir).item_codes
    return item_codes_df.groupBy("category_group", *ITEM_CODE_COLUMNS).agg(
        count("*").alias("n_items")
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalog columns used by the feature tables: the item ID and its two codes."""
    return open_data(spark, data_dir).item_codes.select("item_id", *ITEM_CODE_COLUMNS)


def join_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its item's codes (null if the item has none)."""
    data = open_data(spark, data_dir)
    return dimensions.attach_item_codes(data.requests, data.item_codes).select(
        *data.requests.columns, *ITEM_CODE_COLUMNS
    )


def _requests_per_city(data: RetailData, shop_cities_df: DataFrame) -> DataFrame:
    shop_requests_df = shop_cities_df.join(
        data.requests.groupBy("shop_id").count(), "shop_id", "left"
    ).fillna({"count": 0})
    return shop_requests_df.groupBy("city").agg(
        count("*").alias("n_shops"), F.sum("count").alias("n_requests")
    )


def city_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shops and requests per raw city parsed from the shop names. Useful for spotting misspellings."""
    data = open_data(spark, data_dir)
    return _requests_per_city(
        data, data.table("shops").withColumn("city", text.first_word(col("shop_name")))
    )


def city_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shops and requests per city after applying the manually maintained aliases."""
    data = open_data(spark, data_dir)
    return _requests_per_city(
        data,
        dimensions.extract_shop_cities(data.table("shops"), data.table("name_aliases")),
    )


def join_shop_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its shop's city code (null if the shop has none)."""
    data = open_data(spark, data_dir)
    return dimensions.attach_shop_codes(data.requests, data.shop_codes).select(
        *data.requests.columns, "city_code"
    )
