"""Category group and city dimensions, and their label encoding for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, coalesce, col, dense_rank, when

from shelfcast.columns import CODE_COLUMNS, ITEM_CODE_COLUMNS, UNKNOWN
from shelfcast.functions.text import category_prefix, first_word

# Maps each item code column to the label column it encodes.
CATEGORY_LABELS = {
    "item_category_common": "category_group",
    "item_category_code": "item_category_name",
}


def apply_aliases(
    df: DataFrame, column: str, aliases: DataFrame, kind: str
) -> DataFrame:
    """Replace the values of ``column`` that exactly match an alias of ``kind``. Aliases are not applied recursively."""
    corrections = aliases.filter(col("alias_kind") == kind).select(
        "raw_name", "new_name"
    )
    joined = df.join(corrections, col(column) == col("raw_name"), "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(df.columns)


def encode_labels(dimension: DataFrame, label_columns: dict[str, str]) -> DataFrame:
    """Encode each label column as consecutive integers from 0, in code point order. Nulls stay null.

    ``label_columns`` maps each output column to its label column. Intended for the category and shop dimensions,
    which do not grow with sales volume; use :mod:`shelfcast.operators.ranking` for tables that do.
    """
    return dimension.withColumns(
        {
            code: when(
                col(label).isNotNull(),
                dense_rank().over(Window.orderBy(asc_nulls_last(label))) - 1,
            )
            for code, label in label_columns.items()
        }
    )


def add_category_group(categories: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``category_group``: the category name's prefix, with aliases applied."""
    with_group = categories.withColumn(
        "category_group", category_prefix(col("item_category_name"))
    )
    return apply_aliases(with_group, "category_group", aliases, "category")


def join_categories(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Join items to their categories, dropping items with an unknown category."""
    return items.join(categories, "item_category_id")


def filter_used_categories(items: DataFrame, categories: DataFrame) -> DataFrame:
    return categories.join(
        items.select("item_category_id").distinct(), "item_category_id", "semi"
    )


def item_codes(
    items: DataFrame, categories: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return each item's category group, group code and category code. Only categories in use are encoded."""
    encoded = encode_labels(
        add_category_group(filter_used_categories(items, categories), aliases),
        CATEGORY_LABELS,
    )
    return join_categories(items, encoded).select(
        "item_id", "category_group", *ITEM_CODE_COLUMNS
    )


def extract_shop_cities(shops: DataFrame, aliases: DataFrame) -> DataFrame:
    """Extract each shop's ``city``: the first word of its name, with aliases applied."""
    cities = shops.select("shop_id", first_word(col("shop_name")).alias("city"))
    return apply_aliases(cities, "city", aliases, "city")


def shop_codes(shops: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each shop's city and city code. All shops are encoded, with or without sales."""
    return encode_labels(extract_shop_cities(shops, aliases), {"city_code": "city"})


def attach_item_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    return df.join(codes.select("item_id", *ITEM_CODE_COLUMNS), "item_id", "left")


def attach_shop_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    return df.join(codes.select("shop_id", "city_code"), "shop_id", "left")


def attach_codes(
    df: DataFrame, item_lookup: DataFrame, shop_lookup: DataFrame
) -> DataFrame:
    """Append the three code columns. Rows with unknown items or shops are kept, with null codes."""
    return attach_shop_codes(
        attach_item_codes(df, item_lookup), shop_lookup
    ).selectExpr(*df.columns, *CODE_COLUMNS)


def attach_category(df: DataFrame, items: DataFrame, how: str = "left") -> DataFrame:
    """Add ``item_category_id``. Items without one get null, or are dropped if ``how`` is ``inner``."""
    return df.join(items.select("item_id", "item_category_id").dropna(), "item_id", how)


def attach_category_or_unknown(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``item_category_id``, with -1 for items that have none."""
    return attach_category(df, items).fillna({"item_category_id": UNKNOWN})
