"""Category codes that remain stable across catalog updates.

Re-encoding from scratch would shift the codes whenever a category is added or removed, invalidating saved models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from shelfcast.columns import ITEM_CODE_COLUMNS
from shelfcast.dataset import RetailData, open_data
from shelfcast.execution import new_scratch_path
from shelfcast.operators.dimensions import (
    CATEGORY_LABELS,
    filter_used_categories,
    add_category_group,
    encode_labels,
)
from shelfcast.operators.skew import look_up
from shelfcast.plans.uploads import CatalogStore
from shelfcast.sources.stored import StoredTable


class CategoryCodeStore:
    """Append-only code tables for category groups and category names."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.tables = {
            code: StoredTable(spark, f"{base_dir}/{code}") for code in CATEGORY_LABELS
        }

    def extend(self, categories: DataFrame) -> None:
        """Assign the next available codes to new groups and names, in code point order."""
        for code, label in CATEGORY_LABELS.items():
            table = self.tables[code]
            new_labels = categories.select(label).distinct()
            n_existing = 0
            if table.exists():
                new_labels = new_labels.join(table.read(), label, "anti")
                n_existing = table.read().count()
                if new_labels.isEmpty():
                    continue
            table.append(
                encode_labels(new_labels, {code: label}).withColumn(
                    code, col(code) + n_existing
                )
            )

    def item_codes(self, items: DataFrame, categories: DataFrame) -> DataFrame:
        """Return each item's current codes, or nulls if its category is missing or unknown."""
        for code, label in CATEGORY_LABELS.items():
            categories = categories.join(self.tables[code].read(), label)
        return look_up(items, categories, ["item_category_id"]).select(
            "item_id", *ITEM_CODE_COLUMNS
        )


def update_category_codes(data: RetailData, out_dir: str) -> DataFrame:
    """Apply the uploaded item files to the stored catalog, and extend the code tables to cover it."""
    catalog = CatalogStore(data.spark, out_dir)
    code_store = CategoryCodeStore(data.spark, f"{out_dir}/codes")
    categories = add_category_group(
        data.table("item_categories"), data.table("name_aliases")
    )
    if not catalog.items.exists():
        catalog.start(data.items)

    def refresh_codes() -> DataFrame:
        items = catalog.items.read()
        code_store.extend(filter_used_categories(items, categories))
        return code_store.item_codes(items, categories)

    previous = refresh_codes().select(
        "item_id", struct(*ITEM_CODE_COLUMNS).alias("old_codes")
    )
    catalog.apply(data.table("upload_lines"))
    old = col("old_codes")
    change = (
        when(old.isNull(), "inserted")
        .when(old == struct(*ITEM_CODE_COLUMNS), "unchanged")
        .otherwise("recoded")
    )
    return (
        refresh_codes()
        .join(previous, "item_id", "left")
        .select("item_id", *ITEM_CODE_COLUMNS, change.alias("change_kind"))
    )


def extend_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item's codes after applying the uploaded item files, preserving existing group and category codes."""
    return update_category_codes(
        open_data(spark, data_dir), new_scratch_path(spark, "category-codes")
    )
