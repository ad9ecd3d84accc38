"""Ingestion of uploaded CSV files. Malformed lines are quarantined and never fail the load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from shelfcast.dataset import RetailData, open_data
from shelfcast.execution import (
    materialize,
    new_scratch_path,
    run_concurrently,
    union_all,
)
from shelfcast.functions.csv_lines import split_line, strip_line, cast_fields
from shelfcast.sources.csv_files import header_name
from shelfcast.sources.schemas import SALES_SCHEMA, SCHEMAS
from shelfcast.sources.stored import StoredTable

# Schema of an uploaded catalog file, in the file's column order.
CATALOG_FILE = StructType(
    [
        SCHEMAS["item_catalog"][name]
        for name in ("item_name", "item_id", "item_category_id")
    ]
)


def parse_uploads(
    uploads: DataFrame,
    file_kind: str,
    schema: StructType,
    skipped: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split ``file_kind`` uploads into typed records and raw malformed lines, ignoring headers and ``skipped``."""
    header = ",".join(map(header_name, schema.names))
    parsed = materialize(
        uploads.filter(col("file_kind") == file_kind)
        .withColumn("line", strip_line(col("line_text")))
        .filter(~col("line").isin(header, *skipped))
        .withColumn("fields", split_line(col("line"), schema))
        .withColumn("record", cast_fields(col("fields"), schema))
        .selectExpr(
            "line_id",
            "file_name",
            "record",
            "if(record IS NULL, line_text, NULL) AS line_text",
        )
    )
    return (
        parsed.filter("line_text IS NULL").select("line_id", "record.*"),
        parsed.drop("record").dropna(),
    )


def load_sales(uploads: DataFrame, out_dir: str) -> DataFrame:
    """Insert new lines into the ``sales`` and ``quarantine`` tables; return all loaded lines with their status."""
    spark = uploads.sparkSession
    sales, quarantine = (
        StoredTable(spark, f"{out_dir}/{name}", ["line_id"])
        for name in ("sales", "quarantine")
    )
    valid, malformed = parse_uploads(uploads, "sales", SALES_SCHEMA, skipped=("",))
    run_concurrently(
        spark,
        [
            partial(sales.insert_missing, valid),
            partial(quarantine.insert_missing, malformed),
        ],
    )
    return union_all(
        [
            sales.read().selectExpr("line_id", "'ok' AS status", *SALES_SCHEMA.names),
            quarantine.read().selectExpr("line_id", "'malformed' AS status"),
        ]
    )


class CatalogStore:
    """The stored item catalog. Items are versioned by ``line_id``, so an old file cannot overwrite newer data."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.items = StoredTable(spark, f"{base_dir}/items", ["item_id"])
        self.quarantine = StoredTable(spark, f"{base_dir}/quarantine", ["line_id"])

    def start(self, catalog: DataFrame) -> None:
        self.items.replace(catalog.withColumn("line_id", lit(None).cast("long")))

    def apply(self, uploads: DataFrame) -> DataFrame:
        """Upsert the latest valid record per item and return the full catalog with each item's ``change_kind``."""
        valid, malformed = parse_uploads(uploads, "catalog", CATALOG_FILE)
        latest_record = F.max(struct("line_id", "item_name", "item_category_id"))
        latest = (
            valid.groupBy("item_id")
            .agg(latest_record.alias("line"))
            .select("item_id", "line.*")
        )
        values = struct("item_name", "item_category_id")
        before = self.items.read().select(
            "item_id", values.alias("old_values"), col("line_id").alias("old_line")
        )
        upserts = latest.join(before, "item_id", "left").filter(
            "old_line IS NULL OR line_id > old_line"
        )
        self.quarantine.insert_missing(malformed)
        self.items.upsert(upserts)

        old_values = col("old_values")
        change_kind = (
            when(old_values.isNull(), "inserted")
            .when(old_values == values, "unchanged")
            .otherwise("updated")
        )
        after = self.items.read().join(before, "item_id", "left")
        return after.select(
            "item_id", "item_name", "item_category_id", change_kind.alias("change_kind")
        )


def load_uploaded_sales(data: RetailData, out_dir: str) -> DataFrame:
    """Incrementally load uploaded sales lines and quarantine the malformed ones."""
    return load_sales(data.table("upload_lines"), out_dir)


def load_uploaded_items(data: RetailData, out_dir: str) -> DataFrame:
    """Upsert uploaded items into the stored catalog, initializing it from the input catalog if missing."""
    store = CatalogStore(data.spark, out_dir)
    if not store.items.exists():
        store.start(data.items)
    return store.apply(data.table("upload_lines"))


def ingest_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded sales and return each line as ``ok`` with its typed values, or as ``malformed``."""
    return load_uploaded_sales(
        open_data(spark, data_dir), new_scratch_path(spark, "uploaded-sales")
    )


def upsert_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert uploaded items into a stored copy of the catalog and return the result."""
    return load_uploaded_items(
        open_data(spark, data_dir), new_scratch_path(spark, "catalog")
    )
