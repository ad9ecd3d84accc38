"""Explicit schemas for all input tables. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


SALES_SCHEMA = StructType(
    [
        StructField("sale_date", StringType()),
        StructField("date_block_num", IntegerType()),
        StructField("shop_id", LongType()),
        StructField("item_id", LongType()),
        StructField("item_price", DoubleType()),
        StructField("item_cnt_day", DoubleType()),
    ]
)

_SHOP_ID_FIELD = _required_field("shop_id", LongType())
_ITEM_ID_FIELD = _required_field("item_id", LongType())

SCHEMAS = {
    "daily_sales": SALES_SCHEMA,
    "sales_feed": StructType(
        [
            _required_field("feed_id", LongType()),
            _required_field("received_at", TimestampNTZType()),
            *SALES_SCHEMA,
        ]
    ),
    "upload_lines": StructType(
        [
            _required_field("line_id", LongType()),
            _required_field("file_kind", StringType()),
            _required_field("file_name", StringType()),
            _required_field("line_text", StringType()),
        ]
    ),
    "forecast_requests": StructType(
        [_required_field("request_id", LongType()), _SHOP_ID_FIELD, _ITEM_ID_FIELD]
    ),
    "item_catalog": StructType(
        [
            _ITEM_ID_FIELD,
            StructField("item_name", StringType()),
            StructField("item_category_id", LongType()),
        ]
    ),
    "item_categories": StructType(
        [
            _required_field("item_category_id", LongType()),
            _required_field("item_category_name", StringType()),
        ]
    ),
    "shops": StructType([_SHOP_ID_FIELD, _required_field("shop_name", StringType())]),
    "name_aliases": StructType(
        [
            _required_field(name, StringType())
            for name in ("alias_kind", "raw_name", "new_name")
        ]
    ),
    "shop_merges": StructType(
        [_SHOP_ID_FIELD, _required_field("merged_into", LongType())]
    ),
    "excluded_pairs": StructType([_SHOP_ID_FIELD, _ITEM_ID_FIELD]),
    "forecast_overrides": StructType(
        [_SHOP_ID_FIELD, _ITEM_ID_FIELD, _required_field("override_cnt", DoubleType())]
    ),
}

# Input tables required by every forecast.
RAW_INPUTS = (
    "daily_sales",
    "forecast_requests",
    "item_catalog",
    "item_categories",
    "shops",
)

# Reference tables maintained manually by planners. A missing table is treated as empty.
MANUAL_TABLES = ("name_aliases", "shop_merges", "excluded_pairs", "forecast_overrides")


class SchemaError(ValueError):
    """Raised when an expected input column is missing or has the wrong type."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaError` unless ``actual_schema`` has every column of ``table`` with its expected type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
