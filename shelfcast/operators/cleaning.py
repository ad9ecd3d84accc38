"""Cleaning rules for raw sales rows. They apply to both batch and streaming DataFrames.

Cleaning has two stages. :func:`filter_valid_sales` applies row-level validation and needs no shuffle.
:func:`deduplicate_and_clip_returns` then removes duplicates and clips returns to 0. Queries that only check
whether a sale exists can stop after the first stage, and queries on a few pairs can filter between stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
)

from shelfcast.config import Calendar, Limits, Settings
from shelfcast.execution import materialize
from shelfcast.functions.dates import in_months, month_number, parse_sale_date
from shelfcast.functions.numbers import nan_to_null
from shelfcast.operators.calendar import build_date_lookup, label_months
from shelfcast.operators.skew import look_up, deduplicate_within_batches
from shelfcast.sources.schemas import SALES_SCHEMA

PROVENANCE_COLUMNS = ("date_style", "returned_units")


def nan_as_null(sales: DataFrame) -> DataFrame:
    """Select the six sales columns, with NaN as null. Adding 0 normalizes -0, which streaming state treats as distinct."""
    measures = {
        name: nan_to_null(name) + 0.0 for name in ("item_price", "item_cnt_day")
    }
    return sales.select(SALES_SCHEMA.names).withColumns(measures)


def drop_price_outliers(sales: DataFrame, limits: Limits) -> DataFrame:
    """Drop rows priced strictly above the limit. Null, zero and negative prices are kept."""
    return sales.filter(_is_within_limit("item_price", limits.max_price))


def drop_quantity_outliers(sales: DataFrame, limits: Limits) -> DataFrame:
    """Drop rows with a daily quantity strictly above the limit. Null quantities are kept."""
    return sales.filter(_is_within_limit("item_cnt_day", limits.max_quantity))


def _is_within_limit(measure: str, limit: float) -> Column:
    return col(measure).isNull() | (col(measure) <= limit)


def place_in_calendar(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter to dates within the calendar and replace ``sale_date`` with ``sale_day``, ``month_num`` and ``date_style``.

    A single broadcast join against the calendar's few thousand date strings validates, parses and filters the date.
    ``date_style`` distinguishes ``7.3.2014`` from ``07.03.2014``, since duplicates must have the same raw date string.
    """
    date_lookup = broadcast(build_date_lookup(sales.sparkSession, calendar))
    return look_up(sales, date_lookup, ["sale_date"], "inner").drop("sale_date")


def filter_valid_sales(sales: DataFrame, settings: Settings) -> DataFrame:
    """Keep rows with both ids, a date within the calendar and no outliers. Duplicates and negative quantities remain."""
    return (
        nan_as_null(sales)
        .filter("shop_id IS NOT NULL AND item_id IS NOT NULL")
        .transform(drop_price_outliers, settings.limits)
        .transform(drop_quantity_outliers, settings.limits)
        .transform(place_in_calendar, settings.calendar)
    )


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Remove exact duplicate rows.

    The shuffle is keyed on all columns and duplicates are combined map-side, so neither a hot pair nor a
    heavily duplicated row causes skew.
    """
    return (
        deduplicate_within_batches(sales) if sales.isStreaming else sales
    ).dropDuplicates()


def count_occurrences(sales: DataFrame) -> DataFrame:
    """Return each distinct raw row with its count as ``occurrences``."""
    return (
        nan_as_null(sales)
        .groupBy(SALES_SCHEMA.names)
        .agg(count("*").alias("occurrences"))
    )


def clip_returns(sales: DataFrame) -> DataFrame:
    """Clip negative quantities to 0 and record their magnitude as ``returned_units``. The row and its price are kept."""
    quantity = col("item_cnt_day")
    return sales.withColumns(
        {
            "returned_units": when(quantity < 0, -quantity).otherwise(0.0),
            "item_cnt_day": when(quantity < 0, 0.0).otherwise(quantity),
        }
    )


def deduplicate_and_clip_returns(valid_sales: DataFrame) -> DataFrame:
    """Deduplicate, then clip returns to 0. In the reverse order, returns of different quantities would be merged."""
    return clip_returns(deduplicate_sales(valid_sales))


def to_daily_table(clean: DataFrame, calendar: Calendar) -> DataFrame:
    """Convert cleaned sales to the storage schema. ``PROVENANCE_COLUMNS`` distinguish otherwise identical rows."""
    return label_months(
        clean.select(
            "sale_day", "month_num", *SALES_SCHEMA.names[1:], *PROVENANCE_COLUMNS
        ),
        calendar,
    )


def from_daily_table(daily_table: DataFrame, calendar: Calendar) -> DataFrame:
    """Invert :func:`to_daily_table`. Filters on ``month_num`` are pushed down as partition filters on ``sale_month``."""
    month = month_number(col("sale_month").cast("date"), calendar)
    return (
        daily_table.withColumn("month_num", month)
        .filter(in_months(calendar.months))
        .drop("sale_month")
    )


def restore_returns(clean: DataFrame) -> DataFrame:
    """Restore the negative quantities clipped by :func:`clip_returns`."""
    return clean.withColumn(
        "item_cnt_day", col("item_cnt_day") - col("returned_units")
    ).drop("returned_units")


def parse_dates(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``sale_day`` (null for invalid dates), ``month_num`` and ``date_style`` without dropping rows.

    The last two are null outside the calendar. Only the few strings missing from the date lookup are parsed.
    """
    joined = look_up(
        sales, broadcast(build_date_lookup(sales.sparkSession, calendar)), ["sale_date"]
    )
    return joined.withColumn(
        "sale_day", coalesce("sale_day", parse_sale_date(col("sale_date")))
    )


def rejection_reason(limits: Limits) -> Column:
    """Return the first validation rule that a NaN-free row from :func:`parse_dates` fails, or null if it is valid."""
    return (
        when(isnull("shop_id") | isnull("item_id"), "null_key")
        .when(
            isnull("month_num"),
            when(isnull("sale_day"), "bad_date").otherwise("outside_calendar"),
        )
        .when(~_is_within_limit("item_price", limits.max_price), "price_outlier")
        .when(
            ~_is_within_limit("item_cnt_day", limits.max_quantity), "quantity_outlier"
        )
    )


def add_rejection_reason(sales: DataFrame, settings: Settings) -> DataFrame:
    """Add each NaN-free raw row's :func:`rejection_reason` as ``reason``."""
    reason = rejection_reason(settings.limits)
    return parse_dates(sales, settings.calendar).select(
        *sales.columns, reason.alias("reason")
    )


def get_rejected_sales(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return the distinct raw rows that fail validation, each with its ``reason``."""
    return deduplicate_sales(
        add_rejection_reason(nan_as_null(sales), settings).filter("reason IS NOT NULL")
    )


def merge_new_sales(
    existing: DataFrame, incoming: DataFrame, keys: list[str]
) -> DataFrame:
    """Return all distinct valid rows for the ``keys`` in ``incoming``; ``is_new`` flags those not in ``existing``.

    The affected keys are materialized first so that, when they are few, Spark filters ``existing`` without a shuffle.
    """
    affected = look_up(
        existing, materialize(incoming.select(keys).distinct()), keys, "semi"
    )
    combined = affected.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    return combined.groupBy(incoming.columns).agg(bool_and("is_new").alias("is_new"))
