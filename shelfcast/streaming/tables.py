"""Sales tables maintained incrementally from the streaming feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, date_add, explode

from shelfcast.columns import PAIR_KEYS, UNKNOWN
from shelfcast.config import DEFAULTS, Settings
from shelfcast.dataset import open_data
from shelfcast.execution import new_scratch_path, union_all
from shelfcast.functions.numbers import total
from shelfcast.operators.calendar import label_months
from shelfcast.operators.cleaning import (
    PROVENANCE_COLUMNS,
    to_daily_table,
    deduplicate_sales,
    nan_as_null,
    parse_dates,
    rejection_reason,
    deduplicate_and_clip_returns,
)
from shelfcast.operators.history import aggregate_monthly_sales
from shelfcast.sources.schemas import SALES_SCHEMA
from shelfcast.sources.stored import StoredTable
from shelfcast.streaming.feed import SalesFeed

WEEK_DAYS = 7


def follow_clean_sales(feed: SalesFeed, folder: str) -> DataFrame:
    """Append each record exactly once to the ``clean`` table, or to ``quarantine`` with its rejection reason.

    Each incoming record is read and validated once. The stream is stateless: it deduplicates against the target
    tables, keyed on the full record. A micro-batch reads ``clean`` only for the sale dates it contains.
    """
    data, calendar = feed.data, feed.data.calendar
    parsed_df = parse_dates(
        nan_as_null(data.under_final_ids(feed.deliveries())), calendar
    )
    validated_df = parsed_df.withColumn(
        "reason", rejection_reason(data.settings.limits)
    )

    def clean_batch(batch_df: DataFrame) -> DataFrame:
        return to_daily_table(
            deduplicate_and_clip_returns(batch_df.filter("reason IS NULL")), calendar
        )

    empty_df = clean_batch(feed.no_rows(validated_df))
    clean_table = StoredTable(
        data.spark, f"{folder}/clean", empty_df.columns, partition_by=["sale_month"]
    )
    quarantine_table = StoredTable(
        data.spark, f"{folder}/quarantine", SALES_SCHEMA.names
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        sale_days = (
            batch_df.filter("reason IS NULL").agg(collect_set("sale_day")).first()[0]
        )
        date_filter = col("sale_month").isin(
            {f"{day:%Y-%m}" for day in sale_days}
        ) & col("sale_day").isin(sale_days)
        clean_table.insert_missing(clean_batch(batch_df), date_filter)
        quarantine_table.insert_missing(
            deduplicate_sales(
                batch_df.filter("reason IS NOT NULL").select(
                    *SALES_SCHEMA.names, "reason"
                )
            )
        )

    feed.follow(validated_df, process_batch, folder)
    return (clean_table.read() if clean_table.exists() else empty_df).drop(
        *PROVENANCE_COLUMNS
    )


def follow_monthly_sales(feed: SalesFeed, folder: str) -> DataFrame:
    """Maintain units and prices per month and shop-item pair. Late records update their sale month, however old."""
    monthly_df = label_months(
        aggregate_monthly_sales(deduplicate_and_clip_returns(feed.accepted())),
        feed.data.calendar,
    )
    return feed.maintain(monthly_df, ["sale_month", *PAIR_KEYS], folder)


def update_weekly_totals(
    sales_df: DataFrame, item_codes_df: DataFrame, *previous_totals: DataFrame
) -> DataFrame:
    """Aggregate record counts and units per sliding 7-day window and category group, adding any ``previous_totals``.

    Sales are pre-aggregated by item and day before joining the item codes, so a hot key has only one row per day.
    """
    daily_df = sales_df.groupBy("item_id", "sale_day").agg(
        count("*").alias("n_lines"), total("item_cnt_day").alias("units")
    )
    enriched_df = daily_df.join(item_codes_df, "item_id", "left").fillna(
        {"item_category_common": UNKNOWN}
    )
    week_ends = array(*[date_add("sale_day", offset) for offset in range(WEEK_DAYS)])
    weekly_df = union_all(
        [enriched_df.withColumn("week_end", explode(week_ends)), *previous_totals]
    )
    return weekly_df.groupBy("week_end", "item_category_common").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units")
    )


def follow_weekly_demand(feed: SalesFeed, folder: str) -> DataFrame:
    """Maintain record counts and units per category group and sliding 7-day window, keyed by its last day.

    The table is small, so it is overwritten together with the last applied batch ID, which makes replays idempotent.
    Group codes are snapshotted on the first run: reassigning them later would mix different groups in the totals.
    """
    codes_table, weekly_table = (
        StoredTable(feed.data.spark, f"{folder}/{name}")
        for name in ("item_codes", "table")
    )
    if not codes_table.exists():
        codes_table.replace(
            feed.data.item_codes.select("item_id", "item_category_common")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not weekly_table.exists():
            weekly_table.replace(
                update_weekly_totals(batch_df, codes_table.read()), last_batch=batch_id
            )
        elif weekly_table.properties()["last_batch"] < batch_id:
            weekly_table.replace(
                update_weekly_totals(batch_df, codes_table.read(), weekly_table.read()),
                last_batch=batch_id,
            )

    sales_df = deduplicate_and_clip_returns(feed.accepted())
    feed.follow(sales_df, process_batch, folder)
    return (
        weekly_table.read()
        if weekly_table.exists()
        else update_weekly_totals(feed.no_rows(sales_df), codes_table.read())
    )


def stream_clean_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Process the entire feed and return the cleaned daily sales table."""
    return follow_clean_sales(
        SalesFeed(open_data(spark, data_dir, settings)),
        new_scratch_path(spark, "feed-lines"),
    )


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Process the entire feed and return the monthly sales table."""
    return follow_monthly_sales(
        SalesFeed(open_data(spark, data_dir, settings)),
        new_scratch_path(spark, "feed-months"),
    )


def stream_weekly_group_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return demand per category group and sliding 7-day window, to surface shifts before the month closes."""
    return follow_weekly_demand(
        SalesFeed(open_data(spark, data_dir, settings)),
        new_scratch_path(spark, "feed-weeks"),
    )
