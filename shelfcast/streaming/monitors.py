"""Streaming monitors for forecast accuracy and sales feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnull,
    posexplode,
    trunc,
)

from shelfcast.columns import PAIR_KEYS, PAIR_MONTH_KEYS
from shelfcast.config import DEFAULTS, Settings
from shelfcast.dataset import open_data
from shelfcast.execution import cached, new_scratch_path, union_all
from shelfcast.functions.dates import in_months, parse_sale_date
from shelfcast.functions.numbers import clip, total
from shelfcast.operators.calendar import label_months
from shelfcast.operators.cleaning import deduplicate_and_clip_returns
from shelfcast.operators.frames import exclude_pairs
from shelfcast.operators.history import filter_positive_sales
from shelfcast.operators.skew import look_up
from shelfcast.sources.stored import StoredTable
from shelfcast.streaming.feed import SalesFeed

ON_TIME_DAYS = 1
BASELINE_FORECAST_MONTHS = 5


def follow_cap_alerts(feed: SalesFeed, folder: str) -> DataFrame:
    """Maintain an alert for each month in which a shop-item pair without an override exceeds the sales cap.

    The streaming state holds 31 daily sums per pair and month, so a late record can move the crossing day
    earlier. Totals never decrease, so alerts never need to be retracted.
    """
    data, cap = feed.data, feed.data.settings.cap
    daily_sums_sql = ", ".join(
        f"sum(if(day_of_month = {day}, item_cnt_day, 0D))" for day in range(1, 32)
    )
    sales_df = deduplicate_and_clip_returns(
        filter_positive_sales(feed.accepted())
    ).withColumn("day_of_month", F.day("sale_day"))
    monthly_df = sales_df.groupBy(PAIR_MONTH_KEYS).agg(
        trunc(F.min("sale_day"), "month").alias("first_day"),
        F.expr(f"array({daily_sums_sql})").alias("daily_units"),
        F.sum("item_cnt_day").alias("item_cnt_month"),
    )

    def build_alerts(updates_df: DataFrame) -> DataFrame:
        daily_df = exclude_pairs(updates_df, data.overrides).select(
            "*", posexplode("daily_units").alias("offset", "units")
        )
        cumulative_df = daily_df.withColumn(
            "so_far",
            F.sum("units").over(Window.partitionBy(PAIR_MONTH_KEYS).orderBy("offset")),
        )
        crossings_df = (
            cumulative_df.filter(col("so_far") > cap)
            .groupBy(PAIR_MONTH_KEYS)
            .agg(
                F.min(date_add("first_day", "offset")).alias("crossing_day"),
                F.min("so_far").alias("units_at_crossing"),
                F.max("so_far").alias("item_cnt_month"),
            )
        )
        return label_months(crossings_df, data.calendar)

    return feed.maintain(
        monthly_df.filter(col("item_cnt_month") > cap),
        ["sale_month", *PAIR_KEYS],
        folder,
        build_alerts,
    )


def follow_cold_requests(feed: SalesFeed, folder: str) -> DataFrame:
    """Maintain a table of cold-start requests (no sales history) whose shop-item pair has started selling.

    The requests are snapshotted on the first run, as they were at forecast time. The streaming state holds totals
    for every pair, and each micro-batch looks up requests only for the pairs it updates.
    """
    data = feed.data
    cold_start_table = StoredTable(feed.data.spark, f"{folder}/requests")
    if not cold_start_table.exists():
        cold_start_table.replace(look_up(data.requests, data.pairs, PAIR_KEYS, "anti"))
    totals_df = (
        deduplicate_and_clip_returns(filter_positive_sales(feed.accepted()))
        .groupBy(PAIR_KEYS)
        .agg(
            F.min("sale_day").alias("first_sale_day"),
            count("*").alias("n_lines"),
            F.sum("item_cnt_day").alias("units"),
        )
    )
    return feed.maintain(
        totals_df,
        ["request_id"],
        folder,
        lambda updates_df: look_up(
            cold_start_table.read(), updates_df, PAIR_KEYS, "inner"
        ),
    )


def _error_terms(pairs_df: DataFrame, actual_col: str, sign: int = 1) -> DataFrame:
    """Return each pair's contribution to its shop's error totals. A negative ``sign`` retracts the contribution."""
    term_exprs = {
        "n_pairs": "1L",
        "forecast_units": "forecast",
        "actual_units": actual_col,
        "squared_error": f"pow(forecast - {actual_col}, 2)",
    }
    active_pairs_df = pairs_df.filter(f"forecast > 0 OR {actual_col} > 0")
    return active_pairs_df.selectExpr(
        "shop_id", *[f"{sign} * {expr} AS {name}" for name, expr in term_exprs.items()]
    )


def _sum_by_shop(*term_dfs: DataFrame) -> DataFrame:
    return (
        union_all(term_dfs)
        .groupBy("shop_id")
        .agg(*[F.sum(name).alias(name) for name in term_dfs[0].columns[1:]])
    )


def monitor_forecast_error(
    feed: SalesFeed, forecast_df: DataFrame, month: int, folder: str
) -> DataFrame:
    """Incrementally maintain the per-shop error of a pair-level forecast for ``month`` as its sales arrive.

    The forecast is snapshotted on the first run. For only the pairs it updates, each micro-batch retracts the old error
    terms from the shop totals and adds the new ones. Totals are stored with the batch ID, so replays are idempotent.
    """
    spark = feed.data.spark
    pairs_table = StoredTable(spark, f"{folder}/pairs", PAIR_KEYS)
    errors_table = StoredTable(spark, f"{folder}/table")

    def write_errors(last_batch: int, *term_dfs: DataFrame) -> None:
        totals_df = _sum_by_shop(*term_dfs)
        errors_table.replace(
            totals_df.withColumn("mse", F.expr("greatest(squared_error, 0) / n_pairs")),
            last_batch=last_batch,
        )

    if not errors_table.exists():
        pairs_table.replace(
            forecast_df.filter("forecast > 0").selectExpr(
                *PAIR_KEYS, "forecast", "0D AS actual"
            )
        )
        write_errors(-1, _error_terms(pairs_table.read(), "actual"))

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        with cached(
            updates_df.join(pairs_table.read(updates_df), PAIR_KEYS, "left").fillna(0)
        ) as updated_pairs_df:
            if errors_table.properties()["last_batch"] < batch_id:
                additions_df = _error_terms(updated_pairs_df, "units")
                retractions_df = _error_terms(updated_pairs_df, "actual", sign=-1)
                write_errors(
                    batch_id, additions_df, retractions_df, errors_table.read()
                )
            pairs_table.upsert(updated_pairs_df.withColumn("actual", col("units")))

    sales_df = deduplicate_and_clip_returns(
        filter_positive_sales(feed.accepted()).filter(col("month_num") == month)
    )
    feed.follow(
        sales_df.groupBy(PAIR_KEYS).agg(F.sum("item_cnt_day").alias("units")),
        process_batch,
        folder,
    )
    return errors_table.read().drop("squared_error")


def follow_standing_error(feed: SalesFeed, folder: str) -> DataFrame:
    """Run :func:`monitor_forecast_error` on the last month's baseline forecast: the capped mean of the prior five months."""
    data, month = feed.data, feed.data.calendar.last
    history_df = data.clean.filter(
        in_months(range(month - BASELINE_FORECAST_MONTHS, month))
    )
    forecast_expr = clip(
        total("item_cnt_day") / BASELINE_FORECAST_MONTHS, data.settings.cap
    )
    return monitor_forecast_error(
        feed,
        history_df.groupBy(PAIR_KEYS).agg(forecast_expr.alias("forecast")),
        month,
        folder,
    )


def follow_lateness(feed: SalesFeed, folder: str) -> DataFrame:
    """Maintain record counts and sale-to-arrival delay metrics per arrival date and shop, including duplicates."""
    received_day = col("received_at").cast("date")
    delays_df = feed.deliveries().select(
        received_day.alias("received_day"),
        "shop_id",
        datediff(received_day, parse_sale_date(col("sale_date"))).alias("delay"),
    )
    keys = ["received_day", "shop_id"]
    metrics_df = delays_df.groupBy(keys).agg(
        count("*").alias("n_lines"),
        count_if(isnull("delay")).alias("n_bad_date"),
        count_if(col("delay") > ON_TIME_DAYS).alias("n_late"),
        F.max("delay").alias("max_delay_days"),
    )
    return feed.maintain(metrics_df, keys, folder)


def stream_clip_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pairs and months whose streamed sales exceeded the cap, with the day the cap was crossed."""
    return follow_cap_alerts(
        SalesFeed(open_data(spark, data_dir, settings)),
        new_scratch_path(spark, "cap-alerts"),
    )


def stream_cold_start_watch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cold-start requests that were forecast as 0 but have sales in the feed."""
    return follow_cold_requests(
        SalesFeed(open_data(spark, data_dir, settings)),
        new_scratch_path(spark, "cold-start-watch"),
    )


def stream_forecast_error(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Process the entire feed and return each shop's baseline forecast error for the last month."""
    return follow_standing_error(
        SalesFeed(open_data(spark, data_dir, settings)),
        new_scratch_path(spark, "forecast-error"),
    )


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily late-arrival metrics per shop, used to decide when a month is complete enough to forecast from."""
    return follow_lateness(
        SalesFeed(open_data(spark, data_dir)), new_scratch_path(spark, "feed-lateness")
    )
