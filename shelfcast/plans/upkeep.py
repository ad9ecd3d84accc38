"""Incremental updates to stored history tables: late-arriving sales and the month close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit

from shelfcast.columns import PAIR_KEYS, PAIR_MONTH_KEYS, price_column, units_column
from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.dataset import RetailData, open_data
from shelfcast.execution import materialize, new_scratch_path
from shelfcast.functions.dates import in_months
from shelfcast.operators import cleaning
from shelfcast.operators.calendar import label_months
from shelfcast.operators.history import (
    month_columns,
    aggregate_monthly_sales,
    pivot_history,
)
from shelfcast.plans.clean import store_clean_table, with_clean_table
from shelfcast.sources.stored import StoredTable

ROLLING_MONTHS = 12


class MonthlySalesStore:
    """The ``monthly`` sales aggregates and the ``ledger`` of deduplicated sales they are computed from."""

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS
    ):
        self.settings = settings
        self.ledger = StoredTable(
            spark, f"{base_dir}/ledger", partition_by=["month_num"]
        )
        self.monthly = StoredTable(
            spark, f"{base_dir}/monthly", ["sale_month", *PAIR_KEYS]
        )

    def start(self, sales: DataFrame) -> None:
        """Initialize both tables from the full raw sales log."""
        self.ledger.replace(
            cleaning.deduplicate_sales(
                cleaning.filter_valid_sales(sales, self.settings)
            )
        )
        totals = aggregate_monthly_sales(cleaning.clip_returns(self.ledger.read()))
        self.monthly.replace(label_months(totals, self.settings.calendar))

    def merge(self, sales: DataFrame) -> DataFrame:
        """Merge raw sales, including late arrivals, and return the inserted or updated monthly rows.

        Affected rows are recomputed from the matching month partitions of the ledger. The ledger append
        runs last, so a partially failed merge is safe to retry.
        """
        incoming = cleaning.filter_valid_sales(sales, self.settings)
        months = incoming.agg(collect_set("month_num")).first()[0]
        existing = self.ledger.read().filter(col("month_num").isin(months))
        merged = materialize(
            cleaning.merge_new_sales(existing, incoming, PAIR_MONTH_KEYS)
        )
        totals = aggregate_monthly_sales(
            cleaning.clip_returns(merged), count_if("is_new").alias("added_rows")
        )
        changed = label_months(totals.filter("added_rows > 0"), self.settings.calendar)
        self.monthly.upsert(changed)
        self.ledger.append(merged.filter("is_new"))
        return changed.selectExpr(
            *self.monthly.keys,
            "if(added_rows = n_rows, 'inserted', 'updated') AS change_kind",
            "added_rows",
            "n_rows",
            "item_cnt_month",
            "avg_price",
            "log_price",
        )


class RollingHistory:
    """A stored wide table of the last ``n_months`` months, for every shop-item pair with any sales history."""

    def __init__(
        self, spark: SparkSession, table_dir: str, n_months: int = ROLLING_MONTHS
    ):
        self.table = StoredTable(spark, table_dir)
        self.n_months = n_months

    def start(self, monthly: DataFrame, calendar: Calendar) -> None:
        """Initialize the table from monthly aggregates, as of the end of ``calendar``."""
        monthly = monthly.filter(in_months(calendar.months))
        is_new = (F.min("month_num") == calendar.last).alias("is_new")
        self._save(
            pivot_history(monthly, calendar, calendar.trailing(self.n_months), is_new),
            calendar,
        )

    def close_month(self, clean_sales: DataFrame, calendar: Calendar) -> None:
        """Incrementally add the last month of ``calendar`` and drop the oldest. No-op if already closed."""
        ends_on = self.table.properties()["ends_on"]
        month = calendar.last
        if ends_on >= calendar.label(month):
            return
        if ends_on != calendar.label(month - 1):
            raise ValueError(
                f"cannot close {calendar.label(month)}: the table ends on {ends_on}"
            )
        latest_month = aggregate_monthly_sales(
            clean_sales.filter(col("month_num") == month)
        ).select(
            *PAIR_KEYS,
            col("item_cnt_month").alias(units_column(calendar, month)),
            col("log_price").alias(price_column(calendar, month)),
        )
        updated = (
            self.table.read()
            .withColumn("is_new", lit(False))
            .join(latest_month, PAIR_KEYS, "full")
        )
        self._save(updated.fillna({"is_new": True}).fillna(0), calendar)

    def _save(self, history: DataFrame, calendar: Calendar) -> None:
        columns = month_columns(calendar, calendar.trailing(self.n_months))
        self.table.replace(
            history.selectExpr(*PAIR_KEYS, "is_new", *columns),
            ends_on=calendar.label(calendar.last),
        )


def merge_feed(data: RetailData, out_dir: str) -> DataFrame:
    """Merge the sales feed into the stored monthly table, initializing it from the sales log if missing."""
    store = MonthlySalesStore(data.spark, out_dir, data.settings)
    if not store.monthly.exists():
        store.start(data.table("daily_sales"))
    return store.merge(data.table("sales_feed"))


def close_last_month(data: RetailData, out_dir: str) -> DataFrame:
    """Advance the stored twelve-month history to the calendar's last month.

    If the table is missing, it is first initialized as of the previous month.
    """
    history = RollingHistory(data.spark, out_dir)
    calendar = data.calendar
    if not history.table.exists():
        history.start(
            data.recent_monthly(history.n_months + 1), calendar.before(calendar.last)
        )
    history.close_month(data.clean, calendar)
    return history.table.read()


def merge_late_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the monthly table from the sales log, merge the feed into it and return the changed rows."""
    return merge_feed(
        open_data(spark, data_dir, settings), new_scratch_path(spark, "monthly-sales")
    )


def roll_feature_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the twelve-month history as of the second-to-last month, close the last month and return the table.

    The sales log is cleaned once and partitioned by month, so the month close reads a single partition.
    """
    data = open_data(spark, data_dir, settings)
    scratch_dir = new_scratch_path(spark, "rolling-history")
    store_clean_table(data, scratch_dir)
    return close_last_month(
        with_clean_table(data, scratch_dir), f"{scratch_dir}/history"
    )
