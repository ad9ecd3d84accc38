"""Next month's forecast requests: the cross join of active shops and active items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from shelfcast.columns import PAIR_KEYS
from shelfcast.config import DEFAULTS, Settings
from shelfcast.dataset import RetailData, open_data
from shelfcast.execution import materialize, new_scratch_path
from shelfcast.functions.dates import in_months
from shelfcast.operators.frames import flag_listed
from shelfcast.operators.ranking import cross_join_with_index
from shelfcast.sources.stored import StoredTable


def store_request_grid(data: RetailData, out_dir: str) -> DataFrame:
    """Store the grid as ``ID, shop_id, item_id``, and return it beside the present requests and the history."""
    sold_last_month = in_months(data.calendar.trailing(1)) & (col("item_cnt_day") > 0)
    pairs = materialize(
        data.accepted.groupBy(PAIR_KEYS).agg(
            bool_or(sold_last_month).alias("is_active")
        )
    )
    shops, items = (
        pairs.filter("is_active").select(key).distinct() for key in PAIR_KEYS
    )
    grid_table = StoredTable(data.spark, out_dir)
    grid_table.replace(cross_join_with_index(shops, items, "ID"))
    return flag_listed(
        flag_listed(grid_table.read().drop("ID"), data.requests, "is_requested"),
        pairs,
        "has_history",
    )


def build_request_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross join the shops and items with sales last month, flagging pairs that are already requested or have history."""
    return store_request_grid(
        open_data(spark, data_dir, settings), new_scratch_path(spark, "request-grid")
    )
