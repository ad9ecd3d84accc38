"""Test the physical plan properties needed to scale to large, skewed sales data."""

from __future__ import annotations

import re

import pytest

from shelfcast import DEFAULTS, RetailData, open_data
from shelfcast.features.optional import get_first_sale_blocks
from shelfcast.features.tables import build_history_features, build_request_features
from shelfcast.forecasts.trend import predict_trends
from shelfcast.operators.frames import build_scoring_frame
from shelfcast.plans.clean import store_clean_table, with_clean_table
from shelfcast.plans.upkeep import RollingHistory, roll_feature_window
from shelfcast.reports.sales import top_items_per_shop
from shelfcast.session import OWN_SESSION_DEFAULTS
from shelfcast.steps.months import preview_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def test_history_scans_sales_once_and_aggregates_before_shuffle(
    spark, small_dir, plan_of
):
    nodes = plan_of(open_data(spark, small_dir).history).splitlines()
    item_shuffle, month_shuffle, row_shuffle = [
        i for i, node in enumerate(nodes) if "Exchange hashpartitioning" in node
    ]
    assert sum("FileScan" in node for node in nodes) == 1
    assert (
        "item_price" in nodes[row_shuffle] and "HashAggregate" in nodes[row_shuffle + 1]
    )
    assert (
        "month_num" in nodes[month_shuffle]
        and "partial_sum" in nodes[month_shuffle + 1]
    )
    assert "hashpartitioning(item_id," in nodes[item_shuffle]


def test_null_key_filters_are_pushed_down_and_outliers_filtered_before_shuffle(
    spark, small_dir, plan_of
):
    before_shuffle = plan_of(open_data(spark, small_dir).clean, "formatted").split(
        ") Exchange"
    )[0]
    assert (
        "PushedFilters: [IsNotNull(shop_id), IsNotNull(item_id), IsNotNull(sale_date)]"
        in before_shuffle
    )
    assert "<= 100000.0" in before_shuffle and "<= 1500.0" in before_shuffle


def test_duplicate_insensitive_queries_skip_deduplication_shuffle(
    spark, small_dir, plan_of
):
    data = open_data(spark, small_dir)
    for df in (data.pairs, get_first_sale_blocks(data.accepted)):
        assert re.findall(r"hashpartitioning\((.*), \d+\)", plan_of(df)) == [
            "shop_id, item_id"
        ]


def test_only_calendar_is_broadcast_regardless_of_size(spark, small_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(build_history_features(open_data(session, small_dir)))
    assert re.findall(r"Broadcast\w*Join \[(.*?)\]", plan) == [
        "xxhash64(sale_date, 42)"
    ]
    assert "item_name" not in plan and "Python" not in plan


def test_history_joins_large_catalog_without_extra_shuffle(spark, small_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data = open_data(session, small_dir)
    history_side = plan_of(data.history.join(data.items, "item_id", "left")).split(
        "FileScan"
    )[0]
    assert history_side.count("Exchange hashpartitioning") == 3


def test_hot_request_key_triggers_skew_join(spark, small_dir, plan_of):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    requests_df = session.range(60_000).selectExpr(
        "id AS request_id", "1L AS shop_id", "if(id % 3 = 0, 0, id) AS item_id"
    )
    predictions_df = predict_trends(
        open_data(session, small_dir).with_tables(forecast_requests=requests_df)
    )
    assert predictions_df.toArrow().num_rows == 60_000
    assert "SortMergeJoin(skew=true)" in plan_of(predictions_df)


def test_user_session_config_is_preserved(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "7000")
    open_data(session, small_dir)
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "7000"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert all(session.conf.get(key, None) is None for key in OWN_SESSION_DEFAULTS)


def count_scanned_partitions(df) -> list[int]:
    """Return the number of partitions read by each scan of a month-partitioned table."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return [
        scan.selectedPartitions().partitionCount()
        for scan in scans
        if "sale_month" in scan.toString()
    ]


def test_month_close_reads_one_partition(spark, small_dir, monkeypatch):
    saved_dfs, save = [], RollingHistory._save
    monkeypatch.setattr(
        RollingHistory,
        "_save",
        lambda self, df, end: saved_dfs.append(df) or save(self, df, end),
    )
    roll_feature_window(spark, small_dir)
    assert count_scanned_partitions(saved_dfs[-1]) == [1]


def test_recent_sales_use_partition_pruning_without_shuffle(
    spark, small_dir, tmp_path, plan_of
):
    data = open_data(spark, small_dir)
    store_clean_table(data, str(tmp_path))
    recent_df = with_clean_table(data, str(tmp_path)).recent(3)
    assert count_scanned_partitions(recent_df) == [3] and "Exchange" not in plan_of(
        recent_df
    )


def test_month_columns_are_expanded_only_after_last_shuffle(spark, small_dir, plan_of):
    data = open_data(spark, small_dir)
    for history_df in (None, data.history):
        plan = plan_of(
            build_scoring_frame(
                build_request_features(data, history_df), data.calendar, 34
            ),
            "formatted",
        )
        assert 0 < max(map(int, re.findall(r"Exchange\nInput \[(\d+)\]", plan))) < 10


def test_preview_filters_by_requests_before_shuffling_sales(spark, small_dir, plan_of):
    plan = plan_of(preview_rows(spark, small_dir))
    before_shuffle = re.split(r"Exchange hashpartitioning\([^\n]*item_price", plan)[1]
    assert re.search(
        r"LeftSemi.*FileScan parquet \[sale_date.*TakeOrderedAndProject\(limit=5",
        before_shuffle,
        re.S,
    )


def test_top_items_apply_window_group_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(top_items_per_shop(spark, small_dir))
    )


def test_hot_key_is_distributed_evenly_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sales_df = session.range(30_000).selectExpr(
        "'05.10.2015' AS sale_date",
        "33 AS date_block_num",
        "1L AS shop_id",
        "if(id % 3 = 0, 0, id) AS item_id",
        "double(id) AS item_price",
        "1D AS item_cnt_day",
    )
    clean_df = RetailData(session, None, DEFAULTS, {"daily_sales": sales_df}).clean
    sizes = [
        row["count"]
        for row in clean_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert len(sizes) > 1 and max(sizes) < 1.2 * min(sizes)
