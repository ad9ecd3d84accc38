"""Test that streaming output does not depend on feed order, batch boundaries, restarts or interruptions."""

from __future__ import annotations

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shelfcast import DEFAULTS, RetailData, open_data
from shelfcast.operators.cleaning import get_rejected_sales
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.stored import StoredTable
from shelfcast.streaming import monitors, tables
from shelfcast.streaming.feed import STATE_DEFAULTS, SalesFeed
from tests.building import make_arrow_table, make_retail_data, make_sale
from tests.comparing import assert_same_rows
from tests.odd_chain import edge_case_tables

JOBS = {
    "stream_clean_sales": tables.follow_clean_sales,
    "stream_monthly_sales": tables.follow_monthly_sales,
    "stream_weekly_group_demand": tables.follow_weekly_demand,
    "stream_clip_alerts": monitors.follow_cap_alerts,
    "stream_cold_start_watch": monitors.follow_cold_requests,
    "stream_forecast_error": monitors.follow_standing_error,
    "stream_feed_lateness": monitors.follow_lateness,
}


class FeedProducer:
    """Writes the edge-case sales feed in random order, split across four Parquet files."""

    def __init__(self, spark, odd_dir, data_dir):
        self.lines = edge_case_tables()["sales_feed"]
        random.Random(3).shuffle(self.lines)
        self.inbox = data_dir / "sales_feed.parquet"
        self.inbox.mkdir(parents=True)
        static_tables = {
            name: open_data(spark, odd_dir).table(name)
            for name in SCHEMAS
            if name != "sales_feed"
        }
        self.feed = SalesFeed(
            RetailData(spark, str(data_dir), given=static_tables), files_per_batch=2
        )

    def deliver(self, *parts: int) -> None:
        for part in parts:
            pq.write_table(
                make_arrow_table("sales_feed", self.lines[part::4]),
                self.inbox / f"{part}.parquet",
            )


@pytest.fixture
def courier(spark, odd_dir, tmp_path) -> FeedProducer:
    return FeedProducer(spark, odd_dir, tmp_path / "data")


def count_shuffled_rows(spark, action) -> int:
    """Run ``action`` and return the total shuffle write records reported for its stages."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().nextJobId()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().nextJobId())
    )
    stages = map(
        tracker.getStageInfo,
        {stage_id for job in jobs if job for stage_id in job.stageIds},
    )
    # Jobs also list skipped stages, which write nothing and are evicted from the status store first in long sessions.
    executed_stage_ids = [
        stage.stageId for stage in stages if stage and stage.numCompletedTasks
    ]
    return sum(
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in executed_stage_ids
    )


@pytest.mark.parametrize(
    "name", ["stream_clean_sales", "stream_cold_start_watch", "stream_forecast_error"]
)
def test_shuffle_size_scales_with_batch_not_history(spark, tmp_path, name):
    items = range(3000)
    input_dir = tmp_path / "sales_feed.parquet"
    static_tables = make_retail_data(
        spark,
        daily_sales=[make_sale(32, 1, item) for item in items],
        forecast_requests=[(item, 2, item) for item in items],
    ).given
    feed = SalesFeed(RetailData(spark, str(tmp_path), given=static_tables))
    input_dir.mkdir()

    def measure_batch_shuffle(day: int, sold_items: range) -> int:
        sales = [
            make_sale(month, shop, item, day=day)
            for item in sold_items
            for month, shop in ((33, 1), (33, 2), (40, 1))
        ]
        feed_rows = [
            (index, datetime(2015, 10, day), *sale) for index, sale in enumerate(sales)
        ]
        pq.write_table(
            make_arrow_table("sales_feed", feed_rows), input_dir / f"{day}.parquet"
        )
        return count_shuffled_rows(spark, lambda: JOBS[name](feed, f"{tmp_path}/out"))

    assert min(measure_batch_shuffle(day, items) for day in (1, 2)) >= len(items)
    assert max(measure_batch_shuffle(day, items[day::600]) for day in range(3, 7)) < 100


def test_rejected_rows_are_quarantined_exactly_once(spark, courier, odd_dir, tmp_path):
    courier.deliver(0, 1, 2, 3)
    tables.follow_clean_sales(courier.feed, f"{tmp_path}/out")
    expected_df = get_rejected_sales(
        open_data(spark, odd_dir).table("sales_feed"), DEFAULTS
    )
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/out/quarantine").read(), expected_df
    )


def test_stream_deduplicates_negative_and_positive_zero(courier, tmp_path):
    feed_rows = [
        (index, datetime(2015, 10, 6), *make_sale(33, 1, 1, units))
        for index, units in enumerate([0.0, -0.0])
    ]
    pq.write_table(
        make_arrow_table("sales_feed", feed_rows), courier.inbox / "zeros.parquet"
    )
    assert tables.follow_clean_sales(courier.feed, f"{tmp_path}/out").count() == 1


def test_job_stops_queries_and_restores_session_config(spark, courier, tmp_path):
    assert monitors.follow_lateness(courier.feed, f"{tmp_path}/out").isEmpty()
    assert not spark.streams.active
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)
