"""Tests for batch job outputs, idempotency and failure recovery."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from shelfcast import DEFAULTS, Boosting, Settings, cli, open_data
from shelfcast.dataset import with_default_lookups
from shelfcast.features.tables import monthly_sales
from shelfcast.operators.history import aggregate_monthly_sales
from shelfcast.plans.category_codes import CategoryCodeStore, update_category_codes
from shelfcast.plans.clean import store_clean_sales, with_clean_table
from shelfcast.plans.request_grid import store_request_grid
from shelfcast.plans.upkeep import MonthlySalesStore, RollingHistory
from shelfcast.plans.uploads import CatalogStore, load_sales
from shelfcast.plans.validate import validate_inputs
from shelfcast.sources.schemas import SchemaError
from shelfcast.sources.stored import StoredTable
from tests.building import (
    make_retail_data,
    make_df,
    collect_sorted_rows,
    make_sale,
    write_tables,
)
from tests.comparing import assert_same_rows
from tests.odd_chain import edge_case_tables

TINY_SETTINGS = Settings(
    boosting=Boosting(max_leaves=4, learning_rate=0.5, max_rounds=2, min_leaf_rows=2),
    windows=(6, 3),
)


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def interrupt(*_args, **_kwargs):
    raise SimulatedFailure


def test_rejected_rows_are_quarantined_once_with_first_matching_reason(spark, tmp_path):
    sales = [
        ("n/a", 0, None, 1, 8.0, 1.0),
        ("31.02.2013", 1, 2, 1, 1e6, 1.0),
        make_sale(34, 3, 1),
        make_sale(0, 4, 1, 2000.0, 1e6),
        *[make_sale(0, 5, 1, 2000.0)] * 2,
        *[make_sale(1, 6, 1)] * 2,
    ]
    assert collect_sorted_rows(
        store_clean_sales(make_retail_data(spark, daily_sales=sales), str(tmp_path)),
        "shop_id",
    ) == [(6,)]
    assert [
        partition_dir.name for partition_dir in tmp_path.glob("clean/*/sale_month=*")
    ] == ["sale_month=2013-02"]
    assert collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/quarantine").read(), "shop_id", "reason"
    ) == [
        (None, "null_key"),
        (2, "bad_date"),
        (3, "outside_calendar"),
        (4, "price_outlier"),
        (5, "quantity_outlier"),
    ]


class TestForecastReview:
    TABLES = {
        "daily_sales": [
            make_sale(31, 1, 1),
            make_sale(31, 1, 2),
            make_sale(32, 1, 1, 30.0),
            make_sale(32, 1, 3, 2.0),
            make_sale(33, 1, 1),
        ],
        "forecast_requests": [(0, 1, 1), (1, 1, 1), (2, 1, 2), (3, 1, 3)],
        "forecast_overrides": [(1, 2, 5.0), (1, 3, 5.0)],
    }

    def test_scores_are_grouped_by_forecast_rule(self, spark, tmp_path):
        (tmp_path / "file.csv").write_text("ID,item_cnt_month\n0,20\n1,10\n2,5\n3,0\n")
        options = [
            "--data",
            write_tables(tmp_path / "data", **self.TABLES),
            "--out",
            f"{tmp_path}/report",
        ]
        cli.main(["score", f"{tmp_path}/file.csv", "--month", "2015-09", *options])
        assert collect_sorted_rows(StoredTable(spark, f"{tmp_path}/report").read()) == [
            (1, "cold", 1, 2.0, 0.0, 4.0, 4.0),
            (1, "model", 2, 60.0, 30.0, 250.0, 900.0),
            (1, "override", 1, 0.0, 5.0, 25.0, 0.0),
        ]


def test_category_codes_are_stable_across_updates(spark, tmp_path):
    data = make_retail_data(
        spark,
        item_categories=[
            (1, "Games - PC"),
            (2, "Music - CD"),
            (3, "Books - Art"),
            (4, "Games - Board"),
        ],
        item_catalog=[(10, "a", 1), (20, "b", 2), (30, "c", None)],
        upload_lines=[
            (1, "catalog", "new.csv", "b,20,4"),
            (2, "catalog", "new.csv", "d,40,3"),
        ],
    )
    assert collect_sorted_rows(update_category_codes(data, str(tmp_path))) == [
        (10, 0, 0, "unchanged"),
        (20, 0, 3, "recoded"),
        (30, None, None, "unchanged"),
        (40, 2, 2, "inserted"),
    ]
    group_codes = CategoryCodeStore(spark, f"{tmp_path}/codes").tables[
        "item_category_common"
    ]
    version = group_codes.folder.current()
    assert set(
        collect_sorted_rows(update_category_codes(data, str(tmp_path)), "change_kind")
    ) == {("unchanged",)}
    assert collect_sorted_rows(group_codes.read()) == [
        ("Books ", 2),
        ("Games ", 0),
        ("Music ", 1),
    ]
    assert group_codes.folder.current() == version


def test_stored_clean_table_matches_cleaned_raw_sales(spark, odd_dir, tmp_path):
    data = open_data(spark, odd_dir)
    store_clean_sales(data, str(tmp_path))
    stored = with_clean_table(data, str(tmp_path))
    assert_same_rows(stored.clean.select(data.clean.columns), data.clean)
    assert_same_rows(
        stored.accepted.select(data.accepted.columns), data.accepted.distinct()
    )
    with pytest.raises(ValueError, match="other settings"):
        with_clean_table(
            open_data(spark, odd_dir, DEFAULTS.updated({"limits": {"max_price": 5}})),
            str(tmp_path),
        )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("load-sales", "sales"),
        ("load-catalog", "items"),
        ("merge-late", "monthly"),
        ("close-month", "."),
    ],
)
def test_maintenance_commands_are_idempotent(spark, odd_dir, tmp_path, command, table):
    def run_and_read_table():
        cli.main([command, "--data", odd_dir, "--out", str(tmp_path)])
        return StoredTable(spark, str(tmp_path / table)).read()

    first_run_df = run_and_read_table()
    assert not first_run_df.isEmpty()
    assert_same_rows(run_and_read_table(), first_run_df)


def test_cli_rejects_unknown_table_and_lists_valid_names(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="unknown tables .'sales'.; choose from daily_sales"
    ):
        cli.main(["run", "--csv", "sales", "sales.csv", "--out", str(tmp_path)])


def test_cli_saves_query_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "query",
            "reports.quality.month_coverage",
            "--data",
            small_dir,
            "--out",
            f"{tmp_path}/months",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/months").count() == 34


def test_schema_validation_reports_type_mismatches_and_missing_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path, shops=pa.table({"shop_id": ["1"]}))
    with pytest.raises(
        SchemaError,
        match="shop_id should be bigint but is string; shop_name .* missing",
    ):
        validate_inputs(spark, data_dir)


def test_reloading_sales_files_adds_no_duplicates(spark, odd_dir, tmp_path):
    uploads_df = open_data(spark, odd_dir).table("upload_lines")
    load_sales(uploads_df.filter("line_id < 15"), str(tmp_path))
    assert_same_rows(
        load_sales(uploads_df, str(tmp_path)),
        load_sales(uploads_df, f"{tmp_path}/at-once"),
    )
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert ("sales.csv", "x,1,2,3,4,5\r\r") in collect_sorted_rows(
        quarantine_df, "file_name", "line_text"
    )


def test_older_catalog_file_does_not_overwrite_newer_updates(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path))
    store.start(make_df(spark, "item_catalog", [(1, "first", 1), (2, "other", 1)]))
    older_df = make_df(
        spark,
        "upload_lines",
        [(1, "catalog", "a", "second,1,2"), (2, "catalog", "a", "no id,,2")],
    )
    newer_df = make_df(spark, "upload_lines", [(3, "catalog", "b", "third,1,")])
    store.apply(older_df)
    assert collect_sorted_rows(store.apply(newer_df)) == [
        (1, "third", None, "updated"),
        (2, "other", 1, "unchanged"),
    ]
    assert collect_sorted_rows(store.apply(older_df)) == [
        (1, "third", None, "unchanged"),
        (2, "other", 1, "unchanged"),
    ]
    assert collect_sorted_rows(store.quarantine.read()) == [(2, "a", "no id,,2")]


def test_empty_line_is_quarantined_in_catalog_file_but_skipped_in_sales_file(
    spark, tmp_path
):
    lines = [(1, "catalog", "a", ""), (2, "catalog", "a", "x,y"), (3, "sales", "b", "")]
    store = CatalogStore(spark, f"{tmp_path}/catalog")
    uploads_df = make_df(spark, "upload_lines", lines)
    store.start(make_df(spark, "item_catalog", []))
    store.apply(uploads_df)
    assert collect_sorted_rows(store.quarantine.read()) == [
        (1, "a", ""),
        (2, "a", "x,y"),
    ]
    assert load_sales(uploads_df, f"{tmp_path}/sales").isEmpty()


def test_late_sales_merge_handles_overlapping_batches_replays_and_failures(
    spark, odd_dir, tmp_path, monkeypatch
):
    data = open_data(spark, odd_dir)
    tables = edge_case_tables()
    store = MonthlySalesStore(spark, f"{tmp_path}/store")
    feed_df = data.table("sales_feed")
    store.start(data.table("daily_sales"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(store.ledger, "append", interrupt)
        store.merge(feed_df.filter("feed_id < 400"))
    store.merge(feed_df.filter("feed_id >= 300"))
    store.merge(feed_df.filter("feed_id < 400"))
    assert store.merge(feed_df).isEmpty()

    all_sales = tables["daily_sales"] + [row[2:] for row in tables["sales_feed"]]
    assert_same_rows(
        store.monthly.read(),
        monthly_sales(spark, write_tables(tmp_path / "all", daily_sales=all_sales)),
    )


def test_months_are_closed_once_and_in_order(spark, odd_dir, tmp_path):
    clean_df = open_data(spark, odd_dir).clean
    calendar = DEFAULTS.calendar
    incremental = RollingHistory(spark, f"{tmp_path}/rolled")
    full_load = RollingHistory(spark, f"{tmp_path}/direct")
    incremental.start(aggregate_monthly_sales(clean_df), calendar.before(32))
    with pytest.raises(ValueError, match="ends on 2015-08"):
        incremental.close_month(clean_df, calendar)
    incremental.close_month(clean_df.filter("month_num = 32"), calendar.before(33))
    incremental.close_month(clean_df.filter("month_num = 33"), calendar)
    incremental.close_month(clean_df.filter("false"), calendar)
    full_load.start(aggregate_monthly_sales(clean_df), calendar)
    assert incremental.table.properties() == {"ends_on": "2015-10"}
    assert_same_rows(incremental.table.read(), full_load.table.read())


def test_stored_request_grid_has_contiguous_ids(spark, odd_dir, tmp_path):
    n_rows = store_request_grid(open_data(spark, odd_dir), str(tmp_path)).count()
    stored_df = StoredTable(spark, str(tmp_path)).read()
    assert stored_df.columns == ["ID", "shop_id", "item_id"]
    assert collect_sorted_rows(stored_df, "ID") == [
        (request_id,) for request_id in range(n_rows)
    ]


def test_manually_maintained_lookups_are_optional(spark, tmp_path):
    assert open_data(spark, str(tmp_path)).overrides.isEmpty()


def test_default_lookups_apply_only_to_missing_tables(spark, odd_dir, tmp_path):
    shops_df = make_df(spark, "shops", [(0, "!Якутск Центр"), (57, "Якутск Центр")])
    data = with_default_lookups(
        open_data(spark, str(tmp_path)).with_tables(shops=shops_df)
    )
    assert collect_sorted_rows(data.shop_codes) == [(0, "якутск", 0), (57, "якутск", 0)]
    assert collect_sorted_rows(data.overrides, "override_cnt") == [(430.0,), (450.0,)]
    assert not with_default_lookups(open_data(spark, odd_dir)).given
