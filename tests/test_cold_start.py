"""Tests for cold-start features (shop-item pairs with no sales history) and their query plans."""

from __future__ import annotations

import re

from shelfcast.models import cold_start
from tests.building import make_retail_data, collect_sorted_rows, make_sale

LINES = [
    make_sale(0, 1, 1, 6.0),
    make_sale(1, 1, 1, 0.0),
    make_sale(2, 2, 1, 50.0),
    make_sale(33, 3, 1),
]
REQUESTS = [(0, 1, 1), (1, 2, 1), (2, 2, 1), (3, 1, 9)]


def test_pairs_are_exploded_by_month_only_after_joins(
    spark, tmp_path, monkeypatch, capsys
):
    materialized_dfs = []
    materialize = cold_start.materialize
    monkeypatch.setattr(
        cold_start,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    cold_requests = [(item, 1, item) for item in range(100, 600)]
    cold_start.forecast_cold_pairs(
        make_retail_data(spark, daily_sales=LINES, forecast_requests=cold_requests),
        str(tmp_path),
    )
    plans = [df.explain() or capsys.readouterr().out for df in materialized_dfs]
    explode_pattern = re.compile(r"Generate posexplode[^\n]*\[position#\d+, month_num")
    downstream_plans = [
        plan[: match.start()]
        for plan in plans
        if (match := explode_pattern.search(plan))
    ]
    assert downstream_plans
    assert not any(
        re.search(r"Join|hashpartitioning\([^\n]*item_id", operators)
        for operators in downstream_plans
    )


def test_features_use_previous_month_neighbour_activity(spark):
    data = make_retail_data(spark, daily_sales=LINES, forecast_requests=REQUESTS)
    features_df = cold_start.unpack_features(
        cold_start.build_cold_start_pairs(
            *cold_start.materialize_pairs_and_activity(data), range(1, 4), 20
        )
    )
    launch_month = (0.5, 2, 0.5, 0.5, 0.5)
    first_idle_month = (0.5, 0, 0, 0, 1)
    second_idle_month = (0.5, 0, 0, 0, 1.5)
    no_activity = (0,) * 5
    assert collect_sorted_rows(features_df) == [
        (1, 1, 9, 0, *no_activity, *launch_month, *launch_month),
        (1, 2, 1, 0, *launch_month, *no_activity, *no_activity),
        (2, 1, 9, 0, *no_activity, *first_idle_month, *first_idle_month),
        (2, 2, 1, 20, *first_idle_month, *no_activity, *no_activity),
        (3, 1, 9, 0, *no_activity, *second_idle_month, *second_idle_month),
    ]
