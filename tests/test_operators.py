"""Test the forecasting operators against hand-computed examples."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from fractions import Fraction
from itertools import accumulate, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from shelfcast import DEFAULTS, Calendar, Limits, Settings, open_data
from shelfcast.execution import create_local_frame
from shelfcast.features.tables import build_history_features, build_request_features
from shelfcast.forecasts.smoothing import classify_demand
from shelfcast.operators import cleaning, frames, ranking, skew
from shelfcast.operators.history import pivot_history
from shelfcast.operators.rules import apply_forecast_rules
from shelfcast.operators.shop_merges import resolve_shop_ids
from tests.building import make_retail_data, make_df, collect_sorted_rows, make_sale
from tests.comparing import assert_same_rows

NAN = float("nan")
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def test_cleaning_and_monthly_totals(spark):
    data = make_retail_data(
        spark,
        daily_sales=[
            make_sale(0, 1, 10, 2.0, 8.0, day=2),
            make_sale(0, 1, 10, 2.0, 8.0, day=2),
            make_sale(0, 1, 10, 2.0, 8.0, day=3),
            make_sale(0, 1, 10, -1.0, 32.0),
            make_sale(1, 1, 10, 1500.0, 100000.0),
            make_sale(1, 2, 10, 1.0, 100000.01),
            make_sale(1, 2, 10, 1501.0, 4.0),
            make_sale(2, 1, 11, -3.0, 0.5),
            make_sale(2, 2, 11, 1.0, -1.0),
            make_sale(2, 3, 11, 2.0, NAN),
            make_sale(2, 3, 11, 2.0, None),
        ],
    )
    assert collect_sorted_rows(
        data.monthly,
        "month_num",
        "shop_id",
        "item_id",
        "n_rows",
        "item_cnt_month",
        "log_price",
    ) == [
        (0, 1, 10, 3, 4.0, 4.0),
        (1, 1, 10, 1, 1500.0, pytest.approx(math.log2(100000))),
        (2, 1, 11, 1, 0.0, -1.0),
        (2, 2, 11, 1, 1.0, 0.0),
        (2, 3, 11, 1, 2.0, 0.0),
    ]


def test_deduplication_compares_raw_values(spark):
    date_variants = [
        (sale_date, 2, 1, 1, 8.0, 1.0)
        for sale_date in ("5.3.2013", "05.3.2013", "5.03.2013", "05.03.2013")
    ]
    assert (
        make_retail_data(
            spark,
            daily_sales=[
                *date_variants,
                make_sale(0, 1, 1, -1.0),
                make_sale(0, 1, 1, -2.0),
            ],
        ).clean.count()
        == 6
    )


def test_every_distinct_row_is_either_accepted_or_rejected(spark, odd_dir):
    data = open_data(spark, odd_dir)
    raw_df = data.table("daily_sales")
    assert (
        data.clean.count() + cleaning.get_rejected_sales(raw_df, DEFAULTS).count()
        == cleaning.count_occurrences(raw_df).count()
    )


def test_calendar_and_limits_are_configurable(spark):
    custom_settings = Settings(
        Calendar("2013-02", 3), Limits(max_price=10, max_quantity=2), windows=(3,)
    )
    sales = [
        make_sale(0, 1, 1),
        make_sale(1, 1, 1, 2.0),
        make_sale(1, 1, 1, 3.0),
        make_sale(3, 1, 1, price=11.0),
        make_sale(4, 1, 1),
    ]
    (row,) = make_retail_data(
        spark, custom_settings, daily_sales=sales
    ).history.collect()
    assert row.asDict() == {
        **{
            "shop_id": 1,
            "item_id": 1,
            "cnt_2013_02": 2.0,
            "cnt_2013_03": 0.0,
            "cnt_2013_04": 0.0,
        },
        **{"price_2013_02": 3.0, "price_2013_03": 0.0, "price_2013_04": 0.0},
    }


def test_trailing_whitespace_distinguishes_category_groups(spark):
    data = make_retail_data(
        spark,
        item_categories=[
            (1, "PC - Mice"),
            (2, "Gear - Pads"),
            (3, "Fees"),
            (4, "Fees - Tickets"),
            (5, "Aaa - Unused"),
        ],
        item_catalog=[
            (10 + category, None, category) for category in (1, 2, 3, 4, 404)
        ],
        name_aliases=[
            ("category", "PC ", "Gear"),
            ("category", "Fees", "Fees "),
            ("city", "Gear ", "Fees "),
        ],
    )
    assert collect_sorted_rows(data.item_codes) == [
        (11, "Gear", 1, 3),
        (12, "Gear ", 2, 2),
        (13, "Fees ", 0, 0),
        (14, "Fees ", 0, 1),
    ]


def test_city_is_lowercased_first_word_of_shop_name(spark):
    shops = [(1, "!Орск ТЦ"), (2, " ОРСК\u00a0Центр"), (3, "Новый Град"), (4, "\t")]
    data = make_retail_data(
        spark, shops=shops, name_aliases=[("city", "!орск", "орск")]
    )
    assert collect_sorted_rows(data.shop_codes) == [
        (1, "орск", 1),
        (2, "орск", 1),
        (3, "новый", 0),
        (4, None, None),
    ]


def test_scoring_slides_window_one_month_forward(spark):
    sales = [make_sale(month, 1, 1, month + 1.0) for month in range(34)] + [
        make_sale(5, 2, 2, 9999.0),
        make_sale(5, 3, 3, -1.0),
    ]
    requests = [(7, 1, 1), (8, 2, 2), (9, 3, 3)]
    data = make_retail_data(
        spark, daily_sales=sales, forecast_requests=requests, excluded_pairs=[(3, 3)]
    )
    lag_columns = [f"cnt_lag_{lag}" for lag in range(1, 6)]
    training_df = frames.training_frame(
        build_history_features(data), data.excluded, data.calendar, 6
    )
    scoring_df = frames.build_scoring_frame(
        build_request_features(data, data.history), data.calendar, 6
    )
    assert collect_sorted_rows(training_df, "city_code", "label", *lag_columns) == [
        (None, 34, 33, 32, 31, 30, 29)
    ]
    assert collect_sorted_rows(
        scoring_df, "request_id", "is_cold", "city_code", *lag_columns
    ) == [
        (7, False, 0, 34, 33, 32, 31, 30),
        (8, True, 0, 0, 0, 0, 0, 0),
        (9, False, 0, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("n_months", [1, 6, 33, 40])
def test_recent_history_matches_trailing_months_of_full_history(
    spark, odd_dir, n_months
):
    data = open_data(spark, odd_dir)
    first_month = F.min("month_num").alias("first_month")
    full_df = pivot_history(
        data.monthly, data.calendar, data.calendar.months, first_month
    )
    assert_same_rows(
        data.recent_history(n_months, first_month),
        frames.select_trailing_months(full_df, data.calendar, n_months),
    )


def test_window_longer_than_calendar_is_rejected(spark):
    data = make_retail_data(spark)
    with pytest.raises(ValueError, match="reaches back"):
        frames.training_frame(data.history, data.excluded, data.calendar, 35)


def test_optional_features_exclude_label_month_from_training(spark):
    feature_settings = Settings(optional_features=("peak_price", "newness"))
    sales = [
        make_sale(18, 1, 1, price=4.0),
        make_sale(33, 1, 1, price=64.0),
        make_sale(33, 2, 2),
    ]
    data = make_retail_data(
        spark, feature_settings, daily_sales=sales, forecast_requests=[(0, 1, 1)]
    )
    assert collect_sorted_rows(
        build_history_features(data), "shop_id", "peak_price", "newness"
    ) == [
        (1, 4.0, 1.5),
        (2, 0.0, pytest.approx(1.5**-17)),
    ]
    assert collect_sorted_rows(
        build_request_features(data, data.history), "peak_price", "newness"
    ) == [(64.0, 1.5)]


def test_forecast_rules_apply_in_order(spark):
    predictions = [(30.0, 0.0, 0.0), (-3.0, 3.0, 6.0), *[(5.0, 5.0, 5.0)] * 4]
    scored_df = create_local_frame(
        spark,
        [
            (item, 1, item, item == 5, *values)
            for item, values in enumerate(predictions)
        ],
        "request_id long, shop_id long, item_id long, is_cold boolean, pred_34 double, pred_12 double, pred_6 double",
    )
    overrides_df = make_df(
        spark,
        "forecast_overrides",
        [(1, 2, 430.0), (1, 3, -5.0), (1, 4, NAN), (1, 5, 450.0)],
    )
    forecast = collect_sorted_rows(
        apply_forecast_rules(scored_df, overrides_df, DEFAULTS),
        "request_id",
        "item_cnt_month",
    )
    assert [value for _, value in forecast] == pytest.approx([20 / 3, 3, 430, 0, 0, 0])


def test_squared_coefficient_of_variation_rounds_half_up(spark):
    sizes = [4, 5, 13, 20, 15, 12, 8, 4, 3, 2, 4, 2, 2, 4, 4, 6, 5, 2, 3, 2, 3, 1, 4]
    demand_df = create_local_frame(
        spark,
        [(1, 1, *demand) for demand in enumerate(sizes)],
        "shop_id int, item_id int, month_num int, units double",
    )
    assert (
        statistics.pvariance(map(Fraction, sizes))
        / Fraction(sum(sizes), len(sizes)) ** 2
        == 0.7294921875
    )
    assert classify_demand(demand_df, DEFAULTS.calendar).first().cv2 == 0.729492188


def test_shop_merges_resolve_transitively_and_ignore_cycles(spark):
    chain = [(shop, shop + 1) for shop in range(29)]
    resolved_df = resolve_shop_ids(
        make_df(spark, "shop_merges", [*chain, (50, 51), (51, 52), (52, 51)])
    )
    assert collect_sorted_rows(resolved_df, "shop_id", "final_id") == [
        (shop, 29) for shop in range(29)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(spark, how):
    # Spark's hash skips nulls, so (1, null) and (null, 1) collide.
    keys = [(1, 1), (1, 2), (2, 1), (1, None), (None, 1), (None, None)]
    df = create_local_frame(spark, [*keys, (1, 1), (3, 3)], "a int, b long")
    lookup_df = create_local_frame(
        spark,
        [(*key, n) for n, key in enumerate([*keys, (2**40, 3)])],
        "a long, b int, n int",
    )
    assert collect_sorted_rows(
        skew.look_up(df, lookup_df, ["a", "b"], how)
    ) == collect_sorted_rows(df.join(lookup_df, ["a", "b"], how))


def test_batch_deduplication_removes_most_duplicates_and_preserves_distinct_rows(spark):
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS item", "'x' AS text"
    )
    deduplicated_rows = collect_sorted_rows(skew.deduplicate_within_batches(df))
    assert set(deduplicated_rows) == set(collect_sorted_rows(df))
    assert len(deduplicated_rows) < 20_010


@pytest.fixture(scope="class")
def many_slices(spark):
    """Disable AQE partition coalescing so that small test inputs span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("many_slices")
class TestRanking:
    @few_examples
    @given(amounts=st.lists(st.integers(0, 3), min_size=20, max_size=60))
    def test_running_totals_match_sequential_sum(self, spark, amounts):
        df = create_local_frame(spark, enumerate(amounts), "id int, amount int")
        totals_df = ranking.add_running_totals(
            df, [desc("amount"), "id"], {"sum": col("amount")}
        )
        sorted_ids = sorted(
            range(len(amounts)), key=lambda row_id: (-amounts[row_id], row_id)
        )
        expected = zip(
            sorted_ids,
            accumulate(amounts[row_id] for row_id in sorted_ids),
            strict=True,
        )
        assert collect_sorted_rows(totals_df, "id", "sum_upto", "sum_total") == sorted(
            (*row, sum(amounts)) for row in expected
        )

    @few_examples
    @given(
        rows=st.lists(
            st.tuples(st.sampled_from("aaaabc"), st.integers(0, 40)),
            min_size=30,
            max_size=80,
        )
    )
    def test_medians_are_exact_when_group_spans_partitions(self, spark, rows):
        counts = [(*row, n) for row, n in Counter(rows).items()]
        ranked_df = ranking.rank_values(
            create_local_frame(spark, counts, "name string, x int, occurrences int"),
            ["name"],
            "x",
        )
        expected = {
            name: statistics.median(x for group, x in rows if group == name)
            for name, _ in rows
        }
        assert (
            dict(
                collect_sorted_rows(ranked_df.groupBy("name").agg(ranking.median("x")))
            )
            == expected
        )

    def test_cross_join_is_indexed_in_row_major_order(self, spark):
        shops, items = [9, 2, 5], range(40, 10, -1)
        shops_df = create_local_frame(spark, zip(shops), "shop int")
        items_df = create_local_frame(spark, zip(items), "item int")
        grid_df = ranking.cross_join_with_index(shops_df, items_df, "n")
        assert collect_sorted_rows(grid_df) == [
            (n, *pair) for n, pair in enumerate(sorted(product(shops, items)))
        ]
