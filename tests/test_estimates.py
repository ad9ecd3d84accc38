"""Compare solvers and sketches with brute-force, single-machine reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings

from shelfcast import Calendar
from shelfcast.columns import PAIR_KEYS
from shelfcast.execution import create_local_frame
from shelfcast.features.diagnostics import lag_correlations
from shelfcast.forecasts.hierarchy import reconcile_forecasts
from shelfcast.models.effects import shop_item_effects
from shelfcast.models.life_cycles import cluster_item_life_cycles
from shelfcast.models.linear import (
    category_lag_models,
    fit_least_squares,
    linear_lag_model,
)
from shelfcast.reports.assortment import (
    approx_active_assortment,
    approx_shop_overlap,
    estimate_assortment_overlaps,
    build_monthly_sketches,
    estimate_trailing_assortments,
)
from tests.building import collect_sorted_rows, make_sale, write_tables
from tests.comparing import select

LAST_YEAR_SQL = """
    SELECT shop_id, item_id, sum(units) AS in_year, sum(units) FILTER (month_num >= 31) AS in_quarter
    FROM history WHERE month_num >= 22 GROUP BY ALL HAVING in_year > 0 ORDER BY ALL
"""


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_correlations_count_missing_months_as_zero_and_skip_constants(spark, tmp_path):
    labels = [make_sale(33, 1, item, units) for item, units in [(1, 4.0), (2, 1.0)]]
    constant = [make_sale(32, 1, item, 0.1, price=7.0) for item in (1, 2, 3)]
    result = lag_correlations(
        spark,
        write_tables(
            tmp_path, daily_sales=[*labels, *constant, make_sale(31, 1, 2, 5.0)]
        ),
    )
    expected = pytest.approx(np.corrcoef([4, 1, 0], [0, 5, 0])[0, 1])
    assert collect_sorted_rows(result.dropna()) == [
        ("cnt", 2, expected),
        ("price", 2, expected),
    ]


def test_least_squares_handles_constant_and_collinear_features(spark):
    rows = [(0.1, x, 3 * x + 1, 2 * x + 5) for x in (0.1, 0.7, 1.3, 4.9)]
    df = create_local_frame(
        spark, rows, "constant double, x double, copy double, label double"
    )
    fit = fit_least_squares(df, ["constant", "x", "copy"]).first()
    assert [fit.intercept, *fit.weights, fit.mse] == pytest.approx(
        [5, 0, 2, 0, 0], abs=1e-9
    )


def test_effects_match_closed_form_ridge_solution(spark, data_dir):
    pairs = select(data_dir, LAST_YEAR_SQL)
    design = pd.get_dummies(
        pairs[PAIR_KEYS], columns=PAIR_KEYS, prefix=["shop", "item"], dtype=float
    )
    x = design.to_numpy()
    y = np.log(pairs.in_year) - np.log(pairs.in_year).mean()
    expected_factors = np.exp(
        np.linalg.solve(x.T @ x + 10 * np.eye(x.shape[1]), x.T @ y)
    )
    effects = {
        f"{row.entity_kind}_{row.entity_id}": row
        for row in shop_item_effects(spark, data_dir).collect()
    }
    assert {
        name: row.n_pairs for name, row in effects.items()
    } == design.sum().to_dict()
    assert [effects[name].factor for name in design] == pytest.approx(
        expected_factors, rel=2e-7
    )


def test_reconciliation_matches_iterative_proportional_fitting(spark, data_dir):
    pairs = select(data_dir, LAST_YEAR_SQL)
    forecasts = pairs.in_year / 12
    for key in ["item_id", "shop_id"] * 10:
        targets, sums = (
            column.groupby(pairs[key]).transform("sum")
            for column in (pairs.in_quarter / 3, forecasts)
        )
        forecasts = (forecasts * targets / sums).fillna(0)
    result = (
        reconcile_forecasts(spark, data_dir)
        .toPandas()
        .sort_values(PAIR_KEYS, ignore_index=True)
    )
    expected = pairs[PAIR_KEYS].assign(
        base_forecast=pairs.in_year / 12, forecast=forecasts
    )
    pd.testing.assert_frame_equal(result, expected, rtol=1e-10)


def test_life_cycle_clusters_are_compact_and_converged(spark, medium_dir):
    items = select(
        medium_dir,
        """
        SELECT item_id, min(sale_month) AS launch_month, list(units ORDER BY month_num) AS first_year
        FROM (SELECT item_id, month_num, sale_month, sum(units) AS units FROM history GROUP BY ALL)
        JOIN (SELECT item_id, min(month_num) AS launch FROM monthly WHERE units > 0 GROUP BY ALL) USING (item_id)
        WHERE launch BETWEEN 1 AND 22 AND month_num - launch BETWEEN 0 AND 11
        GROUP BY ALL ORDER BY ALL
        """,
    )
    result = (
        cluster_item_life_cycles(spark, medium_dir)
        .toPandas()
        .sort_values("item_id", ignore_index=True)
    )
    units = np.stack(items.first_year)
    profiles = units / units.sum(axis=1, keepdims=True)
    pd.testing.assert_frame_equal(
        result.iloc[:, :3], items.iloc[:, :2].assign(first_year_units=units.sum(axis=1))
    )

    centroids = np.stack(
        [profiles[result.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        distances[result.index, result.cluster_id]
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95
    assert result.distance.sum() < 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_assortment_sizes_are_close_to_exact_counts(spark, data_dir):
    exact = select(
        data_dir,
        """
        SELECT shop_id, ends.sale_month AS end_month, window_months, count(DISTINCT item_id) AS exact
        FROM (SELECT *, unnest([6, 12, 34]) AS window_months FROM calendar) ends
        JOIN monthly ON ends.month_num - monthly.month_num BETWEEN 0 AND window_months - 1 AND units > 0
        GROUP BY ALL
        """,
    )
    joined = exact.merge(
        approx_active_assortment(spark, data_dir).toPandas(),
        how="outer",
        validate="1:1",
    )
    assert (
        (joined.n_items - joined.exact).abs() <= np.maximum(0.05 * joined.exact, 2)
    ).all()


def test_overlaps_are_close_to_exact_jaccard_similarity(spark, data_dir):
    sold = (
        select(data_dir, "SELECT shop_id, item_id FROM monthly WHERE units > 0")
        .groupby("shop_id")
        .item_id.agg(set)
    )
    exact = {
        (a, b): len(sold[a] & sold[b]) / len(sold[a] | sold[b])
        for a in sold.index
        for b in sold.index
        if a < b
    }
    estimated = {
        (a, b): overlap
        for a, b, overlap in approx_shop_overlap(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, abs=0.05)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    sales_df = spark.range(120_000).selectExpr(
        "id div 60000 AS shop_id",
        "id - shop_id * 30000 AS item_id",
        "int(id % 2) AS month_num",
        "1D AS item_cnt_day",
    )
    assert estimate_assortment_overlaps(sales_df).first().overlap == pytest.approx(
        1 / 3, abs=0.05
    )
    sizes = estimate_trailing_assortments(
        build_monthly_sketches(sales_df), Calendar(n_months=2), [2]
    ).collect()
    assert [row.n_items for row in sizes] == pytest.approx(
        [30_000 * (row.month_num + 1) for row in sizes], rel=0.05
    )


@pytest.mark.parametrize(
    "query",
    [
        linear_lag_model,
        category_lag_models,
        shop_item_effects,
        cluster_item_life_cycles,
        approx_shop_overlap,
    ],
)
def test_empty_sales_produce_empty_result(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).isEmpty()
