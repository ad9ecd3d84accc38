"""Test model queries on realistic data for holdout accuracy and consistency with each other and the source sales."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from shelfcast.columns import PAIR_KEYS
from shelfcast.models import (
    cold_start,
    uncertainty,
)
from shelfcast.operators.frames import feature_names
from tests.building import read_tables, write_tables
from tests.comparing import run_sql, select
from tests.prefetching import prefetched

QUERIES = [
    uncertainty.sale_probability,
    uncertainty.forecast_quantiles,
    cold_start.cold_start_forecast,
]
PREDICTIONS = ["pred_34", "pred_12", "pred_6"]
PAIRS_WITH_PRIOR_HISTORY_SQL = """
    SELECT shop_id, item_id, arg_max(units, month_num) AS label
    FROM learnable GROUP BY ALL HAVING sum(n_rows) FILTER (month_num < 33) > 0 ORDER BY ALL
"""


def sort_by_keys(df: pd.DataFrame, keys) -> pd.DataFrame:
    return df.sort_values(keys, ignore_index=True)


def mse(predicted, actual) -> float:
    return ((predicted - actual) ** 2).mean()


@pytest.fixture(scope="module")
def result_of(spark, medium_dir, odd_dir):
    with prefetched(
        spark, [(query, path) for path in (medium_dir, odd_dir) for query in QUERIES]
    ) as get_result:
        yield lambda query, data_dir=medium_dir: get_result(query, data_dir).to_pandas()


@pytest.fixture(scope="module")
def without_last_month(medium_dir, tmp_path_factory) -> str:
    prior_sales = run_sql(
        medium_dir,
        "FROM daily_sales WHERE sale_date NOT LIKE '%.10.2015' ORDER BY hash(item_id)",
    )
    return write_tables(
        tmp_path_factory.mktemp("earlier"),
        **read_tables(medium_dir) | {"daily_sales": prior_sales},
    )


def test_sale_probabilities_have_high_auc_and_are_calibrated(result_of, medium_dir):
    result = sort_by_keys(result_of(uncertainty.sale_probability), PAIR_KEYS)
    actuals = select(medium_dir, PAIRS_WITH_PRIOR_HISTORY_SQL)
    pd.testing.assert_frame_equal(
        result.iloc[:, :3], actuals[PAIR_KEYS].assign(sold=actuals.label > 0)
    )
    holdout = result[result.split_name == "validation"]
    auc = (
        holdout.probability.rank()[holdout.sold].mean() - (holdout.sold.sum() + 1) / 2
    ) / (~holdout.sold).sum()
    assert result.probability.between(0, 1).all()
    assert auc > 0.85
    assert holdout.probability.mean() == pytest.approx(holdout.sold.mean(), abs=0.02)


def test_quantiles_meet_coverage_and_beat_constant_baseline(result_of, medium_dir):
    result = sort_by_keys(result_of(uncertainty.forecast_quantiles), PAIR_KEYS)
    pd.testing.assert_frame_equal(
        result.iloc[:, :3], select(medium_dir, PAIRS_WITH_PRIOR_HISTORY_SQL)
    )
    holdout = result[result.split_name == "validation"]

    def pinball_loss(estimate) -> float:
        return np.maximum(
            0.9 * (holdout.label - estimate), 0.1 * (estimate - holdout.label)
        ).mean()

    assert result.eval("0 <= q50 <= q90 <= q99").all()
    assert (holdout.label <= holdout.q90).mean() >= 0.87 and (
        holdout.label <= holdout.q99
    ).mean() >= 0.97
    assert pinball_loss(holdout.q90) < 0.75 * min(
        map(pinball_loss, holdout.label.unique())
    )


def test_cold_start_separates_sold_from_unsold_without_leakage(
    spark, result_of, medium_dir, without_last_month
):
    result = sort_by_keys(result_of(cold_start.cold_start_forecast), PAIR_KEYS)
    without_labels = sort_by_keys(
        cold_start.cold_start_forecast(spark, without_last_month).toPandas(), PAIR_KEYS
    )
    actuals = select(
        medium_dir,
        """
        SELECT shop_id, item_id, least(coalesce(max(units), 0), 20) AS actual
        FROM requests LEFT JOIN monthly USING (shop_id, item_id)
        GROUP BY ALL HAVING coalesce(min(month_num), 33) = 33 ORDER BY ALL
        """,
    )
    pd.testing.assert_frame_equal(result.iloc[:, :3], actuals)
    np.testing.assert_allclose(result.forecast, without_labels.forecast, rtol=1e-9)
    assert result.forecast.between(0, 20).all()
    assert (
        result.forecast[result.actual > 0].mean()
        > 2 * result.forecast[result.actual == 0].mean()
    )
    assert 1 / 2 < result.forecast.mean() / result.actual.mean() < 2
