"""Tests for gradient-boosted trees on synthetic data with a known signal."""

from __future__ import annotations

import logging
import re
from dataclasses import replace

import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import expr, spark_partition_id, stddev_pop

from shelfcast import Boosting
from shelfcast.execution import create_local_frame
from shelfcast.models import boosting
from shelfcast.models.ensemble import fit_model
from shelfcast.models.inputs import assemble, assemble_sparse, fitting_rows

FEATURES = ["strong", "weak", "constant"]
UNSAMPLED = Boosting(
    max_leaves=4,
    learning_rate=0.4,
    max_rounds=8,
    feature_fraction=1,
    row_fraction=1,
    log_every=4,
)


def make_synthetic_data(spark, start: int, stop: int):
    df = spark.range(start, stop, numPartitions=2).selectExpr(
        "id % 7 AS shop_id",
        "id AS item_id",
        "double(pmod(xxhash64(id, 1), 21)) AS strong",
        "nullif(pmod(xxhash64(id, 2), 5), 0) AS weak",
        "1 AS constant",
        "strong + coalesce(weak, 0) AS label",
    )
    return assemble_sparse(df, FEATURES)


def rmse(model: boosting.BoostedModel, df) -> float:
    return (
        model.predict(df).agg(expr("sqrt(avg(pow(prediction - label, 2)))")).first()[0]
    )


@pytest.fixture(scope="module")
def train(spark):
    return make_synthetic_data(spark, 0, 1600)


@pytest.fixture(scope="module")
def validation(spark):
    return make_synthetic_data(spark, 1600, 2000)


@pytest.fixture(scope="module")
def model(train, validation):
    return boosting.fit_best_round(train, validation, FEATURES, UNSAMPLED)


def accumulate_feature_contributions(
    pdf: pd.DataFrame, contributions: pd.DataFrame, learning_rate: float, depth: int
) -> None:
    """Fit a tree to ``target`` by exhaustive split search, attributing each change in node mean to the split feature."""
    splits = [
        (feature, pdf[feature] <= value)
        for feature in FEATURES
        for value in sorted(pdf[feature].unique())
    ]
    valid_splits = [
        (feature, left_mask)
        for feature, left_mask in splits
        if min(left_mask.sum(), (~left_mask).sum()) >= UNSAMPLED.min_leaf_rows
    ]
    if depth and valid_splits:
        feature, left_mask = max(
            valid_splits,
            key=lambda split: pdf.target.groupby(split[1]).transform("mean").var(),
        )
        for _, child in pdf.groupby(left_mask):
            contributions.loc[child.index, feature] += learning_rate * (
                child.target.mean() - pdf.target.mean()
            )
            accumulate_feature_contributions(
                child, contributions, learning_rate, depth - 1
            )


@pytest.fixture(scope="module")
def by_hand(train) -> tuple[list[float], pd.DataFrame]:
    """Return per-round training RMSE and per-row feature contributions from a pandas reference implementation."""
    pdf = train.toPandas().fillna(0).set_index("item_id")
    errors = []
    contributions = pd.DataFrame(0.0, pdf.index, ["baseline", *FEATURES])
    for learning_rate in [1] + [UNSAMPLED.learning_rate] * (UNSAMPLED.max_rounds - 1):
        pdf["target"] = pdf.label - contributions.sum(axis=1)
        contributions["baseline"] += learning_rate * pdf.target.mean()
        accumulate_feature_contributions(
            pdf, contributions, learning_rate, UNSAMPLED.max_depth
        )
        errors.append(((pdf.label - contributions.sum(axis=1)) ** 2).mean() ** 0.5)
    return errors, contributions


@pytest.mark.parametrize(
    ("errors", "expected"),
    [
        ([5, 4, 4.5, 3.9, 4, 4.1, 3], (4, 6)),
        ([5, 5, 5, 1], (1, 3)),
        ([3, 2, 1], (3, None)),
        ([1], (1, None)),
    ],
)
def test_early_stopping_triggers_after_patience_rounds_without_improvement(
    errors, expected
):
    assert boosting.find_early_stopping_point(errors, patience=2) == expected


def test_learning_curve_matches_reference_implementation(
    model, by_hand, train, validation
):
    errors, _ = by_hand
    assert [metrics.train_rmse for metrics in model.curve] == pytest.approx(errors)
    assert (rmse(model, train), rmse(model, validation)) == pytest.approx(
        model.curve[-1]
    )


def test_model_is_truncated_to_best_round(train, validation):
    inverted_weak_df = validation.withColumn(
        "label", expr("strong + 4 - coalesce(weak, 0)")
    )
    stopped_model = boosting.fit_best_round(
        train,
        inverted_weak_df,
        FEATURES,
        replace(UNSAMPLED, max_rounds=500, patience=2),
    )
    assert len(stopped_model.curve) == stopped_model.n_rounds + 2
    assert rmse(stopped_model, inverted_weak_df) == pytest.approx(
        min(metrics.validation_rmse for metrics in stopped_model.curve)
    )


def test_fit_runs_to_max_rounds_if_probe_does_not_stop_early(
    model, train, validation, caplog
):
    with caplog.at_level(logging.DEBUG, boosting.__name__):
        full_model = boosting.fit_best_round(
            train, validation, FEATURES, replace(UNSAMPLED, max_rounds=17, patience=1)
        )
    assert full_model.n_rounds == 17
    assert full_model.curve[7] == pytest.approx(model.curve[7])
    assert re.findall(r"growing (\d+) trees", caplog.text) == ["4", "17"]
    assert re.findall(r"(\d+) trees: train rmse", caplog.text) == ["4", "8", "12", "16"]


def test_strided_fit_approximates_per_tree_boosting_at_low_learning_rate(
    train, validation
):
    settings = replace(
        UNSAMPLED,
        max_leaves=128,
        min_leaf_rows=1,
        learning_rate=0.01,
        max_stride=0.1,
        max_rounds=26,
    )
    strided_model = boosting.fit_best_round(train, validation, FEATURES, settings)
    assert (settings.trees_at_once, strided_model.n_rounds) == (10, 26)
    assert (
        rmse(strided_model, train),
        rmse(strided_model, validation),
    ) == pytest.approx(strided_model.curve[-1])

    # These trees fit the residuals almost exactly, so each unstrided round would scale them by (1 - learning_rate).
    label_stddev = train.agg(stddev_pop("label")).first()[0]
    expected = [label_stddev * (1 - settings.learning_rate) ** i for i in range(26)]
    assert [metrics.train_rmse for metrics in strided_model.curve] == pytest.approx(
        expected, rel=0.02
    )
    assert rmse(
        boosting.fit_all_rounds(train, FEATURES, settings), train
    ) == pytest.approx(strided_model.curve[-1].train_rmse)


def test_early_stopping_can_trigger_mid_stride(train, validation):
    low_variance_df = validation.withColumn("label", expr("12 + (label - 12) / 5"))
    settings = replace(UNSAMPLED, learning_rate=0.02, max_rounds=3000, patience=7)
    stopped_model = boosting.fit_best_round(train, low_variance_df, FEATURES, settings)
    assert 1 < stopped_model.n_rounds == len(stopped_model.curve) - 7 < 20
    assert rmse(stopped_model, low_variance_df) == pytest.approx(
        min(metrics.validation_rmse for metrics in stopped_model.curve)
    )


def test_null_categorical_code_is_imputed_with_sentinel(spark):
    df = create_local_frame(spark, [(None, None)], "city_code int, cnt_lag_1 double")
    assert list(assemble(df, df.columns).first().features) == [-1, 0]


def test_multi_partition_fit_is_independent_of_core_count(train, monkeypatch):
    df = train.drop("features").selectExpr(
        "*",
        "0 AS item_category_common",
        "0 AS item_category_code",
        "0 AS city_code",
        "'train' AS split_name",
    )
    sampled_settings = Boosting(
        max_leaves=4, learning_rate=0.4, max_rounds=3, task_rows=400
    )

    def compute_curve(
        n_cores: int, settings: Boosting = sampled_settings
    ) -> list[float]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        return [
            metrics.train_rmse
            for metrics in fit_model(df.repartition(n_cores), FEATURES, settings).curve
        ]

    two_core_curve = compute_curve(2)
    assert compute_curve(16) == pytest.approx(two_core_curve, rel=1e-12)
    assert compute_curve(2, replace(sampled_settings, task_rows=800)) != pytest.approx(
        two_core_curve, rel=1e-6
    )


def test_training_partition_layout_is_stable_after_repartition_and_unpersist(train):
    def collect_layout(df) -> list:
        return df.select(spark_partition_id(), "item_id").collect()

    with fitting_rows(train, task_rows=400) as df:
        initial_layout = collect_layout(df)
    with fitting_rows(train.repartition(7), task_rows=400) as df:
        assert collect_layout(df) == initial_layout
        assert collect_layout(df.unpersist(blocking=True)) == initial_layout
    assert len({partition_id for partition_id, _ in initial_layout}) == 4


def test_empty_training_data_is_rejected(train):
    with pytest.raises(ValueError, match="no rows"), fitting_rows(train.where("false")):
        pass
