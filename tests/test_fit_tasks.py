"""Larger fits use more partial aggregation tasks, while merge tasks are capped at the number of cores."""

from __future__ import annotations

import uuid

import pytest

from shelfcast import Boosting
from shelfcast.models import inputs
from shelfcast.models.ensemble import fit_model

PARALLELISM = "spark.default.parallelism"
FORTY_TASK_BOOSTING = Boosting(
    max_leaves=4, learning_rate=0.4, max_rounds=2, task_rows=50
)


@pytest.fixture
def few_rows_are_many(monkeypatch) -> None:
    monkeypatch.setattr(inputs, "TASK_ROWS", 1)


def fit_and_count_merge_tasks(spark) -> tuple[list[float], int]:
    """Fit a small model and return its training RMSE curve and the maximum task count of any merge stage."""
    train_df = spark.range(2000).selectExpr(
        "id % 7 AS shop_id",
        "id AS item_id",
        "0 AS item_category_common",
        "0 AS item_category_code",
        "0 AS city_code",
        "'train' AS split_name",
        "double(id % 7 + id DIV 300) AS label",
    )
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        model = fit_model(train_df, ["shop_id", "item_id"], FORTY_TASK_BOOSTING)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    merge_task_counts = [
        stage.numTasks for stage in stages if stage.name.startswith("collectAsMap")
    ]
    return [metrics.train_rmse for metrics in model.curve], max(merge_task_counts)


def test_large_fit_uses_one_merge_task_per_core_and_produces_same_model(
    spark, monkeypatch
):
    expected_rmse, _ = fit_and_count_merge_tasks(spark)
    monkeypatch.setattr(inputs, "TASK_ROWS", FORTY_TASK_BOOSTING.task_rows)
    actual_rmse, n_merge_tasks = fit_and_count_merge_tasks(spark)
    assert n_merge_tasks == spark.sparkContext.defaultParallelism
    assert actual_rmse == pytest.approx(expected_rmse, rel=1e-12)


def test_failed_fit_clears_parallelism_override(spark, few_rows_are_many):
    with pytest.raises(ZeroDivisionError):
        inputs.run_fits(spark.range(100), [lambda: 1 / 0])
    assert not spark.sparkContext.getConf().contains(PARALLELISM)


def test_user_configured_parallelism_is_preserved(spark, few_rows_are_many):
    sc = spark.sparkContext
    sc._conf.set(PARALLELISM, "3")
    try:
        assert inputs.run_fits(spark.range(100), [lambda: sc.defaultParallelism]) == [3]
        assert sc.getConf().get(PARALLELISM) == "3"
    finally:
        sc._conf._jconf.remove(PARALLELISM)
