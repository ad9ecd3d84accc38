"""Squared-error gradient-boosted trees on ``pyspark.ml``, with learning curves and patience-based early stopping."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, when

from shelfcast.config import Boosting
from shelfcast.models.inputs import assemble, select_features
from shelfcast.sources import filesystem

log = logging.getLogger(__name__)

# Column containing the subset of assembled features that a model uses.
FEATURES_COLUMN = "model_inputs"

CHECKPOINT_INTERVAL = 25
PROBE_PATIENCE_MULTIPLIER = 4
HISTOGRAM_MB_PER_TASK = 64

# Spark fits every tree but the first to this multiple of the residual.
GRADIENT_SCALE = 2


class RoundMetrics(NamedTuple):
    train_rmse: float
    validation_rmse: float


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble with its feature names and the metrics of each evaluated boosting round."""

    trees: GBTRegressionModel
    features: list[str]
    curve: list[RoundMetrics]

    @cached_property
    def n_rounds(self) -> int:
        return self.trees.getNumTrees

    def predict(
        self, df: DataFrame, prediction_col: str = "prediction", leaf_col: str = ""
    ) -> DataFrame:
        """Assemble and :meth:`score` a DataFrame that has one column per feature."""
        return self.score(assemble(df, self.features), prediction_col, leaf_col).drop(
            "features"
        )

    def score(
        self,
        assembled_df: DataFrame,
        prediction_col: str = "prediction",
        leaf_col: str = "",
    ) -> DataFrame:
        """Add predictions as ``prediction_col`` and, if ``leaf_col`` is set, each row's array of leaf indices."""
        params = {
            self.trees.featuresCol: FEATURES_COLUMN,
            self.trees.predictionCol: prediction_col,
            self.trees.leafCol: leaf_col,
        }
        scored_df = self.trees.transform(
            select_features(assembled_df, self.features, FEATURES_COLUMN), params
        ).drop(FEATURES_COLUMN)
        return (
            scored_df.withColumn(
                leaf_col, vector_to_array(col(leaf_col)).cast("array<int>")
            )
            if leaf_col
            else scored_df
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.write().session(spark).save(f"{path}/trees")
        filesystem.write_text(
            spark,
            f"{path}/model.json",
            json.dumps({"features": self.features, "curve": self.curve}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        metadata = json.loads(filesystem.read_text(spark, f"{path}/model.json"))
        trees = GBTRegressionModel.read().session(spark).load(f"{path}/trees")
        return cls(
            trees,
            metadata["features"],
            [RoundMetrics(*metrics) for metrics in metadata["curve"]],
        )


def find_early_stopping_point(
    errors: Sequence[float], patience: int
) -> tuple[int, int | None]:
    """Return the best round (1-based) and the round that triggers early stopping, or None if it never triggers."""
    best_round = 1
    for current_round, error in enumerate(errors, start=1):
        if error < errors[best_round - 1]:
            best_round = current_round
        if current_round - best_round >= patience:
            return best_round, current_round
    return best_round, None


def round_budgets(boosting: Boosting) -> list[int]:
    """Return the smallest and largest round budgets: a short probe run and ``max_rounds``.

    The probe is omitted if it exceeds a quarter of ``max_rounds``.
    """
    probe_rounds = PROBE_PATIENCE_MULTIPLIER * boosting.patience
    return (
        [probe_rounds, boosting.max_rounds]
        if 4 * probe_rounds <= boosting.max_rounds
        else [boosting.max_rounds]
    )


def next_budget(errors: Sequence[float], boosting: Boosting) -> int:
    """Return the next round budget, given the validation ``errors`` of a fit that did not trigger early stopping.

    If any of the last ``patience`` rounds failed to improve, the curve is plateauing, so the budget is doubled as
    long as the result is at most half of ``max_rounds``. Otherwise the next fit uses ``max_rounds``.
    """
    recent_indices = range(max(1, len(errors) - boosting.patience), len(errors))
    is_plateauing = any(errors[i] >= min(errors[:i]) for i in recent_indices)
    doubled_budget = 2 * len(errors)
    return (
        doubled_budget
        if is_plateauing and 2 * doubled_budget <= boosting.max_rounds
        else boosting.max_rounds
    )


def fit_all_rounds(
    train: DataFrame, features: Sequence[str], boosting: Boosting
) -> BoostedModel:
    """Fit ``label`` on assembled ``features`` for ``max_rounds`` rounds, without validation or early stopping."""
    train = select_features(train, features, FEATURES_COLUMN)
    if boosting.trees_at_once == 1:
        return BoostedModel(
            _fit_gbt(train, boosting, boosting.max_rounds), list(features), []
        )
    *_, (models, _) = _iter_staged_forest_fits(train, train, boosting)
    return BoostedModel(
        _merge_and_truncate(train.sparkSession, models, boosting.max_rounds),
        list(features),
        [],
    )


def fit_best_round(
    train: DataFrame, validation: DataFrame, features: Sequence[str], boosting: Boosting
) -> BoostedModel:
    """Fit ``label`` on assembled ``features`` with early stopping, and return the model from the best round.

    Spark's built-in early stopping triggers on the first round without improvement, so patience is applied to the
    learning curves of progressively longer fits. Falls back to training error if the validation set is empty.
    """
    train = select_features(train, features, FEATURES_COLUMN)
    validation = (
        train
        if validation.isEmpty()
        else select_features(validation, features, FEATURES_COLUMN)
    )
    iter_fits = (
        _iter_staged_forest_fits if boosting.trees_at_once > 1 else _iter_gbt_fits
    )
    next_log_round = boosting.log_every
    for models, curve in iter_fits(train, validation, boosting):
        best_round, stop_round = find_early_stopping_point(
            [metrics.validation_rmse for metrics in curve], boosting.patience
        )
        while next_log_round <= (stop_round or len(curve)):
            log.info(
                "%d features, %d trees: train rmse %.6f, validation %.6f",
                len(features),
                next_log_round,
                *curve[next_log_round - 1],
            )
            next_log_round += boosting.log_every
        if stop_round:
            break
    return BoostedModel(
        _merge_and_truncate(train.sparkSession, models, best_round),
        list(features),
        curve[:stop_round],
    )


# The sub-models fitted so far, in merge order, and the metrics after each tree.
FitProgress = tuple[list[GBTRegressionModel], list[RoundMetrics]]


def _iter_gbt_fits(
    train: DataFrame, validation: DataFrame, boosting: Boosting
) -> Iterator[FitProgress]:
    """Yield GBT fits with increasing round budgets.

    Spark's boosting runs one job per tree level and has no warm start, so each budget is trained from scratch.
    """
    budget = round_budgets(boosting)[0]
    while True:
        log.debug("growing %d trees", budget)
        model = _fit_gbt(train, boosting, budget)
        curve = _compute_learning_curve(model, train, validation)
        yield [model], curve
        if budget == boosting.max_rounds:
            return
        budget = next_budget([metrics.validation_rmse for metrics in curve], boosting)


def _iter_staged_forest_fits(
    train: DataFrame, validation: DataFrame, boosting: Boosting
) -> Iterator[FitProgress]:
    """Yield staged fits: a single-leaf tree predicting the mean label, then one forest on the residuals per stage.

    Spark trains one level of all trees in a forest in the same job. Checkpoints preserve partitioning and row order.
    """
    models, curve, stage_model = [], [], _fit_gbt(train, boosting, 1, maxDepth=0)
    while True:
        models = [*models, stage_model]
        curve = curve + _compute_learning_curve(stage_model, train, validation)
        yield models, curve
        n_trees = min(boosting.trees_at_once, boosting.max_rounds - len(curve))
        if not n_trees:
            return
        train, validation = (
            _compute_residuals(stage_model, df).checkpoint()
            for df in (train, validation)
        )
        options = _tree_options(boosting) | {
            "seed": boosting.seed * boosting.max_rounds + len(curve)
        }
        forest = RandomForestRegressor(numTrees=n_trees, bootstrap=False, **options)
        forest_model = forest.fit(
            train.withColumn("label", GRADIENT_SCALE * col("label"))
        )
        weights = [boosting.learning_rate / GRADIENT_SCALE] * n_trees
        stage_model = _build_gbt_model(
            train.sparkSession,
            list(forest_model._java_obj.trees()),
            weights,
            forest_model.numFeatures,
        )


def _tree_options(boosting: Boosting) -> dict:
    return {
        "featuresCol": FEATURES_COLUMN,
        "maxDepth": boosting.max_depth,
        "maxBins": boosting.max_bins,
        "maxMemoryInMB": HISTOGRAM_MB_PER_TASK,
        "minInstancesPerNode": boosting.min_leaf_rows,
        "subsamplingRate": boosting.row_fraction,
        "featureSubsetStrategy": str(float(boosting.feature_fraction)),
        "seed": boosting.seed,
    }


def _fit_gbt(
    train: DataFrame, boosting: Boosting, n_rounds: int, **overrides
) -> GBTRegressionModel:
    return GBTRegressor(
        lossType="squared",
        maxIter=n_rounds,
        stepSize=boosting.learning_rate / GRADIENT_SCALE,
        checkpointInterval=CHECKPOINT_INTERVAL,
        **_tree_options(boosting) | overrides,
    ).fit(train)


def _compute_residuals(model: GBTRegressionModel, df: DataFrame) -> DataFrame:
    scored_df = model.transform(df.select(FEATURES_COLUMN, "label"))
    return scored_df.select(
        FEATURES_COLUMN, (col("label") - col("prediction")).alias("label")
    )


def _compute_learning_curve(
    model: GBTRegressionModel, train: DataFrame, validation: DataFrame
) -> list[RoundMetrics]:
    rmse_curves = (
        map(math.sqrt, model.evaluateEachIteration(df, "squared"))
        for df in (train, validation)
    )
    return list(map(RoundMetrics, *rmse_curves))


def _build_gbt_model(
    spark: SparkSession, trees: list, weights: list[float], n_features: int
) -> GBTRegressionModel:
    """Build a GBT model from existing JVM trees. The required constructor is only available on the JVM class."""
    gateway = spark.sparkContext._gateway
    regression = spark._jvm.org.apache.spark.ml.regression
    tree_array = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    weight_array = gateway.new_array(spark._jvm.double, len(trees))
    tree_array[:], weight_array[:] = trees, weights
    model = GBTRegressionModel(
        regression.GBTRegressionModel(
            "boosted_trees", tree_array, weight_array, n_features
        )
    )
    model._java_obj.setFeaturesCol(FEATURES_COLUMN)
    return model.setFeaturesCol(FEATURES_COLUMN)


def _merge_and_truncate(
    spark: SparkSession, models: Sequence[GBTRegressionModel], n_trees: int
) -> GBTRegressionModel:
    """Merge ``models`` into a single model, keeping only the first ``n_trees`` trees."""
    trees = [tree for model in models for tree in model._java_obj.trees()]
    weights = [weight for model in models for weight in model.treeWeights]
    return _build_gbt_model(
        spark, trees[:n_trees], weights[:n_trees], models[0].numFeatures
    )


def load_tree_nodes(
    spark: SparkSession, path: str, features: Sequence[str]
) -> DataFrame:
    """Load the nodes of the model saved at ``path``, numbered in pre-order within each tree.

    A row goes ``left`` if its feature is at most ``threshold``, and its prediction is the sum of ``tree_weight`` times
    the leaf ``value`` over all trees. ``value`` is the mean residual, and ``gain`` is the split's reduction in the sum
    of squared residuals over the tree's sampled rows. Leaves have null children, feature, threshold and gain.
    """
    nodes = spark.read.parquet(f"{path}/trees/data").select("treeID", "nodeData.*")
    weights = spark.read.parquet(f"{path}/trees/treesMetadata").toDF(
        "treeID", "metadata", "weight"
    )
    scale = when(col("treeID") == 0, 1).otherwise(GRADIENT_SCALE)
    null_if_leaf = partial(when, col("leftChild") >= 0)
    return nodes.join(weights, "treeID").select(
        col("treeID").alias("tree"),
        (col("weight") * scale).alias("tree_weight"),
        col("id").alias("node"),
        null_if_leaf(col("leftChild")).alias("left"),
        null_if_leaf(col("rightChild")).alias("right"),
        (col("prediction") / scale).alias("value"),
        get(lit(list(features)), "split.featureIndex").alias("feature_name"),
        get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        null_if_leaf(expr("gain * impurityStats[0]") / scale**2).alias("gain"),
    )
