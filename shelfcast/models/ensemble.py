"""Training and scoring for an ensemble with one boosted tree model per look-back window."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import CODE_COLUMNS, PAIR_KEYS, prediction_column
from shelfcast.config import DEFAULTS, Boosting, Settings
from shelfcast.dataset import RetailData
from shelfcast.execution import run_concurrently
from shelfcast.features.tables import build_history_features
from shelfcast.models.boosting import BoostedModel, fit_best_round, load_tree_nodes
from shelfcast.models.inputs import (
    TREE_ROWS_STORAGE_LEVEL,
    assemble,
    assemble_sparse,
    fitting_rows,
    run_fits,
)
from shelfcast.operators import frames
from shelfcast.operators.rules import add_residuals, apply_forecast_rules
from shelfcast.sources import filesystem


@dataclass(frozen=True)
class Ensemble:
    """Boosted models keyed by window length, with the settings used to train them."""

    models: dict[int, BoostedModel]
    settings: Settings

    @property
    def features(self) -> list[str]:
        """The longest window's features, a superset of every other window's."""
        return self.models[max(self.models)].features

    def score(self, assembled: DataFrame) -> DataFrame:
        """Replace the feature vector with one unclipped prediction column per window. No join is needed."""
        for window, model in self.models.items():
            assembled = model.score(assembled, prediction_column(window))
        return assembled.drop("features")

    def scoring_rows(self, request_features: DataFrame) -> DataFrame:
        """Return each request with ``is_cold`` and its feature vector for the next month."""
        frame = frames.build_scoring_frame(
            request_features, self.settings.calendar, max(self.models)
        )
        return assemble(frame, self.features).select(
            "request_id", *PAIR_KEYS, "is_cold", "features"
        )

    def forecast(self, request_features: DataFrame, overrides: DataFrame) -> DataFrame:
        """Return each request's predictions for the next month and its forecast after applying business rules."""
        return apply_forecast_rules(
            self.score(self.scoring_rows(request_features)), overrides, self.settings
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_jobs = [
            partial(model.save, spark, _model_path(path, window))
            for window, model in self.models.items()
        ]
        run_concurrently(spark, save_jobs)
        filesystem.write_text(
            spark, f"{path}/settings.json", json.dumps(self.settings.to_dict())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        settings = DEFAULTS.updated(
            json.loads(filesystem.read_text(spark, f"{path}/settings.json"))
        )
        load_jobs = [
            partial(BoostedModel.load, spark, _model_path(path, window))
            for window in settings.windows
        ]
        return cls(
            dict(
                zip(settings.windows, run_concurrently(spark, load_jobs), strict=True)
            ),
            settings,
        )

    def nodes(self, spark: SparkSession, path: str) -> dict[int, DataFrame]:
        """Load each window's tree nodes from the copy of this ensemble saved at ``path``."""
        return {
            window: load_tree_nodes(spark, _model_path(path, window), model.features)
            for window, model in self.models.items()
        }


def _model_path(path: str, window: int) -> str:
    return f"{path}/window_{window}"


def with_shortest_window(settings: Settings) -> Settings:
    """Return a copy of ``settings`` with only the shortest window, which is the one used for experiments."""
    return replace(settings, windows=(min(settings.windows),))


def build_training_frame(
    history: DataFrame, excluded: DataFrame, settings: Settings
) -> DataFrame:
    """Build the longest window's labelled frame and assign splits. The shorter windows reuse this frame."""
    frame = frames.training_frame(
        history, excluded, settings.calendar, max(settings.windows)
    )
    return frames.assign_split(frame, settings.split)


def build_training_frame_from_raw(data: RetailData) -> DataFrame:
    """Compute history features from the raw tables and pass them to :func:`build_training_frame`."""
    return build_training_frame(
        build_history_features(data, max(data.settings.windows)),
        data.excluded,
        data.settings,
    )


def cache_training_rows(
    frame: DataFrame,
    features: Sequence[str],
    boosting: Boosting,
    keys: Sequence[str] = PAIR_KEYS,
    is_stored: bool = False,
) -> AbstractContextManager[DataFrame]:
    """Cache the keys, codes, splits, labels and assembled ``features``, since training scans them repeatedly."""
    rows = assemble_sparse(frame, features).select(
        *keys, *CODE_COLUMNS, "split_name", "label", "features"
    )
    return fitting_rows(
        rows, keys, boosting.task_rows, is_stored, TREE_ROWS_STORAGE_LEVEL
    )


def fit_models(
    rows: DataFrame, feature_sets: Sequence[Sequence[str]], boosting: Boosting
) -> list[BoostedModel]:
    """Fit one model per feature set on the same rows from :func:`cache_training_rows`."""
    train = frames.filter_split(rows, frames.TRAIN)
    validation = frames.filter_split(rows, frames.VALIDATION)
    fit_jobs = [
        partial(fit_best_round, train, validation, features, boosting)
        for features in feature_sets
    ]
    return run_fits(rows, fit_jobs)


def fit_model(
    frame: DataFrame,
    features: Sequence[str],
    boosting: Boosting,
    keys: Sequence[str] = PAIR_KEYS,
) -> BoostedModel:
    """Fit a single model on the training split of ``frame``."""
    with cache_training_rows(frame, features, boosting, keys) as rows:
        return fit_models(rows, [features], boosting)[0]


@contextmanager
def fitted_ensemble(
    frame: DataFrame, settings: Settings, is_stored: bool = False
) -> Iterator[tuple[Ensemble, DataFrame]]:
    """Fit the ensemble on the training split from :func:`build_training_frame` and yield it with its residuals.

    The residuals cover the pairs of both splits, with their codes, per-window predictions, mean prediction and
    ``residual``. Inside the ``with`` block they are computed from the rows cached for training. Set ``is_stored``
    if the frame's history is materialized, so that pairs are counted from it and features are cached only once.
    """
    feature_sets = [
        frames.feature_names(window, settings.optional_features)
        for window in settings.windows
    ]
    with cache_training_rows(
        frame, max(feature_sets, key=len), settings.boosting, is_stored=is_stored
    ) as rows:
        models = fit_models(rows, feature_sets, settings.boosting)
        ensemble = Ensemble(dict(zip(settings.windows, models, strict=True)), settings)
        yield ensemble, add_residuals(ensemble.score(rows), settings.windows)


def fit_ensemble(
    frame: DataFrame, settings: Settings, is_stored: bool = False
) -> Ensemble:
    """Run :func:`fitted_ensemble` and return the ensemble without its residuals."""
    with fitted_ensemble(frame, settings, is_stored) as (ensemble, _):
        return ensemble
