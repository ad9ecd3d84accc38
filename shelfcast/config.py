"""Immutable run configuration."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, is_dataclass, replace
from datetime import date

OPTIONAL_FEATURES = ("peak_price", "peak_log_price", "newness")
TASK_ROWS = 50_000
MIN_TREES_PER_STAGE = 10


@dataclass(frozen=True)
class Calendar:
    """The months of the sales history, indexed from 0. The forecast month immediately follows the last one."""

    start: str = "2013-01"
    n_months: int = 34

    def __post_init__(self) -> None:
        self.first_day()
        if self.n_months < 1:
            raise ValueError("a calendar needs at least one month")

    @property
    def months(self) -> range:
        return range(self.n_months)

    @property
    def last(self) -> int:
        return self.n_months - 1

    @property
    def end(self) -> date:
        """The exclusive end date: the first day after the calendar."""
        return self.first_day(self.n_months)

    def first_day(self, month: int = 0) -> date:
        start_date = date.fromisoformat(f"{self.start}-01")
        year_offset, month_of_year = divmod(start_date.month - 1 + month, 12)
        return date(start_date.year + year_offset, month_of_year + 1, 1)

    def label(self, month: int) -> str:
        """Format a month index as ``yyyy-MM``."""
        return f"{self.first_day(month):%Y-%m}"

    def number(self, label: str) -> int:
        """Parse a ``yyyy-MM`` label into a month index. Inverse of :meth:`label`."""
        start_date = self.first_day()
        label_date = date.fromisoformat(f"{label}-01")
        return (
            (label_date.year - start_date.year) * 12
            + label_date.month
            - start_date.month
        )

    def trailing(self, n_months: int) -> range:
        """Return the indices of the last ``n_months`` months. Months before the start have negative indices."""
        return range(self.n_months - n_months, self.n_months)

    def before(self, month: int) -> Calendar:
        """Return a calendar that ends just before ``month``, making it the forecast month."""
        return replace(self, n_months=month)


@dataclass(frozen=True)
class Limits:
    """Outlier thresholds. Sales records strictly above either limit are outliers."""

    max_price: float = 100_000.0
    max_quantity: float = 1_500.0


@dataclass(frozen=True)
class Split:
    """Settings for the train/validation split of shop-item pairs."""

    validation_share: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class Boosting:
    """Size, sampling and early stopping hyperparameters of a gradient-boosted tree model.

    Spark samples rows per task, so ``task_rows`` affects the fitted model just as ``seed`` does. Training runs
    thousands of short jobs, so choose ``task_rows`` to split the shop-item pairs into a few tasks per core.

    At a low learning rate, a single tree barely changes the residuals. Trees whose learning rates sum to ``max_stride``
    are therefore trained in the same passes, each on its own sample of the same residuals. With ``max_stride=0``, each
    tree is fitted to the residuals left by the previous one.
    """

    max_leaves: int = 127
    learning_rate: float = 0.005
    max_rounds: int = 3000
    patience: int = 100
    feature_fraction: float = 0.75
    row_fraction: float = 0.75
    min_leaf_rows: int = 20
    max_bins: int = 255
    seed: int = 1
    task_rows: int = TASK_ROWS
    max_stride: float = 0.25
    log_every: int = 50

    @property
    def max_depth(self) -> int:
        """The depth allowed by ``max_leaves``, as Spark grows trees level-wise. 2^n - 1 leaves round up to 2^n."""
        return max(1, math.floor(math.log2(self.max_leaves + 1)))

    @property
    def trees_at_once(self) -> int:
        """The number of trees per boosting stage. Small batches cost more passes than they save and fall back to 1."""
        n_trees = math.floor(round(self.max_stride / self.learning_rate, 6))
        return n_trees if n_trees >= MIN_TREES_PER_STAGE else 1


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a run.

    ``windows`` are the lookback lengths in months, including the label month; one model is trained per window.
    ``cap`` is the maximum quantity a model may forecast for a shop-item pair. ``large_error`` and ``top_features``
    control the size of the training reports. ``merge_shops`` and ``optional_features`` enable optional preprocessing.
    """

    calendar: Calendar = Calendar()
    limits: Limits = Limits()
    split: Split = Split()
    boosting: Boosting = Boosting()
    windows: tuple[int, ...] = (34, 12, 6)
    cap: float = 20.0
    large_error: int = 50
    top_features: int = 30
    merge_shops: bool = False
    optional_features: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if (
            not self.windows
            or min(self.windows) < 2
            or len(set(self.windows)) < len(self.windows)
        ):
            raise ValueError("windows must be distinct and at least two months long")
        if unknown_features := set(self.optional_features) - set(OPTIONAL_FEATURES):
            raise ValueError(f"unknown optional features: {sorted(unknown_features)}")

    def to_dict(self) -> dict:
        """Return the settings as a JSON-compatible dictionary."""
        return json.loads(json.dumps(asdict(self)))

    def updated(self, overrides: dict) -> Settings:
        """Return a copy with ``overrides`` applied, structured like :meth:`to_dict`. Omitted values are unchanged."""
        values = {}
        for name, value in overrides.items():
            current = getattr(self, name)
            if is_dataclass(current):
                values[name] = replace(current, **value)
            else:
                values[name] = tuple(value) if isinstance(current, tuple) else value
        return replace(self, **values)


DEFAULTS = Settings()

# A few small trees with a high learning rate, for trial runs and model reports that should finish in seconds.
QUICK = Settings(boosting=Boosting(max_leaves=16, learning_rate=0.3, max_rounds=12))
