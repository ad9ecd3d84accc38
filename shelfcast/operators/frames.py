"""Training and scoring inputs built from the wide history.

Features are named by their lag relative to the target month, not by calendar month. A model trained
on the last month can therefore be rolled forward to predict the next one, and the features of a long
window are a superset of those of every shorter window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shelfcast.columns import CODE_COLUMNS, PAIR_KEYS, price_column, units_column
from shelfcast.config import Calendar, Split
from shelfcast.functions.numbers import deterministic_uniform
from shelfcast.operators.history import month_columns, unpivot_series
from shelfcast.operators.skew import look_up

TRAIN = "train"
VALIDATION = "validation"


def lag_names(window: int) -> list[str]:
    return [
        f"{measure}_lag_{lag}"
        for measure in ("cnt", "price")
        for lag in range(1, window)
    ]


def feature_names(window: int, optional_features: tuple[str, ...] = ()) -> list[str]:
    """Return the feature column names for a window's model. Ids and codes are treated as numeric features."""
    return [*PAIR_KEYS, *CODE_COLUMNS, *lag_names(window), *optional_features]


def exclude_pairs(df: DataFrame, excluded: DataFrame) -> DataFrame:
    return look_up(df, excluded.select(PAIR_KEYS), PAIR_KEYS, "anti")


def flag_listed(df: DataFrame, pairs: DataFrame, flag: str) -> DataFrame:
    """Add the boolean column ``flag``: whether the row's pair is in ``pairs``, which may contain duplicates."""
    return look_up(
        df, pairs.select(PAIR_KEYS).distinct().withColumn(flag, lit(True)), PAIR_KEYS
    ).fillna({flag: False})


def select_trailing_months(
    wide: DataFrame, calendar: Calendar, window: int
) -> DataFrame:
    """Drop the month columns before the last ``window`` months."""
    return wide.drop(*month_columns(calendar, range(calendar.n_months - window)))


def select_lags(
    wide: DataFrame,
    calendar: Calendar,
    window: int,
    target_month: int,
    *extra_exprs: str,
) -> DataFrame:
    """Replace the month columns with the ``window - 1`` lags before ``target_month``, plus any ``extra_exprs``."""
    if window - 1 > target_month:
        raise ValueError(
            f"a window of {window} months reaches back before the start of the calendar"
        )
    source_cols = [
        name(calendar, target_month - lag)
        for name in (units_column, price_column)
        for lag in range(1, window)
    ]
    lag_exprs = [
        f"{source} AS {name}"
        for source, name in zip(source_cols, lag_names(window), strict=True)
    ]
    month_cols = set(month_columns(calendar, calendar.months))
    return wide.selectExpr(
        *[name for name in wide.columns if name not in month_cols],
        *lag_exprs,
        *extra_exprs,
    )


def select_lags_with_label(
    wide: DataFrame, calendar: Calendar, window: int, target_month: int
) -> DataFrame:
    """Select the lags before ``target_month``, with its unclipped units as ``label``. Its price is not a feature."""
    return select_lags(
        wide,
        calendar,
        window,
        target_month,
        f"{units_column(calendar, target_month)} AS label",
    )


def training_frame(
    history: DataFrame, excluded: DataFrame, calendar: Calendar, window: int
) -> DataFrame:
    """Return one row per non-excluded pair, labelled with its units in the calendar's last month."""
    return select_lags_with_label(
        exclude_pairs(history, excluded), calendar, window, calendar.last
    )


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill numeric nulls with 0: the monthly values of cold-start pairs and the codes of unknown shops and items."""
    return df.fillna(0)


def build_scoring_frame(
    request_features: DataFrame, calendar: Calendar, window: int
) -> DataFrame:
    """Return one row per request, with the lags before the forecast month."""
    return fill_missing(
        select_lags(request_features, calendar, window, calendar.n_months)
    )


def assign_split(df: DataFrame, split: Split) -> DataFrame:
    """Add ``split_name``. It depends only on the seed and the pair, so the split is consistent across DataFrames."""
    is_validation = (
        deterministic_uniform(split.seed, PAIR_KEYS) < split.validation_share
    )
    return df.withColumn("split_name", when(is_validation, VALIDATION).otherwise(TRAIN))


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(col("split_name") == split_name)


def unpivot_lags(df: DataFrame, window: int) -> DataFrame:
    """Unpivot to one row per lag, with ``lag_months``, ``cnt_lag`` and ``price_lag`` in place of the lag columns."""
    series = {
        name: [f"{name}_{lag}" for lag in range(1, window)]
        for name in ("cnt_lag", "price_lag")
    }
    unpivoted = unpivot_series(df, "lag_months", series).withColumn(
        "lag_months", col("lag_months") + 1
    )
    return unpivoted.select(lit(window).alias("window_months"), "*")
