"""Probabilistic forecasts: each pair's probability of a sale and the upper quantiles of its demand.

Both models are fitted on the training split of the calendar's last month. They are evaluated on that month's
validation split, and then used to score the next month for every pair with history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    expr,
    get,
    log,
    log1p,
    percentile_approx,
)

from shelfcast.columns import PAIR_KEYS
from shelfcast.config import DEFAULTS, Settings
from shelfcast.dataset import RetailData, open_data
from shelfcast.execution import materialize, new_scratch_path
from shelfcast.functions.numbers import weighted_sum
from shelfcast.models.inputs import assemble, fitting_rows
from shelfcast.operators.frames import TRAIN, assign_split, exclude_pairs, filter_split
from shelfcast.operators.history import to_monthly_series
from shelfcast.sources.stored import StoredTable

DEMAND_FEATURES = [
    "log_units_1",
    "log_mean_3",
    "log_mean_12",
    "sold_1",
    "sold_3",
    "sold_12",
    "log_age",
    "item_activity",
    "shop_activity",
]

LOOKBACK_MONTHS = 12

QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99}

# A peer group needs a few hundred pairs for a meaningful estimate of its 0.99 quantile.
MIN_PEER_GROUP_SIZE = 200
PEER_TREE_DEPTH = 8

Scorer = Callable[[DataFrame], DataFrame]


def build_demand_features(
    series: DataFrame, months: range, target_month: int
) -> DataFrame:
    """Build each pair's features from its history before ``target_month``, with that month's units as ``label``.

    ``series`` covers ``months``. An item's or shop's activity is the log fraction of its pairs that sold in
    the previous month.
    """
    target_index = target_month - months.start
    lags = [col("units")[target_index - lag] for lag in range(1, LOOKBACK_MONTHS + 1)]
    sale_flags = [(units > 0).cast("double") for units in lags]
    pair_features = series.filter(col("first_month") < target_month).select(
        *PAIR_KEYS,
        get("units", target_index).alias("label"),
        (1 + (2 * lags[0] + lags[1] + lags[2]) / 4).alias("level"),
        log1p(lags[0]).alias("log_units_1"),
        *[
            log1p(sum(lags[:window]) / window).alias(f"log_mean_{window}")
            for window in (3, 12)
        ],
        *[
            (sum(sale_flags[:window]) / window).alias(f"sold_{window}")
            for window in (1, 3, 12)
        ],
        log(target_month - col("first_month")).alias("log_age"),
    )
    activity = log(0.01 + avg("sold_1"))
    item_activity = pair_features.groupBy("item_id").agg(
        activity.alias("item_activity")
    )
    shop_activity = pair_features.groupBy("shop_id").agg(
        activity.alias("shop_activity")
    )
    return pair_features.join(item_activity, "item_id").join(shop_activity, "shop_id")


def fit_sale_chance(train: DataFrame) -> Scorer:
    """Fit a logistic regression on whether ``label`` is positive and return a scorer that adds ``probability``."""
    estimator = LogisticRegression(
        labelCol="sold", family="binomial", regParam=1e-4, tol=1e-4
    )
    model = estimator.fit(
        assemble(train, DEMAND_FEATURES).withColumn("sold", expr("double(label > 0)"))
    )
    log_odds = weighted_sum(
        DEMAND_FEATURES, model.coefficients.toArray(), model.intercept
    )
    return lambda rows: rows.withColumn("probability", 1 / (1 + exp(-log_odds)))


def fit_quantiles(train: DataFrame) -> Scorer:
    """Estimate demand quantiles per peer group and return a scorer that adds a column for each of ``QUANTILES``.

    The leaves of a regression tree group pairs with similar expected demand. Within a group, demand is normalised
    by each pair's recent ``level``, so that the few high-volume pairs can share a group with others.
    """
    estimator = DecisionTreeRegressor(
        labelCol="log_label",
        leafCol="peers",
        maxDepth=PEER_TREE_DEPTH,
        minInstancesPerNode=MIN_PEER_GROUP_SIZE,
        seed=1,
    )
    tree = estimator.fit(
        assemble(train, DEMAND_FEATURES).withColumn("log_label", log1p("label"))
    )
    ratio_quantiles = percentile_approx(
        col("label") / col("level"), list(QUANTILES.values())
    )
    peer_quantiles = materialize(
        tree.transform(assemble(train, DEMAND_FEATURES))
        .groupBy("peers")
        .agg(ratio_quantiles.alias("multiples"))
    )

    def score(rows: DataFrame) -> DataFrame:
        # Round off the floating-point error from dividing and multiplying by the level, which turns 1 into 0.999...
        quantile_cols = [
            expr(f"rint(multiples[{i}] * level * 1e9) / 1e9 AS {name}")
            for i, name in enumerate(QUANTILES)
        ]
        return (
            tree.transform(assemble(rows, DEMAND_FEATURES))
            .join(peer_quantiles, "peers")
            .select(*rows.columns, *quantile_cols)
        )

    return score


def fit_and_score(
    data: RetailData, fit: Callable[[DataFrame], Scorer], out_dir: str
) -> DataFrame:
    """Fit on the last month's training split, write the next month's scores and return the last month's."""
    calendar = data.calendar
    months = data.calendar.trailing(LOOKBACK_MONTHS + 1)
    series = materialize(
        to_monthly_series(data.recent_monthly(len(months)), PAIR_KEYS, months)
    )
    last_month_features = exclude_pairs(
        build_demand_features(series, months, calendar.last), data.excluded
    )
    frame = materialize(assign_split(last_month_features, data.settings.split))
    with fitting_rows(filter_split(frame, TRAIN), is_stored=True) as train:
        score = fit(train)
    next_month_scores = score(
        build_demand_features(series, months, calendar.n_months)
    ).drop("label", "level", *DEMAND_FEATURES)
    StoredTable(data.spark, out_dir).replace(
        next_month_scores, month=calendar.label(calendar.n_months)
    )
    return score(frame)


def store_sale_chances(data: RetailData, out_dir: str) -> DataFrame:
    """Write each pair's sale probability for the next month and return the last month's scores."""
    scored = fit_and_score(data, fit_sale_chance, out_dir)
    return scored.selectExpr(
        *PAIR_KEYS, "label > 0 AS sold", "split_name", "probability"
    )


def store_demand_quantiles(data: RetailData, out_dir: str) -> DataFrame:
    """Write each pair's demand quantiles for the next month and return the last month's scores."""
    return fit_and_score(data, fit_quantiles, out_dir).select(
        *PAIR_KEYS, "label", "split_name", *QUANTILES
    )


def sale_probability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each pair's sale probability and actual outcome for the last month, and write the next month's scores."""
    return store_sale_chances(
        open_data(spark, data_dir, settings),
        new_scratch_path(spark, "sale-probabilities"),
    )


def forecast_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each pair's demand quantiles and actual units for the last month, and write the next month's quantiles."""
    return store_demand_quantiles(
        open_data(spark, data_dir, settings),
        new_scratch_path(spark, "demand-quantiles"),
    )
