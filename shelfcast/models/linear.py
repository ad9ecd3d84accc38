"""Least-squares models: interpretable baselines for the tree models, and price elasticities.

A standard aggregation reduces each group to its Gram matrix, and the model is solved from that
single row. Skewed group sizes are therefore not a problem.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    concat,
    count,
    covar_pop,
    explode,
    greatest,
    lit,
    log,
    map_from_arrays,
    sequence,
    transform,
    var_pop,
    when,
    zip_with,
)

from shelfcast.config import DEFAULTS, Settings
from shelfcast.dataset import RetailData, open_data
from shelfcast.operators.dimensions import attach_category
from shelfcast.operators.frames import lag_names, training_frame
from shelfcast.operators.history import filter_positive_sales

CATEGORY_NUM_LAGS = 3
CATEGORY_L2_PENALTY = 1.0
ZERO_TOLERANCE = 1e-9

# A feature is treated as collinear once other features explain all but this fraction of its sum of squares.
COLLINEARITY_THRESHOLD = 1e-12


def _gauss_jordan_step(matrix: Column, k: Column) -> Column:
    """Apply one Gauss-Jordan step on column ``k``. A feature collinear with earlier ones gets a row of zeros."""
    pivot = matrix[k][k]
    scale = when(
        pivot > COLLINEARITY_THRESHOLD * col("system")[k][k], 1 / pivot
    ).otherwise(0.0)

    def reduce_row(row: Column, i: Column) -> Column:
        return zip_with(
            row,
            matrix[k],
            lambda x, p: when(i == k, p * scale).otherwise(x - row[k] * p * scale),
        )

    return transform(matrix, reduce_row)


def fit_least_squares(
    frame: DataFrame,
    features: list[str],
    group_keys: Sequence[str] = (),
    penalty: float = 0,
) -> DataFrame:
    """Regress ``label`` on ``features`` per group, returning ``n_rows``, ``intercept``, ``weights`` and ``mse``.

    ``penalty`` times the squared weights is added to the sum of squared errors. Gauss-Jordan elimination on the
    Gram matrix leaves the coefficients in the label's column, followed by the penalised squared error.
    """
    columns = ["1D", *features, "label"]
    n_terms = len(features) + 1

    def build_entry_sql(a: str, b: str) -> str:
        ridge = f" + {float(penalty)}D" if a == b and a in features else ""
        return f"sum({min(a, b)} * {max(a, b)}){ridge}"

    matrix_sql = ", ".join(
        f"array({', '.join(build_entry_sql(a, b) for b in columns)})" for a in columns
    )
    gram_matrices = frame.groupBy(*group_keys).agg(
        count("*").alias("n_rows"), F.expr(f"array({matrix_sql}) AS system")
    )
    reduced_matrix = aggregate(
        sequence(lit(0), lit(n_terms - 1)), "system", _gauss_jordan_step
    )
    intercept, *weights, penalised_error = (
        col("solution")[k] for k in range(n_terms + 1)
    )
    mse = (penalised_error - penalty * sum(w * w for w in weights)) / col("n_rows")
    return (
        gram_matrices.filter("n_rows > 0")
        .withColumn("solution", transform(reduced_matrix, lambda row: row[n_terms]))
        .select(
            *group_keys,
            "n_rows",
            intercept.alias("intercept"),
            array(*weights).alias("weights"),
            greatest(mse, lit(0.0)).alias("mse"),
        )
    )


def estimate_within_item_elasticities(
    clean_sales: DataFrame, items: DataFrame
) -> DataFrame:
    """Estimate the slope of log monthly units on log price per category, with item fixed effects."""
    observations = (
        filter_positive_sales(clean_sales)
        .filter("item_price > 0")
        .groupBy("item_id", "month_num")
        .agg(log(avg("item_price")).alias("x"), log(F.sum("item_cnt_day")).alias("y"))
    )
    n = count("*")
    per_item = observations.groupBy("item_id").agg(
        n.alias("n"),
        (n * covar_pop("x", "y")).alias("xy"),
        (n * var_pop("x")).alias("xx"),
    )
    return (
        attach_category(per_item, items, "inner")
        .groupBy("item_category_id")
        .agg(
            count("*").alias("n_items"),
            F.sum("n").alias("n_observations"),
            when(F.sum("xx") >= ZERO_TOLERANCE, F.sum("xy") / F.sum("xx")).alias(
                "elasticity"
            ),
        )
    )


def build_lag_frame(data: RetailData, window: int) -> DataFrame:
    """Build the window's lag features and label for every pair that is not excluded."""
    return training_frame(
        data.recent_history(window), data.excluded, data.calendar, window
    )


def linear_lag_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the coefficients of an OLS regression on the shortest window's lags, over all non-excluded pairs."""
    data = open_data(spark, data_dir, settings)
    window = min(settings.windows)
    fit = fit_least_squares(build_lag_frame(data, window), lag_names(window))
    terms = map_from_arrays(
        lit(["intercept", *lag_names(window)]), concat(array("intercept"), "weights")
    )
    return fit.select(explode(terms).alias("term", "coefficient"))


def category_lag_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a ridge autoregression on three monthly lags per category, since demand decays at different rates."""
    data = open_data(spark, data_dir, settings)
    lags = range(1, CATEGORY_NUM_LAGS + 1)
    fits = fit_least_squares(
        attach_category(
            build_lag_frame(data, CATEGORY_NUM_LAGS + 1), data.items, "inner"
        ),
        [f"cnt_lag_{lag}" for lag in lags],
        ["item_category_id"],
        CATEGORY_L2_PENALTY,
    )
    output_exprs = {
        "intercept": "intercept",
        **{f"weight_{lag}": f"weights[{lag - 1}]" for lag in lags},
        "mse": "mse",
    }
    thresholded_exprs = [
        f"if(abs({expr}) <= {ZERO_TOLERANCE}, 0D, {expr}) AS {name}"
        for name, expr in output_exprs.items()
    ]
    return fits.selectExpr("item_category_id", "n_rows AS n_pairs", *thresholded_exprs)


def price_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each category's price elasticity of demand, or null if its items never changed price."""
    data = open_data(spark, data_dir, settings)
    return estimate_within_item_elasticities(data.clean, data.items)
