"""Two-way effects model that separates a shop's sales performance from the popularity of the items it carries.

The model is ``y = shop effect + item effect`` with a ridge penalty on all effects. Given the shop effects,
each item's effect has a closed form. Substituting it leaves one linear equation per shop, and those are
solved by preconditioned conjugate gradients. Vectors are held in DataFrames, and each iteration is one pass
over the observations, which stay partitioned by item. An item has at most one observation per shop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log

from shelfcast.columns import PAIR_KEYS
from shelfcast.config import DEFAULTS, Settings
from shelfcast.dataset import open_data
from shelfcast.execution import cached, materialize, replace_materialized
from shelfcast.operators.history import filter_positive_sales, sum_units_by

EFFECT_MONTHS = 12
PENALTY = 10.0
TOLERANCE = 1e-7
MAX_STEPS = 500


def _remove_item_effect(value: Column, penalty: float) -> Column:
    """Subtract the ridge-penalised item effect from ``value``."""
    item_window = Window.partitionBy("item_id")
    return value - F.sum(value).over(item_window) / (
        count("*").over(item_window) + penalty
    )


def solve_shop_effects(observations: DataFrame, penalty: float) -> DataFrame:
    """Return each shop's ``n_pairs`` and ``effect``, solved to within ``TOLERANCE`` of the exact solution."""
    demeaned = observations.withColumn(
        "remainder", _remove_item_effect(col("y"), penalty)
    )
    initial_state = demeaned.groupBy("shop_id").agg(
        count("*").alias("n_pairs"), F.sum("remainder").alias("residual")
    )
    effect, residual, direction, response = map(
        col, ("effect", "residual", "direction", "response")
    )
    preconditioner = col("n_pairs") + penalty
    materialized = materialize(initial_state)
    shops = materialized.withColumns(
        {"effect": lit(0.0), "direction": residual / preconditioner}
    )

    def compute_squared_norms(state: DataFrame) -> tuple[float, float]:
        return (
            state.agg(F.sum(residual**2), F.sum(residual**2 / preconditioner))
            .fillna(0)
            .first()
        )

    residual_norm_sq, precond_norm_sq = compute_squared_norms(shops)
    for _ in range(MAX_STEPS):
        # No eigenvalue of the system is below the penalty, so the residual bounds the error.
        if residual_norm_sq <= (TOLERANCE * penalty) ** 2:
            return shops.select("shop_id", "n_pairs", "effect")
        with_direction = observations.join(
            shops.select("shop_id", "direction"), "shop_id"
        )
        demeaned = with_direction.withColumn(
            "remainder", _remove_item_effect(direction, penalty)
        )
        responses = demeaned.groupBy("shop_id").agg(
            F.sum("remainder").alias("response")
        )
        penalised = shops.join(responses, "shop_id").withColumn(
            "response", response + penalty * direction
        )
        materialized = replace_materialized(materialized, penalised)

        step_size = (
            precond_norm_sq / materialized.agg(F.sum(direction * response)).first()[0]
        )
        shops = materialized.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": residual - step_size * response,
            }
        )
        prev_precond_norm_sq = precond_norm_sq
        residual_norm_sq, precond_norm_sq = compute_squared_norms(shops)
        shops = shops.withColumn(
            "direction",
            residual / preconditioner
            + precond_norm_sq / prev_precond_norm_sq * direction,
        ).drop("response")
    raise RuntimeError(f"the shop effects did not settle in {MAX_STEPS} steps")


def fit_two_way_effects(observations: DataFrame, penalty: float) -> DataFrame:
    """Fit effects to one observation ``y`` per pair, returning one row per ``entity_kind`` and ``entity_id``."""
    with cached(
        observations.repartition("item_id").sortWithinPartitions("item_id")
    ) as by_item:
        shops = solve_shop_effects(by_item, penalty)
    items = (
        observations.join(shops, "shop_id")
        .groupBy("item_id")
        .agg(
            count("*").alias("n_pairs"),
            (F.sum(col("y") - col("effect")) / (count("*") + penalty)).alias("effect"),
        )
    )
    return shops.selectExpr(
        "'shop' AS entity_kind", "shop_id AS entity_id", "n_pairs", "effect"
    ).union(items.selectExpr("'item'", "item_id", "n_pairs", "effect"))


def shop_item_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each shop's and item's multiplicative effect on last year's units, relative to the average pair."""
    data = open_data(spark, data_dir, settings)
    pairs = materialize(
        sum_units_by(filter_positive_sales(data.recent(EFFECT_MONTHS)), *PAIR_KEYS)
    )
    mean_log_units = pairs.agg(avg(log("units"))).first()[0]
    effects = fit_two_way_effects(
        pairs.select(*PAIR_KEYS, (log("units") - mean_log_units).alias("y")), PENALTY
    )
    return effects.withColumn("factor", exp("effect")).drop("effect")
