"""Numeric column expressions for prices, quantities and forecasts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    pmod,
    when,
    xxhash64,
)

HASH_BUCKETS = 1 << 30


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so do this before applying any bound."""
    return nanvl(value, lit(None).cast("double"))


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 instead of null if there are none."""
    value = col(value) if isinstance(value, str) else value
    return null_to_zero(F.sum(value if condition is None else when(condition, value)))


def log_price(price: Column) -> Column:
    """Return the base-2 log of the price, or 0 if the price is null or not positive."""
    return when(price > 0, log2(price)).otherwise(0.0)


def newness_weight(
    first_sale_month: Column, base: float = 1.5, reference_month: int = 17
) -> Column:
    """Return a weight that is 1 for a first sale in ``reference_month`` and grows by a factor of ``base`` per month."""
    return F.pow(lit(base), first_sale_month.cast("double") - reference_month)


def floor_at_zero(units: Column) -> Column:
    """Replace negative, NaN or null units with 0."""
    return greatest(nan_to_null(units), lit(0.0))


def clip(units: Column, cap: float) -> Column:
    """Clip ``units`` to the range [0, ``cap``]."""
    return least(floor_at_zero(units), lit(float(cap)))


def weighted_sum(
    columns: Sequence[str], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Return a linear model's score: the weighted sum of ``columns`` plus ``intercept``."""
    return sum(
        (
            col(name) * float(weight)
            for name, weight in zip(columns, weights, strict=True)
        ),
        lit(intercept),
    )


def deterministic_uniform(seed: int | str, keys: list[str]) -> Column:
    """Hash the seed and the row's keys to a uniform value in [0, 1), independent of partitioning."""
    return pmod(xxhash64(lit(seed), *keys), lit(HASH_BUCKETS)) / HASH_BUCKETS
