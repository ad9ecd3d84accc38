"""Cold-start forecast for pairs without sales history, trained on the cold-start pairs of earlier months."""

from __future__ import annotations

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    expr,
    least,
    lit,
    log1p,
    posexplode,
    rint,
    shiftleft,
    shiftright,
    transform,
    when,
)

from shelfcast.columns import ITEM_SHOP_KEYS, PAIR_KEYS, PAIR_MONTH_KEYS
from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.dataset import RetailData, open_data
from shelfcast.execution import (
    eager_shuffle_cleanup,
    materialize,
    release,
    new_scratch_path,
)
from shelfcast.functions.numbers import clip, total, weighted_sum
from shelfcast.models.inputs import assemble, fitting_rows
from shelfcast.operators.dimensions import attach_category_or_unknown
from shelfcast.operators.history import aggregate_across_months, month_array
from shelfcast.operators.skew import look_up
from shelfcast.sources.stored import StoredTable

# Half-life of the sample weights. The request list best matches the current assortment, so older months count less.
HALF_LIFE_MONTHS = 6.0

# Keys of the groups whose aggregate sales serve as a proxy for a pair without history.
NEIGHBOUR_GROUP_KEYS = {
    "item": ["item_id"],
    "shop": ["shop_id"],
    "shelf": ["shop_id", "item_category_id"],
}
MEASURES = ("has_history", "units", "selling_pairs", "starting_pairs", "age")
FEATURES = [
    f"{group}_{measure}" for group in NEIGHBOUR_GROUP_KEYS for measure in MEASURES
]

# Log features are quantised to this step. Pairs then fall into buckets, which hold more rows as the data grows.
LOG_QUANTISATION_STEP = 0.5

# A group's monthly measures are bit-packed into one integer. This width fits the quantised log of any finite number.
BITS_PER_MEASURE = 12


def _pack_measures(**measures: Column) -> Column:
    """Log-transform and quantise a subset of ``MEASURES``, packing each into its own bit field."""
    quantised = {
        name: least(
            rint(log1p(x) / LOG_QUANTISATION_STEP), lit(2**BITS_PER_MEASURE - 1)
        )
        for name, x in measures.items()
    }
    return sum(
        shiftleft(value.cast("long"), BITS_PER_MEASURE * MEASURES.index(name))
        for name, value in quantised.items()
    )


def unpack_features(rows: DataFrame) -> DataFrame:
    """Replace each group's packed measures with the unpacked ``FEATURES`` columns."""
    return rows.withColumns(
        {
            f"{group}_{measure}": shiftright(group, BITS_PER_MEASURE * index)
            % 2**BITS_PER_MEASURE
            * LOG_QUANTISATION_STEP
            for group in NEIGHBOUR_GROUP_KEYS
            for index, measure in enumerate(MEASURES)
        }
    ).drop(*NEIGHBOUR_GROUP_KEYS)


def compute_neighbour_activity(
    sold: DataFrame, group: str, calendar: Calendar
) -> DataFrame:
    """Return one row per group with a monthly array of packed sales measures and age as of the following month."""
    keys = NEIGHBOUR_GROUP_KEYS[group]
    units = col("item_cnt_month")
    packed_sales = _pack_measures(
        units=total(units),
        selling_pairs=count_if(units > 0),
        starting_pairs=count_if("is_first"),
    )
    monthly = sold.groupBy("month_num", *keys).agg(packed_sales.alias("sales"))
    first_month = F.min("month_num")
    sales_by_month = month_array("sales", calendar.months, gap="0L")
    series = aggregate_across_months(
        monthly, keys, first_month.alias("first_month"), sales_by_month.alias("sales")
    )

    def add_age(packed_measures: Column, month: Column) -> Column:
        age = month + 1 - col("first_month")
        return when(
            age > 0, packed_measures + _pack_measures(has_history=lit(1), age=age)
        ).otherwise(0)

    return series.select(*keys, transform("sales", add_age).alias(group))


def materialize_pairs_and_activity(
    data: RetailData,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Materialize the requested pairs, with their first month and its units, and each group's neighbour activity."""
    is_first = col("month_num") == F.min("month_num").over(
        Window.partitionBy(ITEM_SHOP_KEYS)
    )
    monthly = data.monthly.select(
        *PAIR_MONTH_KEYS, "item_cnt_month", is_first.alias("is_first")
    )
    sales = materialize(attach_category_or_unknown(monthly, data.items))
    first_sales = sales.filter("is_first").selectExpr(
        *PAIR_KEYS, "month_num AS first_month", "item_cnt_month AS first_units"
    )
    pairs = look_up(
        data.requests.select(PAIR_KEYS).distinct(), first_sales.distinct(), PAIR_KEYS
    )
    requested_pairs = materialize(attach_category_or_unknown(pairs, data.items))
    activity = {
        group: materialize(compute_neighbour_activity(sales, group, data.calendar))
        for group in NEIGHBOUR_GROUP_KEYS
    }
    release(sales)
    return requested_pairs, activity


def build_cold_start_pairs(
    requested_pairs: DataFrame,
    activity: dict[str, DataFrame],
    months: range,
    cap: float,
) -> DataFrame:
    """For each of ``months``, return requested pairs with no earlier records, their packed measures and capped units.

    The joins run on one row per pair; rows are exploded by month only after the last shuffle.
    """
    cold_pairs = requested_pairs.filter(
        f"first_month IS NULL OR first_month >= {months.start}"
    )
    for group, keys in NEIGHBOUR_GROUP_KEYS.items():
        cold_pairs = look_up(
            cold_pairs,
            activity[group].withColumn(
                group, F.slice(group, months.start, len(months))
            ),
            keys,
        )
    exploded_months = posexplode(lit(list(months)).cast("array<int>")).alias(
        "position", "month_num"
    )
    return (
        cold_pairs.select("*", exploded_months)
        .filter("first_month IS NULL OR first_month >= month_num")
        .select(
            *PAIR_MONTH_KEYS,
            clip(expr("if(month_num = first_month, first_units, 0D)"), cap).alias(
                "actual"
            ),
            *[
                expr(f"coalesce({group}[position], 0L) AS {group}")
                for group in NEIGHBOUR_GROUP_KEYS
            ],
        )
    )


def fit_poisson_predictor(training_pairs: DataFrame, weight: Column) -> Column:
    """Fit a Poisson regression on the output of :func:`build_cold_start_pairs` and return its prediction expression.

    Its effects are multiplicative, like those of shop traffic and item popularity. Pairs with identical features
    are aggregated into one weighted row, which gives the same likelihood.
    """
    weighted_mean = F.sum(weight * col("actual")) / F.sum(weight)
    buckets = materialize(
        training_pairs.groupBy(*NEIGHBOUR_GROUP_KEYS).agg(
            weighted_mean.alias("label"), F.sum(weight).alias("weight")
        )
    )
    if buckets.filter("label > 0").isEmpty():
        return lit(0.0)
    estimator = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=1e-3, tol=1e-3
    )
    with fitting_rows(unpack_features(buckets), FEATURES, is_stored=True) as rows:
        model = estimator.fit(assemble(rows, FEATURES))
    return exp(weighted_sum(FEATURES, model.coefficients.toArray(), model.intercept))


def forecast_cold_pairs(
    data: RetailData, out_dir: str, half_life_months: float = HALF_LIFE_MONTHS
) -> DataFrame:
    """Train on all months except the first and last, write the next month's forecast and return the last month's."""
    calendar = data.calendar
    cap = data.settings.cap
    month = col("month_num")
    months = range(1, calendar.n_months + 1)
    with eager_shuffle_cleanup(data.spark):
        requested_pairs, activity = materialize_pairs_and_activity(data)
        scoring_pairs = materialize(
            build_cold_start_pairs(requested_pairs, activity, months[-2:], cap)
        )
    training_pairs = build_cold_start_pairs(requested_pairs, activity, months[:-2], cap)
    prediction = fit_poisson_predictor(
        training_pairs, 0.5 ** ((calendar.last - month) / half_life_months)
    )
    release(requested_pairs, *activity.values())
    scored = unpack_features(scoring_pairs).withColumn(
        "forecast", clip(prediction, cap)
    )

    next_month_forecast = look_up(
        data.requests,
        scored.filter(col("month_num") == calendar.n_months),
        PAIR_KEYS,
        "inner",
    )
    StoredTable(data.spark, out_dir).replace(
        next_month_forecast.select("request_id", *PAIR_KEYS, "forecast"),
        month=calendar.label(calendar.n_months),
    )
    return scored.filter(col("month_num") == calendar.last).select(
        *PAIR_KEYS, "actual", "forecast"
    )


def cold_start_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return forecast and actual units for the requested pairs that had no history before the last month."""
    return forecast_cold_pairs(
        open_data(spark, data_dir, settings),
        new_scratch_path(spark, "cold-start-forecast"),
    )
