"""Sales reports: rollups, top items, ABC classification and seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    get,
    grouping,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
)

from shelfcast.columns import PAIR_MONTH_KEYS, UNKNOWN
from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.dataset import open_data
from shelfcast.execution import materialize, union_all
from shelfcast.functions.numbers import total
from shelfcast.operators.calendar import label_months
from shelfcast.operators.dimensions import attach_item_codes, attach_shop_codes
from shelfcast.operators.history import (
    aggregate_across_months,
    month_array,
    filter_positive_sales,
    sum_units_by,
)
from shelfcast.operators.ranking import add_running_totals

GROUP_COLUMN = "item_category_common"
ROLLUP_DIMENSIONS = {"month": "month_num", "city": "city_code", "group": GROUP_COLUMN}

TOP_ITEMS = 10

ABC_MONTHS = 12
ABC_PERCENTS = {"A": 80, "B": 95}


def compute_subtotals(
    item_totals: DataFrame,
    item_codes: DataFrame,
    grains: list[tuple[str, ...]],
    n_items: Column,
) -> DataFrame:
    """Aggregate ``item_totals`` at each of ``grains``, given as tuples of ``ROLLUP_DIMENSIONS`` keys."""
    dims = {dim: ROLLUP_DIMENSIONS[dim] for dim in grains[0]}
    grouping_sets = [[dims[dim] for dim in grain] for grain in grains]
    grouped = (
        attach_item_codes(item_totals, item_codes)
        .fillna({GROUP_COLUMN: UNKNOWN})
        .groupingSets(grouping_sets, *dims.values())
    )
    label = concat_ws(
        "_", *[when(grouping(column) == 0, dim) for dim, column in dims.items()]
    )
    return grouped.agg(
        when(label == "", "total").otherwise(label).alias("grain"),
        n_items.alias("n_items"),
        *_sum_measures(),
    )


def _sum_measures() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in ("n_rows", "units", "revenue")]


def build_sales_rollup(
    clean_sales: DataFrame, item_codes: DataFrame, shop_codes: DataFrame
) -> DataFrame:
    """Aggregate row counts, distinct items, units and revenue by month, city and category group, with subtotals.

    Pre-aggregation leaves one row per item within a month and city, so a plain count is enough. Only the
    cross-city grains need a distinct count, and they use the much smaller month-item aggregate.
    """
    sales = attach_shop_codes(clean_sales, shop_codes).fillna({"city_code": UNKNOWN})
    city_totals = sales.groupBy("month_num", "city_code", "item_id").agg(
        count("*").alias("n_rows"),
        total("item_cnt_day").alias("units"),
        total(col("item_price") * col("item_cnt_day")).alias("revenue"),
    )
    chain_totals = city_totals.groupBy("month_num", "item_id").agg(*_sum_measures())
    return union_all(
        [
            compute_subtotals(
                city_totals,
                item_codes,
                [("month", "city", "group"), ("month", "city")],
                count("*"),
            ),
            compute_subtotals(
                chain_totals,
                item_codes,
                [("month", "group"), ("month",), ()],
                count_distinct("item_id"),
            ),
        ]
    ).select(
        "grain", *ROLLUP_DIMENSIONS.values(), "n_rows", "n_items", "units", "revenue"
    )


def get_top_items(monthly_units: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` items by ``units`` per month and shop of a materialized table, breaking ties by lowest id.

    Spark applies the rank limit within each task before the shuffle, so even a large shop shuffles few rows.
    """
    keys = ["month_num", "shop_id"]
    rank = row_number().over(Window.partitionBy(keys).orderBy(desc("units"), "item_id"))
    top_items = monthly_units.withColumn("item_rank", rank).filter(
        col("item_rank") <= top_n
    )
    totals = monthly_units.groupBy(keys).agg(F.sum("units").alias("shop_units"))
    share = (col("units") / col("shop_units")).alias("unit_share")
    return top_items.join(totals, keys).select(
        *keys, "item_rank", "item_id", "units", share
    )


def assign_abc_classes(item_units: DataFrame) -> DataFrame:
    """Rank items by ``units`` and assign ABC classes from the cumulative unit share of higher-ranked items."""
    ranked = add_running_totals(
        item_units, [desc("units"), "item_id"], {"items": lit(1), "sold": col("units")}
    )
    preceding_units = col("sold_upto") - col("units")
    total_units = col("sold_total")
    classes = [
        when(preceding_units * 100 < total_units * percent, name)
        for name, percent in ABC_PERCENTS.items()
    ]
    return ranked.select(
        "item_id",
        "units",
        col("items_upto").alias("item_rank"),
        (col("sold_upto") / total_units).alias("running_share"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def compute_seasonal_indices(monthly_units: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the mean ratio of ``units`` to the centred 12-month moving average, per group and month of year."""
    series = aggregate_across_months(
        monthly_units,
        [GROUP_COLUMN],
        month_array("units", calendar.months).alias("series"),
    )
    exploded = series.select(
        GROUP_COLUMN, "series", posexplode("series").alias("month_num", "units")
    )
    month = col("month_num")
    # ``get`` returns null for out-of-range indices, so the trend is null where the centred window is incomplete.
    trend = (
        sum(
            get("series", month + offset) * (0.5 if abs(offset) == 6 else 1)
            for offset in range(-6, 7)
        )
        / 12
    )
    month_of_year = (month + calendar.first_day().month - 1) % 12 + 1
    ratios = exploded.select(
        GROUP_COLUMN,
        month_of_year.alias("month_of_year"),
        try_divide("units", trend).alias("ratio"),
    )
    return ratios.groupBy(GROUP_COLUMN, "month_of_year").agg(
        count("ratio").cast("int").alias("n_years"),
        avg("ratio").alias("seasonal_index"),
    )


def sales_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report units, revenue and assortment size by month, city and category group, with subtotals."""
    data = open_data(spark, data_dir, settings)
    return label_months(
        build_sales_rollup(data.clean, data.item_codes, data.shop_codes), data.calendar
    )


def top_items_per_shop(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the ten best-selling items per shop and month, with their share of the shop's units."""
    data = open_data(spark, data_dir, settings)
    return label_months(
        get_top_items(
            materialize(
                sum_units_by(filter_positive_sales(data.clean), *PAIR_MONTH_KEYS)
            ),
            TOP_ITEMS,
        ),
        data.calendar,
    )


def abc_item_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank and classify items as A, B or C by trailing twelve-month units, to prioritize high-volume items."""
    return assign_abc_classes(
        sum_units_by(
            filter_positive_sales(
                open_data(spark, data_dir, settings).recent(ABC_MONTHS)
            ),
            "item_id",
        )
    )


def seasonal_indices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report seasonal indices per category group, to show how the forecast month differs from the label month."""
    data = open_data(spark, data_dir, settings)
    item_months = sum_units_by(data.clean, "month_num", "item_id").join(
        data.item_codes, "item_id"
    )
    return compute_seasonal_indices(
        item_months.groupBy("month_num", GROUP_COLUMN).agg(
            F.sum("units").alias("units")
        ),
        data.calendar,
    )
