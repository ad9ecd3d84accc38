"""Pre-run data quality checks that count the raw rows violating each forecast assumption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, isnull, lit

from shelfcast.columns import PAIR_KEYS
from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.dataset import RetailData, check_schemas, open_data
from shelfcast.execution import new_scratch_path, union_all
from shelfcast.functions.numbers import total
from shelfcast.operators.cleaning import nan_as_null, parse_dates
from shelfcast.sources.stored import StoredTable


def _flag_unknown(
    df: DataFrame, dimension: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true where ``key`` is non-null and has no match in ``dimension``."""
    joined = df.join(dimension.select(key, lit(False).alias(flag_column)), key, "left")
    return joined.withColumn(flag_column, coalesce(flag_column, col(key).isNotNull()))


def _build_check_report(
    table_name: str, groups: DataFrame, failure_aggs: dict[str, Column]
) -> DataFrame:
    """Return one row per check. Each row of the pre-aggregated ``groups`` represents ``n_rows`` raw rows."""
    counts = groups.agg(
        total("n_rows").alias("n_rows"),
        *[expr.alias(name) for name, expr in failure_aggs.items()],
    )
    checks = counts.unpivot("n_rows", list(failure_aggs), "check_name", "n_failed")
    return checks.select(
        lit(table_name).alias("table_name"), "check_name", "n_rows", "n_failed"
    )


def validate_sales(
    sales: DataFrame, shops: DataFrame, items: DataFrame, calendar: Calendar
) -> DataFrame:
    """Run all sales log checks in one pass, aggregating by item before joining the catalog."""
    conditions = {
        "bad_date": isnull("sale_day"),
        "outside_calendar": isnull("month_num") & isnotnull("sale_day"),
        "block_mismatch": col("month_num") != col("date_block_num"),
        "null_key": isnull("shop_id") | isnull("item_id"),
        "unknown_shop": col("unknown_shop"),
        "missing_price": isnull("item_price"),
        "missing_quantity": isnull("item_cnt_day"),
        "price_not_positive": col("item_price") <= 0,
    }
    parsed = parse_dates(nan_as_null(sales), calendar)
    per_item = (
        _flag_unknown(parsed, shops, "shop_id", "unknown_shop")
        .groupBy("item_id")
        .agg(
            count("*").alias("n_rows"),
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    failure_aggs = {name: total(name) for name in conditions} | {
        "unknown_item": total("n_rows", col("unknown_item"))
    }
    return _build_check_report(
        "daily_sales",
        _flag_unknown(per_item, items, "item_id", "unknown_item"),
        failure_aggs,
    )


def validate_requests(
    requests: DataFrame, shops: DataFrame, items: DataFrame
) -> DataFrame:
    pairs = requests.groupBy(PAIR_KEYS).agg(count("*").alias("n_rows"))
    pairs = _flag_unknown(
        _flag_unknown(pairs, shops, "shop_id", "unknown_shop"),
        items,
        "item_id",
        "unknown_item",
    )
    failure_aggs = {
        name: total("n_rows", col(name)) for name in ("unknown_shop", "unknown_item")
    }
    return _build_check_report(
        "forecast_requests",
        pairs,
        failure_aggs | {"repeated_pair": total(col("n_rows") - 1)},
    )


def validate_catalog(items: DataFrame, categories: DataFrame) -> DataFrame:
    groups = items.groupBy("item_category_id").agg(count("*").alias("n_rows"))
    groups = _flag_unknown(groups, categories, "item_category_id", "unknown_category")
    uncategorised = col("unknown_category") | isnull("item_category_id")
    return _build_check_report(
        "item_catalog", groups, {"no_category": total("n_rows", uncategorised)}
    )


def validate(data: RetailData, out_dir: str) -> DataFrame:
    """Validate the input schemas, then store and return a report with one row per table and check."""
    check_schemas(data)
    shops = data.table("shops")
    report = StoredTable(data.spark, out_dir)
    report.replace(
        union_all(
            [
                validate_sales(
                    data.raw("daily_sales"), shops, data.items, data.calendar
                ),
                validate_requests(data.raw("forecast_requests"), shops, data.items),
                validate_catalog(data.items, data.table("item_categories")),
            ]
        )
    )
    return report.read()


def validate_inputs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total and failed row counts for the thirteen checks on the sales, requests and catalog."""
    return validate(
        open_data(spark, data_dir, settings), new_scratch_path(spark, "validation")
    )
