"""Monthly sales history in long, wide and array formats."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
)

from shelfcast.columns import PAIR_KEYS, PAIR_MONTH_KEYS, price_column, units_column
from shelfcast.config import Calendar
from shelfcast.functions.numbers import log_price, total
from shelfcast.operators.calendar import label_months
from shelfcast.operators.skew import look_up
from shelfcast.session import replace_default_options
from shelfcast.sources import filesystem

# About a million sales rows in Parquet, which take a few hundred megabytes once pivoted by pair.
SOURCE_BYTES_PER_TASK = 4 << 20
# Size of the same rows as CSV and as shuffle data, relative to Parquet.
CSV_SIZE_RATIO = 8
SHUFFLE_BULK = 4


def aggregate_monthly_sales(clean: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by month and pair: row count, units, unweighted mean price and its log, plus any ``extra_aggs``."""
    return clean.groupBy(PAIR_MONTH_KEYS).agg(
        count("*").alias("n_rows"),
        total("item_cnt_day").alias("item_cnt_month"),
        avg("item_price").alias("avg_price"),
        log_price(avg("item_price")).alias("log_price"),
        *extra_aggs,
    )


def sum_units_by(clean: DataFrame, *keys: str) -> DataFrame:
    """Sum the quantity by ``keys`` as ``units``."""
    return clean.groupBy(*keys).agg(total("item_cnt_day").alias("units"))


def filter_positive_sales(sales: DataFrame) -> DataFrame:
    """Keep rows with a positive quantity, excluding returns and zero or null quantities."""
    return sales.filter("item_cnt_day > 0")


def _month_value_sql(measure: str, month: int, gap: str = "0D") -> str:
    """Build the SQL aggregate that selects one month's ``measure``, defaulting to ``gap`` if it is missing."""
    return f"coalesce(max({measure}) FILTER (WHERE month_num = {month}), {gap})"


def month_pivot_exprs(
    measure: str, months: range, name: Callable[[int], str]
) -> list[Column]:
    """Build aggregate expressions that pivot ``measure`` into one column per month, with 0 for missing months."""
    return [
        expr(f"{_month_value_sql(measure, month)} AS {name(month)}") for month in months
    ]


def month_array(measure: str, months: range, gap: str = "0D") -> Column:
    """Aggregate ``measure`` into an array over ``months``, filling missing months with the SQL value ``gap``."""
    return expr(
        f"array({', '.join(_month_value_sql(measure, month, gap) for month in months)})"
    )


def _estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count from the input files of ``rows``. Only the file sizes are read."""
    spark = rows.sparkSession
    files = map(unquote, rows.inputFiles())
    sizes = (
        filesystem.size(spark, path) / (CSV_SIZE_RATIO if path.endswith(".csv") else 1)
        for path in files
    )
    return math.ceil(sum(sizes) / SOURCE_BYTES_PER_TASK)


def tune_partitioning(sales: DataFrame) -> None:
    """Size a large log's read and shuffle partitions to about a million rows, unless explicitly configured.

    Deduplication and monthly aggregation hold all of a task's rows in memory, at about 50 times their Parquet
    size. Both rely on map-side aggregation, which a ``repartition`` would prevent, so their partitions are sized
    through session options. These stay in effect until the session opens another sales log.
    """
    spark = sales.sparkSession
    n_tasks = _estimate_task_count(sales)
    options = {}
    if n_tasks > spark.sparkContext.defaultParallelism:
        options["spark.sql.files.minPartitionNum"] = str(n_tasks)
        options["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(
            SHUFFLE_BULK * SOURCE_BYTES_PER_TASK
        )
        if n_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
            options["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
                n_tasks
            )
    replace_default_options(spark, options)


def aggregate_across_months(
    monthly: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate rows that are unique per ``keys`` and month into one row per ``keys``.

    The narrow rows are repartitioned before pivoting, because partial aggregation would shuffle a full-width
    row for nearly every input row. Pairs are partitioned by item only, so the wide rows can be joined to the
    catalog without another shuffle. Skew is bounded, as an item has at most one row per shop and month.

    Spark sizes tasks by shuffle bytes, which greatly underestimate the size of the wide rows. Once the input
    needs more than one task per core, the partition count is therefore derived from the input size.
    """
    partition_cols = ["item_id"] if list(keys) == PAIR_KEYS else keys
    n_tasks = _estimate_task_count(monthly)
    is_large = n_tasks > monthly.sparkSession.sparkContext.defaultParallelism
    repartitioned = (
        monthly.repartition(n_tasks, *partition_cols)
        if is_large
        else monthly.repartition(*partition_cols)
    )
    return repartitioned.groupBy(*keys).agg(*aggregates)


def to_monthly_series(
    monthly: DataFrame, keys: Sequence[str], months: range
) -> DataFrame:
    """Return, per ``keys``, the ``first_month`` with data and ``item_cnt_month`` over ``months`` as the array ``units``."""
    first_month = F.min("month_num")
    units = month_array("item_cnt_month", months)
    return aggregate_across_months(
        monthly, keys, first_month.alias("first_month"), units.alias("units")
    )


def build_unit_series(
    clean: DataFrame, keys: Sequence[str], months: range
) -> DataFrame:
    """Sum units by month and ``keys``, then convert them with :func:`to_monthly_series`."""
    return to_monthly_series(
        sum_units_by(clean, "month_num", *keys).withColumnRenamed(
            "units", "item_cnt_month"
        ),
        keys,
        months,
    )


def month_columns(calendar: Calendar, months: range) -> list[str]:
    """Return the wide history's column names for ``months``: all quantities, then all log prices."""
    return [
        name(calendar, month)
        for name in (units_column, price_column)
        for month in months
    ]


def pivot_history(
    monthly: DataFrame, calendar: Calendar, months: range, *extra_aggs: Column
) -> DataFrame:
    """Pivot to one row per pair, with a quantity and a log price column for each of ``months``; missing values are 0.

    The schema is derived from the calendar, so a month without any sales is a column of zeros. Unlike with
    ``DataFrame.pivot``, month columns that a query does not read are pruned and never computed.
    """
    units = month_pivot_exprs("item_cnt_month", months, partial(units_column, calendar))
    prices = month_pivot_exprs("log_price", months, partial(price_column, calendar))
    return aggregate_across_months(monthly, PAIR_KEYS, *units, *prices, *extra_aggs)


def compact_months(monthly: DataFrame) -> DataFrame:
    """Return one row per pair with ``months``, a sparse map from each month with data to its quantity and log price."""
    entry = struct("month_num", struct("item_cnt_month", "log_price"))
    return aggregate_across_months(
        monthly, PAIR_KEYS, map_from_entries(collect_list(entry)).alias("months")
    )


def compact_history(wide: DataFrame, calendar: Calendar) -> DataFrame:
    """Convert a wide history to the sparse map format of :func:`compact_months`."""
    units, prices = (
        ", ".join(name(calendar, m) for m in calendar.months)
        for name in (units_column, price_column)
    )
    arrays = wide.selectExpr(
        *PAIR_KEYS, f"array({units}) AS units", f"array({prices}) AS prices"
    )
    nonzero_months = expr(
        f"filter(sequence(0, {calendar.last}), m -> units[m] <> 0 OR prices[m] <> 0)"
    )
    values_sql = (
        "transform(filled, m -> (units[m] AS item_cnt_month, prices[m] AS log_price))"
    )
    return arrays.withColumn("filled", nonzero_months).selectExpr(
        *PAIR_KEYS, f"map_from_arrays(filled, {values_sql}) AS months"
    )


def attach_months(
    requests: DataFrame, sparse_history: DataFrame, calendar: Calendar
) -> DataFrame:
    """Apply :func:`attach_history` and expand all month columns. Most values are 0, so they are expanded after the join."""
    month_exprs = [
        f"if(is_cold, NULL, coalesce(months[{month}].{measure}, 0D)) AS {name(calendar, month)}"
        for measure, name in (
            ("item_cnt_month", units_column),
            ("log_price", price_column),
        )
        for month in calendar.months
    ]
    return attach_history(requests, sparse_history).selectExpr(
        *requests.columns, "is_cold", *month_exprs
    )


def attach_history(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Left join requests to ``history`` by pair. Unmatched pairs are flagged ``is_cold`` and get nulls.

    The history is never broadcast: it is mostly zeros, so its file size greatly understates its size in memory.
    """
    joined = look_up(
        requests, history.withColumn("has_history", lit(True)).hint("merge"), PAIR_KEYS
    )
    value_cols = [name for name in history.columns if name not in PAIR_KEYS]
    return joined.selectExpr(
        *requests.columns, "has_history IS NULL AS is_cold", *value_cols
    )


def unpivot_series(
    wide: DataFrame, index_col: str, series: dict[str, list[str]]
) -> DataFrame:
    """Unpivot each named series of columns into one column, with the zero-based position in ``index_col``.

    The new columns are inserted at the position of the first unpivoted column.
    """
    value_cols = {column for columns in series.values() for column in columns}
    id_cols = [name for name in wide.columns if name not in value_cols]
    insert_at = min(map(wide.columns.index, value_cols))
    arrays = wide.selectExpr(
        *id_cols,
        *[f"array({', '.join(columns)}) AS {name}" for name, columns in series.items()],
    )
    indices = explode(lit(list(range(min(map(len, series.values()))))))
    return arrays.withColumn(index_col, indices).selectExpr(
        *id_cols[:insert_at],
        index_col,
        *[f"{name}[{index_col}] AS {name}" for name in series],
        *id_cols[insert_at:],
    )


def unpivot_history(wide: DataFrame, calendar: Calendar) -> DataFrame:
    """Unpivot the month columns into ``sale_month``, ``item_cnt_month`` and ``log_price``, with one row per month."""
    series = {
        "item_cnt_month": [units_column(calendar, month) for month in calendar.months],
        "log_price": [price_column(calendar, month) for month in calendar.months],
    }
    return label_months(unpivot_series(wide, "month_num", series), calendar)
