"""Ranks, running sums and exact quantiles over groups too large for one task.

A window function would sort a whole group, or the whole table, in a single task. Instead, the rows are evenly
range-partitioned. Each partition is summed independently and then offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from shelfcast.execution import materialize, run_concurrently


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: dict[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each named measure, add the inclusive running sum ``<name>_upto`` and the group total ``<name>_total``.

    ``order_by`` must have no ties within a group, and the ``by`` columns must not contain nulls.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("slice", spark_partition_id())
    )
    partition_keys = ["slice", *by]
    subtotals = partitioned.groupBy(partition_keys).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )

    offset_window = Window.partitionBy(*by).orderBy("slice")
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        *partition_keys,
        *[
            (F.sum(name).over(offset_window) - col(name)).alias(f"{name}_upto")
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )

    row_window = (
        Window.partitionBy(partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_upto": col(f"{name}_upto") + F.sum(expr).over(row_window)
        for name, expr in measures.items()
    }
    return (
        partitioned.join(offsets, partition_keys)
        .withColumns(running_sums)
        .drop("slice")
    )


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index as ``index_col``."""
    with_counts = add_running_totals(df, order_by, {"rows": lit(1)})
    return with_counts.select(*df.columns, (col("rows_upto") - 1).alias(index_col))


def cross_join_with_index(
    left: DataFrame, right: DataFrame, index_col: str
) -> DataFrame:
    """Cross join ``left`` and ``right``, adding a zero-based row index as ``index_col``.

    Use only when the full Cartesian product is required. Both sides are ordered by their first column, which
    must be unique. Output indices are generated evenly across tasks and joined to each side by position, so
    the cost is proportional to the output size and neither side has to fit in memory.
    """
    spark = left.sparkSession

    def index_and_count(df: DataFrame, position_col: str) -> tuple[DataFrame, int]:
        indexed = materialize(add_row_index(df, df.columns[:1], position_col))
        return indexed, indexed.count()

    jobs = [
        partial(index_and_count, left, "grid_row"),
        partial(index_and_count, right, "grid_column"),
    ]
    (left_indexed, n_left), (right_indexed, n_right) = run_concurrently(spark, jobs)
    grid = spark.range(n_left * n_right)
    grid = grid.selectExpr(
        f"id AS {index_col}",
        f"id div {n_right} AS grid_row",
        f"id % {n_right} AS grid_column",
    )
    joined = grid.join(left_indexed, "grid_row", "left").join(
        right_indexed, "grid_column", "left"
    )
    return joined.select(index_col, *left.columns, *right.columns)


def rank_values(counts: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Prepare distinct values, each with its number of ``occurrences``, for :func:`value_at_rank`.

    Adds ``values_upto``, the rank of a value's last occurrence, and the group's size ``values_total``.
    """
    return add_running_totals(counts, [value_col], {"values": col("occurrences")}, by)


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate :func:`rank_values` output to the group's ``rank``-th smallest value, counting from 1."""
    return F.min(when(col("values_upto") >= rank, col(value_col)))


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate :func:`rank_values` output to the smallest value whose cumulative share is at least ``probability``."""
    return value_at_rank(value_col, col("values_total") * probability)


def median(value_col: str) -> Column:
    """Aggregate :func:`rank_values` output to the median, averaging the two middle values for even-sized groups."""
    group_size = col("values_total")
    return (
        value_at_rank(value_col, group_size / 2)
        + value_at_rank(value_col, (group_size + 1) / 2)
    ) / 2
