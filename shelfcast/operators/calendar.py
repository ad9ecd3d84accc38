"""Calendar dimension tables. Their size depends only on the settings, not on the sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    date_add,
    date_format,
    lit,
    posexplode,
)

from shelfcast.config import Calendar
from shelfcast.functions.dates import month_label, month_number

# Supported day.month.year formats, with and without leading zeros.
DATE_FORMATS = ("dd.MM.yyyy", "d.MM.yyyy", "dd.M.yyyy", "d.M.yyyy")


def build_month_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one row per month with ``month_num`` and ``sale_month``."""
    months = spark.range(calendar.n_months, numPartitions=1).select(
        col("id").cast("int").alias("month_num")
    )
    return months.withColumn("sale_month", month_label(calendar))


def build_date_lookup(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Map each valid ``sale_date`` string (at most four per day) to ``date_style``, ``sale_day`` and ``month_num``."""
    start = calendar.first_day()
    days = spark.range((calendar.end - start).days, numPartitions=1)
    day = date_add(lit(start.isoformat()).cast("date"), col("id").cast("int"))
    date_strings = array_distinct(
        array(*[date_format(day, fmt) for fmt in DATE_FORMATS])
    )
    return days.select(
        day.alias("sale_day"),
        month_number(day, calendar).alias("month_num"),
        posexplode(date_strings).alias("date_style", "sale_date"),
    )


def label_months(
    frame: DataFrame, calendar: Calendar, output_col: str = "sale_month"
) -> DataFrame:
    """Replace ``month_num`` with the month's ``yyyy-MM`` label in a column named ``output_col``."""
    return frame.withColumn("month_num", month_label(calendar)).withColumnRenamed(
        "month_num", output_col
    )
