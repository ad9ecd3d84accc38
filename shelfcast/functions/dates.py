"""Column expressions for sale dates and month numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, get, substring_index, when, year

from shelfcast.config import Calendar

SALE_DATE_PATTERN = r"\A[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"


def parse_sale_date(date_str: Column) -> Column:
    """Parse a strict day.month.year string. Returns null for any other format and for invalid dates."""
    iso_date = concat_ws(
        "-",
        *[
            substring_index(substring_index(date_str, ".", part), ".", -1)
            for part in (3, 2, 1)
        ],
    )
    return when(date_str.rlike(SALE_DATE_PATTERN), iso_date.try_cast("date"))


def month_number(date_col: Column, calendar: Calendar) -> Column:
    """Return the number of months from the start of the calendar to the month of ``date_col``."""
    start = calendar.first_day()
    return (year(date_col) - start.year) * 12 + F.month(date_col) - start.month


def month_label(calendar: Calendar, month_col: str = "month_num") -> Column:
    """Return the ``yyyy-MM`` label for the month number in ``month_col``."""
    labels = ", ".join(f"'{calendar.label(month)}'" for month in calendar.months)
    return get(expr(f"array({labels})"), month_col)


def in_months(months: range) -> Column:
    """Return whether ``month_num`` is within the range ``months``."""
    return col("month_num").between(months.start, months.stop - 1)
