"""Column expressions for parsing shop, item and category names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    substring_index,
    transform,
)


def category_prefix(name: Column) -> Column:
    """Return the text before the first hyphen, or the whole name. Whitespace is kept as it distinguishes groups."""
    return substring_index(name, "-", 1)


def first_word(name: Column) -> Column:
    """Return the first token delimited by Unicode whitespace, lowercased, or null if there is none."""
    return lower(regexp_substr(name, lit(r"(?U)\S+")))


def words(name: Column) -> Column:
    """Split a name into lowercase tokens of letters and decimal digits, preserving order."""
    return transform(regexp_extract_all(name, lit(r"[\p{L}\p{Nd}]+"), 0), lower)
