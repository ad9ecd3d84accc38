"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs stray quotes and accepts numbers such as ``1e3`` or ``+7``. Uploads are validated
against a stricter format, so that malformed lines are rejected instead of silently coerced.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
TEXT_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
INTEGER = r"-?[0-9]++"
DECIMAL = INTEGER + r"(?:\.[0-9]++)?"


def strip_line(line: Column) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    return regexp_replace(line, r"\A\x{FEFF}|\r\z", "")


def split_line(line: Column, schema: StructType) -> Column:
    """Split a line into an array of unquoted, untrimmed fields. Empty fields become null.

    Returns null if the line has the wrong number of fields, a stray quote, or text in a numeric field.
    """
    pattern = (
        r"\A"
        + ",".join(f"(?:{_field_pattern(field.dataType)})" for field in schema)
        + r"\z"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({TEXT_FIELD}),"))
    return when(line.rlike(pattern), transform(fields, _unquote))


def cast_fields(fields: Column, schema: StructType) -> Column:
    """Cast split fields to a struct of ``schema``. Returns null if a cast fails or a non-nullable field is empty."""
    values, checks = [], [fields.isNotNull()]
    for position, field in enumerate(schema):
        value = fields[position].try_cast(field.dataType)
        values.append(value.alias(field.name))
        checks.append(
            value.isNotNull() | (fields[position].isNull() & lit(field.nullable))
        )
    return when(reduce(and_, checks), struct(*values))


def _field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return TEXT_FIELD
    number_pattern = INTEGER if isinstance(data_type, IntegralType) else DECIMAL
    return f'"(?:{number_pattern})?"|(?:{number_pattern})?'


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
