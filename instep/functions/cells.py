"""Parse string values and convert between column types.

Every expression returns null for invalid input, with or without ANSI mode. The caller decides
whether to reject the row or fail the request.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    octet_length,
    rlike,
    substring_index,
    try_validate_utf8,
    unbase64,
    when,
)

from instep.column_types import ColumnType
from instep.errors import InvalidRequest
from instep.functions.columns import typed_null
from instep.functions.times import format_timestamp
from instep.schema import NULL_LITERAL
from instep.session import evaluate

# Valid cell patterns. Spark's casts alone are too lenient: they trim, accept '2024' as a date and drop offsets.
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = _INTEGER + r"(?:\.[0-9]+)?"
_FLOAT = _DECIMAL + r"(?:[eE][+-]?[0-9]+)?"
_BOOLEAN = r"(?i:true|false)"
_DATE = r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"
_DATETIME = _DATE + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?Z?"
_BASE64 = r"[A-Za-z0-9+/]*={0,2}"


def accepts_any_text(column_type: ColumnType) -> bool:
    return column_type.spark == "string" and column_type.logical != "DECIMAL"


def parse_cell(cell: Column, column_type: ColumnType) -> Column:
    """Parse a string cell as the given type, returning null unless it fully matches the type's pattern."""

    def matches(pattern: str) -> Column:
        return rlike(cell, lit(rf"\A{pattern}\z"))

    def cast_if_matches(pattern: str, text: Column = cell) -> Column:
        return when(matches(pattern), text.try_cast(column_type.spark))

    match column_type.logical:
        case "SHORT" | "INT" | "LONG":
            return cast_if_matches(_INTEGER)
        case "DECIMAL":
            return cast_if_matches(_DECIMAL)
        case "FLOAT" | "DOUBLE":
            return _finite_or_null(cast_if_matches(_FLOAT))
        case "BOOLEAN":
            return coalesce(
                cast_if_matches(_BOOLEAN), parse_cell(cell, ColumnType("SHORT")) != 0
            )
        case "NAIVE_DATE":
            return cast_if_matches(_DATE)
        case "NAIVE_DATETIME" | "UTC_DATETIME":
            return cast_if_matches(_DATETIME, substring_index(cell, "Z", 1))
        case "BINARY":
            return when(
                matches(_BASE64) & (octet_length(cell) % 4 == 0), unbase64(cell)
            )
        case _:
            return cell


def parse_literal(
    spark: SparkSession, text: str | None, column_type: ColumnType
) -> Column:
    """Parse a literal from a request, raising ``InvalidRequest`` immediately if it is invalid for the type."""
    if text is None or text == NULL_LITERAL:
        return typed_null(column_type.spark)
    value = parse_cell(lit(text), column_type)
    if not accepts_any_text(column_type) and evaluate(spark, isnull(value)):
        raise InvalidRequest(f"{text!r} is not a valid {column_type}")
    return value


def convert_type(value: Column, source: ColumnType, target: ColumnType) -> Column:
    """Convert a stored value to the target type, returning null if it cannot be represented.

    Strings are parsed with :func:`parse_cell`, except that conversions between string and binary use UTF-8.
    """
    if source.spark == "binary" and target.spark != "binary":
        return parse_cell(try_validate_utf8(value.cast("string")), target)
    if source.spark == "string" and target.spark != "binary":
        return parse_cell(value, target)
    converted = value.try_cast(target.spark)
    if target.spark == "string":
        return parse_cell(
            format_timestamp(value) if source.spark == "timestamp_ntz" else converted,
            target,
        )
    if (source.spark, target.spark) == ("double", "float"):
        return when(_finite_or_null(value).isNull(), converted).otherwise(
            _finite_or_null(converted)
        )
    return converted


def _finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < math.inf, value)
