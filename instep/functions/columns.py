"""Helpers for referencing columns by exact name and building multi-column predicates."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import lru_cache, reduce, wraps
from operator import or_

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    equal_null,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)


def quote(name: str) -> str:
    """Quote a name as a SQL identifier. Source column names may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def built_once[T](build: Callable[..., T]) -> Callable[..., T]:
    """Cache the expressions that a function builds, so that a stream does not rebuild them for every micro-batch.

    Each operator in an expression costs several JVM calls. Expressions are immutable but tied to
    their SparkContext, so the context is part of the cache key.
    """

    @lru_cache(maxsize=4096)
    def build_cached(_context: SparkContext, *args: Hashable) -> T:
        return build(*args)

    return wraps(build)(lambda *args: build_cached(SparkContext.getOrCreate(), *args))


@built_once
def col(name: str, *fields: str) -> Column:
    """Return the column with this exact name, or one of its nested fields."""
    return F.col(".".join(map(quote, [name, *fields])))


def cols(names: Iterable[str]) -> list[Column]:
    return [col(name) for name in names]


def struct_of(names: Iterable[str]) -> Column:
    return struct(*cols(names))


def typed_null(spark_type: str) -> Column:
    return lit(None).cast(spark_type)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Return a null-safe inequality check, where null equals only null."""
    return ~equal_null(left, right)


def any_null(names: Iterable[str]) -> Column:
    return reduce(or_, map(isnull, cols(names)))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a string key in a static mapping, returning null if the key is missing."""
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_col.cast("map<string,string>"), key)
