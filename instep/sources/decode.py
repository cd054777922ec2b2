"""Decode rows of string cells into typed change records and flag invalid rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    greatest,
    inline_outer,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from instep.changes import (
    ENVELOPE,
    FAULT,
    GOOD,
    KIND,
    REPLACE,
    UPDATE,
    flag,
    get_change_kinds,
    get_required_columns,
)
from instep.functions.cells import accepts_any_text, parse_cell
from instep.functions.columns import (
    built_once,
    col,
    cols,
    is_true,
    concat_matching_names,
    struct_of,
)
from instep.schema import TableSpec

NULL_MARKER = "__null_marker"
SAME_MARKER = "__same_marker"


def decode_cells(
    raw_df: DataFrame,
    spec: TableSpec,
    typed: Collection[str] = (),
    keep: Collection[str] = (),
) -> DataFrame:
    """Decode and validate raw change rows for :attr:`DecodedChanges.checked`.

    Each input row has the change envelope, both markers and one cell per table column. The null marker decodes to
    null. In an update, ``SAME_MARKER`` or a null cell leaves the column unchanged; in a replace, a null cell takes
    the column's default. Columns in ``typed`` are already typed, and columns in ``keep`` are passed through.

    A row is invalid if the table does not support its change kind, a cell used by that kind fails to parse, or its
    key or a required bound is missing.
    """
    string_columns = tuple(name for name in spec.names if name not in typed)
    columns_to_parse = tuple(
        name for name in string_columns if not accepts_any_text(spec[name].type)
    )
    return (
        raw_df.withColumns(_extract_texts_and_flags(spec, string_columns))
        .withColumns(_parse_values(spec, columns_to_parse))
        .drop(*columns_to_parse)
        # The generator ensures each cell is parsed once. Otherwise Catalyst inlines the parsers into every later filter.
        .select("*", inline_outer("__values").alias("__known_kind", *columns_to_parse))
        .withColumns(_validation_columns(spec, columns_to_parse))
        .select(
            *cols([*ENVELOPE, *keep, *spec.names, *map(flag, spec.values), GOOD, FAULT])
        )
    )


@built_once
def _extract_texts_and_flags(
    spec: TableSpec, names: tuple[str, ...]
) -> dict[str, Column]:
    """Resolve markers and defaults in each cell and add its is-set flag. ``__cells`` preserves the original row."""
    kind = col(KIND)
    sets_all = kind != UPDATE
    reads_all = kind.isin(REPLACE, UPDATE)
    resolved = {"__cells": struct_of(spec.names)}
    for name in names:
        cell = col(name)
        required_by = _kinds_requiring_column(spec, name)
        is_read = reads_all | kind.isin(required_by) if required_by else reads_all
        is_set = sets_all | is_true(cell != col(SAME_MARKER))
        text = when(is_read & is_set, nullif(cell, col(NULL_MARKER)))
        if spec[name].default is not None:
            text = when(
                (kind == REPLACE) & cell.isNull(), spec[name].default
            ).otherwise(text)
        resolved |= {name: text, flag(name): is_set}
    return resolved


@built_once
def _parse_values(spec: TableSpec, names: tuple[str, ...]) -> dict[str, Column]:
    """Build ``__values`` (a known-kind flag followed by the parsed values) and flags marking non-null inputs."""
    is_known_kind = is_true(col(KIND).isin(*get_change_kinds(spec)))
    values = struct(
        is_known_kind, *(parse_cell(col(name), spec[name].type) for name in names)
    )
    return {"__values": array(values)} | {
        f"__given_{name}": col(name).isNotNull() for name in names
    }


@built_once
def _validation_columns(spec: TableSpec, parsed: tuple[str, ...]) -> dict[str, Column]:
    parse_errors = {
        name: col(f"__given_{name}") & col(name).isNull() for name in parsed
    }
    column_errors = {}
    for name in spec.names:
        if required_by := _kinds_requiring_column(spec, name):
            column_errors[name] = col(name).isNull() & col(KIND).isin(
                required_by
            ) | parse_errors.get(name, False)
        elif name in parse_errors:
            column_errors[name] = parse_errors[name]

    unknown_kind = ~col("__known_kind")
    is_invalid = greatest(lit(False), unknown_kind, *column_errors.values())
    cause = when(unknown_kind, "unknown_kind").when(
        concat_matching_names(parse_errors) != "", "invalid_cell"
    )
    error = struct(
        cause.otherwise("incomplete").alias("cause"),
        when(unknown_kind, "kind")
        .otherwise(concat_matching_names(column_errors))
        .alias("bad_columns"),
        to_json("__cells").alias("cells"),
    )
    return {GOOD: ~is_invalid, FAULT: when(is_invalid, error)}


def _kinds_requiring_column(spec: TableSpec, name: str) -> list[str]:
    return [
        kind
        for kind in get_change_kinds(spec)
        if name in get_required_columns(spec, kind)
    ]
