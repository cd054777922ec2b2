"""Schema evolution and backfills. Each is a single projection; only key changes need a validation scan first."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from instep.column_types import ColumnType
from instep.errors import InvalidRequest
from instep.functions.cells import parse_literal, convert_type
from instep.functions.columns import col, is_distinct_from
from instep.operators.keys import require_valid_key
from instep.schema import ColumnSpec, HistoryColumns, Table, TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SchemaChange:
    """The diff between a stored schema and a target schema. ``spec`` is the resulting schema."""

    spec: TableSpec
    added: list[str]
    retyped: list[str]
    dropped: list[str]
    rekeyed: bool

    def __str__(self) -> str:
        columns_by_action = {
            "added": self.added,
            "retyped": self.retyped,
            "dropped": self.dropped,
        }
        parts = [
            f"{action} {', '.join(names)}"
            for action, names in columns_by_action.items()
            if names
        ]
        return (
            "; ".join(
                [*parts, f"rebuilt with the key {self.spec.key}"]
                if self.rekeyed
                else parts
            )
            or "no change"
        )


def compare_schemas(
    stored_spec: TableSpec, target_spec: TableSpec, drop_columns: bool = False
) -> SchemaChange:
    """Match columns by name and compare their stored types.

    Column order, naive vs. UTC time, and length changes within a text type are ignored. Stored columns keep their
    position and new ones are appended. Unlisted ones are kept as non-key columns unless ``drop_columns`` is set.
    """
    target_columns = {column.name: column for column in target_spec.columns}
    columns, retyped, dropped = [], [], []
    for column in stored_spec.columns:
        target = target_columns.pop(column.name, None)
        if target is None and drop_columns:
            dropped.append(column.name)
        elif target is None or target.type.stored == column.type.stored:
            columns.append(replace(column, key=column.name in target_spec.key))
        else:
            columns.append(target)
            retyped.append(column.name)
    spec = stored_spec.with_columns([*columns, *target_columns.values()])
    rekeyed = set(spec.key) != set(stored_spec.key) or any(
        name in retyped for name in spec.key
    )
    return SchemaChange(spec, list(target_columns), retyped, dropped, rekeyed)


def evolve_schema(
    table: Table, target_spec: TableSpec, drop_columns: bool = False
) -> Table:
    """Migrate a table to a target schema. A value that cannot be converted fails the job that evaluates the rows."""
    change = compare_schemas(table.spec, target_spec, drop_columns)
    spark, spec = table.rows.sparkSession, change.spec
    evolved = table.project(
        {
            name: _convert_or_raise(table.spec[name], spec[name].type)
            for name in change.retyped
        }
        | {
            name: parse_literal(spark, spec[name].default, spec[name].type)
            for name in change.added
        },
        spec,
    )
    if not change.rekeyed:
        return evolved
    log.warning(
        "The key or its type changes (from %s to %s), so the table is rebuilt.",
        table.spec.key,
        spec.key,
    )
    require_valid_key(evolved.rows, spec.key)
    return Table(evolved.rows, spec)


def add_columns(table: Table, types: Mapping[str, str]) -> Table:
    """Append columns that are null in every row."""
    return evolve_schema(table, table.spec.plus(*TableSpec.of(types).columns))


def change_column_types(table: Table, types: Mapping[str, str]) -> Table:
    return evolve_schema(table, table.spec.with_types(types))


def drop_columns(table: Table, names: Sequence[str]) -> Table:
    return evolve_schema(table, table.spec.without(*names), drop_columns=True)


def rekey(table: Table, key: Sequence[str]) -> Table:
    """Change or remove the primary key. Rows are never merged or dropped to satisfy the new key."""
    return evolve_schema(table, table.spec.with_key(key))


def rename_column(table: Table, column: str, to: str) -> Table:
    """Rename a column, preserving its position, type, default, key flag and role."""
    spec = table.spec
    source_column = table.spec[column]
    if to == column:
        raise InvalidRequest(f"the column name {to!r} is taken")
    renamed_spec = TableSpec(
        tuple(
            (
                replace(source_column, name=to)
                if column_spec == source_column
                else column_spec
            )
            for column_spec in spec.columns
        ),
        to if spec.deleted == column else spec.deleted,
        spec.history
        and HistoryColumns(
            *(to if name == column else name for name in spec.history.names)
        ),
    )
    return table.project({to: col(column)}, renamed_spec)


def copy_column(table: Table, column: str, to: str) -> Table:
    """Append a copy of a column with the same type. The copy is never part of the key and has no default."""
    return table.project(
        {to: col(column)}, table.spec.plus(ColumnSpec(to, table.spec[column].type))
    )


def add_column_with_default(
    table: Table, column: str, column_type: str, default: str | None
) -> Table:
    """Append a column and backfill it with a default, which also applies to later replaces that omit the column."""
    new_column = ColumnSpec(column, ColumnType.of(column_type), default=default)
    return evolve_schema(table, table.spec.plus(new_column))


def set_column_value(table: Table, column: str, value: str | None) -> Table:
    """Set a column to a constant, given as a string, in every row. The string ``NULL`` is parsed as null."""
    column_spec = table.spec[column]
    updated = table.project(
        {column: parse_literal(table.rows.sparkSession, value, column_spec.type)}
    )
    if not column_spec.key:
        return updated
    require_valid_key(updated.rows, updated.spec.key)
    return Table(updated.rows, updated.spec)


def check_type_changes(table: Table, types: Mapping[str, str]) -> DataFrame:
    """Dry-run type conversions in one scan, counting per column the values that fail or do not round-trip."""
    column_stats = (
        _conversion_stats(table.spec[name], ColumnType.of(declaration))
        for name, declaration in types.items()
    )
    counts = table.rows.agg(array(*column_stats).alias("trials")).select(
        inline("trials")
    )
    return counts.withColumn("allowed", col("failing") == 0)


def _conversion_stats(column: ColumnSpec, target_type: ColumnType) -> Column:
    value = col(column.name)
    converted = convert_type(value, column.type, target_type)
    round_tripped = convert_type(converted, target_type, column.type)
    return struct(
        lit(column.name).alias("col_name"),
        count(value).alias("non_null"),
        (count(value) - count(converted)).alias("failing"),
        count_if(converted.isNotNull() & is_distinct_from(round_tripped, value)).alias(
            "altered"
        ),
    )


def _convert_or_raise(column: ColumnSpec, target_type: ColumnType) -> Column:
    value = col(column.name)
    error_message = f"a value of the column {column.name} is no valid {target_type}"
    return when(
        value.isNotNull(),
        coalesce(
            convert_type(value, column.type, target_type), raise_error(error_message)
        ),
    )
