"""Convert tables between live, soft-delete and history (SCD Type 2) modes."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, lit, when

from instep.column_types import ColumnType
from instep.errors import InvalidRequest
from instep.functions.columns import col, cols, is_true, struct_of
from instep.functions.times import MIN_HISTORY_TIME, OPEN_END, time_literal
from instep.operators.skew import deduplicate_by_key
from instep.schema import ColumnSpec, HistoryColumns, Table, TableSpec


def is_current(spec: TableSpec) -> Column:
    """Return a predicate for rows that currently exist in the source, for any table mode."""
    if spec.history:
        return is_true(col(spec.history.active))
    return ~_is_soft_deleted(spec, spec.deleted) if spec.deleted else lit(True)


def live_to_soft_delete(table: Table, deleted_column: str) -> Table:
    """Append the soft-delete column, set to false in every row."""
    return table.project(
        {deleted_column: lit(False)},
        _with_soft_delete_column(table.spec, deleted_column),
    )


def soft_delete_to_live(table: Table, deleted_column: str) -> Table:
    """Remove soft-deleted rows and drop the soft-delete column. Rows with a null flag are kept."""
    return table.where(~_is_soft_deleted(table.spec, deleted_column)).project(
        spec=table.spec.without(deleted_column)
    )


def live_to_history(
    table: Table, at: datetime | None = None, history: HistoryColumns = HistoryColumns()
) -> Table:
    """Convert each row to its key's first version, active from ``at`` (the current time by default)."""
    start = time_literal(at or datetime.now(UTC))
    return _init_history(
        table, table.spec, history, start, time_literal(OPEN_END), lit(True)
    )


def soft_delete_to_history(
    table: Table,
    deleted_column: str,
    synced_column: str = "synced_at",
    history: HistoryColumns = HistoryColumns(),
) -> Table:
    """Convert each row to one version: active since the last sync, or closed at ``MIN_HISTORY_TIME`` if deleted."""
    is_deleted = _is_soft_deleted(table.spec, deleted_column)
    table.spec.require_type(synced_column, "timestamp_ntz")
    last_sync, has_active_rows = table.rows.agg(
        F.max(col(synced_column)), bool_or(~is_deleted)
    ).first()
    if has_active_rows and last_sync is None:
        raise InvalidRequest(
            f"no row has a {synced_column!r} time for history to begin at"
        )

    min_time_if_deleted = when(is_deleted, time_literal(MIN_HISTORY_TIME))
    start = min_time_if_deleted.otherwise(time_literal(last_sync or MIN_HISTORY_TIME))
    end = min_time_if_deleted.otherwise(time_literal(OPEN_END))
    return _init_history(
        table, table.spec.without(deleted_column), history, start, end, ~is_deleted
    )


def history_to_soft_delete(table: Table, deleted_column: str) -> Table:
    """Keep each key's latest version, marking it as deleted unless it is active."""
    history = table.spec.require_history()
    spec = _with_soft_delete_column(table.spec.without(*history.names), deleted_column)
    return _get_latest_versions(table).project(
        {deleted_column: ~is_true(col(history.active))}, spec
    )


def history_to_live(table: Table, keep_deleted_rows: bool = False) -> Table:
    """Keep each key's latest active version or, with ``keep_deleted_rows``, its latest version even if inactive."""
    history = table.spec.require_history()
    eligible = table if keep_deleted_rows else table.where(col(history.active))
    return _get_latest_versions(eligible).project(
        spec=table.spec.without(*history.names)
    )


def find_keys_with_multiple_active(table: Table) -> DataFrame:
    """Return the keys that :func:`history_to_live` must deduplicate, with their count of ``active_versions``."""
    key = table.spec.require_key()
    active = col(table.spec.require_history().active)
    counts = (
        table.rows.where(active).groupBy(*cols(key)).agg(count("*").alias("__count"))
    )
    return counts.where("__count > 1").select(
        struct_of(key).alias("key"), col("__count").alias("active_versions")
    )


def _get_latest_versions(table: Table) -> Table:
    """Return the latest version per business key, or all versions if there is no business key to group by."""
    spec = table.spec
    if not spec.business_key:
        return table
    return Table(
        deduplicate_by_key(table.rows, spec.business_key, col(spec.history.start)), spec
    )


def _init_history(
    table: Table,
    base_spec: TableSpec,
    history: HistoryColumns,
    start: Column,
    end: Column,
    active: Column,
) -> Table:
    if table.spec.history:
        raise InvalidRequest("the table already keeps history")
    spec = TableSpec(base_spec.columns + history.columns, history=history)
    versions = table.project(
        {history.start: start, history.end: end, history.active: active}, spec
    )
    return Table(versions.rows, spec)


def _with_soft_delete_column(spec: TableSpec, deleted_column: str) -> TableSpec:
    return replace(
        spec.plus(ColumnSpec(deleted_column, ColumnType("BOOLEAN"))),
        deleted=deleted_column,
    )


def _is_soft_deleted(spec: TableSpec, deleted_column: str) -> Column:
    spec.require_type(deleted_column, "boolean")
    return is_true(col(deleted_column))
