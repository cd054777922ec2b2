"""Schema changes and migrations for stored tables. Each is committed atomically."""

from __future__ import annotations

import inspect
from datetime import datetime

from pyspark.sql.functions import to_json

from instep.errors import InvalidRequest
from instep.operators import dated_changes, evolve, modes
from instep.plans.revision import Revision
from instep.routing import TableName
from instep.schema import HistoryColumns, Table, TableSpec
from instep.warehouse import Report, StoredTable, Warehouse


class Migration:
    """A migration kind from :data:`MIGRATION_KINDS` and the keyword arguments for the function that implements it."""

    def __init__(self, kind: str, **arguments: object) -> None:
        if kind not in MIGRATION_KINDS:
            raise InvalidRequest(
                f"{kind!r} is not a migration; the kinds are {', '.join(MIGRATION_KINDS)}"
            )
        handler = (_CATALOG_MIGRATIONS | _ROW_MIGRATIONS)[kind]
        placeholder_args = (
            ["table"] if kind in _ROW_MIGRATIONS else ["warehouse", "name"]
        )
        try:
            inspect.signature(handler).bind(*placeholder_args, **arguments)
        except TypeError as error:
            raise InvalidRequest(f"{kind}: {error}") from None
        self.kind, self.arguments = kind, arguments

    @property
    def new_table(self) -> str | None:
        """The name of the table this migration creates, if any."""
        return (
            self.arguments["to"]
            if self.kind in ("rename_table", "copy_table", "copy_to_history")
            else None
        )


def alter_table(
    warehouse: Warehouse,
    name: TableName,
    target_spec: TableSpec,
    drop_columns: bool = False,
) -> evolve.SchemaChange:
    """Evolve a stored table to ``target_spec`` and return the schema diff. Rows are rewritten only if they change."""
    stored = warehouse.open(name)
    schema_change = evolve.compare_schemas(stored.table.spec, target_spec, drop_columns)
    if schema_change.spec != stored.table.spec:
        _store_evolved(
            warehouse,
            stored,
            evolve.evolve_schema(stored.table, target_spec, drop_columns),
        )
    return schema_change


def migrate(warehouse: Warehouse, name: TableName, *migrations: Migration) -> None:
    """Run one catalog migration, or apply one or more row migrations in a single table rewrite."""
    if len(migrations) == 1 and migrations[0].kind in _CATALOG_MIGRATIONS:
        _CATALOG_MIGRATIONS[migrations[0].kind](
            warehouse, name, **migrations[0].arguments
        )
        return
    revision = Revision(warehouse, name)
    for migration in migrations:
        if migration.kind not in _ROW_MIGRATIONS:
            raise InvalidRequest(f"{migration.kind} must be run on its own")
        keeps_active_only = (
            migration.kind == "history_to_live"
            and not migration.arguments.get("keep_deleted_rows")
        )
        if keeps_active_only and revision.table.spec.business_key:
            multiple_active_df = modes.find_keys_with_multiple_active(revision.table)
            revision.report(
                Report.SEVERAL_ACTIVE,
                multiple_active_df.withColumn("key", to_json("key")),
            )
        revision.change(_ROW_MIGRATIONS[migration.kind], **migration.arguments)
    revision.publish()


def copy_table(warehouse: Warehouse, name: TableName, to: str) -> None:
    """Copy a table's rows, schema, key and sync progress to a new, independent table in the same database."""
    source = warehouse.read(name)
    warehouse.store(name.sibling(to), source.table, source.progress)


def copy_to_history(
    warehouse: Warehouse,
    name: TableName,
    to: str,
    deleted_column: str | None = None,
    at: datetime | None = None,
    synced_column: str = "synced_at",
    history: HistoryColumns = HistoryColumns(),
) -> None:
    """Copy a table to a new history table.

    If ``deleted_column`` is given, convert from soft-delete mode. Otherwise, all rows are active from ``at``.
    """
    source = warehouse.read(name).table
    if deleted_column:
        history_table = modes.soft_delete_to_history(
            source, deleted_column, synced_column, history
        )
    else:
        history_table = modes.live_to_history(source, at, history)
    warehouse.store(name.sibling(to), history_table)


def _add_column_with_default(
    warehouse: Warehouse, name: TableName, **arguments: str
) -> None:
    stored = warehouse.open(name)
    _store_evolved(
        warehouse, stored, evolve.add_column_with_default(stored.table, **arguments)
    )


def _store_evolved(warehouse: Warehouse, stored: StoredTable, evolved: Table) -> None:
    if warehouse.can_amend(stored, evolved.spec):
        warehouse.amend(stored, evolved.spec)
    else:
        warehouse.publish(stored, evolved)


_CATALOG_MIGRATIONS = {
    "drop_table": Warehouse.drop,
    "rename_table": Warehouse.rename,
    "copy_table": copy_table,
    "copy_to_history": copy_to_history,
    "add_column_with_default": _add_column_with_default,
}

_ROW_MIGRATIONS = {
    "rename_column": evolve.rename_column,
    "copy_column": evolve.copy_column,
    "add_column_with_default": evolve.add_column_with_default,
    "set_column_value": evolve.set_column_value,
    "history_add_column": dated_changes.add_column,
    "history_drop_column": dated_changes.drop_column,
    "live_to_soft_delete": modes.live_to_soft_delete,
    "live_to_history": modes.live_to_history,
    "soft_delete_to_live": modes.soft_delete_to_live,
    "soft_delete_to_history": modes.soft_delete_to_history,
    "history_to_live": modes.history_to_live,
    "history_to_soft_delete": modes.history_to_soft_delete,
}

MIGRATION_KINDS = tuple(_CATALOG_MIGRATIONS | _ROW_MIGRATIONS)
