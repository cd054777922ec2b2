"""Change data capture on Spark: keep analytical tables in sync with their sources."""

from instep.errors import (
    InvalidRequest,
    KeyConflict,
    SwitchFailed,
    SyncError,
    TableExists,
    TableNotFound,
)
from instep.plans.migrations import Migration, alter_table, migrate
from instep.routing import Routing, TableName
from instep.schema import HistoryColumns, Table, TableSpec
from instep.sources.feeds import Feed
from instep.sources.files import ChangeFiles, file_list
from instep.warehouse import Report, Warehouse

__all__ = [
    "ChangeFiles",
    "Feed",
    "HistoryColumns",
    "InvalidRequest",
    "KeyConflict",
    "Migration",
    "Report",
    "Routing",
    "SwitchFailed",
    "SyncError",
    "Table",
    "TableExists",
    "TableName",
    "TableNotFound",
    "TableSpec",
    "Warehouse",
    "alter_table",
    "file_list",
    "migrate",
]
