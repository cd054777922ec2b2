"""Source table schemas and readers for the input datasets."""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from instep.functions.columns import quote
from instep.functions.times import format_timestamp_columns
from instep.routing import Routing, TableName
from instep.schema import HistoryColumns, Table, TableSpec
from instep.sources.feeds import Feed
from instep.sources.files import BLOB_SCHEMA, LISTING_SCHEMA, ChangeFiles
from instep.warehouse import Warehouse

SOURCE_SCHEMA = "crm"
LAKE_ROUTING = Routing(database="lake")
EXTRACT_STARTED_AT = datetime(2025, 3, 1)

ACCOUNTS = TableSpec.of(
    {
        "account_id": "LONG",
        "parent_id": "LONG",
        "email": "STRING",
        "tier": "STRING",
        "balance": "DECIMAL(14,2)",
        "verified": "BOOLEAN",
        "note": "STRING",
        "changed_at": "NAIVE_DATETIME",
        "synced_at": "UTC_DATETIME",
    },
    key=["account_id"],
)
STOCK_LEVELS = TableSpec.of(
    {
        "sku_id": "LONG",
        "depot": "STRING",
        "on_hand": "INT",
        "unit_cost": "DECIMAL(12,4)",
        "weight_kg": "DOUBLE",
        "counted_on": "NAIVE_DATE",
        "bin_code": "STRING",
        "synced_at": "NAIVE_DATETIME",
        "is_deleted": "BOOLEAN",
    },
    key=["sku_id", "depot"],
    deleted="is_deleted",
)
POLICY_HISTORY = TableSpec.of(
    {
        "policy_id": "LONG",
        "cover": "STRING",
        "premium": "DECIMAL(10,2)",
        "members": "INT",
        "synced_at": "UTC_DATETIME",
        "valid_from": "UTC_DATETIME",
        "valid_to": "UTC_DATETIME",
        "is_active": "BOOLEAN",
    },
    key=["policy_id", "valid_from"],
    history=HistoryColumns(),
)
TICKETS = TableSpec.of(
    {
        "ticket_id": "LONG",
        "policy_id": "LONG",
        "urgent": "BOOLEAN",
        "severity": "SHORT",
        "replies": "INT",
        "refund": "DECIMAL(12,3)",
        "mood": "FLOAT",
        "hours_spent": "DOUBLE",
        "due_on": "NAIVE_DATE",
        "opened_at": "NAIVE_DATETIME",
        "thumb": "BINARY",
        "attrs": "JSON",
        "form_xml": "XML",
        "body": "STRING(200000)",
        "synced_at": "UTC_DATETIME",
    },
    key=["ticket_id"],
)

TABLE_SPECS = {
    "accounts": ACCOUNTS,
    "stock_levels": STOCK_LEVELS,
    "policy_history": POLICY_HISTORY,
    "tickets": TICKETS,
}
FEEDS = {
    "accounts": "account_changes",
    "stock_levels": "stock_changes",
    "policy_history": "policy_changes",
}


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory with one ``<name>.parquet`` dataset per table, change feed and file listing."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        base_dir = self.folder if ":/" in self.folder else os.path.abspath(self.folder)
        return f"{base_dir.rstrip('/')}/{name}.parquet"

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        return self.spark.read.load(self.path(name), "parquet", schema)

    def table(self, name: str) -> Table:
        return Table(self.read(name, TABLE_SPECS[name].ddl), TABLE_SPECS[name])

    def feed(self, target_table: str) -> Feed:
        return Feed(self.read(FEEDS[target_table], build_feed_schema(target_table)))

    def changes(self, target_table: str, change_type: str | None = None) -> DataFrame:
        """Decode a table's change feed and return the valid rows, optionally filtered by change type."""
        feed = (
            self.feed(target_table).of_kind(change_type)
            if change_type
            else self.feed(target_table)
        )
        return feed.decode(TABLE_SPECS[target_table]).good

    def account_extract(self) -> Feed:
        return Feed.from_extract(
            self.read("account_extract", f"seq bigint, {_build_cell_schema(ACCOUNTS)}")
        )

    def files(self) -> ChangeFiles:
        return ChangeFiles(
            self.read("batch_files", LISTING_SCHEMA),
            self.read("file_blobs", BLOB_SCHEMA),
        )

    def stored(self, table: str) -> tuple[Warehouse, TableName]:
        """Copy the table into a temporary warehouse and return the warehouse and destination table name."""
        warehouse = Warehouse.scratch(self.spark)
        table_name = routed(table)
        warehouse.store(table_name, self.table(table))
        return warehouse, table_name

    def adopted(self, table: str) -> tuple[Warehouse, TableName]:
        """Like :meth:`stored`, but read the table from its original path until a job first overwrites it."""
        warehouse = Warehouse.scratch(self.spark)
        table_name = routed(table)
        warehouse.adopt(table_name, TABLE_SPECS[table], self.path(table))
        return warehouse, table_name


def routed(table: str) -> TableName:
    return LAKE_ROUTING.name(SOURCE_SCHEMA, table)


def build_feed_schema(target_table: str) -> str:
    return f"seq bigint, batch_no int, kind string, {_build_cell_schema(TABLE_SPECS[target_table])}"


def format_validity_bounds(df: DataFrame) -> DataFrame:
    """Format ``valid_from`` and ``valid_to`` as strings, since many readers cannot represent years 1000 and 9999."""
    return format_timestamp_columns(df, "valid_from", "valid_to")


def _build_cell_schema(spec: TableSpec) -> str:
    key_cols = spec.business_key
    return ", ".join(
        f"{quote(name)} {spec[name].type.spark if name in key_cols else 'string'}"
        for name in spec.names
    )
