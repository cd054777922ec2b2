"""Jobs that apply changes to live and soft-delete tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from instep.changes import DELETE, REPLACE, UPDATE
from instep.functions.columns import is_true
from instep.functions.times import from_epoch
from instep.jobs.inputs import (
    ACCOUNTS,
    EXTRACT_STARTED_AT,
    STOCK_LEVELS,
    TICKETS,
    Inputs,
    routed,
)
from instep.operators import live
from instep.plans.loads import load_extract, resync, truncate
from instep.plans.migrations import Migration, migrate
from instep.plans.sync import sync_table
from instep.schema import Table
from instep.warehouse import Report, Warehouse

TRUNCATE_BEFORE = from_epoch(1_725_192_000, 250_000_000)


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the feed's replace records into accounts, keeping the last record received for each key."""
    inputs = Inputs(spark, data_dir)
    return live.upsert(
        inputs.table("accounts"), inputs.changes("accounts", REPLACE)
    ).rows


def partial_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the feed's update records to accounts, keeping the last value set for each key and column."""
    inputs = Inputs(spark, data_dir)
    return live.partial_update(
        inputs.table("accounts"), inputs.changes("accounts", UPDATE)
    ).rows


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stock rows whose composite key matches a delete record in the feed."""
    inputs = Inputs(spark, data_dir)
    return live.delete_by_key(
        inputs.table("stock_levels"), inputs.changes("stock_levels", DELETE)
    ).rows


def apply_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the entire account feed as a single batch: replaces, then updates, then deletes."""
    inputs = Inputs(spark, data_dir)
    changes = inputs.feed("accounts").decode(ACCOUNTS)
    Warehouse.scratch(spark).record(
        routed("accounts"), Report.REJECTED, changes.rejected
    )
    return live.apply_batch(inputs.table("accounts"), changes.good).rows


def sync_live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending batches to the accounts table, quarantining invalid rows."""
    inputs = Inputs(spark, data_dir)
    warehouse, table_name = inputs.adopted("accounts")
    sync_table(warehouse, table_name, inputs.feed("accounts"), ACCOUNTS)
    return warehouse.rows(table_name)


def sync_soft_delete_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync stock levels. The soft-delete flag is updated like any other column; delete records are hard deletes."""
    inputs = Inputs(spark, data_dir)
    warehouse, table_name = inputs.adopted("stock_levels")
    sync_table(warehouse, table_name, inputs.feed("stock_levels"), STOCK_LEVELS)
    return warehouse.rows(table_name)


def sync_until_bad_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync accounts in strict mode, stopping before the first batch that contains an invalid row."""
    inputs = Inputs(spark, data_dir)
    warehouse, table_name = inputs.adopted("accounts")
    sync_table(warehouse, table_name, inputs.feed("accounts"), ACCOUNTS, strict=True)
    return warehouse.rows(table_name)


def write_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync tickets from encrypted, compressed files, stopping before the first batch with an invalid file or row."""
    inputs = Inputs(spark, data_dir)
    warehouse, table_name = inputs.adopted("tickets")
    sync_table(
        warehouse, table_name, inputs.files().for_table("tickets"), TICKETS, strict=True
    )
    return warehouse.rows(table_name)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the destination accounts table and load it from a full extract."""
    warehouse = Warehouse.scratch(spark)
    table_name = routed("accounts")
    warehouse.create(table_name, ACCOUNTS)
    load_extract(warehouse, table_name, Inputs(spark, data_dir).account_extract())
    return warehouse.rows(table_name)


def append_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the extract to an accounts table with no primary key, so no rows are overwritten."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table_name = routed("accounts")
    warehouse.store(
        table_name, Table(inputs.table("accounts").rows, ACCOUNTS.with_key([]))
    )
    load_extract(
        warehouse, table_name, inputs.account_extract(), source_key=ACCOUNTS.key
    )
    return warehouse.rows(table_name)


def resync_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload accounts from a full extract and delete the stale rows it did not refresh."""
    inputs = Inputs(spark, data_dir)
    warehouse, table_name = inputs.adopted("accounts")
    resync(
        warehouse, table_name, inputs.account_extract(), "synced_at", EXTRACT_STARTED_AT
    )
    return warehouse.rows(table_name)


def resync_soft_delete_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload accounts in soft-delete mode and soft-delete the stale rows the extract did not refresh."""
    inputs = Inputs(spark, data_dir)
    warehouse, table_name = inputs.adopted("accounts")
    migrate(
        warehouse,
        table_name,
        Migration("live_to_soft_delete", deleted_column="is_deleted"),
    )
    resync(
        warehouse, table_name, inputs.account_extract(), "synced_at", EXTRACT_STARTED_AT
    )
    return warehouse.rows(table_name)


def truncate_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete accounts last synced before the cutoff."""
    warehouse, table_name = Inputs(spark, data_dir).adopted("accounts")
    truncate(warehouse, table_name, "synced_at", TRUNCATE_BEFORE)
    return warehouse.rows(table_name)


def soft_truncate_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete stock rows last synced before the cutoff."""
    warehouse, table_name = Inputs(spark, data_dir).adopted("stock_levels")
    truncate(
        warehouse, table_name, "synced_at", TRUNCATE_BEFORE, deleted_column="is_deleted"
    )
    return warehouse.rows(table_name)


def stock_value_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending batches, then aggregate units on hand and stock value by depot."""
    inputs = Inputs(spark, data_dir)
    stock_df = live.apply_batches(
        inputs.table("stock_levels"), inputs.changes("stock_levels")
    ).rows
    is_live = ~is_true(col("is_deleted"))
    units = when(is_live, col("on_hand"))
    return stock_df.groupBy("depot").agg(
        count_if(is_live).alias("live_rows"),
        count_if(~is_live).alias("flagged_rows"),
        zeroifnull(F.sum(units)).alias("units"),
        zeroifnull(F.sum(units * col("unit_cost")))
        .cast("decimal(38,4)")
        .alias("stock_value"),
    )
